"""DuckDB SQL helpers shared by each package's ``duckdb_sql`` module.

Those modules define a reference query for each job, over views named after the input tables. The tests compare
the Spark output with the results of these queries.
"""


def ratio_sql(dividend: str, divisor: str, precision: int = 18) -> str:
    """Build SQL for an exact ratio at two decimals, using integer cents because DuckDB divides decimals as doubles."""
    a = f"CAST(({dividend}) * 100 AS HUGEINT)"
    b = f"nullif(CAST(({divisor}) * 100 AS HUGEINT), 0)"
    cents = f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"CAST(CAST({cents} AS BIGINT) * 0.01 AS DECIMAL({precision}, 2))"


def mean(expr: str, precision: int = 18) -> str:
    return ratio_sql(f"sum({expr})", f"count({expr})", precision)


def distinct_calls_sql(routine: str) -> str:
    """Build a subquery that returns the deduplicated calls of a routine."""
    return f"(SELECT DISTINCT * FROM routine_calls WHERE call_name = '{routine}')"


def audit_sql(**count_queries: str) -> str:
    """Build a query with one row per rule, given each rule's violation count query."""
    return " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, coalesce(({query}), 0)::BIGINT AS n_violations"
        for rule, query in count_queries.items()
    )


def unpivot_measures_sql(
    report: str, query: str, id_columns: str, value_template: str, *measures: str
) -> str:
    """Build SQL that unpivots a report to one row per input row and measure.

    ``value_template`` is the SQL for the value columns, with ``{}`` as a placeholder for the measure name.
    """
    selects = (
        f"SELECT '{report}' AS report, {id_columns}, '{m}' AS measure, {value_template.format(m)} FROM r"
        for m in measures
    )
    return f"(WITH r AS MATERIALIZED ({query}) {' UNION ALL '.join(selects)})"
