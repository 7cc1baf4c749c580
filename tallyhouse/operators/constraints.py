"""Table constraints implemented as queries, since Parquet does not enforce any.

A check is a DataFrame of partial counts, ``(rule, n_violations)``. ``summarize_checks`` sums the counts per rule,
and ``require`` raises if any rule is violated.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import aggregate_by_key


class ConstraintViolation(ValueError):
    """Raised when rows violate required constraints. ``violations`` maps each rule to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{rule}: {count} rows" for rule, count in sorted(violations.items())
            )
        )
        self.violations = dict(violations)


def has_any_null(*columns: str) -> Column:
    return reduce(or_, map(F.isnull, columns))


def exceeds_max_length(**max_lengths: int) -> Column:
    """Return whether any of the named columns exceeds its maximum length in characters."""
    return reduce(
        or_,
        (F.length(column) > max_length for column, max_length in max_lengths.items()),
    )


def _count_violations(rule: str, violations_df: DataFrame, count_sql: str) -> DataFrame:
    counts = violations_df.selectExpr(f"{count_sql} AS n_violations")
    # Append a zero count so that the rule appears in the summary even without violations.
    return counts.union(violations_df.sparkSession.range(0, 1, 1, 1)).select(
        F.lit(rule).alias("rule"), "n_violations"
    )


def check_row_conditions(df: DataFrame, **rules: Column) -> DataFrame:
    """Check any number of row-level conditions in a single scan. Each condition is true for a violating row."""
    counts = df.agg(
        *(F.count_if(is_violation).alias(rule) for rule, is_violation in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "n_violations")


def check_unique_key(
    rule: str,
    df: DataFrame,
    key: Sequence[str],
    nulls_match: bool = False,
    shuffle_by: str | None = None,
) -> DataFrame:
    """Count the duplicate rows beyond the first of each key. ``shuffle_by`` is passed to ``aggregate_by_key``."""
    keyed_df = df if nulls_match else df.where(~has_any_null(*key))
    return _count_violations(
        rule,
        aggregate_by_key(keyed_df, key, shuffle_by, count=F.count("*")).where(
            "count > 1"
        ),
        "count - 1",
    )


def check_foreign_key(
    rule: str, df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count the orphan rows, whose non-null ``column`` has no matching ``parent_key``."""
    reference_counts = df.where(F.isnotnull(column)).groupBy(column).count()
    orphan_counts = reference_counts.join(
        parent_df.select(F.col(parent_key).alias(column)), column, "left_anti"
    )
    return _count_violations(rule, orphan_counts, "count")


def summarize_checks(*checks: DataFrame) -> DataFrame:
    """Return one row per rule with its total violation count, which is 0 if the rule passes."""
    return (
        reduce(DataFrame.union, checks)
        .groupBy("rule")
        .agg(F.sum("n_violations").alias("n_violations"))
    )


def require(*checks: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if any rule is violated."""
    violations = {
        rule: count for rule, count in summarize_checks(*checks).collect() if count
    }
    if violations:
        raise ConstraintViolation(violations)


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the reason for the first failure condition that a row meets, or null for a valid row."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )


def split_valid_invalid(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and invalid rows with a ``reason`` column. Each row is in exactly one output."""
    with_reason = df.withColumn("reason", first_failure_reason(failure_conditions))
    return with_reason.where(F.isnull("reason")).drop("reason"), with_reason.where(
        F.isnotnull("reason")
    )
