"""DuckDB reference queries that define the expected output of the timesheet jobs."""

from tallyhouse.plans.duckdb_sql import audit_sql, distinct_calls_sql, ratio_sql

_IN_PERIOD = "work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'"


def _adjusted_rate_sql(rate: str) -> str:
    return f"greatest(round({rate} * (100 + rate_change) * 0.01)::BIGINT, 500)"


def _bonuses_sql(logs: str) -> str:
    return f"""
        WITH logs AS MATERIALIZED ({logs})
        SELECT call_id, project_id, employee_id, called_at::DATE AS work_date,
               least(3 * (estimated_time - spent) // (4 * workers), 16)::INT AS work_hours
        FROM {_CLOSURES}
        JOIN (SELECT project_id, sum(work_hours) AS spent, count(DISTINCT employee_id) AS workers
              FROM logs GROUP BY 1) USING (project_id)
        JOIN (SELECT DISTINCT project_id, employee_id FROM logs) USING (project_id)
        WHERE estimated_time IS NOT NULL AND workers > 0 AND (spent IS NULL OR estimated_time > spent)"""


def _payroll_sql(employees: str, logs: str) -> str:
    return f"""
        SELECT id, name AS employee, worked_hours,
               round(worked_hours * rate * if(worked_hours > 160, 1.25, 1))::BIGINT AS salary
        FROM {employees}
        JOIN (SELECT employee_id AS id, sum(work_hours)::BIGINT AS worked_hours FROM {logs}
              WHERE {_IN_PERIOD} AND NOT (required_review OR is_paid) GROUP BY 1) USING (id)
        ORDER BY employee, id"""


RATE_CHANGE_ITEMS = rf"""
    WITH elements AS (
        SELECT call_id, called_at, e.key::INT AS position, e.value AS element
        FROM (SELECT * FROM {distinct_calls_sql("change_rates")}
              WHERE CASE WHEN json_valid(rate_changes) THEN json_type(rate_changes) = 'ARRAY' END),
             json_each(rate_changes) e),
    fields AS (
        SELECT call_id, position,
               last(f.value ORDER BY f.id) FILTER (f.key = 'employee_id') AS employee,
               last(f.value ORDER BY f.id) FILTER (f.key = 'rate_change') AS change
        FROM elements, json_each(element) f GROUP BY ALL),
    valid AS MATERIALIZED (
        SELECT *, change ->> '$' AS written FROM elements LEFT JOIN fields USING (call_id, position)
        QUALIFY bool_and(coalesce(json_type(element) = 'OBJECT' AND (written IS NULL
            OR abs(try_cast(written AS DOUBLE)) < 1e6
            AND (json_type(change) != 'VARCHAR' OR regexp_full_match(written, '[-+]?(\d+\.?\d*|\.\d+)'))), false))
            OVER (PARTITION BY call_id))
    SELECT call_id, called_at, position,
           CASE WHEN json_type(employee) = 'VARCHAR' THEN lower(employee ->> '$') END AS employee_id,
           written::DECIMAL(12, 4) AS rate_change
    FROM valid"""

_NUMBERED_CHANGES = f"""
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY called_at, call_id, position) AS step
    FROM ({RATE_CHANGE_ITEMS})"""

RATE_STEPS = f"""(
    WITH RECURSIVE changes AS MATERIALIZED ({_NUMBERED_CHANGES}),
    steps AS (
        SELECT id AS employee_id, name, 0::BIGINT AS step, rate::BIGINT AS rate, rate::BIGINT AS legacy
        FROM employees
        UNION ALL
        SELECT s.employee_id, name, c.step, {_adjusted_rate_sql("rate")}, if(position = 0, legacy, {_adjusted_rate_sql("legacy")})
        FROM steps s JOIN changes c ON c.employee_id = s.employee_id AND c.step = s.step + 1)
    SELECT * FROM steps LEFT JOIN changes USING (employee_id, step))"""

CHANGED_RATES = f"""
    SELECT DISTINCT ON (employee_id) employee_id AS id, name, legacy AS rate, s.rate AS rate_fixed
    FROM {RATE_STEPS} s ORDER BY employee_id, step DESC"""

RATE_HISTORY = f"""
    SELECT row_number() OVER (ORDER BY step > 0, called_at, call_id, position, employee_id) AS id,
           employee_id, rate, coalesce(called_at::DATE, DATE '2020-12-26') AS from_date
    FROM {RATE_STEPS} WHERE rate > 0 OR rate IS NULL"""

MERGED_STAFF_HISTORY = f"""
    WITH RECURSIVE staff AS MATERIALIZED (
        SELECT *, NOT EXISTS (FROM work_logs WHERE employee_id = id AND work_date < DATE '2022-01-01') AS hired
        FROM employees),
    changes AS MATERIALIZED (
        SELECT c.*, row_number() OVER (PARTITION BY employee_id ORDER BY called_at, call_id, position) AS step
        FROM ({RATE_CHANGE_ITEMS}) c JOIN staff ON id = employee_id WHERE NOT hired OR called_at >= '2022-01-01'),
    steps AS (
        SELECT id AS employee_id, hired, 0::BIGINT AS step, rate::BIGINT AS rate FROM staff
        UNION ALL
        SELECT s.employee_id, hired, c.step, {_adjusted_rate_sql("rate")}
        FROM steps s JOIN changes c ON c.employee_id = s.employee_id AND c.step = s.step + 1)
    SELECT row_number() OVER (ORDER BY coalesce(called_at >= '2022-01-01', hired), step > 0,
                                       called_at, call_id, position, employee_id) AS id,
           employee_id, rate, coalesce(called_at::DATE, if(hired, DATE '2022-01-01', DATE '2020-12-26')) AS from_date,
           CASE WHEN step > 0 THEN 'change' WHEN hired THEN 'hire' ELSE 'opening' END AS source
    FROM steps LEFT JOIN changes USING (employee_id, step) WHERE rate > 0 OR rate IS NULL"""

OPENING_HISTORY = """
    SELECT row_number() OVER (ORDER BY e.id) AS id, e.id AS employee_id, rate::BIGINT AS rate,
           DATE '2020-12-26' AS from_date
    FROM employees e WHERE rate > 0 OR rate IS NULL"""

_DAILY_RATES = f"(SELECT employee_id, from_date, last(rate ORDER BY id) AS rate FROM ({RATE_HISTORY}) GROUP BY 1, 2)"

RATE_INTERVALS = f"""
    SELECT employee_id, from_date AS date_begin,
           lead(from_date) OVER (PARTITION BY employee_id ORDER BY from_date) - 1 AS date_end, rate
    FROM (SELECT * FROM {_DAILY_RATES} WINDOW w AS (PARTITION BY employee_id ORDER BY from_date)
          QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w)"""

LABOUR_COST = f"""
    SELECT project_id, date_trunc('month', work_date)::DATE AS month, sum(work_hours)::BIGINT AS hours,
           sum(if(rate IS NULL, work_hours, 0))::BIGINT AS unrated_hours,
           coalesce(sum(work_hours * rate), 0)::BIGINT AS cost
    FROM work_logs l ASOF LEFT JOIN {_DAILY_RATES} r ON r.employee_id = l.employee_id AND work_date >= from_date
    WHERE project_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL GROUP BY 1, 2"""

_MEAN_RATE = ratio_sql("sum(rate) OVER ()", "count(rate) OVER ()")

INDEXED_RATES = f"""
    SELECT id, name, rate AS old_rate, round(rate * if(rate < {_MEAN_RATE}, 1.12, 1.10))::BIGINT AS rate
    FROM employees"""

# Each recursive step applies every employee's next change. An indexation is applied to all employees in a single
# step, once all changes that precede it have been applied.
_REPLAY_CTE = f"""
    WITH RECURSIVE indexations AS (SELECT * FROM {distinct_calls_sql("index_rates")} WHERE index_pct IS NOT NULL),
    events AS (
        SELECT *, count(index_pct) OVER (ORDER BY called_at, call_id) AS epoch
        FROM (SELECT called_at, call_id, index_pct FROM indexations
              UNION ALL BY NAME SELECT * FROM ({RATE_CHANGE_ITEMS}))),
    schedule AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY epoch, index_pct IS NULL, turn) AS step
        FROM (SELECT *, row_number() OVER (PARTITION BY epoch, employee_id ORDER BY called_at, call_id, position)
                        AS turn FROM events)),
    steps AS (
        SELECT id, name, rate::BIGINT AS rate, 0::BIGINT AS step FROM employees
        UNION ALL
        SELECT id, name,
               CASE WHEN e.step IS NULL THEN rate
                    WHEN index_pct IS NULL THEN {_adjusted_rate_sql("rate")}
                    ELSE round(rate * (100 + index_pct + if(rate < {_MEAN_RATE}, 2, 0)) * 0.01)::BIGINT END,
               s.step + 1
        FROM steps s LEFT JOIN schedule e ON e.step = s.step + 1 AND (index_pct IS NOT NULL OR employee_id = id)
        WHERE s.step < (SELECT max(step) FROM schedule))"""

REPLAYED_RATES = (
    f"{_REPLAY_CTE} SELECT id, name, rate FROM steps QUALIFY step = max(step) OVER ()"
)

REPLAYED_HISTORY = f"""{_REPLAY_CTE}
    SELECT row_number() OVER (ORDER BY s.step > 0, called_at, call_id, position, s.id) AS id, s.id AS employee_id,
           rate, coalesce(called_at::DATE, DATE '2020-12-26') AS from_date
    FROM steps s LEFT JOIN schedule e ON e.step = s.step AND (index_pct IS NOT NULL OR e.employee_id = s.id)
    WHERE (s.step = 0 OR e.step IS NOT NULL) AND (rate > 0 OR rate IS NULL)"""

CLOSED_PROJECTS = f"""
    SELECT id, estimated_time, if(count(call_id) > 0, false, p.is_active) AS is_active,
           greatest(count(call_id) - if(p.is_active IS false, 0, 1), 0) AS n_notices
    FROM projects p LEFT JOIN {distinct_calls_sql("close_project")} ON project_id = id GROUP BY id, estimated_time, p.is_active"""

_CLOSURES = f"""(
    SELECT DISTINCT ON (project_id) project_id, estimated_time, called_at, call_id
    FROM {distinct_calls_sql("close_project")} JOIN projects ON id = project_id
    WHERE is_active IS NOT false ORDER BY project_id, called_at, call_id)"""

PROJECT_BONUSES = (
    f"SELECT * EXCLUDE (call_id) FROM ({_bonuses_sql('SELECT * FROM work_logs')})"
)

VALIDATED_ENTRIES = f"""(
    SELECT call_id, called_at, employee_id, project_id, work_date, work_hours,
           (work_hours > 16 OR called_at::DATE - work_date NOT BETWEEN 0 AND 7) IS true AS flagged,
           CASE WHEN NOT is_active THEN 'Project closed'
                WHEN work_hours < 1 OR work_hours > 24 THEN 'Valid hour value: 1-24' END AS message
    FROM {distinct_calls_sql("log_work")} LEFT JOIN projects ON id = project_id)"""

ACCEPTED_ENTRIES = f"""
    SELECT call_id, employee_id, project_id, work_date, work_hours, nullif(flagged, false) AS required_review,
           flagged AS required_review_fixed
    FROM {VALIDATED_ENTRIES} WHERE message IS NULL"""

REJECTED_ENTRIES = f"SELECT * EXCLUDE (called_at, flagged) FROM {VALIDATED_ENTRIES} WHERE message IS NOT NULL"

_ENTRIES_BEFORE_CLOSURE = f"""
    SELECT e.call_id, 'entry' AS source, employee_id, project_id, work_date, work_hours,
           flagged AS required_review, false AS is_paid
    FROM {VALIDATED_ENTRIES} e LEFT JOIN {_CLOSURES} c USING (project_id)
    WHERE message IS NULL AND (c.call_id IS NULL OR (e.called_at, e.call_id) < (c.called_at, c.call_id))"""

REPLAYED_LOGS = f"""
    {_ENTRIES_BEFORE_CLOSURE}
    UNION ALL
    SELECT call_id, 'bonus', employee_id, project_id, work_date, work_hours, false, false
    FROM ({_bonuses_sql(f"SELECT * FROM work_logs UNION ALL BY NAME {_ENTRIES_BEFORE_CLOSURE}")})"""

PERIOD_SALARY = _payroll_sql("employees", "work_logs")

MONTH_CLOSE_PAYROLL = _payroll_sql(
    f"({REPLAYED_RATES})",
    f"(SELECT * FROM work_logs UNION ALL BY NAME SELECT * FROM ({REPLAYED_LOGS}))",
)

REVIEW_WARNINGS = f"""
    SELECT DISTINCT name, 'Warning! Employee ' || coalesce(name, '<NULL>') || ' hours must be reviewed!' AS message
    FROM employees WHERE id IN (SELECT employee_id FROM work_logs WHERE required_review AND {_IN_PERIOD})"""

TOP_WORKERS = """
    SELECT project_id,
           (row_number() OVER (PARTITION BY project_id ORDER BY sum(l.work_hours) DESC NULLS FIRST, name))::INT
               AS place,
           name AS employee, sum(l.work_hours)::BIGINT AS work_hours
    FROM work_logs l JOIN employees ON id = employee_id WHERE project_id IS NOT NULL
    GROUP BY project_id, name QUALIFY place <= 3"""

TIMESHEET_VIOLATIONS = audit_sql(
    rate_positive="SELECT count(*) FROM employees WHERE rate <= 0",
    log_employee_fk="SELECT count(employee_id) FROM work_logs ANTI JOIN employees ON id = employee_id",
    log_project_fk="SELECT count(project_id) FROM work_logs ANTI JOIN projects ON id = project_id",
    log_not_null="""SELECT count(*) FROM work_logs
        WHERE employee_id IS NULL OR project_id IS NULL OR work_date IS NULL OR work_hours IS NULL""",
    hours_range="SELECT count(*) FROM work_logs WHERE work_hours < 1 OR work_hours > 24",
    log_repeat="SELECT count(*) - count(DISTINCT l) FROM work_logs l",
)
