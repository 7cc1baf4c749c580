"""Tests for the timesheet jobs with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.plans.calls import get_distinct_calls
from tallyhouse.plans.timesheets import duckdb_sql, jobs, payroll, rate_changes, rates
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_call,
    append_input_files,
    get_executed_plan,
    collect_sorted,
    make_input_df,
)

TODAY = date(2023, 10, 10)


def make_change_rates_call(call_id, *changes, **overrides):
    payload = json.dumps(
        [
            {"employee_id": employee_id, "rate_change": percent}
            for employee_id, percent in changes
        ]
    )
    return make_call(call_id, "change_rates", rate_changes=payload, **overrides)


def make_log_work_call(call_id, **overrides):
    defaults = {
        "employee_id": "a",
        "project_id": "p",
        "work_date": TODAY,
        "work_hours": 8,
    }
    return make_call(call_id, "log_work", **{**defaults, **overrides})


def make_close_project_call(call_id, project_id):
    return make_call(call_id, "close_project", project_id=project_id)


def employees(**rates_by_id):
    return [
        {"id": employee_id, "name": employee_id.upper(), "rate": rate}
        for employee_id, rate in rates_by_id.items()
    ]


def make_log_row(**overrides):
    flags = {"required_review": False, "is_paid": False}
    return {
        "employee_id": "a",
        "project_id": "p",
        "work_date": TODAY,
        **flags,
        **overrides,
    }


def _parse_change_texts(payloads):
    calls_df = make_input_df(
        "routine_calls",
        *(
            make_call(n, "change_rates", rate_changes=payload)
            for n, payload in enumerate(payloads)
        ),
    )
    return rate_changes.parse_rate_calls(calls_df)


def test_rate_changes_parse_exactly_in_all_supported_formats():
    cases = {
        '{"employee_id": " AB", "rate_change": "-2.5", "note": [1]}': (
            " ab",
            Decimal("-2.5"),
        ),
        '{"employee_id": 7, "rate_change": 1e2}': (None, 100),
        '{"employee_id": "x", "employee_id": "y", "rate_change": "?", "rate_change": null}': (
            "y",
            None,
        ),
        '{"rate_change": -0.00005}': (None, Decimal("-0.0001")),
        '{"rate_change": 1.000049999999999999999}': (None, 1),
        '{"rate_change": 999999.999999999999999}': (None, 1_000_000),
        '{"rate_change": 1e-999999999}': (None, 0),
        "{}": (None, None),
    }
    changes_df = rate_changes.explode_changes(
        _parse_change_texts([f"[{', '.join(cases)}]", " [ ] "])
    )
    assert collect_sorted(changes_df, "position", "employee_id", "rate_change") == [
        (n, *v) for n, v in enumerate(cases.values())
    ]


def test_one_invalid_element_rejects_entire_call():
    # Intentionally malformed synthetic data.
    invalid_values = [
        '"ten"',
        '"1e2"',
        '" 5"',
        '""',
        "true",
        "[]",
        "{}",
        "1000000",
        "-1e999999999",
    ]
    invalid_elements = [
        "null",
        "5",
        '"{}"',
        "[]",
        *(f'{{"rate_change": {value}}}' for value in invalid_values),
    ]
    payloads = [
        None,
        "",
        "{}",
        "[{}",
        "[{}] x",
        *(f'[{{"rate_change": 1}}, {element}, {{}}]' for element in invalid_elements),
    ]
    assert rate_changes.explode_changes(_parse_change_texts(payloads)).isEmpty()
    assert rate_changes.get_invalid_calls(
        _parse_change_texts([*payloads, "[]"])
    ).count() == len(payloads)


def test_rate_changes_compound_with_floor_and_rerun_applies_only_new_calls(
    spark, inbox, output_dir
):
    first_call = make_change_rates_call(
        1, ("a", 10), ("a", -5), ("b", -50), ("b", 10), ("c", 10), ("stranger", 10)
    )
    append_input_files(
        inbox,
        employees=employees(a=1000, b=600, c=None, d=100),
        routine_calls=[first_call],
    )
    expected = [("a", 950, 1045), ("b", 550, 550), ("c", 500, 500), ("d", 100, 100)]
    assert (
        collect_sorted(
            jobs.hr_apply_rate_changes(spark, inbox, output_dir).drop("name")
        )
        == expected
    )

    append_input_files(
        inbox, routine_calls=[first_call, make_change_rates_call(2, ("d", None))]
    )
    expected[3] = ("d", 100, 500)
    assert (
        collect_sorted(
            jobs.hr_apply_rate_changes(spark, inbox, output_dir).drop("name")
        )
        == expected
    )


def test_indexation_is_idempotent_per_request(spark, inbox, output_dir):
    append_input_files(inbox, employees=employees(a=500, b=1000, c=1500, d=None))
    for _ in range(2):
        assert collect_sorted(
            jobs.hr_index_rates(spark, inbox, output_dir), "rate"
        ) == [(560,), (1100,), (1650,), (None,)]
    with pytest.raises(ValueError, match="already applied"):
        jobs.hr_index_rates(spark, inbox, output_dir, percent=0)
    second_request_df = jobs.hr_index_rates(
        spark, inbox, output_dir, percent=0, request="second"
    )
    assert collect_sorted(second_request_df, "rate") == [
        (571,),
        (1122,),
        (1650,),
        (None,),
    ]


def test_replay_of_interleaved_indexations_and_changes_matches_sql(spark, inbox):
    calls = [make_change_rates_call(n, ("abc"[n % 3], 13 - n)) for n in range(0, 40, 2)]
    calls += [
        make_call(n, "index_rates", index_pct=None if n == 5 else n - 15)
        for n in range(1, 40, 2)
    ]
    append_input_files(
        inbox,
        employees=employees(a=900, b=1000, c=None, d=1100, e=0, f=None),
        routine_calls=calls,
    )
    assert_matches_sql(
        jobs.hr_rate_replay(spark, inbox), duckdb_sql.REPLAYED_RATES, inbox
    )


def test_hundred_indexations_match_reference_loop_without_growing_query_plan(spark):
    def round_half_up(amount, unit="1"):
        return amount.quantize(Decimal(unit), ROUND_HALF_UP)

    def verify_replay_and_get_plan_size(n_calls):
        initial_rates = {"a": 900, "b": 1000, "c": 1000}
        calls = []
        expected = []
        current_rates = dict(initial_rates)
        for n in range(n_calls):
            if n % 26 == 1:
                calls.append(make_change_rates_call(n, ("a", 7)))
                percents = {"a": 7}
            else:
                calls.append(make_call(n, "index_rates", index_pct=n % 5 - 2))
                mean_rate = round_half_up(
                    Decimal(sum(current_rates.values())) / 3, "0.01"
                )
                percents = {
                    employee_id: n % 5 - 2 + 2 * (rate < mean_rate)
                    for employee_id, rate in current_rates.items()
                }
            for employee_id, percent in percents.items():
                current_rates[employee_id] = int(
                    round_half_up(
                        Decimal(current_rates[employee_id]) * (100 + percent) / 100
                    )
                )
                expected.append((n, employee_id, current_rates[employee_id]))
        calls_df = make_input_df("routine_calls", *calls)
        changes_df = rate_changes.explode_changes(
            rate_changes.parse_rate_calls(get_distinct_calls(calls_df, "change_rates"))
        )
        writes_df = rates.replay_rate_calls(
            make_input_df("employees", *employees(**initial_rates)),
            changes_df,
            calls_df,
        ).writes()
        assert collect_sorted(writes_df, "call_id", "employee_id", "rate") == expected
        return writes_df._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert verify_replay_and_get_plan_size(104) == verify_replay_and_get_plan_size(4)


@pytest.mark.parametrize(
    "job",
    [
        jobs.hr_apply_rate_changes,
        jobs.hr_rate_history,
        jobs.hr_rate_replay,
        jobs.hr_rate_replay_history,
    ],
)
def test_rerun_ingests_late_arriving_calls_and_new_employees(
    spark, inbox, output_dir, job
):
    def read_stored_rates():
        employees_df = Warehouse(spark, output_dir).read("employees")
        return collect_sorted(employees_df, "id", employees_df.columns[-1])

    job(
        spark,
        append_input_files(
            inbox,
            employees=employees(a=1000),
            routine_calls=[make_change_rates_call(2, ("a", 10))],
        ),
        output_dir,
    )
    job(
        spark,
        append_input_files(
            inbox, routine_calls=[make_change_rates_call(1, ("a", -90))]
        ),
        output_dir,
    )
    assert read_stored_rates() == [("a", 550)]
    rerun_df = job(
        spark,
        append_input_files(
            inbox,
            employees=employees(b=600),
            routine_calls=[make_change_rates_call(3, ("b", 50))],
        ),
        output_dir,
    )
    assert read_stored_rates() == [("a", 550), ("b", 900)]
    assert collect_sorted(rerun_df) == collect_sorted(job(spark, inbox))


def test_replay_retains_calls_removed_from_input(spark, tmp_path, output_dir):
    for call_id, percent in ((2, 10), (1, -90)):
        calls = [make_change_rates_call(call_id, ("a", percent))]
        input_dir = append_input_files(
            tmp_path / str(call_id), employees=employees(a=1000), routine_calls=calls
        )
        rates_df = jobs.hr_apply_rate_changes(spark, input_dir, output_dir)
    assert collect_sorted(rates_df, "rate_fixed") == [(550,)]


def test_late_arriving_entry_for_closed_project_is_logged_and_lowers_bonus(
    spark, inbox, output_dir
):
    append_input_files(
        inbox,
        projects=[{"id": "p", "estimated_time": 30}],
        work_logs=[make_log_row(work_hours=10)],
    )
    first_run_df = jobs.hr_timesheet_replay(
        spark,
        append_input_files(inbox, routine_calls=[make_close_project_call(2, "p")]),
        output_dir,
    )
    assert collect_sorted(first_run_df, "source", "work_hours") == [("bonus", 15)]
    second_run_df = jobs.hr_timesheet_replay(
        spark,
        append_input_files(inbox, routine_calls=[make_log_work_call(1)]),
        output_dir,
    )
    assert collect_sorted(second_run_df, "source", "work_hours") == [
        ("bonus", 9),
        ("entry", 8),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.hr_close_projects,
        jobs.hr_project_bonus,
        jobs.hr_timesheet_replay,
        jobs.hr_index_rates,
        jobs.hr_rate_history_seed,
    ],
)
def test_rerun_ingests_new_input_rows(spark, inbox, output_dir, job):
    for n, name in enumerate("pq"):
        append_input_files(
            inbox,
            employees=employees(**{name: 600 + n}),
            projects=[{"id": name, "estimated_time": 30}],
        )
        append_input_files(
            inbox,
            work_logs=[make_log_row(project_id=name, work_hours=20)],
            routine_calls=[make_close_project_call(n, name)],
        )
        rerun_df = job(spark, inbox, output_dir)
    assert rerun_df.count() == 2 and collect_sorted(rerun_df) == collect_sorted(
        job(spark, inbox)
    )


def test_staff_load_appends_history_for_new_hires_and_preserves_existing_rows(
    spark, inbox, output_dir
):
    append_input_files(
        inbox,
        employees=employees(b=1000),
        routine_calls=[make_change_rates_call(1, ("b", 10), ("a", 50))],
    )
    jobs.hr_staff_load(spark, inbox, output_dir)
    append_input_files(
        inbox,
        employees=employees(a=600, c=0, d=None),
        routine_calls=[make_change_rates_call(2, ("b", 10), ("c", 1))],
    )
    for today in (date(2024, 1, 1), None):
        assert collect_sorted(jobs.hr_staff_load(spark, inbox, output_dir, today)) == [
            (1, "b", 1000, date(2020, 12, 26), "opening"),
            (2, "b", 1100, TODAY, "change"),
            (3, "a", 600, date(2024, 1, 1), "hire"),
            (4, "d", None, date(2024, 1, 1), "hire"),
            (5, "b", 1210, TODAY, "change"),
            (6, "c", 500, TODAY, "change"),
        ]


def test_close_projects_counts_requests_for_already_closed_projects(spark, inbox):
    projects = [
        {"id": project_id, "is_active": is_active}
        for project_id, is_active in zip("pqrs", (True, False, None, None))
    ]
    append_input_files(
        inbox,
        projects=projects,
        routine_calls=[
            make_close_project_call(n, project_id)
            for n, project_id in enumerate([*"ppqqr?", None])
        ]
        * 2,
    )
    projects_df = jobs.hr_close_projects(spark, inbox).drop("estimated_time")
    assert collect_sorted(projects_df) == [
        ("p", False, 1),
        ("q", False, 2),
        ("r", False, 0),
        ("s", None, 0),
    ]


def test_labour_cost_uses_rate_effective_on_work_date(spark, inbox):
    logs = [
        make_log_row(work_hours=1, work_date=TODAY - timedelta(1)),
        make_log_row(work_hours=2),
        make_log_row(work_hours=None),
    ]
    logs += [
        make_log_row(work_hours=4, employee_id=None),
        make_log_row(work_hours=8, work_date=date(2020, 12, 25)),
    ]
    append_input_files(
        inbox,
        employees=employees(a=1000),
        work_logs=logs,
        routine_calls=[make_change_rates_call(1, ("a", 10), ("a", 10))],
    )
    cost_df = jobs.hr_project_labour_cost(spark, inbox)
    assert collect_sorted(cost_df) == [
        ("p", date(2020, 12, 1), 8, 8, 0),
        ("p", date(2023, 10, 1), 7, 4, 3420),
    ]


def test_audit_counts_constraint_violations(spark, inbox):
    logs = [
        make_log_row(work_hours=24),
        make_log_row(work_hours=25, project_id="?"),
        make_log_row(work_hours=0, employee_id="?"),
        *[make_log_row()] * 3,
    ]
    append_input_files(
        inbox,
        employees=employees(a=1, b=0, c=None),
        projects=[{"id": "p"}],
        work_logs=logs,
    )
    assert dict(jobs.hr_constraint_audit(spark, inbox).collect()) == {
        "rate_positive": 1,
        "log_employee_fk": 1,
        "log_project_fk": 1,
        "log_not_null": 3,
        "hours_range": 2,
        "log_repeat": 2,
    }


def test_rate_history_continues_id_sequence_and_records_noop_updates(
    spark, inbox, output_dir
):
    append_input_files(
        inbox,
        employees=employees(b=1000, a=None, c=0),
        routine_calls=[make_change_rates_call(1, ("b", 0), ("c", 5))],
    )
    jobs.hr_rate_history_seed(spark, inbox, output_dir)
    jobs.hr_rate_history(spark, inbox, output_dir)
    history_df = jobs.hr_rate_history(
        spark,
        append_input_files(inbox, routine_calls=[make_change_rates_call(2, ("c", 10))]),
        output_dir,
    )
    expected = [
        (1, "a", None),
        (2, "b", 1000),
        (3, "b", 1000),
        (4, "c", 500),
        (5, "c", 550),
    ]
    assert collect_sorted(history_df.drop("from_date")) == expected
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted(warehouse.read("employees"), "id", "rate") == [
        ("a", None),
        ("b", 1000),
        ("c", 550),
    ]
    assert collect_sorted(warehouse.read("rejected_rates"), "employee_id", "rate") == [
        ("c", 0)
    ]


def test_log_work_validates_boundary_values_and_is_idempotent(spark, inbox, output_dir):
    hours_boundary_calls = [
        make_log_work_call(hours, work_hours=hours) for hours in (0, 1, 16, 17, 24, 25)
    ]
    date_boundary_calls = [
        make_log_work_call(100 + days, work_date=TODAY - timedelta(days))
        for days in (-1, 7, 8)
    ]
    other_calls = [
        make_log_work_call(200, project_id="closed", work_hours=99),
        make_log_work_call(201, project_id="unknown", work_hours=None, work_date=None),
    ]
    projects = [{"id": "p", "is_active": None}, {"id": "closed", "is_active": False}]
    append_input_files(
        inbox,
        projects=projects,
        routine_calls=hours_boundary_calls + date_boundary_calls + other_calls,
    )
    expected_flags = {
        1: None,
        16: None,
        17: True,
        24: True,
        99: True,
        107: None,
        108: True,
        201: None,
    }
    for _ in range(2):
        assert collect_sorted(
            jobs.hr_log_work(spark, inbox, output_dir), "call_id", "required_review"
        ) == list(expected_flags.items())
    rejected_rows = collect_sorted(
        Warehouse(spark, output_dir).read("refused_entries"), "call_id", "message"
    )
    assert rejected_rows == [
        (0, "Valid hour value: 1-24"),
        (25, "Valid hour value: 1-24"),
        (200, "Project closed"),
    ]


def test_bonuses_are_rounded_down_capped_and_granted_once(spark, inbox, output_dir):
    bonus_by_hours_spent = {80: 7, 10: 16, 99: 0, None: 16}
    hours_by_project = {
        f"spent {spent}": spent for spent in (*bonus_by_hours_spent, 100)
    }
    logs = [
        make_log_row(project_id=project_id, work_hours=spent)
        for project_id, spent in hours_by_project.items()
    ]
    logs += [
        make_log_row(project_id=project_id, employee_id=employee_id)
        for project_id in hours_by_project
        for employee_id in ("b", None)
    ]
    append_input_files(
        inbox,
        projects=[
            {"id": project_id, "estimated_time": 100} for project_id in hours_by_project
        ],
        work_logs=logs,
    )
    expected = sorted(
        (f"spent {spent}", bonus_hours)
        for spent, bonus_hours in bonus_by_hours_spent.items()
        for _ in range(3)
    )
    for first_call_id in (0, 10):
        close_calls = [
            make_call(n, "close_project", project_id=project_id)
            for n, project_id in enumerate(hours_by_project, first_call_id)
        ]
        append_input_files(inbox, routine_calls=close_calls)
        assert (
            collect_sorted(
                jobs.hr_project_bonus(spark, inbox, output_dir),
                "project_id",
                "work_hours",
            )
            == expected
        )
    assert Warehouse(spark, output_dir).read("refused_closures").count() == len(
        hours_by_project
    )


def test_project_closure_counts_earlier_entries_and_rejects_later_ones(spark, inbox):
    out_of_order_call = make_log_work_call(
        9, work_hours=2, called_at=datetime(2023, 10, 10)
    )
    calls = [
        make_log_work_call(1),
        make_call(2, "close_project", project_id="p"),
        make_log_work_call(3),
        out_of_order_call,
    ]
    append_input_files(
        inbox,
        projects=[{"id": "p", "estimated_time": 30}],
        work_logs=[make_log_row(work_hours=10)],
        routine_calls=calls,
    )
    added_rows = collect_sorted(
        jobs.hr_timesheet_replay(spark, inbox), "call_id", "source", "work_hours"
    )
    assert added_rows == [(1, "entry", 8), (2, "bonus", 7), (9, "entry", 2)]


def test_salary_applies_premium_to_all_hours_and_excludes_rows_with_null_flags():
    logs = [
        make_log_row(work_hours=160),
        make_log_row(work_hours=1, is_paid=None),
        make_log_row(work_hours=1, required_review=None),
    ]
    logs = make_input_df(
        "work_logs", *logs, make_log_row(employee_id="b", work_hours=161)
    )
    salary_df = payroll.period_salary(
        make_input_df("employees", *employees(a=1000, b=1000)), logs, TODAY, TODAY
    )
    assert collect_sorted(salary_df) == [
        ("a", "A", 160, 160_000),
        ("b", "B", 161, 201_250),
    ]


def test_top_project_workers_groups_employees_by_name(spark, inbox):
    employee_rows = [*employees(a=1, b=1), {"id": "a2", "name": "A"}]
    hours_by_employee = {"a": 2, "a2": 2, "b": 3}
    logs = [
        make_log_row(project_id="q"),
        *(
            make_log_row(employee_id=employee_id, work_hours=hours)
            for employee_id, hours in hours_by_employee.items()
        ),
    ]
    top_workers_df = jobs.hr_top_project_workers(
        spark,
        append_input_files(inbox, employees=employee_rows, work_logs=logs),
        project_id="p",
    )
    assert collect_sorted(top_workers_df) == [("p", 1, "A", 4), ("p", 2, "B", 3)]


def test_table_functions_are_callable_from_sql_with_predicate_pushdown(
    spark, rough_dir
):
    employees_df, logs_df = read_inputs(spark, rough_dir, "employees", "work_logs")
    payroll.register_table_functions(employees_df, logs_df)
    salary_df = spark.sql(
        "SELECT * FROM period_salary(DATE '2023-10-01', DATE '2023-10-31')"
    )
    assert_matches_sql(salary_df, duckdb_sql.PERIOD_SALARY, rough_dir)
    assert "GreaterThanOrEqual(work_date,2023-10-01)" in get_executed_plan(salary_df)

    project_id = payroll.top_workers(employees_df, logs_df, 1).first().project_id
    top_workers_df = spark.sql(f"SELECT * FROM top_workers('{project_id}')")
    assert collect_sorted(top_workers_df) == collect_sorted(
        payroll.top_workers(employees_df, logs_df, 3, project_id)
    )
    assert f"EqualTo(project_id,{project_id})" in get_executed_plan(top_workers_df)


def test_month_close_is_atomic_and_replays_late_arriving_call_in_order(
    spark, inbox, output_dir, monkeypatch
):
    calls = [
        make_call(2, "index_rates", index_pct=10),
        make_log_work_call(3),
        make_log_work_call(4, work_hours=20),
    ]
    append_input_files(
        inbox,
        employees=employees(a=1000),
        projects=[],
        work_logs=[make_log_row(work_hours=2)],
        routine_calls=calls,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(payroll, "review_warnings", lambda *_: 1 / 0)
        jobs.hr_month_close(spark, inbox, output_dir)
    assert Warehouse(spark, output_dir).tables == []
    for _ in range(2):
        assert collect_sorted(jobs.hr_month_close(spark, inbox, output_dir)) == [
            ("a", "A", 10, 11_000)
        ]

    append_input_files(inbox, routine_calls=[make_change_rates_call(1, ("a", -90))])
    assert collect_sorted(jobs.hr_month_close(spark, inbox, output_dir)) == [
        ("a", "A", 10, 5500)
    ]
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted(warehouse.read("rate_history"), "id", "rate") == [
        (1, 1000),
        (2, 500),
        (3, 550),
    ]
    assert collect_sorted(warehouse.read("review_warnings"), "message") == [
        ("Warning! Employee A hours must be reviewed!",)
    ]
