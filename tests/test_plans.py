"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.functions.geodesy import to_ecef
from tallyhouse.operators import neighbours
from tallyhouse.operators.skew import salted_join, prepare_for_skew_join
from tallyhouse.plans.cafes import jobs as cafe_jobs
from tallyhouse.plans.cars import jobs as car_jobs
from tallyhouse.plans.cars import tables as car_tables
from tallyhouse.plans.delivery import logs, report_jobs, store_jobs, tastes, users
from tallyhouse.plans.timesheets import jobs as timesheet_jobs
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.streaming import cars as car_streams
from tests.support import (
    append_input_files,
    get_executed_plan,
    read_input_rows,
    max_partition_share,
    link_tables,
)

EXPECTED_IN_PLAN = {
    car_jobs.car_monthly_price: "GreaterThanOrEqual(sale_date,2022-01-01)",
    car_jobs.car_clients_by_prefix: "StringStartsWith(phone,+1)",
    car_jobs.car_null_consumption_pct: "ReadSchema: struct<auto:string,gasoline_consumption:decimal(3,1)>",
    cafe_jobs.cafe_menu_dishes: "IsNotNull(menu)",
    cafe_jobs.cafe_manager_turnover: "TakeOrderedAndProject",
    timesheet_jobs.hr_period_salary: "GreaterThanOrEqual(work_date,2023-10-01)",
    timesheet_jobs.hr_log_work_rejects: "EqualTo(call_name,log_work)",
    timesheet_jobs.hr_top_project_workers: "row_number(), 3, Partial",
    report_jobs.food_logs_by_timestamp: "GreaterThanOrEqual(datetime,2021-12-30",
    report_jobs.food_birthday_users: "EqualTo(city_id,4)",
    report_jobs.food_unpaid_order_count: "EqualTo(city_id,1)",
    report_jobs.food_user_order_count: "ReadSchema: struct<user_id:string>",
    store_jobs.food_logs_by_date: "= 202112)]",
    store_jobs.food_clustered_lookup: "EqualTo(visitor_uuid,",
}


def invoices_by_client(spark, data_dir):
    (sales,) = read_inputs(spark, data_dir, "car_sales_raw")
    key_columns = {
        "client_id": F.xxhash64("person_name", "phone"),
        "car_id": F.col("id"),
        "color_id": F.col("id"),
    }
    invoices = sales.withColumns(key_columns).drop("phone", "gasoline_consumption")
    ids = spark.range(30_000)
    clients = scratch_table(
        invoices.selectExpr(
            "client_id id", "'' first_name", "'' last_name", "'' phone"
        ).distinct()
    )
    colors = ids.selectExpr("id", "'' color")
    countries = ids.selectExpr("id", "'' name")
    brands = ids.selectExpr("id", "'' name", "id country")
    models = ids.selectExpr("id", "'' name", "id brand", "0 gas")
    return car_tables.denormalise_invoices(
        invoices, clients, colors, countries, brands, models
    )


def streamed_invoices(spark, data_dir):
    appended_tables = {}
    first_commit = Mock(
        marks={}, before=lambda name: None, append=appended_tables.__setitem__
    )
    car_streams.load_sales(first_commit, *read_inputs(spark, data_dir, "car_sales_raw"))
    return appended_tables["invoices"]


def tastes_by_user(spark, data_dir):
    orders, dishes, raw_users = read_inputs(
        spark, data_dir, "food_orders", "dishes", "food_users"
    )
    return tastes.compute_taste_portions(
        orders, dishes, prepare_for_skew_join(users.retype_users(raw_users))
    )


def tastes_by_dish(spark, data_dir):
    orders, dishes, raw_users = read_inputs(
        spark, data_dir, "food_orders", "dishes", "food_users"
    )
    return tastes.compute_taste_portions(
        orders, dishes, users.retype_users(raw_users).limit(0)
    )


# Maps each job to the input table and columns in which a hot key can skew a join.
HOT_KEYS = {
    car_jobs.car_invoices: ("car_sales_raw", "person_name", "phone"),
    timesheet_jobs.hr_project_labour_cost: ("work_logs", "employee_id"),
    timesheet_jobs.hr_log_work_rejects: ("routine_calls", "project_id"),
    report_jobs.food_order_repricing: ("food_orders", "order_items"),
    tastes_by_user: ("food_orders", "user_id"),
    tastes_by_dish: ("food_orders", "order_items"),
    invoices_by_client: ("car_sales_raw", "person_name", "phone"),
    streamed_invoices: ("car_sales_raw", "person_name", "phone"),
    report_jobs.food_payment_quantiles: ("order_statuses", "order_id"),
}


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Provide a function that runs a job and returns the executed plans of its checkpoints and final result."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def recording_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_executed_plan(df))
        return checkpointed_df

    def run_job(job, data_dir):
        plans.append(get_executed_plan(job(spark, data_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrame, "checkpoint", recording_checkpoint)
    return run_job


@pytest.mark.parametrize("job", EXPECTED_IN_PLAN, ids=lambda job: job.__name__)
def test_filters_projections_and_limits_are_pushed_down(plans_of, samples, job):
    assert EXPECTED_IN_PLAN[job] in plans_of(job, f"{samples}/sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        car_jobs.car_origin_price_range,
        car_jobs.car_invoices,
        cafe_jobs.cafe_district_checks,
        cafe_jobs.cafe_nearest_rival,
        cafe_jobs.cafe_venue_clusters,
        cafe_jobs.cafe_top_by_check,
        timesheet_jobs.hr_project_labour_cost,
        report_jobs.food_order_latest_status,
        report_jobs.food_unpaid_order_count,
        report_jobs.food_order_repricing,
        report_jobs.food_above_avg_dishes,
        report_jobs.food_constraint_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_use_equi_joins_without_broadcasts_or_python_udfs(
    plans_of, samples, scattered, job
):
    plan = plans_of(job, f"{samples}/sf0.001")
    assert "Join" in plan
    assert [
        operator
        for operator in ("Cartesian", "NestedLoop", "Broadcast", "EvalPython")
        if operator in plan
    ] == []


@pytest.mark.parametrize("job", HOT_KEYS, ids=lambda job: job.__name__)
def test_hot_key_triggers_aqe_skew_join(
    plans_of, samples, tmp_path, skew_sensitive, settings, job
):
    # AQE measures skew in compressed bytes, so a hot key is only detected with many partitions, as on a cluster.
    settings({"spark.sql.shuffle.partitions": "128"})
    table_name, *key_columns = HOT_KEYS[job]
    link_tables(f"{samples}/sf0.1", tmp_path, without=table_name)
    rows = read_input_rows(f"{samples}/sf0.1", table_name)
    for row in rows[::3]:
        row.update({column: rows[0][column] for column in key_columns})
    for file_index in range(8):
        append_input_files(tmp_path, **{table_name: rows[file_index::8]})
    assert "skew=true" in plans_of(job, str(tmp_path))


def test_latest_status_scans_once_and_pre_aggregates_hot_order(
    spark, inbox, scattered, monkeypatch
):
    # Chunks are hash-partitioned, so the distribution is only even when there are many of them.
    monkeypatch.setattr("tallyhouse.operators.skew._COPIES_PER_PIECE", 100)
    hot_order_status = {
        "order_id": 1,
        "status_id": 2,
        "status_dt": datetime(2021, 1, 1),
    }
    append_input_files(
        inbox, food_orders=[{"order_id": 1}], order_statuses=[hot_order_status] * 20_000
    )
    latest_df = report_jobs.food_order_latest_status(spark, inbox)
    plan = get_executed_plan(latest_df)
    assert (
        plan.count("order_statuses.parquet") == 1
        and "partial_count" in plan
        and "1, Partial" in plan
    )
    assert latest_df.count() == 20_000 and max_partition_share(latest_df) < 0.25


def test_outlier_venue_does_not_skew_nearest_neighbour_join(
    spark, scattered, settings, monkeypatch
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    partition_shares = []

    def recording_salted_join(*args):
        joined_df = salted_join(*args)
        partition_shares.append(max_partition_share(joined_df.select("neighbour")))
        return joined_df

    monkeypatch.setattr(neighbours, "salted_join", recording_salted_join)
    venues = spark.range(5000).selectExpr(
        "id", "if(id = 0, 61, 60 + hash(id) / 1e11) lon", "57 + hash(-id) / 1e11 lat"
    )
    points = venues.select(
        "id", F.lit("bar").alias("group"), to_ecef("lon", "lat").alias("position")
    )
    assert neighbours.find_nearest_neighbours(points).count() == 5000
    assert max(partition_shares) < 0.07


def test_anonymous_log_rows_do_not_skew_partitions(
    spark, samples, scattered, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.skew.BROADCAST_BYTES", -1)
    user_logs, raw_users = read_inputs(
        spark, f"{samples}/sf0.01", "user_logs", "food_users"
    )
    partitioned_df = logs.partition_logs(
        user_logs, users.get_accepted_ids(raw_users), logs.build_quarter_layout(2021)
    )
    assert max_partition_share(partitioned_df) < 0.25
