"""Tests that streaming results match batch results regardless of micro-batch boundaries or worst-case crashes."""

import json
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.layout import HashLayout
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming import cafes, cars, delivery, duckdb_sql, timesheets
from tallyhouse.streaming.runner import STREAM_STEP, Pace, run_stream
from tests.support import (
    assert_matches_sql,
    make_call,
    append_input_files,
    read_input_rows,
    link_tables,
    collect_sorted,
    count_scanned_rows,
    make_input_df,
)

STREAMS = {
    cars.car_sales_stream: ("car_sales_raw", duckdb_sql.CLIENT_TOTALS_WITHOUT_IDS),
    cafes.cafe_tenure_stream: ("cafe_reports", duckdb_sql.TENURE_SPANS),
    timesheets.hr_rate_history_stream: ("routine_calls", duckdb_sql.CHANGE_HISTORY),
    timesheets.hr_log_work_stream: ("routine_calls", duckdb_sql.ENTRY_COUNTS),
    delivery.food_order_status_stream: ("order_statuses", duckdb_sql.CURRENT_STATUSES),
    delivery.food_logs_stream: ("user_logs", duckdb_sql.LOG_COUNTS),
    delivery.food_taste_stream: ("food_orders", duckdb_sql.TASTE_PORTIONS),
}


def _crash_after_publishing(patch):
    """Fail the stream after a micro-batch is committed to the warehouse but before Spark checkpoints it."""
    original_run_step = Warehouse.run_step

    def crashing_run_step(*args):
        original_run_step(*args)
        raise OSError("power cut")

    patch.setattr(Warehouse, "run_step", crashing_run_step)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_with_out_of_order_data_and_crash(
    spark, rough_dir, tmp_path, output_dir, monkeypatch, job
):
    source_table, sql = STREAMS[job]
    link_tables(rough_dir, tmp_path, without=source_table)
    rows = read_input_rows(rough_dir, source_table)
    run_job = partial(
        job,
        spark,
        str(tmp_path),
        output_dir,
        Pace(files_per_batch=1, batches_per_compaction=2),
    )

    assert run_job().isEmpty()
    append_input_files(tmp_path, **{source_table: rows[0::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        _crash_after_publishing(patch)
        run_job()
    append_input_files(tmp_path, **{source_table: rows[1::3]})
    append_input_files(tmp_path, **{source_table: []})
    append_input_files(tmp_path, **{source_table: rows[2::3]})
    assert_matches_sql(run_job().drop("client_id"), sql, rough_dir)


def test_client_ids_are_stable_across_batches(spark, inbox, output_dir):
    # The buyers are synthetic test data.
    sale_with_phone = {"auto": "A", "person_name": "zoe", "phone": "1"}
    sale_without_phone = {"auto": "A", "person_name": "al"}
    cars.car_sales_stream(
        spark, append_input_files(inbox, car_sales_raw=[sale_with_phone]), output_dir
    )
    clients = cars.car_sales_stream(
        spark,
        append_input_files(
            inbox,
            car_sales_raw=[sale_with_phone, sale_without_phone, sale_without_phone, {}],
        ),
        output_dir,
    )
    assert collect_sorted(clients, "client_id", "first_name", "n_invoices") == [
        (1, "Zoe", 2),
        (2, "Al", 1),
        (3, "Al", 1),
    ]
    assert Warehouse(spark, output_dir).read("rejected_sales").count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, inbox, output_dir):
    file_snapshots = []
    for order_ids in ((1, 5_000_000), (5_000_001,)):
        append_input_files(
            inbox,
            order_statuses=[
                {"order_id": order_id, "status_id": 1} for order_id in order_ids
            ],
        )
        delivery.food_order_status_stream(spark, inbox, output_dir)
        file_snapshots.append(
            set(Warehouse(spark, output_dir).files("current_statuses"))
        )
    assert [
        Path(file).parent.name for file in file_snapshots[0] & file_snapshots[1]
    ] == ["id_run=0"]


def make_change_rates_call(month, employee_id, percent):
    payload = json.dumps([{"employee_id": employee_id, "rate_change": percent}])
    return make_call(
        month, "change_rates", called_at=datetime(2022, month, 1), rate_changes=payload
    )


def test_late_call_recomputes_later_rates_without_rewriting_earlier_months(
    spark, inbox, output_dir, monkeypatch
):
    append_input_files(
        inbox, employees=[{"id": "a", "rate": 1000}, {"id": "b", "rate": 1000}]
    )
    file_snapshots = []
    for calls in (
        [
            make_change_rates_call(1, "a", 100),
            make_change_rates_call(3, "a", 10),
            make_change_rates_call(4, "b", 1),
        ],
        [make_change_rates_call(2, "a", 50)],
    ):
        history = timesheets.hr_rate_history_stream(
            spark, append_input_files(inbox, routine_calls=calls), output_dir
        )
        file_snapshots.append(set(Warehouse(spark, output_dir).files("rate_history")))
    assert collect_sorted(history, "call_id", "rate") == [
        (1, 2000),
        (2, 3000),
        (3, 3300),
        (4, 1010),
    ]
    assert [
        Path(file).parent.name for file in file_snapshots[0] & file_snapshots[1]
    ] == ["month=202201"]

    # An in-order call continues from the corrected rate without reading or rewriting the history.
    tables_read, original_before = [], Commit.before
    monkeypatch.setattr(
        Commit,
        "before",
        lambda commit, name: tables_read.append(name) or original_before(commit, name),
    )
    history = timesheets.hr_rate_history_stream(
        spark,
        append_input_files(inbox, routine_calls=[make_change_rates_call(5, "a", 10)]),
        output_dir,
    )
    assert collect_sorted(history, "call_id", "rate")[-1] == (5, 3630)
    assert "rate_history" not in tables_read and file_snapshots[1] < set(
        Warehouse(spark, output_dir).files("rate_history")
    )


def test_small_batches_write_incrementally_and_keep_file_count_bounded(
    spark, inbox, output_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.SMALL_FILE_BYTES", 10_000)
    start_date = date(2021, 1, 1)
    initial_reports = [
        {"cafe_name": str(n), "manager": "m", "report_date": start_date}
        for n in range(50_000)
    ]
    cafes.cafe_tenure_stream(
        spark, append_input_files(inbox, cafe_reports=initial_reports), output_dir
    )
    large_files = set(Warehouse(spark, output_dir).files("tenure_spans"))
    for days in range(1, 51):
        append_input_files(
            inbox,
            cafe_reports=[
                {
                    "cafe_name": "7",
                    "manager": "m",
                    "report_date": start_date + timedelta(days),
                }
            ],
        )
    tenure = cafes.cafe_tenure_stream(spark, inbox, output_dir, Pace(files_per_batch=1))

    assert collect_sorted(
        tenure.where("experience_days > 0"), "cafe_name", "experience_days"
    ) == [("7", 50)]
    warehouse = Warehouse(spark, output_dir)
    assert (
        large_files < set(warehouse.files("tenure_spans"))
        and len(warehouse.files("tenure_spans")) <= len(large_files) + 16
    )
    assert warehouse.read("tenure_spans").count() <= 50_016


def test_small_sales_batch_avoids_full_scan_of_clients(spark, output_dir, monkeypatch):
    warehouse = Warehouse(spark, output_dir)
    scan_counts = []
    original_narrow = HashLayout.narrow
    clients = spark.range(1, 1_000_001).selectExpr(
        "id client_id", "'A' first_name", "'A' last_name", "string(id) phone"
    )
    with warehouse.commit({cars._LAST_CLIENT_ID_KEY: "1000000"}) as commit:
        commit.replace("clients", cars._CLIENT_LAYOUT.arrange(clients))

    def recording_narrow(*args):
        scan_counts.append(count_scanned_rows(original_narrow(*args)))
        return original_narrow(*args)

    monkeypatch.setattr(HashLayout, "narrow", recording_narrow)
    with warehouse.commit() as commit:
        sales = (
            {"auto": "A", "person_name": "a", "phone": phone} for phone in ("77", "new")
        )
        cars.load_sales(commit, make_input_df("car_sales_raw", *sales))
    assert collect_sorted(warehouse.read("invoices"), "client_id") == [
        (77,),
        (1_000_001,),
    ]
    assert sum(scan_counts) <= 2 * 20_000


def test_stream_fails_on_tables_written_from_different_checkpoint(
    spark, inbox, output_dir
):
    with Warehouse(spark, output_dir, owner="food_logs_stream").commit(
        {STREAM_STEP: "another checkpoint batch 7"}
    ):
        pass
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        delivery.food_logs_stream(
            spark, append_input_files(inbox, user_logs=[{}]), output_dir
        )


def test_processing_time_trigger_picks_up_new_files_while_running(
    spark, inbox, output_dir
):
    def process_batch(commit, batch_df):
        if commit.before("seen") is not None:
            raise OSError(f"second batch of {batch_df.count()}")
        commit.append("seen", batch_df)
        append_input_files(inbox, projects=[{"id": "b"}, {"id": "c"}])

    projects = stream_input(
        spark,
        append_input_files(inbox, projects=[{"id": "a"}]),
        "projects",
        files_per_batch=1,
    )
    with pytest.raises(StreamingQueryException, match="second batch of 2"):
        run_stream(
            projects,
            Warehouse(spark, output_dir),
            process_batch,
            Pace(interval="100 milliseconds"),
        )
