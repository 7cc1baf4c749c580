"""Streaming job that updates manager tenure from daily cafe reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _merge_tenure_spans(spans: DataFrame) -> DataFrame:
    date_bounds = F.min("start_date").alias("start_date"), F.max("end_date").alias(
        "end_date"
    )
    return spans.groupBy("cafe_name", "manager").agg(*date_bounds)


def update_tenure(commit: Commit, reports: DataFrame) -> None:
    """Extend the tenure span of each cafe and manager to cover a batch of reports.

    The batch's spans are appended without reading existing ones. They are merged on read and during compaction.
    """
    spans = reports.withColumns(
        {"start_date": F.col("report_date"), "end_date": F.col("report_date")}
    )
    commit.append("tenure_spans", _merge_tenure_spans(spans))


def read_tenure(warehouse: Warehouse) -> DataFrame:
    """Return one tenure row per cafe and manager, as of the latest batch."""
    spans = _merge_tenure_spans(warehouse.read("tenure_spans"))
    return spans.withColumn("experience_days", F.datediff("end_date", "start_date"))


def cafe_tenure_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each manager's first and last day at each cafe, including late-arriving reports."""
    reports = stream_input(spark, data_dir, "cafe_reports", pace.files_per_batch)
    warehouse = Warehouse(spark, output_dir, owner="cafe_tenure_stream")
    valid_reports = reports.select("cafe_name", "manager", "report_date").dropna()
    run_stream(
        valid_reports,
        warehouse,
        update_tenure,
        pace,
        {"tenure_spans": _merge_tenure_spans},
    )
    return read_tenure(warehouse)
