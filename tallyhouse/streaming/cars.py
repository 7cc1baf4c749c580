"""Streaming ingestion of car sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.numbering import add_global_row_number
from tallyhouse.operators.ranking import ascending
from tallyhouse.plans.cars.sales import (
    CLIENT_KEY,
    MODEL_KEY,
    filter_invoiceable_sales,
    parse_sales,
    find_rejected_sales,
)
from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.layout import HashLayout
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Commit, Warehouse, empty_dataframe
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_CLIENT_LAYOUT = HashLayout(tuple(CLIENT_KEY))
_LAST_CLIENT_ID_KEY = "last client id"
_CLIENT_SCHEMA = "client_id bigint, first_name string, last_name string, phone string"
_SALE_COLUMNS = ("sale_id", *MODEL_KEY, "color", "price", "discount", "sale_date")


def load_sales(commit: Commit, raw: DataFrame) -> None:
    """Insert new clients from a batch of raw sales, and append one invoice per valid sale referencing its client."""
    commit.append("rejected_sales", find_rejected_sales(raw))
    sales = filter_invoiceable_sales(parse_sales(raw)).withColumnRenamed(
        "id", "sale_id"
    )
    sales = materialize(sales.select(*CLIENT_KEY, *_SALE_COLUMNS))
    has_phone = F.isnotnull("phone")
    stored_clients = commit.before("clients")

    batch_keys = sales.where(has_phone).select(*CLIENT_KEY).distinct()
    if stored_clients is None:
        existing_clients = empty_dataframe(
            raw.sparkSession, StructType.fromDDL(_CLIENT_SCHEMA)
        )
    else:
        # Filter the stored clients to this batch's keys first so they can be scanned without a shuffle.
        existing_clients = materialize(
            _CLIENT_LAYOUT.narrow(stored_clients, batch_keys).join(
                batch_keys, CLIENT_KEY, "left_semi"
            )
        )
    new_keys = batch_keys.join(existing_clients, CLIENT_KEY, "left_anti")
    # Each sale without a phone is a separate client, so assign the ID to the full sale row and skip the later join.
    rows_without_ids = new_keys.unionByName(
        sales.where(~has_phone), allowMissingColumns=True
    )
    last_id = int(commit.marks.get(_LAST_CLIENT_ID_KEY, 0))
    rows_with_ids = add_global_row_number(
        rows_without_ids, ascending(*CLIENT_KEY), "client_id", last_id
    )
    commit.marks[_LAST_CLIENT_ID_KEY] = str(last_id + rows_with_ids.count())
    new_clients = rows_with_ids.select("client_id", *CLIENT_KEY)
    commit.append("clients", _CLIENT_LAYOUT.arrange(new_clients))

    invoices = sales.join(
        new_clients.unionByName(existing_clients), CLIENT_KEY
    ).unionByName(rows_with_ids.where(~has_phone))
    commit.append("invoices", invoices.select("client_id", *_SALE_COLUMNS))


def car_sales_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest car sales as they arrive, and return each stored client with their invoice count and total price."""
    warehouse = Warehouse(spark, output_dir, owner="car_sales_stream")
    raw_sales = stream_input(spark, data_dir, "car_sales_raw", pace.files_per_batch)
    run_stream(
        raw_sales, warehouse, load_sales, pace, {"clients": _CLIENT_LAYOUT.arrange}
    )

    invoices = warehouse.read("invoices")
    totals = invoices.groupBy("client_id").agg(
        F.count("*").alias("n_invoices"),
        F.zeroifnull(F.sum("price")).cast("decimal(28,2)").alias("price_total"),
    )
    return (
        warehouse.read("clients").drop(_CLIENT_LAYOUT.column).join(totals, "client_id")
    )
