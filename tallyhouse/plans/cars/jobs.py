"""Car sales jobs. Jobs that write tables publish them to ``output_dir``."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import require, exceeds_max_length
from tallyhouse.operators.dimensions import extract_dimension
from tallyhouse.operators.numbering import get_max_id
from tallyhouse.plans.cars import quality, reports, tables
from tallyhouse.plans.cars.sales import (
    CLIENT_KEY,
    count_cars,
    filter_invoiceable_sales,
    parse_sales,
    find_rejected_sales,
    filter_sales_with_buyer,
    filter_sales_with_car,
)
from tallyhouse.plans.report_sets import publish_reports, unpivot_reports
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import fingerprint_paths, input_fingerprint, read_input
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.warehouse import Commit, Warehouse, publish_table

SHOP_TABLES = ("invoices", "clients", "colors", "countries", "brands", "models")


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sales(read_input(spark, data_dir, "car_sales_raw"))


def _load_car_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_cars(read_input(spark, data_dir, "car_sales_raw"))


def _write_clients(commit: Commit, clients: DataFrame) -> None:
    commit.replace("clients", clients)
    commit.replace(
        "clients_with_long_names",
        clients.where(exceeds_max_length(**quality.CLIENT_MAX_LENGTHS)),
    )


def _write_brands(commit: Commit, cars: DataFrame) -> DataFrame:
    dimension_builders = partial(tables.numbered_brands, cars), partial(
        tables.countries, cars
    )
    brands, countries = run_in_parallel(cars.sparkSession, *dimension_builders)
    commit.replace("countries", countries)
    commit.replace("brands", tables.build_brands(brands, countries))
    commit.replace("brands_with_disputed_country", brands.where("n_countries > 1"))
    return brands


def _write_invoices(
    commit: Commit,
    sales: DataFrame,
    clients: DataFrame,
    colors: DataFrame,
    models: DataFrame,
) -> None:
    invoices = tables.invoices(sales, clients, colors, models)
    commit.replace("invoices", invoices)
    shop_tables = {
        "invoices": invoices,
        "clients": clients,
        "colors": colors,
        "models": models,
    }
    require(*quality.build_key_checks("invoices", shop_tables))


def _write_shop_tables(commit: Commit, raw: DataFrame) -> None:
    """Write the six tables and validate their keys. ``raw`` is scanned separately for rejects, cars and buyers."""
    commit.replace("rejected_sales", find_rejected_sales(raw))
    spark = raw.sparkSession
    sales, cars = run_in_parallel(
        spark,
        lambda: materialize(parse_sales(filter_sales_with_buyer(raw))),
        lambda: materialize(count_cars(raw)),
    )
    clients, colors, models, brands = run_in_parallel(
        spark,
        partial(tables.clients, sales),
        partial(tables.colors, cars),
        partial(tables.numbered_models, cars),
        partial(_write_brands, commit, cars),
    )
    _write_clients(commit, clients)
    commit.replace("colors", colors)
    commit.replace("models", tables.build_models(models, brands))

    def check_dimensions() -> None:
        dimensions = {
            name: commit.read(name) for name in SHOP_TABLES if name != "invoices"
        }
        require(
            *(
                check
                for name in dimensions
                for check in quality.build_key_checks(name, dimensions)
            )
        )

    run_in_parallel(
        spark,
        check_dimensions,
        partial(_write_invoices, commit, sales, clients, colors, models),
    )


def export_sales(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> str:
    """Export the raw sales as CSV to a new directory and return its path."""
    csv_dir = csv_dir or new_scratch_path(spark)
    write_csv(read_input(spark, data_dir, "car_sales_raw"), csv_dir)
    return csv_dir


def stage_sales(warehouse: Warehouse, csv_dir: str) -> DataFrame:
    """Load a CSV export into the typed ``staging`` table, unless it has already been loaded."""
    exported_sales = read_csv(warehouse.spark, csv_dir, INPUT_SCHEMAS["car_sales_raw"])
    fingerprint = fingerprint_paths(warehouse.spark, csv_dir)
    warehouse.run_step(
        "staging", fingerprint, lambda commit: commit.replace("staging", exported_sales)
    )
    return warehouse.read("staging")


def _export_and_stage_sales(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Export the raw sales and stage the export, unless the same input has already been staged."""
    spark = warehouse.spark
    schema = INPUT_SCHEMAS["car_sales_raw"]

    def write_staging(commit: Commit) -> None:
        commit.replace(
            "staging", read_csv(spark, export_sales(spark, data_dir), schema)
        )

    warehouse.run_step(
        "staging", input_fingerprint(spark, data_dir, "car_sales_raw"), write_staging
    )
    return warehouse.read("staging")


def _normalise_staged_sales(warehouse: Warehouse, staged_sales: DataFrame) -> DataFrame:
    warehouse.run_step(
        "tables",
        warehouse.marks["staging"],
        partial(_write_shop_tables, raw=staged_sales),
    )
    return tables.denormalise_invoices(
        **{name: warehouse.read(name) for name in SHOP_TABLES}
    )


def merge_clients(
    warehouse: Warehouse, sales: DataFrame, batch_name: str, fingerprint: str
) -> None:
    """Insert the new clients from a batch of sales, unless the batch was already merged with the same ``fingerprint``.

    Each sale without a phone is a separate client, so merging a batch that has grown inserts only the additional ones.
    """

    def append_new_clients(commit: Commit) -> None:
        buyers = filter_sales_with_buyer(sales).select(
            "person_name", *CLIENT_KEY, F.lit(batch_name).alias("batch")
        )
        phoneless = buyers.where(F.isnull("phone"))
        existing_phoneless = commit.before("phoneless_sales")
        new_phoneless = (
            phoneless
            if existing_phoneless is None
            else phoneless.exceptAll(existing_phoneless)
        )
        commit.append("phoneless_sales", new_phoneless)
        existing_clients = commit.before("clients")
        new_clients = tables.clients(
            buyers.where(F.isnotnull("phone")).union(new_phoneless),
            existing_clients,
            after=get_max_id(existing_clients),
        )
        commit.append("clients", new_clients.withColumn("batch", F.lit(batch_name)))

    warehouse.run_step(f"merge {batch_name}", fingerprint, append_new_clients)


def car_shop_load(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise a CSV export into five dimensions and an invoice table, and return the denormalised invoices.

    The six tables are published atomically, and only if all key checks pass. A restart reuses a complete staging table.
    """
    warehouse = Warehouse(spark, output_dir)
    return _normalise_staged_sales(warehouse, stage_sales(warehouse, csv_dir))


def car_shop_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw sales as CSV and run the full ``car_shop_load`` pipeline on that export."""
    warehouse = Warehouse(spark, output_dir)
    return _normalise_staged_sales(
        warehouse, _export_and_stage_sales(warehouse, data_dir)
    )


def car_raw_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw sales as CSV and load that export into the typed staging table, preserving all values."""
    return _export_and_stage_sales(Warehouse(spark, output_dir), data_dir)


def car_shop_reports(
    spark: SparkSession,
    shop_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    prefix: str = "+1",
) -> DataFrame:
    """Write the six reports on the stored shop tables, one directory each, and return one row per measure."""
    shop_warehouse = Warehouse(spark, shop_dir)
    invoices = shop_warehouse.read("invoices")
    clients = shop_warehouse.read("clients").withColumnRenamed("id", "client_id")
    cars = tables.denormalise_models(
        *map(shop_warehouse.read, ("models", "brands", "countries"))
    )
    sold_cars = invoices.join(cars, "car_id")
    brands = cars.select("brand", "country").distinct()
    # Add one row without an invoice for every model; the report uses it only if the model has never been sold.
    all_cars = sold_cars.unionByName(cars, allowMissingColumns=True)
    report_builders = {
        "car_null_consumption_pct": partial(reports.missing_consumption_share, cars),
        "car_brand_year_price": partial(
            reports.brand_year_prices, all_cars, F.isnotnull("id")
        ),
        "car_monthly_price": partial(reports.monthly_prices, invoices, year),
        "car_client_purchases": partial(
            reports.purchases_by_name, sold_cars.join(clients, "client_id")
        ),
        "car_origin_price_range": partial(
            reports.origin_price_ranges, sold_cars, brands
        ),
        "car_clients_by_prefix": partial(reports.clients_with_prefix, clients, prefix),
    }
    warehouse = Warehouse(spark, output_dir)
    publish_reports(warehouse, report_builders)
    label_columns = {
        **dict.fromkeys(["brand_name", "person", "brand_origin"], "subject"),
        "year": "year",
        "month": "month",
    }
    measures = unpivot_reports(warehouse, list(report_builders), label_columns)
    return measures.select(
        "report", "subject", "year", "month", "measure", "number_value", "text_value"
    )


def car_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    prefix: str = "+1",
) -> DataFrame:
    """Write the shop tables directly from the raw sales, then run ``car_shop_reports`` in the same warehouse."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_input(spark, data_dir, "car_sales_raw")
    warehouse.run_step(
        "tables",
        input_fingerprint(spark, data_dir, "car_sales_raw"),
        partial(_write_shop_tables, raw=raw),
    )
    return car_shop_reports(spark, warehouse.root, warehouse.root, year, prefix)


def car_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the client dimension with cleaned names, and a table of clients whose names are too long."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        _write_clients(commit, tables.clients(_load_sales(spark, data_dir)))
    return warehouse.read("clients")


def car_colors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the colour dimension, taking the colour from the last word of each car description."""
    return publish_table(
        tables.colors(_load_car_counts(spark, data_dir)), output_dir, "colors"
    )


def car_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country dimension from the brands' countries of origin."""
    return publish_table(
        tables.countries(_load_car_counts(spark, data_dir)), output_dir, "countries"
    )


def car_brands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the brand dimension with each brand's country, and a table of brands with conflicting countries."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        _write_brands(commit, materialize(_load_car_counts(spark, data_dir)))
    return warehouse.read("brands")


def car_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model dimension with each model's brand and fuel consumption."""
    models = tables.numbered_models(_load_car_counts(spark, data_dir))
    return publish_table(
        tables.build_models(models, extract_dimension(models.select("brand"))),
        output_dir,
        "models",
    )


def car_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sale as an invoice with model, colour and client keys; incomplete sales go to ``rejected_sales``."""
    raw = read_input(spark, data_dir, "car_sales_raw")
    sales = parse_sales(raw)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        commit.replace("rejected_sales", find_rejected_sales(raw))
        cars = materialize(count_cars(raw))
        clients, colors, models = run_in_parallel(
            spark,
            partial(tables.clients, sales),
            partial(tables.colors, cars),
            partial(tables.numbered_models, cars),
        )
        _write_invoices(commit, sales, clients, colors, models)
    return warehouse.read("invoices")


def car_clients_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Load the clients from sales before ``batch_from``, then merge in the clients from all remaining sales.

    The merge is insert-only: existing clients are skipped and new ids continue from the current maximum.
    """
    sales = _load_sales(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, owner="car_clients_merge")
    is_before_cutoff = (F.col("sale_date") < batch_from).eqNullSafe(True)
    new_batch_name = f"sales from {batch_from}"
    fingerprint = input_fingerprint(spark, data_dir, "car_sales_raw")
    merge_clients(
        warehouse,
        sales.where(is_before_cutoff),
        f"sales before {batch_from}",
        fingerprint,
    )
    merge_clients(
        warehouse, sales.where(~is_before_cutoff), new_batch_name, fingerprint
    )
    return (
        warehouse.read("clients")
        .withColumn("is_new", F.col("batch") == new_batch_name)
        .drop("batch")
    )


def car_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales that violate the shop's length, not-null and range constraints."""
    return quality.count_sales_violations(_load_sales(spark, data_dir))


def car_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the client, model and brand lookup keys that match multiple rows and would fail a name-based load."""
    return quality.find_lookup_conflicts(_load_sales(spark, data_dir))


def car_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer records that share a name or a phone to identify potential duplicate clients."""
    return quality.resolve_client_identities(_load_sales(spark, data_dir))


def car_null_consumption_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of models with missing fuel consumption."""
    return reports.missing_consumption_share(
        filter_sales_with_car(_load_sales(spark, data_dir))
    )


def car_brand_year_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean sale price of each brand in each year."""
    return reports.brand_year_prices(
        filter_sales_with_car(_load_sales(spark, data_dir)), F.isnotnull("person_name")
    )


def car_monthly_price(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Report the mean sale price in each month of a year."""
    return reports.monthly_prices(
        filter_invoiceable_sales(read_input(spark, data_dir, "car_sales_raw")), year
    )


def car_client_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cars bought under each buyer's name."""
    return reports.purchases_by_name(
        filter_invoiceable_sales(_load_sales(spark, data_dir))
    )


def car_origin_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of prices before discount for each country of origin."""
    brands = tables.resolve_brand_countries(_load_car_counts(spark, data_dir))
    return reports.origin_price_ranges(
        filter_invoiceable_sales(_load_sales(spark, data_dir)), brands
    )


def car_clients_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "+1"
) -> DataFrame:
    """Count the clients whose phone starts with a country prefix."""
    return reports.clients_with_prefix(
        filter_sales_with_buyer(_load_sales(spark, data_dir)), prefix
    )
