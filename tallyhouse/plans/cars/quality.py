"""Data quality checks for car sales, and key constraints for the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import label_groups
from tallyhouse.operators.constraints import (
    has_any_null,
    summarize_checks,
    check_row_conditions,
    check_foreign_key,
    check_unique_key,
    exceeds_max_length,
)
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.plans.cars.sales import (
    CLIENT_KEY,
    MODEL_KEY,
    count_cars,
    filter_sales_with_buyer,
    filter_sales_with_car,
)
from tallyhouse.plans.cars.tables import count_sales_by_brand_country
from tallyhouse.sources.scratch import materialize

# Declared maximum lengths of the shop's columns, in characters.
CLIENT_MAX_LENGTHS = {"first_name": 50, "last_name": 100}
EXPORT_MAX_LENGTHS = {"auto": 30, "person_name": 150, "phone": 25, "brand_origin": 50}
CAR_MAX_LENGTHS = {"color": 30, "country": 32, "brand": 50, "model": 30}

UNIQUE_KEYS = {
    "clients": CLIENT_KEY,
    "colors": ["color"],
    "countries": ["name"],
    "brands": ["name"],
    "models": ["brand_id", "name", "gasoline_consumption"],
}
FOREIGN_KEYS = {
    "brands": {"country_id": "countries"},
    "models": {"brand_id": "brands"},
    "invoices": {"car_id": "models", "color_id": "colors", "client_id": "clients"},
}
REQUIRED_COLUMNS = {
    "models": ["name", "brand_id"],
    "invoices": ["car_id", "color_id", "client_id"],
}


def build_key_checks(
    table_name: str, shop_tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Build the unique, not-null and foreign key checks for one shop table."""
    df = shop_tables[table_name]
    checks = [check_unique_key(f"{table_name}_id_unique", df, ["id"])]
    for column, parent_table in FOREIGN_KEYS.get(table_name, {}).items():
        checks.append(
            check_foreign_key(
                f"{table_name}_{column}_fk", df, column, shop_tables[parent_table], "id"
            )
        )
    if table_name in UNIQUE_KEYS:
        checks.append(
            check_unique_key(f"{table_name}_unique", df, UNIQUE_KEYS[table_name])
        )
    if table_name in REQUIRED_COLUMNS:
        checks.append(
            check_row_conditions(
                df,
                **{
                    f"{table_name}_not_null": has_any_null(
                        *REQUIRED_COLUMNS[table_name]
                    )
                },
            )
        )
    return checks


def count_sales_violations(sales: DataFrame) -> DataFrame:
    """Count the sales that violate each length, not-null or range constraint, and those with a duplicate id."""
    return summarize_checks(
        check_row_conditions(
            sales,
            export_length=exceeds_max_length(**EXPORT_MAX_LENGTHS),
            client_length=exceeds_max_length(**CLIENT_MAX_LENGTHS),
            car_length=exceeds_max_length(**CAR_MAX_LENGTHS),
            invoice_not_null=has_any_null("auto", "person_name"),
            discount_range=~F.col("discount").between(0, 99),
        ),
        check_unique_key("sale_id_repeat", sales, ["id"]),
    )


def find_lookup_conflicts(sales: DataFrame) -> DataFrame:
    """Find names that match multiple clients, models with multiple variants and brands with multiple origins."""
    null_phone_count = F.count_if(F.isnull("phone"))
    clients = (
        filter_sales_with_buyer(sales)
        .groupBy(*CLIENT_KEY)
        .agg(F.greatest(null_phone_count, F.lit(1)).alias("n"))
    )
    variants = filter_sales_with_car(sales).select(*MODEL_KEY).distinct()
    matches = (
        clients.select(F.lit("client"), "first_name", "last_name", "n")
        .union(variants.select(F.lit("model"), "brand", "model", F.lit(1)))
        .union(
            count_sales_by_brand_country(count_cars(sales)).select(
                F.lit("brand"), "brand", F.lit(""), F.lit(1)
            )
        )
        .toDF("kind", "key1", "key2", "n")
    )
    return (
        matches.groupBy("kind", "key1", "key2")
        .agg(F.sum("n").alias("n_matches"))
        .where("n_matches > 1")
    )


def resolve_client_identities(sales: DataFrame) -> DataFrame:
    """Group buyer records into connected components linked by matching names or phones.

    Phones are the nodes. Each phone is linked to the minimum phone with the same name, so a common name produces
    one edge per record rather than one per pair.
    """
    buyers = materialize(
        filter_sales_with_buyer(sales)
        .where(F.isnotnull("phone"))
        .select(*CLIENT_KEY)
        .distinct()
    )
    name_columns = ["first_name", "last_name"]
    shared_names = (
        buyers.groupBy(*name_columns)
        .agg(F.min("phone").alias("a"), F.count("*").alias("n"))
        .where("n > 1")
    )
    edges = (
        buyers.join(prepare_for_skew_join(shared_names), name_columns)
        .select("a", F.col("phone").alias("b"))
        .where("a != b")
    )
    return label_groups(buyers, "phone", edges, "phone").withColumnRenamed(
        "group_label", "group_phone"
    )
