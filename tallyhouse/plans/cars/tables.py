"""Build the car shop's dimension and invoice tables. Surrogate keys are deterministic and independent of row order.

``sales`` is the output of ``parse_sales``, and ``cars`` is the output of ``count_cars``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import (
    conform_to_schema,
    extract_dimension,
    lookup_surrogate_key,
    drop_key_conflicts,
)
from tallyhouse.operators.numbering import add_global_row_number
from tallyhouse.operators.ranking import ascending
from tallyhouse.plans.cars.sales import (
    CLIENT_KEY,
    MODEL_KEY,
    filter_invoiceable_sales,
    filter_sales_with_buyer,
    filter_sales_with_car,
)

CLIENTS_SCHEMA = "id bigint, first_name string, last_name string, phone string"
BRANDS_SCHEMA = "id bigint, name string, country_id bigint"
MODELS_SCHEMA = (
    "id bigint, name string, brand_id bigint, gasoline_consumption decimal(3,1)"
)
INVOICES_SCHEMA = """
    id bigint, car_id bigint, color_id bigint, client_id bigint, price decimal(9,2), discount smallint, sale_date date
"""


def clients(
    sales: DataFrame, stored: DataFrame | None = None, after: int = 0
) -> DataFrame:
    """Return the clients not yet in ``stored``, with ids from ``after + 1`` ordered by raw name and phone.

    Buyers are deduplicated on first name, last name and phone. Each sale with a null phone creates a separate client.
    """
    buyers = filter_sales_with_buyer(sales).select(*CLIENT_KEY, "person_name")
    new_clients = drop_key_conflicts(
        buyers, CLIENT_KEY, ascending("person_name"), stored, nullable=["phone"]
    )
    return conform_to_schema(
        add_global_row_number(
            new_clients, ascending("person_name", "phone"), after=after
        ),
        CLIENTS_SCHEMA,
    )


def colors(cars: DataFrame) -> DataFrame:
    """Build the colour dimension. Values are not trimmed, so it may include the empty string."""
    return extract_dimension(filter_sales_with_car(cars).select("color"))


def countries(cars: DataFrame) -> DataFrame:
    """Build the country dimension from the trimmed, upper-cased origins of all sales."""
    origins = cars.where(F.isnotnull("brand_origin"))
    return extract_dimension(
        origins.select(F.upper(F.trim("brand_origin")).alias("name"))
    )


def count_sales_by_brand_country(cars: DataFrame) -> DataFrame:
    """Count sales per brand and country. Sales without a country are grouped under null."""
    return (
        filter_sales_with_car(cars)
        .groupBy("brand", "country")
        .agg(F.sum("n_sales").alias("n_sales"))
    )


def resolve_brand_countries(cars: DataFrame) -> DataFrame:
    """Return each brand's most frequent country, breaking ties alphabetically, and its distinct country count."""
    sort_key = F.when(F.isnotnull("country"), F.struct(-F.col("n_sales"), "country"))
    return (
        count_sales_by_brand_country(cars)
        .groupBy("brand")
        .agg(
            F.min(sort_key)["country"].alias("country"),
            F.count("country").alias("n_countries"),
        )
    )


def numbered_brands(cars: DataFrame) -> DataFrame:
    """Return the output of ``resolve_brand_countries`` with ids assigned in brand name order."""
    return add_global_row_number(resolve_brand_countries(cars), ascending("brand"))


def numbered_models(cars: DataFrame) -> DataFrame:
    """Assign an id to each distinct brand, model and consumption. A null consumption is a separate variant."""
    return extract_dimension(filter_sales_with_car(cars).select(*MODEL_KEY))


def build_brands(brands: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the brand dimension, replacing the country name with the ``country_id`` foreign key."""
    joined = brands.join(countries.toDF("country_id", "country"), "country", "left")
    return conform_to_schema(joined.withColumnRenamed("brand", "name"), BRANDS_SCHEMA)


def build_models(models: DataFrame, brands: DataFrame) -> DataFrame:
    """Build the model dimension, replacing the brand name with the ``brand_id`` foreign key."""
    joined = models.join(brands.select(F.col("id").alias("brand_id"), "brand"), "brand")
    return conform_to_schema(joined.withColumnRenamed("model", "name"), MODELS_SCHEMA)


def invoices(
    sales: DataFrame, clients: DataFrame, colors: DataFrame, models: DataFrame
) -> DataFrame:
    """Build one invoice per invoiceable sale, with ids assigned in date order.

    A buyer with a null phone is matched to the first client with the same name and a null phone.
    """
    facts = filter_invoiceable_sales(sales).withColumnRenamed("id", "sale_id")
    # Join clients first: after that shuffle, Spark knows the sizes of the other two dimensions and can broadcast them.
    facts = lookup_surrogate_key(facts, clients, CLIENT_KEY, "client_id", strict=False)
    facts = lookup_surrogate_key(facts, models, MODEL_KEY, "car_id")
    facts = lookup_surrogate_key(facts, colors, ["color"], "color_id")
    sort_cols = (
        "sale_date",
        "sale_id",
        "car_id",
        "color_id",
        "client_id",
        "price",
        "discount",
    )
    return conform_to_schema(
        add_global_row_number(facts.select(*sort_cols), ascending(*sort_cols)),
        INVOICES_SCHEMA,
    )


def denormalise_models(
    models: DataFrame, brands: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join the stored models, keyed by ``car_id``, to their ``brand`` and ``country`` names."""
    return (
        models.toDF("car_id", "model", "brand_id", "gasoline_consumption")
        .join(brands.toDF("brand_id", "brand", "country_id"), "brand_id")
        .join(countries.toDF("country_id", "country"), "country_id", "left")
    )


def denormalise_invoices(
    invoices: DataFrame,
    clients: DataFrame,
    colors: DataFrame,
    countries: DataFrame,
    brands: DataFrame,
    models: DataFrame,
) -> DataFrame:
    """Join the stored invoices to their dimensions, replacing foreign keys with dimension attributes."""
    return (
        invoices.withColumnRenamed("id", "invoice_id")
        .join(clients.withColumnRenamed("id", "client_id"), "client_id")
        .join(colors.withColumnRenamed("id", "color_id"), "color_id")
        .join(denormalise_models(models, brands, countries), "car_id")
        .select(
            "invoice_id",
            "brand",
            "model",
            "color",
            "country",
            *CLIENT_KEY,
            "price",
            "discount",
            "sale_date"
        )
    )
