"""Car sales reports. They group by name rather than id, so they accept either parsed sales or the stored tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_mean, rounded_ratio, integer_divide
from tallyhouse.operators.ranking import ascending
from tallyhouse.plans.cars.sales import CLIENT_KEY, MODEL_KEY


def missing_consumption_share(cars: DataFrame) -> DataFrame:
    """Return the count and percentage of model names with missing fuel consumption.

    ``pct`` uses the legacy formula, which is correct only for exactly 100 models; ``pct_fixed`` is the true percentage.
    """
    models = cars.groupBy("model").agg(
        F.bool_or(F.isnull("gasoline_consumption")).alias("lacks")
    )
    counts = models.agg(
        F.count("*").alias("n_models"), F.count_if("lacks").alias("n_without")
    )
    n_models = F.col("n_models")
    n_missing = F.col("n_without")
    return counts.withColumns(
        {
            "pct": n_models / 100 * n_missing,
            "pct_fixed": F.try_divide(100 * n_missing, n_models),
        }
    )


def brand_year_prices(cars: DataFrame, sold: Column) -> DataFrame:
    """Return the mean price of ``sold`` cars per brand and year. Undated sales and unsold variants get a null year."""
    sale_price = F.when(sold, F.col("price"))
    yearly_variant_totals = cars.groupBy(
        *MODEL_KEY, sold.alias("sold"), F.when(sold, F.year("sale_date")).alias("year")
    ).agg(F.sum(sale_price).alias("total"), F.count(sale_price).alias("n_prices"))
    return (
        yearly_variant_totals.withColumn(
            "ever_sold", F.bool_or("sold").over(Window.partitionBy(*MODEL_KEY))
        )
        .where("sold OR NOT ever_sold")
        .groupBy(F.col("brand").alias("brand_name"), "year")
        .agg(
            rounded_ratio(F.sum("total"), F.sum("n_prices"), precision=9).alias(
                "price_avg"
            )
        )
        .orderBy(ascending("brand_name", "year"))
    )


def monthly_prices(invoices: DataFrame, year: int) -> DataFrame:
    """Return the mean price for each month of ``year`` that had sales."""
    # A date range predicate is pushed down to the Parquet scan; a filter on the extracted year would not be.
    year_invoices = invoices.where(
        F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    return (
        year_invoices.groupBy(
            F.month("sale_date").alias("month"), F.year("sale_date").alias("year")
        )
        .agg(rounded_mean("price", precision=9).alias("price_avg"))
        .orderBy("month")
    )


def purchases_by_name(invoices: DataFrame) -> DataFrame:
    """Return the cars bought under each name as a comma-separated string, ordered by brand and model.

    Repeat purchases are pre-aggregated into counts, so a fleet buyer's array has one entry per model until formatting.
    """
    person = F.concat_ws(" ", "first_name", "last_name").alias("person")
    purchase_counts = invoices.groupBy(person, "brand", "model").agg(
        F.count("*").cast("int").alias("n")
    )

    def format_purchases(car: Column) -> Column:
        car_name = F.concat_ws(" ", car["brand"], car["model"])
        return F.concat(
            F.repeat(F.concat(car_name, F.lit(", ")), car["n"] - 1), car_name
        )

    cars = F.transform(
        F.sort_array(F.collect_list(F.struct("brand", "model", "n"))), format_purchases
    )
    # Range partitioning lets the aggregation and the final sort share one shuffle.
    by_person = purchase_counts.repartitionByRange("person").groupBy("person")
    return by_person.agg(F.array_join(cars, ", ").alias("cars")).orderBy("person")


def origin_price_ranges(invoices: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the maximum and minimum price before discount for each country of origin.

    The legacy columns integer-divide the discount by 100 first; the ``_fixed`` columns reverse the full discount.
    """
    price_ranges = invoices.groupBy("brand", "discount").agg(
        F.array(F.min("price"), F.max("price")).alias("ends")
    )
    prices = price_ranges.select("brand", "discount", F.explode("ends").alias("price"))

    def price_before_discount(discount: Column) -> Column:
        return rounded_ratio(F.col("price") * 100, 100 - discount)

    legacy_price = price_before_discount(integer_divide(F.col("discount"), 100))
    fixed_price = price_before_discount(F.col("discount"))
    return (
        prices.join(brands.where(F.isnotnull("country")), "brand")
        .groupBy(F.col("country").alias("brand_origin"))
        .agg(
            F.max(legacy_price).alias("price_max"),
            F.min(legacy_price).alias("price_min"),
            F.max(fixed_price).alias("price_max_fixed"),
            F.min(fixed_price).alias("price_min_fixed"),
        )
        .orderBy("brand_origin")
    )


def clients_with_prefix(buyers: DataFrame, prefix: str) -> DataFrame:
    """Count the distinct clients whose raw phone number starts with ``prefix``."""
    matching_buyers = buyers.where(F.col("phone").startswith(prefix))
    return matching_buyers.agg(F.count_distinct(*CLIENT_KEY).alias("n_clients"))
