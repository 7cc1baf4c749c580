"""Reports on dishes, their price history and the partners that offer them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_on
from tallyhouse.functions.numbers import unrounded_mean
from tallyhouse.operators.ranking import ascending

# Maps each dish flag column to its row label in the category report.
CATEGORY_LABELS = {
    "fish": "average price with fish",
    "meat": "average price with meat",
    "spicy": "average price of spicy food",
}


def _explode_prices(dishes: DataFrame) -> DataFrame:
    return dishes.select("*", F.inline("prices")).drop("prices")


def _get_open_prices(dishes: DataFrame) -> DataFrame:
    return _explode_prices(dishes).where(F.isnull("date_end"))


def _get_prices_valid_on(dishes: DataFrame, as_of_date: date) -> DataFrame:
    return _explode_prices(dishes).where(
        is_valid_on(F.col("date_begin"), F.col("date_end"), as_of_date)
    )


def compute_restaurant_mean_prices(dishes: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each restaurant's mean price on ``as_of_date``. Overlapping price periods are all included."""
    prices = _get_prices_valid_on(dishes.where(F.isnotnull("rest_id")), as_of_date)
    return prices.groupBy(F.trim("rest_id").alias("rest_id")).agg(
        unrounded_mean("price").alias("avg_price")
    )


def compute_mean_price(
    dishes: DataFrame, as_of_date: date, rest_id_substring: str
) -> DataFrame:
    """Compute the overall mean price on ``as_of_date`` across restaurants whose id contains ``rest_id_substring``."""
    prices = _get_prices_valid_on(
        dishes.where(F.col("rest_id").contains(rest_id_substring)), as_of_date
    )
    return prices.agg(unrounded_mean("price").alias("avg_price"))


def compute_expensive_share(dishes: DataFrame, above: int) -> DataFrame:
    """Compute the fraction of open-ended prices greater than ``above``. Null prices count only in the denominator."""
    return _get_open_prices(dishes).agg(
        F.try_divide(F.count_if(F.col("price") > above), F.count("*")).alias("share")
    )


def compute_category_mean_prices(dishes: DataFrame) -> DataFrame:
    """Compute the mean open-ended price per category in a single scan. A dish can count in several categories."""
    mean_exprs = (
        unrounded_mean(F.when(F.col(flag) == 1, F.col("price"))).alias(label)
        for flag, label in CATEGORY_LABELS.items()
    )
    category_means = (
        _get_open_prices(dishes)
        .agg(*mean_exprs)
        .unpivot([], None, "label", "avg_price")
    )
    return category_means.orderBy(ascending("avg_price", "label"))


def filter_dishes_by_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
    """Return the dishes whose name starts with ``prefix``, matched literally and case-sensitively."""
    return dishes.where(F.col("name").startswith(prefix)).select("object_id", "name")


def find_partners_in_city(dishes: DataFrame, partner_type: str, city: str) -> DataFrame:
    """Return the distinct partners of the given type in a city."""
    matching_dishes = dishes.where(
        (F.col("partner_type") == partner_type) & (F.col("partner_city") == city)
    )
    return matching_dishes.select(
        "partner_id", F.col("partner_chain").alias("partner_name")
    ).distinct()
