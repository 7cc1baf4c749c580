"""Reports on venue menus, which are JSON objects of the form ``{category: {dish: price}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_text
from tallyhouse.operators.ranking import get_max_rows


def _parse_categories() -> Column:
    return json_text.parse_object(json_text.tag_scalars(F.col("menu")))


def _extract_dishes(category: str) -> Column:
    return json_text.members(
        json_text.parse_object(json_text.get_member(_parse_categories(), category))
    )


def _parse_price(tagged_value: Column) -> Column:
    """Parse a JSON number or string of up to nine digits with an optional minus sign; return null otherwise."""
    price_text = F.coalesce(
        json_text.number_text(tagged_value), json_text.string_value(tagged_value)
    )
    return F.regexp_substr(price_text, F.lit(r"\A-?\d{1,9}\z")).cast("int")


def explode_menu_dishes(venues: DataFrame) -> DataFrame:
    """Return one row per venue, category and dish, skipping categories that are not JSON objects."""
    categories = venues.select(
        "name", F.explode(json_text.members(_parse_categories())).alias("category")
    )
    dishes = json_text.members(json_text.parse_object(F.col("category.value")))
    return categories.select(
        "name", F.col("category.key").alias("category"), F.explode(dishes).alias("dish")
    ).select(
        "name",
        "category",
        F.col("dish.key").alias("dish"),
        _parse_price(F.col("dish.value")).alias("price"),
    )


def find_largest_menus(venues: DataFrame, cafe_type: str, category: str) -> DataFrame:
    """Find the venues of the given type with the most dishes in a category, keeping ties."""
    matching_venues = venues.where(F.col("cafe_type") == cafe_type)
    n_dishes = F.nullifzero(F.array_size(_extract_dishes(category))).cast("bigint")
    return get_max_rows(
        matching_venues.select("name", n_dishes.alias("n_dishes")), "n_dishes"
    )


def find_most_expensive_dishes(
    venues: DataFrame, cafe_type: str, category: str
) -> DataFrame:
    """Find the most expensive dish in a category at each venue of the given type, breaking ties by ascending name."""

    def to_sort_key(dish: Column) -> Column:
        price = _parse_price(dish["value"])
        return F.when(
            price.isNotNull(),
            F.struct((-price).alias("minus_price"), dish["key"].alias("dish")),
        )

    priciest_dish = F.slice(
        F.sort_array(
            F.array_compact(F.transform(_extract_dishes(category), to_sort_key))
        ),
        1,
        1,
    )
    return (
        venues.where(F.col("cafe_type") == cafe_type)
        .select("name", F.lit(category).alias("category"), F.inline(priciest_dish))
        .select("name", "category", "dish", (-F.col("minus_price")).alias("price"))
    )
