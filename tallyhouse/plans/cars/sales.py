"""Parse and filter raw sales. ``auto`` has the format "Brand Model words, colour" and ``person_name`` is free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    substring_after_last,
    capitalize,
    first_word,
    last_word,
)
from tallyhouse.operators.constraints import has_any_null, split_valid_invalid

CLIENT_KEY = ["first_name", "last_name", "phone"]
MODEL_KEY = ["brand", "model", "gasoline_consumption"]


def _parse_car_columns() -> dict[str, Column]:
    """Return expressions for the parsed car columns.

    An origin with leading or trailing spaces gives a null country: countries are stored trimmed but matched untrimmed.
    """
    brand_word = first_word("auto")
    origin = F.col("brand_origin")
    return {
        "brand": F.upper(brand_word),
        "model": F.trim(
            substring_after_last(F.substring_index("auto", ",", 1), brand_word)
        ),
        "color": F.lower(last_word("auto")),
        "country": F.when(origin == F.trim(origin), F.upper(origin)),
    }


def parse_sales(raw: DataFrame) -> DataFrame:
    """Add ``brand``, ``model``, ``color``, ``country``, ``first_name`` and ``last_name`` to the raw sales."""
    name_cols = {
        "first_name": capitalize(first_word("person_name")),
        "last_name": capitalize(last_word("person_name")),
    }
    return raw.withColumns({**_parse_car_columns(), **name_cols})


def count_cars(raw: DataFrame) -> DataFrame:
    """Count sales (``n_sales``) per distinct car description, then parse each description once."""
    car_counts = raw.groupBy("auto", "gasoline_consumption", "brand_origin").agg(
        F.count("*").alias("n_sales")
    )
    return car_counts.withColumns(_parse_car_columns())


def filter_sales_with_car(sales: DataFrame) -> DataFrame:
    return sales.where(F.isnotnull("auto"))


def filter_sales_with_buyer(sales: DataFrame) -> DataFrame:
    return sales.where(F.isnotnull("person_name"))


def filter_invoiceable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have both a car and a buyer, including duplicates."""
    return sales.where(~has_any_null("auto", "person_name"))


def find_rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the sales that lack a car or a buyer, with the rejection reason."""
    _, rejected = split_valid_invalid(
        raw, {"no car": F.isnull("auto"), "no buyer": F.isnull("person_name")}
    )
    return rejected
