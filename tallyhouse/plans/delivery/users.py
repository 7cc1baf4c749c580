"""Validation, type casting, deduplication and lookups for user records."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    matches_month_day,
    parse_iso_date,
    parse_iso_timestamp,
)
from tallyhouse.functions.text import is_uuid
from tallyhouse.operators.constraints import (
    first_failure_reason,
    split_valid_invalid,
    exceeds_max_length,
)
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.skew import broadcast_if_small

# Maximum length, in characters, of the string columns in the target schema.
MAX_TEXT_LENGTHS = {"first_name": 50, "last_name": 50, "gender": 6}


def normalise_user_id() -> Column:
    return F.lower(F.trim("user_id"))


def _parse_birth_date() -> Column:
    return parse_iso_date(F.trim("birth_date"))


def _rejection_conditions() -> dict[str, Column]:
    return {
        "id is not a UUID": ~is_uuid(normalise_user_id()),
        "name or gender is too long": exceeds_max_length(**MAX_TEXT_LENGTHS),
        "city id does not fit 32 bits": ~F.col("city_id").between(-(2**31), 2**31 - 1),
        "birth date is not a date": F.isnotnull("birth_date")
        & _parse_birth_date().isNull(),
    }


def _cast_valid_users(raw: DataFrame) -> DataFrame:
    """Cast users that pass validation to the target schema, without deduplicating them."""
    valid_users, _ = split_valid_invalid(raw, _rejection_conditions())
    return valid_users.select(
        normalise_user_id().alias("user_id"),
        "first_name",
        "last_name",
        F.col("city_id").try_cast("int").alias("city_id"),
        "gender",
        _parse_birth_date().alias("birth_date"),
        _parse_birth_date().cast("timestamp_ntz").alias("registration_date"),
        parse_iso_timestamp(F.trim("registration_date")).alias(
            "registration_date_fixed"
        ),
        F.col("user_id").alias("raw_user_id"),
    )


def _deduplicate_users(users: DataFrame) -> DataFrame:
    return first_per_key(users, ["user_id"], [F.asc("raw_user_id")])


def retype_users(raw: DataFrame) -> DataFrame:
    """Cast valid users and deduplicate by normalised id, keeping the row with the lowest ``raw_user_id``.

    The legacy ``registration_date`` is a copy of the birth date; ``registration_date_fixed`` holds the actual value.
    """
    return _deduplicate_users(_cast_valid_users(raw))


def get_accepted_ids(raw: DataFrame) -> DataFrame:
    """Return the same ids as ``retype_users`` without the cost of deduplication, so ids may repeat."""
    return _cast_valid_users(raw).select("user_id")


def find_rejected_users(raw: DataFrame, accepted_users: DataFrame) -> DataFrame:
    """Return the raw rows missing from ``accepted_users``, with their rejection reason."""
    rejected_users = raw.join(
        accepted_users.select(F.col("raw_user_id").alias("user_id")),
        "user_id",
        "left_anti",
    )
    return rejected_users.withColumn(
        "reason",
        first_failure_reason(
            {**_rejection_conditions(), "id is taken by another spelling": F.lit(True)}
        ),
    )


def _find_users(
    raw: DataFrame, condition: Column, birthdays: Sequence[date] = ()
) -> DataFrame:
    """Return the retyped users that match a name or city predicate and, if given, one of the ``birthdays``.

    Candidates are selected from the raw table to allow predicate pushdown, and only their ids are deduplicated.
    Deduplication still covers all rows with those ids, since a non-matching duplicate may take precedence.
    """
    matches_birthday = (
        matches_month_day("birth_date", *birthdays) if birthdays else F.lit(True)
    )
    candidate_ids = broadcast_if_small(
        _cast_valid_users(raw.where(condition))
        .where(matches_birthday)
        .select("user_id")
    )
    return _deduplicate_users(
        _cast_valid_users(raw).join(candidate_ids, "user_id", "left_semi")
    ).where(condition & matches_birthday)


def find_birthday_users(raw: DataFrame, city_id: int, day: date) -> DataFrame:
    """Return a city's users whose birthday falls on ``day``, ignoring the year."""
    birthday_users = _find_users(raw, F.col("city_id") == city_id, [day])
    return birthday_users.select(
        "user_id", "first_name", "last_name", "city_id", "gender"
    )


def find_birthdays_in_window(
    raw: DataFrame, city_id: int, today: date, days: int
) -> DataFrame:
    """Return a city's users with a birthday within ``days`` of ``today``. ``born_in_window`` also checks the year."""
    window_dates = [today + timedelta(offset) for offset in range(-days, days + 1)]
    return _find_users(raw, F.col("city_id") == city_id, window_dates).select(
        "user_id",
        F.datediff(F.lit(today), "birth_date").alias("days_since_birth"),
        F.col("birth_date")
        .between(window_dates[0], window_dates[-1])
        .alias("born_in_window"),
    )


def find_users_by_surname(raw: DataFrame, surnames: Sequence[str]) -> DataFrame:
    """Return users whose surname exactly matches one of ``surnames``, sorted by id descending."""
    matched_users = _find_users(raw, F.col("last_name").isin(*surnames))
    return matched_users.select("user_id", "first_name").orderBy(F.desc("user_id"))
