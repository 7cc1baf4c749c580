import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tests.support import evaluate, make_df


def test_capitalize_starts_a_word_after_any_separator():
    cases = {
        "o'NEIL": "O'Neil",
        "anne-marie": "Anne-Marie",
        "ÉMILE": "Émile",
        "ёж.2Ы": "Ёж.2ы",
        "": "",
        None: None,
    }
    assert evaluate(text.capitalize, cases) == cases


def test_capitalize_handles_unicode_special_casing():
    cases = {"İvan": "İvan", "a-İVAN": "A-İvan", "ΟΣ": "Ος"}
    assert evaluate(text.capitalize, cases) == cases


def test_words_are_split_on_single_spaces_without_trimming():
    assert evaluate(text.first_word, [" a b", "a", "a  b"]) == {
        " a b": "",
        "a": "a",
        "a  b": "a",
    }
    assert evaluate(text.last_word, ["a b ", "a", "a\tb c"]) == {
        "a b ": "",
        "a": "a",
        "a\tb c": "c",
    }


def test_phone_numbers_are_normalized():
    # These phone numbers are synthetic.
    cases = {
        "8 (012) 345-67-89": "+70123456789",
        "+7 012 345": "+7012345",
        "none ٣": "+7",
        None: None,
    }
    assert evaluate(lambda phone: text.with_country_code(phone, "+7"), cases) == cases


def test_deterministic_uuid_is_unique_per_key():
    keys = make_df(
        "a string, b string",
        [("a", None), (None, "a"), ("a", "null"), ("a", ""), ("", "a"), (None, None)],
    )
    uuids = [
        row[0]
        for row in keys.select(text.deterministic_uuid("thing", "a", "b")).collect()
    ]
    assert len(set(uuids)) == 6
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 8
        for value in uuids
    )


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (1, 200, "0.01"),
        (-1, 200, "-0.01"),
        (1, -3, "-0.33"),
        (49_999_999_999, 10**13, "0.00"),
        (1, 0, None),
    ],
)
def test_rounded_ratio_rounds_half_up_without_double_rounding(
    spark, dividend, divisor, expected
):
    ratio = (
        spark.range(1)
        .select(numbers.rounded_ratio(F.lit(dividend), F.lit(divisor)))
        .first()[0]
    )
    assert ratio == (expected and Decimal(expected))


def test_rounded_ratio_is_exact_at_precision_limit(spark):
    ratio = numbers.rounded_ratio(F.lit(3 * 10**16 - 1), F.lit(3))
    assert spark.range(1).select(ratio).first()[0] == Decimal("9999999999999999.67")


def test_rounded_ratio_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(
            numbers.rounded_ratio(F.lit(10_000), F.lit(1), precision=6)
        ).collect()


def test_apply_percent_change_is_exact_beyond_double_precision():
    amounts = make_df(
        "amount long, percent decimal(12,4)",
        [(10**17 + 10, Decimal(5)), (-10, Decimal(5))],
    )
    adjusted = amounts.select(
        numbers.apply_percent_change(F.col("amount"), F.col("percent"))
    ).collect()
    assert [row[0] for row in adjusted] == [105 * 10**15 + 11, -11]


def test_parse_iso_date_accepts_only_valid_dates():
    invalid_dates = [
        "2021-02-30",
        "0000-01-01",
        "2021-1-01",
        "2021-01-01\n",
        "2021-01-01 00:00:00",
        "",
    ]
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_dates)}
    assert evaluate(dates.parse_iso_date, cases) == cases


def test_timestamps_parse_with_or_without_a_time():
    cases = {
        "2021-03-28 02:30:00": datetime(2021, 3, 28, 2, 30),
        "2021-03-28": datetime(2021, 3, 28),
        "2021-03-28 24:00:00": None,
        "2021-03-28T02:30:00": None,
    }
    assert evaluate(dates.parse_iso_timestamp, cases) == cases


def test_date_parameters_are_parsed_day_first():
    assert (
        dates.parse_day_first("02.01.2021")
        == dates.parse_day_first("02-01-2021")
        == datetime(2021, 1, 2)
    )
    assert dates.parse_day_first("02.01.2021 18-30-05") == datetime(
        2021, 1, 2, 18, 30, 5
    )
    with pytest.raises(ValueError, match="day.month.year"):
        dates.parse_day_first("2021-01-02")
