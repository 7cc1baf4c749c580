"""Parse ``change_rates`` calls, whose argument is a JSON array of ``{employee_id, rate_change}``."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_text
from tallyhouse.operators.constraints import first_failure_reason

# Exclusive upper bound on the absolute value of a rate change, in percent.
MAX_CHANGE_PERCENT = 1_000_000

_PLAIN_DECIMAL_PATTERN = r"\A[-+]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def _extract_change_fields(element: Column) -> Column:
    """Extract the employee ID and type-tagged rate change from an array element; null if it is not an object."""
    employee_id = F.lower(
        json_text.string_value(json_text.get_member(element, "employee_id"))
    )
    raw_change = json_text.get_member(element, "rate_change")
    return F.when(
        element.isNotNull(),
        F.struct(employee_id.alias("employee_id"), raw_change.alias("given")),
    )


def _with_digits(change: Column) -> Column:
    """Add ``digits``: the text of a JSON number, or of a string in plain decimal notation."""
    decimal_string = F.regexp_substr(
        json_text.string_value(change["given"]), F.lit(_PLAIN_DECIMAL_PATTERN)
    )
    return change.withField(
        "digits", F.coalesce(json_text.number_text(change["given"]), decimal_string)
    )


def _with_percent(change: Column) -> Column:
    """Add ``rate_change``: ``digits`` cast to four decimal places, or null if out of range."""
    digits = change["digits"]
    # Check the magnitude as a double first so that extreme exponents never reach the decimal casts.
    approx_magnitude = F.abs(digits.cast("double"))
    within_limit = (approx_magnitude <= MAX_CHANGE_PERCENT) & (
        F.abs(digits.try_cast("decimal(38,30)")) < MAX_CHANGE_PERCENT
    )
    return change.withField(
        "rate_change",
        F.when(approx_magnitude < 1e-5, "0")
        .when(within_limit, digits)
        .cast("decimal(12,4)"),
    )


def parse_rate_calls(calls: DataFrame) -> DataFrame:
    """Add the parsed ``changes`` and a rejection ``reason``. One invalid change invalidates the whole call."""
    raw_json = F.col("rate_changes")
    changes = F.col("changes")
    elements = json_text.parse_object_array(
        F.when(json_text.is_json_array(raw_json), json_text.tag_scalars(raw_json))
    )
    failure_conditions = {
        "not a JSON array of objects": changes.isNull() | F.exists(changes, F.isnull),
        "a change is not a number below a million": F.exists(
            changes,
            lambda change: change["given"].isNotNull() & change["rate_change"].isNull(),
        ),
    }
    parsed_calls = calls.withColumn(
        "changes",
        reduce(
            F.transform, (_extract_change_fields, _with_digits, _with_percent), elements
        ),
    )
    return parsed_calls.withColumn("reason", first_failure_reason(failure_conditions))


def explode_changes(parsed_calls: DataFrame) -> DataFrame:
    """Explode valid calls into one row per change, with its zero-based ``position``."""
    exploded_changes = F.posexplode(F.when(F.isnull("reason"), F.col("changes"))).alias(
        "position", "change"
    )
    return parsed_calls.select("call_id", "called_at", exploded_changes).select(
        "call_id", "called_at", "position", "change.employee_id", "change.rate_change"
    )


def get_invalid_calls(parsed_calls: DataFrame) -> DataFrame:
    """Return the invalid calls with their raw JSON and rejection reason."""
    return parsed_calls.where(F.isnotnull("reason")).drop("changes")
