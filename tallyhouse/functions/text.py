"""String cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"
_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def first_word(text: Column | str) -> Column:
    """Return the text before the first space, or the whole string if it has no space."""
    return F.substring_index(text, " ", 1)


def last_word(text: Column | str) -> Column:
    """Return the text after the last space, or the whole string if it has no space."""
    return F.substring_index(text, " ", -1)


def substring_after_last(text: Column, delimiter: Column) -> Column:
    """Return the text after the last ``delimiter``, or the whole string if the delimiter is empty or not found."""
    return F.when(delimiter == "", text).otherwise(
        F.call_function("substring_index", text, delimiter, F.lit(-1))
    )


def capitalize(text: Column) -> Column:
    """Title-case each alphanumeric token: ``o'NEIL`` becomes ``O'Neil``.

    Spark's ``initcap`` treats only spaces as word boundaries.
    """

    def capitalize_token(token: Column) -> Column:
        # Case mapping can change the length: U+0130 lowercases to an i followed by a combining dot.
        initial = F.substring(token, 1, 1)
        return F.concat(
            F.upper(initial), F.substr(F.lower(token), F.length(F.lower(initial)) + 1)
        )

    title_cased = F.array_join(
        F.transform(F.split(text, f"(?<={_SEPARATOR_PATTERN})"), capitalize_token), ""
    )
    return F.when(text.rlike(_SEPARATOR_PATTERN), title_cased).otherwise(
        capitalize_token(text)
    )


def with_country_code(phone: Column | str, code: str) -> Column:
    """Strip non-digits from a phone number and replace its first digit (trunk or country prefix) with ``code``."""
    return F.concat(
        F.lit(code), F.substr(F.regexp_replace(phone, r"\D+", ""), F.lit(2))
    )


def is_uuid(text: Column) -> Column:
    """Check whether the text is a UUID in lowercase 8-4-4-4-12 format."""
    return text.rlike(_UUID_PATTERN)


def deterministic_uuid(namespace: str, *key_cols: Column | str) -> Column:
    """Derive a version 8 UUID from a natural key of string columns, so it is stable across runs and retries."""
    digest = F.sha2(F.to_json(F.array(F.lit(namespace), *key_cols)), 256)
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
