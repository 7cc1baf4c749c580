"""Strict parsing of JSON documents with dynamic keys, built on ``from_json``.

``from_json`` alone is too lenient for validation: it ignores text after the first value, keeps duplicate
keys, converts numbers through doubles and cannot distinguish the string ``"{}"`` from an object. Validate a
document with ``is_object`` or ``is_json_array`` first, then pass it through ``tag_scalars``. The remaining
functions expect this tagged text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_TYPE_TAG = ":"


def _starts_with(text: Column, bracket: str) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def is_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object. Returns false for null."""
    # Append the text's hash as a sentinel: it parses as the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    parsed_sentinels = F.from_json(
        wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    )["seal"]
    return F.when(
        _starts_with(text, "{"), F.get(parsed_sentinels, 1) == sentinel
    ).eqNullSafe(True)


def is_json_array(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON array. Returns false for null."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    values = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.when(_starts_with(text, "["), F.get(values, 1) == sentinel).eqNullSafe(
        True
    )


def tag_scalars(document: Column) -> Column:
    """Rewrite ``"abc"`` as ``":abc"`` and ``1.50`` as ``"1.50:"``, so that parsing preserves type and formatting."""
    return F.regexp_replace(document, _STRING_OR_NUMBER_PATTERN, f'"$2{_TYPE_TAG}$1"')


def string_value(tagged: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return F.when(tagged.startswith(_TYPE_TAG), F.substr(tagged, F.lit(2)))


def number_text(tagged: Column) -> Column:
    """Return the original text of a JSON number, or null for any other type."""
    return F.when(tagged.rlike(r"\A[-\d]"), F.substring_index(tagged, _TYPE_TAG, 1))


def parse_object(tagged: Column) -> Column:
    """Parse a JSON object into a map for ``get_member`` and ``members``. Returns null for any other type."""
    return F.from_json(tagged, "map<string,string>")


def parse_object_array(tagged: Column) -> Column:
    """Parse an array of objects into an array of maps. For any other array, the result is null or contains a null."""
    return F.from_json(tagged, "array<map<string,string>>")


def get_member(json_object: Column, key: str) -> Column:
    """Return the tagged value for ``key``. For duplicate keys, the last occurrence is used."""
    entries = F.filter(
        F.map_entries(json_object), lambda entry: entry["key"] == _TYPE_TAG + key
    )
    return F.try_element_at(entries, F.lit(-1))["value"]


def members(json_object: Column) -> Column:
    """Return an array of entries with untagged keys and tagged values, keeping the last of any duplicate keys."""

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        key = string_value(entry["key"])
        return F.struct(
            key.alias("key"), index.alias("place"), entry["value"].alias("value")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )

    sorted_entries = F.sort_array(
        F.transform(F.map_entries(json_object), to_indexed_entry)
    )
    # Bind the sorted array to a lambda variable so it is evaluated once instead of once per element.
    return F.transform(F.array(sorted_entries), keep_last_per_key)[0]
