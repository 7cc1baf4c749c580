"""Format-preserving pseudonymization of PII, using only DataFrame functions and no shuffle.

A single regex finds candidate values. Each is validated, encoded as a mixed-radix number, encrypted with a keyed
Feistel permutation and rendered in its original format. The pseudonym depends only on the key and the value, so equal
values stay linkable across documents, even if their separators, letter case or date format differ. Check digits,
addresses and dates all remain valid.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, nested_literal, extract_matches
from tallyhouse.llm.feistel import permute

# Takes an array of symbols and their radices, and returns the permuted symbols.
Cipher = Callable[[Column, Column], Column]

# Each character is replaced by one from the same alphabet. Characters outside every alphabet are unchanged.
_DIGITS = [string.digits]
_LOWERCASE_ALPHABETS = [
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
]
_ALPHANUMERIC = [
    *_DIGITS,
    *_LOWERCASE_ALPHABETS,
    *(letters.upper() for letters in _LOWERCASE_ALPHABETS),
]
# Treat a-f as a separate alphabet so that hexadecimal tokens stay hexadecimal.
_HEX_PRESERVING_ALPHABETS = [
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
    *_ALPHANUMERIC,
]

# Dates are permuted within a range of 270 * 271 days that starts at this epoch and ends in 2100.
_EPOCH_DATE = date(1900, 1, 1)
_DAY_RADICES = (270, 271)
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_MONTHS = "January February March April May June July August September October November December".split()
_DATE_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(_MONTHS),
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_SECRET_LABEL_PATTERN = rf"{_SECRET_NAME_PATTERN}[\"']? ?[:=] ?[\"']?"
_API_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_)"
_COUNTRY_CODE = r"\+(?:[17]|\d\d)"
# Characters that must not be adjacent to a match. Caseless letters are allowed, as their scripts often omit spaces.
_BOUNDARY_CHAR = r"[\p{LC}\p{N}]"
# Also allow the "T" that separates the date from the time in an ISO timestamp.
_VALUE_END = rf"(?:(?!{_BOUNDARY_CHAR})|(?=T\d\d:\d\d))"


def _radix_array(*radices: int) -> Column:
    return F.array(*map(F.lit, radices))


def _permute_characters(
    value: Column, alphabets: Sequence[str], cipher: Cipher
) -> Column:
    """Jointly permute all characters that belong to an alphabet, leaving the others in place."""
    char_pattern = f"[{''.join(alphabets)}]"
    alphabet_array = nested_literal(list(alphabets), "array<string>")

    def encode_char(char: Column) -> Column:
        char_alphabet = F.filter(
            alphabet_array, lambda alphabet: alphabet.contains(char)
        )[0]
        return F.struct(
            char_alphabet.alias("alphabet"),
            (F.position(char, char_alphabet) - 1).alias("symbol"),
        )

    def encrypt_chars(chars: Column) -> Column:
        permuted = bind_once(
            F.transform(chars["alphabet"], lambda alphabet: F.length(alphabet)),
            lambda radices: cipher(chars["symbol"], radices),
        )
        return F.zip_with(
            chars["alphabet"],
            permuted,
            lambda alphabet, symbol: F.substr(alphabet, symbol + 1, F.lit(1)),
        )

    return _interleave(
        F.split(value, char_pattern),
        bind_once(
            F.transform(extract_matches(value, char_pattern), encode_char),
            encrypt_chars,
        ),
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _prefix_preserving_rewriter(
    prefix: str, alphabets: Sequence[str]
) -> Callable[[Column, Cipher], Column]:
    """Return a rewriter that preserves any leading match of ``prefix`` and permutes the rest."""

    def rewrite(value: Column, cipher: Cipher) -> Column:
        matched_prefix, suffix = (
            F.regexp_extract(value, f"(?s)^((?:{prefix})?)(.*)", group)
            for group in (1, 2)
        )
        return F.concat(matched_prefix, _permute_characters(suffix, alphabets, cipher))

    return rewrite


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return extract_matches(value, pattern).cast("array<int>")


def _luhn_checksum(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        return (
            F.when(index_from_end % 2 == 0, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(_extract_numbers(value, r"\d")), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _pseudonymize_luhn_number(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a number, preserving its first digit (the card network) and, via the last, its Luhn checksum."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(
                _luhn_checksum(value) - _luhn_checksum(F.concat(payload, F.lit("0"))),
                F.lit(10),
            ),
        )

    return bind_once(
        _prefix_preserving_rewriter(r"\d", _DIGITS)(
            F.left(value, F.length(value) - 1), cipher
        ),
        append_check_digit,
    )


def _iban_checksum(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        extract_matches(rotated, "[A-Z0-9]"),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    def build_iban(account: Column) -> Column:
        country = F.left(value, F.lit(2))
        check_digits = 98 - _iban_checksum(F.concat(country, F.lit("00"), account))
        return F.format_string("%s%02d%s", country, check_digits, account)

    return bind_once(
        _permute_characters(F.substr(value, F.lit(5)), _ALPHANUMERIC, cipher),
        build_iban,
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    return F.array_join(
        cipher(_extract_numbers(value), _radix_array(256, 256, 256, 256)).cast(
            "array<string>"
        ),
        ".",
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Map an SSN to another valid one: area 1 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    symbols = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1)
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return bind_once(cipher(symbols, _radix_array(898, 99, 9999)), format_ssn)


def _date_pattern(layout: str, captured: str | None = None) -> str:
    """Build the regex for a date format, capturing the field whose pattern letter is ``captured``."""

    def to_regex_group(field: re.Match) -> str:
        return f"({'' if field[0][0] == captured else '?:'}{_DATE_FIELD_PATTERNS[field[0]]})"

    return re.sub("y+|M+|d+", to_regex_group, re.escape(layout))


def _apply_matching_date_format(
    value: Column, convert: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(value.rlike(_date_pattern(layout)), convert(layout))
            for layout in _DATE_FORMATS
        )
    )


def _days_since_epoch(value: Column) -> Column:
    """Return the number of days since ``_EPOCH_DATE``, or null for an invalid date."""

    def to_iso_date(layout: str) -> Column:
        year, month, day = (
            F.regexp_extract(value, _date_pattern(layout, letter), 1)
            for letter in "yMd"
        )
        return F.concat_ws(
            "-",
            year,
            F.array_position(F.lit(_MONTHS), month) if "MMMM" in layout else month,
            day,
        )

    return F.datediff(
        _apply_matching_date_format(value, to_iso_date).try_cast("date"),
        F.lit(_EPOCH_DATE),
    )


def _is_valid_date(value: Column) -> Column:
    return _days_since_epoch(value).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    radix = _DAY_RADICES[1]

    def format_date(permuted: Column) -> Column:
        new_date = F.date_add(F.lit(_EPOCH_DATE), permuted[0] * radix + permuted[1])
        return _apply_matching_date_format(
            value, lambda layout: F.date_format(new_date, layout)
        )

    symbols = bind_once(
        _days_since_epoch(value),
        lambda days: F.array(F.floor(days / radix), days % radix),
    )
    return bind_once(cipher(symbols, _radix_array(*_DAY_RADICES)), format_date)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: a regex without capturing groups, a rewrite function and an optional validator."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


_EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
_YEAR = r"(?:19|20)\d\d"
# Avoid false matches that start after a decimal point, at a list of years, or at a year preceding a full card number.
_CARD_START = rf"(?<!\d\.)(?!{_YEAR}(?:(?:[ -]{_YEAR}){{3}}|(?: \d{{4}}){{4}}))"
_CARD_NUMBER = (
    _CARD_START
    + r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
)
_HEXTET = r"\p{XDigit}{1,4}"
# Global, unique local and link-local prefixes. They distinguish compressed addresses from scoped names in source code.
_IPV6_START = r"(?:[23]\p{XDigit}{3}|(?i:f[cd]\p{XDigit}{2}|fe80))"
_PHONE = (
    r"\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d\d[ .-]?\d\d|\+1[ .-]\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
)

# Order matters: a candidate uses the first format that it fully matches and is valid in.
PII_FORMATS = (
    PiiFormat("email", _EMAIL, _prefix_preserving_rewriter("", _ALPHANUMERIC)),
    PiiFormat(
        "secret",
        rf"{_SECRET_LABEL_PATTERN}(?:(?<=[\"'=])|(?=[\w+/.~-]{{0,64}}\d))[\w+/.~!@#$%^*-]{{5,4096}}{_BOUNDARY_CHAR}[\"']?",
        _prefix_preserving_rewriter(_SECRET_LABEL_PATTERN, _HEX_PRESERVING_ALPHABETS),
    ),
    PiiFormat(
        "secret",
        rf"{_API_KEY_PREFIX}[\w-]{{16,255}}",
        _prefix_preserving_rewriter(_API_KEY_PREFIX, _ALPHANUMERIC),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)",
        _pseudonymize_iban,
        lambda value: _iban_checksum(value) == 1,
    ),
    PiiFormat(
        "card",
        _CARD_NUMBER,
        _pseudonymize_luhn_number,
        lambda value: _luhn_checksum(value) == 0,
    ),
    # A 16-digit number that fails the Luhn check is a mistyped card or another account number, and equally sensitive.
    PiiFormat("account", r"(?<!\d\.)\d{16}", _pseudonymize_luhn_number),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymize_ipv4
    ),
    PiiFormat(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}",
        _prefix_preserving_rewriter("", _HEX_PRESERVING_ALPHABETS),
    ),
    PiiFormat(
        "ipv6",
        rf"{_IPV6_START}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
        _prefix_preserving_rewriter(_IPV6_START, _HEX_PRESERVING_ALPHABETS),
    ),
    PiiFormat("phone", _PHONE, _prefix_preserving_rewriter(_COUNTRY_CODE, _DIGITS)),
    PiiFormat(
        "date",
        "|".join(map(_date_pattern, _DATE_FORMATS)),
        _pseudonymize_date,
        _is_valid_date,
    ),
)

# Every format contains one of these, and they are much cheaper to search for than the full patterns.
_PREFILTER_PATTERN = rf"[\d@:=]|{_API_KEY_PREFIX}"


def _pseudonymize_candidate(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a candidate's ``kind`` and ``pseudonym``, or null and the original value if no format accepts it."""

    def try_format(fmt: PiiFormat) -> Column:
        def cipher(symbols: Column, radices: Column) -> Column:
            return permute(symbols, radices, key, F.lit(fmt.kind), inverse)

        rewritten = F.struct(
            F.lit(fmt.kind).alias("kind"), fmt.rewrite(value, cipher).alias("pseudonym")
        )
        return F.when(
            value.rlike(rf"\A(?:{fmt.pattern})\z"),
            F.when(fmt.is_valid(value), rewritten),
        )

    fallback = F.struct(
        F.lit(None).cast("string").alias("kind"), value.alias("pseudonym")
    )
    return F.coalesce(*map(try_format, formats), fallback)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] | None = None, inverse: bool = False
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and its ordered ``findings`` (kind and pseudonym) for each row.

    ``kinds`` selects from ``PII_FORMATS``. With the same key, ``inverse`` restores the original values, except that
    leading zeros in dates may differ. The query plan contains a digest of the key that is equivalent to the key
    itself, so event logs must be protected just as carefully.

    Text without PII is returned unchanged, null stays null, and neither has findings. Long texts are not truncated.
    When candidates overlap, the leftmost takes precedence, then the first format. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    formats = [fmt for fmt in PII_FORMATS if kinds is None or fmt.kind in kinds]
    if not key or not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError("Pseudonyms need a key, and kinds that are among the formats")
    candidate_pattern = rf"(?<!{_BOUNDARY_CHAR})(?:{'|'.join(fmt.pattern for fmt in formats)}){_VALUE_END}"

    def apply_replacements(replacements: Column) -> Column:
        text = _interleave(
            F.split("text", candidate_pattern), replacements["pseudonym"]
        )
        return F.struct(
            F.when(F.size(replacements) > 0, text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.filter(
                replacements, lambda replacement: replacement["kind"].isNotNull()
            ).alias("findings"),
        )

    prefiltered_text = F.when(
        F.col("text").rlike(_PREFILTER_PATTERN), F.col("text")
    ).otherwise("")
    replacements = F.transform(
        extract_matches(prefiltered_text, candidate_pattern),
        lambda value: _pseudonymize_candidate(value, formats, key, inverse),
    )
    return docs.select(
        "doc_id", F.inline(F.transform(F.array(replacements), apply_replacements))
    )
