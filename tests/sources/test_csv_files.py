from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.sources.csv_files import read_csv, write_csv
from tests.support import make_df, collect_sorted

SCHEMA = "n int, first string, second string"
QUOTES_AND_SLASHES = ['a"b', '"', '""', "a\\", 'a\\"b', "a\\,"]
EDGE_CASE_STRINGS = [
    *QUOTES_AND_SLASHES,
    "",
    " a ",
    None,
    "x\ny",
    "x\r\ny",
    "\r",
    "#",
    ",",
    "\t",
    "ёЖ",
    "first",
]


def test_multi_file_round_trip_preserves_all_values(spark, output_dir):
    rows = [
        (n, value, value)
        for n, value in enumerate([*EDGE_CASE_STRINGS, "x" * 2_000_000])
    ] + [(None, None, None)]
    write_csv(make_df(SCHEMA, rows).repartition(3), output_dir)
    assert collect_sorted(read_csv(spark, output_dir, SCHEMA)) == rows


def test_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'n,first,second\r\n1,"a, b",null\r\n')
    assert collect_sorted(read_csv(spark, str(tmp_path), SCHEMA)) == [(1, "a, b", None)]


# Intentionally malformed synthetic data.
@pytest.mark.parametrize(
    "content", ["n,first,second\n1,a\n", "n,second,first\n1,a,b\n"]
)
def test_raises_on_record_or_header_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


# Intentionally malformed synthetic data.
INVALID_VALUES_BY_TYPE = {
    "int": ["ten", "1.5", " 1", "9999999999"],
    "decimal(9,2)": ["1999,50", "1e2", "1.005", "10000000", ""],
    "date": ["2022", "2022-01-01 junk", "2022-1-1", "2022-02-30"],
}


@pytest.mark.parametrize(
    "kind, text",
    [(kind, text) for kind, texts in INVALID_VALUES_BY_TYPE.items() for text in texts],
)
def test_raises_instead_of_coercing_invalid_value(spark, tmp_path, kind, text):
    (tmp_path / "export.csv").write_text(f'value,note\n"{text}",x\n')
    with pytest.raises(Exception, match="does not fit value"):
        read_csv(spark, str(tmp_path), f"value {kind}, note string").collect()


def test_parses_valid_numbers_and_dates(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "n,price,day\n-7,+1999.500,2024-02-29\nnull,3,null\n"
    )
    result_df = read_csv(
        spark, str(tmp_path), "n smallint, price decimal(9,2), day date"
    )
    assert collect_sorted(result_df) == [
        (-7, Decimal("1999.5"), date(2024, 2, 29)),
        (None, 3, None),
    ]
