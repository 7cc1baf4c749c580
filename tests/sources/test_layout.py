from datetime import date

import pytest

from tallyhouse.sources.layout import HashLayout, KeyLayout, MonthLayout, QuarterLayout
from tallyhouse.sources.warehouse import publish_table
from tests.support import max_partition_share, collect_sorted, count_scanned_rows


@pytest.fixture
def visits(spark):
    visitor_expr = (
        "if(id % 3 = 0, 'crawler', nullif(concat('v', id % 500), 'v1')) AS visitor"
    )
    return spark.range(0, 36_500, 1, 16).selectExpr(
        "id", visitor_expr, "date_add('2021-01-01', int(id % 365)) AS day"
    )


def test_key_lookup_matches_filter_and_scans_fewer_rows(visits, output_dir):
    layout = KeyLayout("visitor")
    stored_df = publish_table(
        layout.arrange(visits, ["id"]), output_dir, "visits", layout.partition
    )
    assert stored_df.count() == visits.count()
    for visitor in ("v7", "crawler", "nobody"):
        expected = collect_sorted(
            visits.where(visits.visitor == visitor), "visitor", "id"
        )
        assert collect_sorted(layout.lookup(stored_df, visitor)) == expected
    assert count_scanned_rows(layout.lookup(stored_df, "v7")) < visits.count() / 10


def test_composite_key_lookup_skips_more_data_with_full_key_than_prefix(
    visits, output_dir
):
    layout = KeyLayout("visitor", further=("day",))
    day = date(2021, 1, 4)
    stored_df = publish_table(
        layout.arrange(visits, ["id"]), output_dir, "visits", layout.partition
    )
    conditions = {
        (None,): "visitor IS NULL",
        ("crawler", day): f"visitor = 'crawler' AND day = '{day}'",
    }
    for key, condition in conditions.items():
        assert (
            collect_sorted(layout.lookup(stored_df, *key), "id")
            == collect_sorted(visits.where(condition), "id")
            != []
        )
    prefix_scan_count, full_key_scan_count = (
        count_scanned_rows(layout.lookup(stored_df, "crawler", *extra_keys))
        for extra_keys in ([], [day])
    )
    assert 3 * full_key_scan_count < prefix_scan_count < visits.count() / 2


def test_hash_layout_skips_pages_up_to_key_limit_and_returns_all_rows_above_it(
    spark, output_dir
):
    layout = HashLayout(("id",), most_keys=12)
    stored_df = publish_table(
        layout.arrange(spark.range(2_000_000)), output_dir, "numbers"
    )
    pruned_df = layout.narrow(stored_df, spark.range(12))
    assert (
        collect_sorted(pruned_df) == collect_sorted(spark.range(12))
        and count_scanned_rows(pruned_df) <= 12 * 20_000
    )
    assert layout.narrow(stored_df, spark.range(13)).count() == 2_000_000


def test_key_layout_spreads_hot_key_across_partitions(visits, scattered):
    assert max_partition_share(KeyLayout("visitor").arrange(visits, ["id"])) < 0.2


def test_date_lookup_scans_only_its_month_partition(visits, output_dir):
    layout = MonthLayout("day")
    result_df = layout.lookup(
        publish_table(layout.arrange(visits), output_dir, "visits", layout.partition),
        date(2021, 3, 5),
    )
    assert result_df.count() == 100
    assert count_scanned_rows(result_df) <= 3100


def test_date_range_scans_only_overlapping_quarter_partitions(visits, output_dir):
    layout = QuarterLayout("day", 2021, "quarter")
    stored_df = publish_table(
        layout.with_partition(visits), output_dir, "visits", layout.partition
    )
    result_df = layout.between(stored_df, date(2020, 11, 1), date(2021, 4, 1))
    assert result_df.count() == 9100
    assert count_scanned_rows(result_df) <= 18_100
    assert count_scanned_rows(layout.on_days(stored_df, [date(2021, 3, 31)])) <= 9000
