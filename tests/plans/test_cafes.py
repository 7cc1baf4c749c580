"""Cafe chain tests using hand-computed results, with distance reports checked against brute-force search."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tallyhouse.operators.constraints import summarize_checks
from tallyhouse.plans.cafes import duckdb_sql, jobs, menus, quality, reports, tables
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    append_input_files,
    get_executed_plan,
    make_df,
    read_input_rows,
    collect_sorted,
    count_shuffled_rows,
    run_sql,
    make_input_df,
)

DAY = date(2021, 5, 5)


def report(**overrides):
    return {
        "cafe_name": "A",
        "cafe_type": "bar",
        "report_date": DAY,
        "menu": "{}",
        **overrides,
    }


def test_build_venues_uses_latest_valid_type_and_menu():
    raw_df = make_input_df(
        "cafe_reports",
        report(report_date=None, cafe_type="bar", longitude=1.0, menu='{"undated": 1}'),
        report(cafe_type="restaurant", longitude=2.0, menu='{"b": 1}'),
        report(cafe_type="pizzeria", longitude=None, menu='{"a": 1}'),
        report(cafe_type="pizzeria", longitude=999.0, menu=None),
        report(report_date=date(2022, 1, 1), cafe_type="Bar", menu='{"cut": '),
        report(cafe_name="no menu", menu="[]"),
        report(cafe_name="no type", cafe_type=None),
    )
    assert collect_sorted(tables.build_venues(raw_df).drop("restaurant_uuid")) == [
        ("A", "pizzeria", 999.0, None, '{"a": 1}')
    ]


def test_ranking_keeps_ties_uses_unrounded_averages_and_sorts_nulls_first():
    checks = {
        "none": [None],
        "high": ["7.00", "7.00", "7.01"],
        "tie 1": ["7"],
        "tie 2": ["6", "8"],
        "low": ["6"],
    }
    rows = [
        report(
            cafe_name=name,
            report_date=date(2021, 1, day),
            avg_check=check and Decimal(check),
        )
        for name, daily_checks in checks.items()
        for day, check in enumerate(daily_checks, 1)
    ]
    raw_df = make_input_df("cafe_reports", *rows)
    top_df = reports.rank_venues_by_check(
        tables.aggregate_daily_checks(raw_df), tables.build_venues(raw_df), 3
    )
    expected = [(1, "none", None), (2, "high", 7), (3, "tie 1", 7), (3, "tie 2", 7)]
    assert collect_sorted(top_df, "rank", "name", "avg_check") == expected


def test_yearly_change_skips_missing_years_and_avoids_division_by_zero():
    checks = {2018: 0, 2019: 100, 2021: 110, 2023: 500, 2024: 55}
    raw_df = make_input_df(
        "cafe_reports",
        *(
            report(report_date=date(y, 1, 1), avg_check=Decimal(c))
            for y, c in checks.items()
        ),
    )
    changes_df = reports.compute_yearly_check_change(
        tables.aggregate_daily_checks(raw_df), tables.build_venues(raw_df), 2023
    )
    assert collect_sorted(changes_df, "year", "diff_to_prev_year") == [
        (2018, None),
        (2019, None),
        (2021, 10),
        (2024, -50),
    ]


def test_menu_parsing_handles_duplicate_keys_and_malformed_prices():
    menu = r"""{"P": {"gone": 1}, "text": "{\"x\": 1}", "list": [{"x": 1}], "number": 5, "\u0050": {
        "b": 1, "b": "070", "a": 70, "c": 99.0, "d": 1e2, "e": null, "f": 1234567890, "g": "99\n", "h": -5}}"""
    venues_df = make_df(
        "name string, cafe_type string, menu string",
        [("A", "bar", menu), ("B", "bar", '{"P": {}}')],
    )
    expected_prices = {"a": 70, "b": 70, **dict.fromkeys("cdefg"), "h": -5}
    assert collect_sorted(menus.explode_menu_dishes(venues_df)) == [
        ("A", "P", *dish) for dish in expected_prices.items()
    ]
    assert collect_sorted(menus.find_largest_menus(venues_df, "bar", "P")) == [("A", 8)]
    assert collect_sorted(menus.find_largest_menus(venues_df, "bar", "text")) == []
    assert collect_sorted(menus.find_most_expensive_dishes(venues_df, "bar", "P")) == [
        ("A", "P", "a", 70)
    ]


def test_build_records_rejection_reasons_and_keeps_uuids_stable_after_append(
    spark, inbox, output_dir
):
    rows = [
        report(avg_check=Decimal(5), manager="Ann"),
        report(avg_check=Decimal(4), menu="{"),
        report(report_date=None),
        report(cafe_name="B", cafe_type="canteen"),
    ]
    overview_df = jobs.cafe_chain_build(
        spark, append_input_files(inbox, cafe_reports=rows), output_dir
    )
    assert collect_sorted(overview_df) == [("A", "bar", 1, 1, 1, DAY, DAY, 5)]
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted(
        warehouse.read("rejected_reports"), "cafe_name", "reason"
    ) == [
        ("A", "menu is not a JSON object"),
        ("B", "unknown venue type"),
    ]
    assert collect_sorted(warehouse.read("rejected_checks"), "reason", "avg_check") == [
        ("a greater check was sent for the day", 4),
        ("no date", None),
        ("not a venue", None),
    ]

    sales_files = warehouse.files("sales")
    venues_before = collect_sorted(warehouse.read("venues"), "name", "restaurant_uuid")
    jobs.cafe_chain_build(spark, inbox, output_dir)
    assert Warehouse(spark, output_dir).files("sales") == sales_files

    jobs.cafe_chain_build(
        spark,
        append_input_files(inbox, cafe_reports=[report(cafe_name="C")]),
        output_dir,
    )
    venues_after = collect_sorted(
        Warehouse(spark, output_dir).read("venues"), "name", "restaurant_uuid"
    )
    assert (venues_after[:1], len(venues_after)) == (venues_before, 2)


@pytest.mark.parametrize("hot_copies", [1, 20_000])
def test_sales_and_rejected_checks_handle_nulls_and_duplicates(
    spark, inbox, output_dir, hot_copies
):
    daily_checks = [[5, 5, 4, 4, None], [None, None], [3, 3], [0, None]]
    days = [DAY + timedelta(days=n) for n in range(len(daily_checks))]
    rows = [
        report(report_date=day, avg_check=check)
        for day, checks in zip(days, daily_checks)
        for check in checks
    ]
    rows += [
        report(cafe_name="B", cafe_type=None, avg_check=check)
        for check in (1, 1, 2, None)
    ]
    rows += [report(cafe_name=""), report(cafe_name=None), report(report_date=None)] * 2
    append_input_files(inbox, cafe_reports=rows + [report(avg_check=5)] * hot_copies)
    sales = collect_sorted(
        jobs.cafe_sales(spark, inbox, output_dir),
        "cafe_name",
        "report_date",
        "avg_check",
    )
    assert sales == [
        ("", DAY, None),
        *(("A", day, check) for day, check in zip(days, [5, None, 3, 0])),
    ]
    superseded_reason = "a greater check was sent for the day"
    assert collect_sorted(Warehouse(spark, output_dir).read("rejected_checks")) == [
        *(("A", DAY, check, superseded_reason) for check in (4, 4, None)),
        ("A", days[3], None, superseded_reason),
        *[("A", None, None, "no date")] * 2,
        *(("B", DAY, check, "not a venue") for check in (1, 1, 2, None)),
        *[(None, DAY, None, "not a venue")] * 2,
    ]


def test_daily_venue_checks_shuffle_reports_once(spark, inbox, scattered):
    append_input_files(
        inbox,
        cafe_reports=[report(report_date=DAY + timedelta(days=n)) for n in range(100)],
    )
    venues_df = make_df("restaurant_uuid string, name string", [("a", "A")])
    assert count_shuffled_rows(
        tables.build_daily_venue_checks(
            read_input(spark, inbox, "cafe_reports"), venues_df
        )
    ) == [100, 1]


def test_hot_cafe_is_pre_aggregated_by_day_before_shuffle(spark, inbox, scattered):
    append_input_files(
        inbox,
        cafe_reports=[
            report(report_date=DAY + timedelta(days=n % 10), avg_check=n)
            for n in range(9000)
        ],
    )
    venues_df = make_df("restaurant_uuid string, name string", [("a", "A")])
    assert (
        max(
            count_shuffled_rows(
                tables.build_daily_venue_checks(
                    read_input(spark, inbox, "cafe_reports"), venues_df
                )
            )
        )
        == 10
    )


def test_find_rejected_checks_avoids_shuffle_when_many_days_have_rejections(
    spark, inbox, scattered, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.skew.BROADCAST_BYTES", 1000)
    cafe_checks = [("A", 1), ("A", 2), ("B", 3)]
    days = [DAY + timedelta(days=n) for n in range(100)]
    append_input_files(
        inbox,
        cafe_reports=[
            report(cafe_name=n, avg_check=c, report_date=day)
            for n, c in cafe_checks
            for day in days
        ],
    )
    raw_df = read_input(spark, inbox, "cafe_reports")
    venues_df = make_df("restaurant_uuid string, name string", [("a", "A")])
    rejected_df = quality.find_rejected_checks(
        raw_df, materialize(tables.build_daily_venue_checks(raw_df, venues_df))
    )
    assert Counter(collect_sorted(rejected_df, "cafe_name", "avg_check")) == {
        ("A", 1): 100,
        ("B", 3): 100,
    }
    assert count_shuffled_rows(rejected_df) == []


def test_sales_key_is_validated_per_venue_without_shuffling_by_date(scattered):
    keys = (
        [(DAY, "a")] * 3
        + [(DAY, "b"), (date(2020, 1, 1), "a")]
        + [(None, "a"), (DAY, None)] * 2
    )
    sales_df = make_df("report_date date, restaurant_uuid string", keys)
    venues_df = make_df("restaurant_uuid string", [("a",)])
    violations_df = summarize_checks(*quality.build_sales_checks(sales_df, venues_df))
    assert collect_sorted(violations_df) == [("sales_key", 2), ("sales_venue_fk", 1)]
    assert "hashpartitioning(report_date" not in get_executed_plan(violations_df)


def test_refresh_overwrites_yearly_summary(spark, inbox, output_dir):
    for check in (1, 2):
        append_input_files(inbox, cafe_reports=[report(avg_check=Decimal(check))])
        assert collect_sorted(
            jobs.cafe_yearly_check_change(spark, inbox, output_dir), "avg_current"
        ) == [(check,)]


def _read_cafe_locations(data_dir):
    query = f"SELECT name, cafe_type, longitude, latitude FROM ({duckdb_sql.VENUES})"
    valid_rows = run_sql(
        f"{query} WHERE abs(longitude) <= 180 AND abs(latitude) <= 90", data_dir
    ).fetchall()
    return sorted(
        (name, cafe_type, (lon, lat)) for name, cafe_type, lon, lat in valid_rows
    )


def test_venue_districts_match_exact_point_in_polygon(spark, samples):
    data_dir = f"{samples}/sf0.01"
    venues = _read_cafe_locations(data_dir)
    expected = []
    for district in read_input_rows(data_dir, "cafe_districts"):
        rings = [
            [(p["lon"], p["lat"]) for p in ring]
            for ring in district["district_geom"] or []
        ]
        district_venues = (
            venue for venue in venues if brute_force.contains(rings, venue[2])
        )
        expected += [
            (name, cafe_type, district["district_name"])
            for name, cafe_type, _ in district_venues
        ]
    assert collect_sorted(jobs.cafe_venue_districts(spark, data_dir)) == sorted(
        expected
    )


def test_distance_reports_match_brute_force(spark, rough_dir):
    venues = _read_cafe_locations(rough_dir)
    same_type_pairs = [(p, q) for p, q in combinations(venues, 2) if p[1] == q[1]]
    pairs = sorted(
        (brute_force.distance(p[2], q[2]), p[0], q[0], p[1]) for p, q in same_type_pairs
    )
    assert collect_sorted(jobs.cafe_closest_pair(spark, rough_dir)) == [
        (*pairs[0][1:], pytest.approx(pairs[0][0]))
    ]

    nearest_distances = {
        name: distance for distance, *names, _ in reversed(pairs) for name in names
    }
    assert dict(
        collect_sorted(jobs.cafe_nearest_rival(spark, rough_dir), "name", "distance")
    ) == pytest.approx(nearest_distances)

    for radius in (100, 1500):
        expected = brute_force.groups(
            [p[0] for p in venues], [pair[1:3] for pair in pairs if pair[0] <= radius]
        )
        clusters = jobs.cafe_venue_clusters(spark, rough_dir, radius).collect()
        assert {
            row.name: (row.cluster, row.cluster_size) for row in clusters
        } == expected


def test_shared_phones_match_after_normalization_and_turnover_breaks_ties_by_name(
    spark, inbox
):
    # Manager names and phone numbers are synthetic.
    managers = [
        ("B", "Ann", "8 (1) 23"),
        ("B", "Bo", "+7123"),
        ("A", "Cy", None),
        ("A", "Di", None),
        ("C", "Ed", "85"),
    ]
    rows = [
        report(cafe_name=cafe, manager=name, manager_phone=phone)
        for cafe, name, phone in managers
    ]
    append_input_files(inbox, cafe_reports=rows)
    assert collect_sorted(
        jobs.cafe_managers(spark, inbox), "name", "phone", "phone_shared"
    ) == [
        ("Ann", "+7123", True),
        ("Bo", "+7123", True),
        ("Cy", None, False),
        ("Di", None, False),
        ("Ed", "+75", False),
    ]
    assert jobs.cafe_manager_turnover(spark, inbox, k=2).collect() == [
        ("A", 2),
        ("B", 2),
    ]


def test_district_checks_exclude_boundary_venues_and_count_days_with_null_check(
    spark, inbox
):
    square = [[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]
    daily_checks = [
        ("in", 1.0, 1, Decimal(1)),
        ("in", 1.0, 2, Decimal("1.01")),
        ("in too", 0.5, 1, None),
        ("on", 2.0, 1, 9),
    ]
    rows = [
        report(
            cafe_name=name,
            longitude=lon,
            latitude=1.0,
            report_date=date(2021, 1, day),
            avg_check=check,
        )
        for name, lon, day, check in daily_checks
    ]
    append_input_files(
        inbox,
        cafe_reports=rows,
        cafe_districts=[{"district_name": "D", "district_geom": square}],
    )
    assert collect_sorted(jobs.cafe_district_checks(spark, inbox)) == [
        ("D", "bar", 2021, 2, 3, Decimal("1.01"))
    ]


def test_audit_counts_violations_per_constraint(spark, inbox):
    rows = [
        report(manager="m" * 50),
        report(cafe_type="Bar", menu="[]"),
        report(cafe_name="n" * 51, menu=None),
    ]
    append_input_files(
        inbox,
        cafe_reports=[
            *rows,
            report(cafe_name=None, cafe_type=None),
            report(report_date=None),
        ],
    )
    assert dict(jobs.cafe_constraint_audit(spark, inbox).collect()) == {
        "type_label": 1,
        "name_length": 1,
        "menu_json": 1,
        "sales_key_null": 2,
        "sales_key_repeat": 1,
        "venue_conflict": 1,
        "menu_missing": 1,
    }


def test_reports_from_warehouse_match_reports_from_raw_input(
    spark, rough_dir, output_dir
):
    measures = jobs.cafe_report_run(spark, rough_dir, output_dir).collect()
    report_names = {row.report for row in measures}
    assert len(report_names) == 7
    for name in report_names:
        stored_df, direct_df = spark.read.parquet(f"{output_dir}/{name}"), getattr(
            jobs, name
        )(spark, rough_dir)
        assert (stored_df.dtypes, collect_sorted(stored_df)) == (
            direct_df.dtypes,
            collect_sorted(direct_df),
        )
        numeric_cols = [
            column
            for column, dtype in stored_df.dtypes
            if dtype != "string" and column != "year"
        ]
        expected = Counter(
            (column, row[column] and float(row[column]))
            for row in stored_df.collect()
            for column in numeric_cols
        )
        assert (
            Counter((row.measure, row.value) for row in measures if row.report == name)
            == expected
        )
