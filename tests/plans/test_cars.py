"""Car sales tests using hand-computed results. All names and phone numbers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.cars import jobs, quality, reports, tables
from tallyhouse.plans.cars.sales import parse_sales
from tallyhouse.sources.warehouse import Warehouse
from tests.support import append_input_files, collect_sorted, make_input_df


def make_sale(**overrides):
    return {
        "auto": "Volta One, red",
        "person_name": "ann lee",
        "phone": "1",
        **overrides,
    }


def make_parsed_sales(*rows):
    return parse_sales(make_input_df("car_sales_raw", *rows))


def test_parse_sales_splits_description_into_brand_model_and_color():
    cases = {
        "Volta Model X, Dark Red": ("VOLTA", "Model X", "red"),
        "Volta Volta volta II": ("VOLTA", "volta II", "ii"),
        "Volta, red": ("VOLTA,", "Volta", "red"),
        " Volta One, red ": ("", "Volta One", ""),
        "Volta": ("VOLTA", "", "volta"),
        "aa aaab, red": ("AA", "b", "red"),
    }
    parsed_rows = make_parsed_sales(*(make_sale(auto=auto) for auto in cases)).collect()
    assert {row.auto: (row.brand, row.model, row.color) for row in parsed_rows} == cases


def test_clients_are_deduplicated_by_name_and_phone_unless_phone_is_null():
    buyers = [
        ("anne-marie van o'neil", "1"),
        ("ANNE-MARIE O'NEIL", "1"),
        ("Bo", None),
        ("Bo", None),
        (None, "2"),
    ]
    clients_df = tables.clients(
        make_parsed_sales(
            *(make_sale(person_name=name, phone=phone) for name, phone in buyers)
        )
    )
    assert collect_sorted(clients_df) == [
        (1, "Anne-Marie", "O'Neil", "1"),
        (2, "Bo", "Bo", None),
        (3, "Bo", "Bo", None),
    ]


def test_brand_uses_most_frequent_country_and_conflicts_are_reported(
    spark, inbox, output_dir
):
    origins = ["Zed", "zed", "Abe", "Abe ", "Abe ", None]
    rows = [
        *(make_sale(brand_origin=origin) for origin in origins),
        make_sale(auto="Ace A", brand_origin=" Moor"),
    ]
    brands_df = jobs.car_brands(
        spark, append_input_files(inbox, car_sales_raw=rows), output_dir
    )
    assert collect_sorted(brands_df) == [(1, "ACE", None), (2, "VOLTA", 3)]
    assert collect_sorted(
        Warehouse(spark, output_dir).read("brands_with_disputed_country")
    ) == [(2, "VOLTA", "ZED", 2)]


def test_long_client_names_are_reported_without_truncation(spark, inbox, output_dir):
    rows = [
        make_sale(person_name=f"{'a' * first_len} {'b' * last_len}")
        for first_len, last_len in ((50, 100), (50, 101), (51, 1))
    ]
    assert (
        jobs.car_clients(
            spark, append_input_files(inbox, car_sales_raw=rows), output_dir
        ).count()
        == 3
    )
    assert collect_sorted(
        Warehouse(spark, output_dir).read("clients_with_long_names"), "id"
    ) == [(2,), (3,)]


def test_client_merge_continues_id_sequence_and_is_idempotent(spark, inbox, output_dir):
    old_sale_date = date(2021, 12, 31)
    rows = [
        make_sale(person_name="zoe", sale_date=old_sale_date),
        make_sale(person_name="ZOE"),
        make_sale(person_name="al", phone=None),
    ]
    append_input_files(inbox, car_sales_raw=rows)
    for _ in range(2):
        merged_df = jobs.car_clients_merge(spark, inbox, output_dir)
        assert collect_sorted(merged_df) == [
            (1, "Zoe", "Zoe", "1", False),
            (2, "Al", "Al", None, True),
        ]

    updated_df = jobs.car_clients_merge(
        spark,
        append_input_files(inbox, car_sales_raw=[*rows, make_sale(person_name="bo")]),
        output_dir,
    )
    assert collect_sorted(updated_df, "id", "first_name") == [
        (1, "Zoe"),
        (2, "Al"),
        (3, "Al"),
        (4, "Bo"),
    ]


def test_missing_consumption_share_computes_both_formulas():
    rows = [
        make_sale(auto=f"Volta M{n}", gasoline_consumption=Decimal(5) if n else None)
        for n in range(4)
    ]
    assert collect_sorted(
        reports.missing_consumption_share(make_parsed_sales(*rows))
    ) == [(4, 1, 0.04, 25.0)]


def test_brand_year_price_adds_null_year_only_for_unsold_variants(spark, inbox):
    sold = {"sale_date": date(2020, 1, 1), "price": Decimal(10)}
    unsold = {**sold, "person_name": None}
    rows = [
        make_sale(**sold),
        make_sale(**unsold),
        make_sale(auto="Ace A", **sold),
        make_sale(auto="Ace B", **unsold),
    ]
    prices_df = jobs.car_brand_year_price(
        spark, append_input_files(inbox, car_sales_raw=rows)
    )
    assert collect_sorted(prices_df) == [
        ("ACE", 2020, 10),
        ("ACE", None, None),
        ("VOLTA", 2020, 10),
    ]


def test_pre_discount_prices_avoid_division_by_zero(spark, inbox):
    rows = [
        make_sale(brand_origin="Zed", price=Decimal(price), discount=discount)
        for price, discount in ((900, 10), (99, 100))
    ]
    price_ranges_df = jobs.car_origin_price_range(
        spark, append_input_files(inbox, car_sales_raw=rows)
    )
    assert collect_sorted(price_ranges_df) == [("ZED", 900, 100, 1000, 1000)]


def test_purchases_keep_duplicates_and_sort_by_brand_and_model():
    rows = [
        make_sale(),
        make_sale(phone="2"),
        make_sale(auto="Ace Z"),
        make_sale(auto="Ace"),
    ]
    assert collect_sorted(reports.purchases_by_name(make_parsed_sales(*rows))) == [
        ("Ann Lee", "ACE , ACE Z, VOLTA One, VOLTA One")
    ]


def test_identity_resolution_links_names_and_phones_transitively():
    buyers = [
        ("a", "4"),
        ("A", "3"),
        ("b", "3"),
        ("b", "2"),
        ("c", "2"),
        ("d", "1"),
        ("d", None),
        ("c", None),
    ]
    identities_df = quality.resolve_client_identities(
        make_parsed_sales(
            *(make_sale(person_name=name, phone=phone) for name, phone in buyers)
        )
    )
    assert (
        collect_sorted(identities_df, "group_phone", "group_size")
        == [("1", 1)] + [("2", 5)] * 5
    )


def test_load_publishes_nothing_on_constraint_violation_and_resumes_from_staging(
    spark, inbox, output_dir, monkeypatch
):
    csv_dir = jobs.export_sales(
        spark,
        append_input_files(
            inbox,
            car_sales_raw=[
                make_sale(),
                make_sale(auto=None),
                make_sale(person_name=None),
            ],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        ConstraintViolation, match="invoices_not_null"
    ):
        original_colors = tables.colors
        patch.setattr(tables, "colors", lambda parsed: original_colors(parsed).limit(0))
        jobs.car_shop_load(spark, csv_dir, output_dir)
    warehouse_after_failure = Warehouse(spark, output_dir)
    assert warehouse_after_failure.tables == ["staging"]
    staged_files = warehouse_after_failure.files("staging")

    for _ in range(2):
        invoices_df = jobs.car_shop_load(spark, csv_dir, output_dir)
        assert collect_sorted(invoices_df) == [
            (1, "VOLTA", "One", "red", None, "Ann", "Lee", "1", None, None, None)
        ]
    warehouse_after_retry = Warehouse(spark, output_dir)
    assert warehouse_after_retry.files("staging") == staged_files
    assert collect_sorted(warehouse_after_retry.read("rejected_sales"), "reason") == [
        ("no buyer",),
        ("no car",),
    ]


def test_export_modified_in_place_is_restaged(spark, tmp_path, output_dir):
    export_path = tmp_path / "csv" / "sales.csv"
    export_path.parent.mkdir()
    header = "id,auto,gasoline_consumption,price,sale_date,person_name,phone,discount,brand_origin"
    for price in (10, 20):
        export_path.write_text(
            f'{header}\n1,"Volta One, red",null,{price},2022-01-01,ann lee,1,0,null\n'
        )
        staged_df = jobs.stage_sales(
            Warehouse(spark, output_dir), str(export_path.parent)
        )
        assert collect_sorted(staged_df, "price") == [(price,)]


def test_build_skips_all_steps_when_input_is_unchanged(spark, inbox, output_dir):
    append_input_files(inbox, car_sales_raw=[make_sale()])
    for _ in range(2):
        assert jobs.car_shop_build(spark, inbox, output_dir).count() == 1
    assert Warehouse(spark, output_dir).unused_folders() == []


def test_audit_limit_checks_count_exceeding_values_and_ignore_nulls(spark, inbox):
    at_limit_row = make_sale(id=1, discount=99, phone="1" * 25, person_name="a" * 50)
    over_limit_rows = [
        make_sale(id=1, discount=100),
        make_sale(phone="1" * 26),
        make_sale(person_name="a" * 51),
        make_sale(auto="V " + "x" * 31),
    ]
    append_input_files(
        inbox, car_sales_raw=[at_limit_row, *over_limit_rows, make_sale(auto=None)]
    )
    assert dict(jobs.car_constraint_audit(spark, inbox).collect()) == {
        "export_length": 2,
        "client_length": 1,
        "car_length": 1,
        "invoice_not_null": 1,
        "discount_range": 1,
        "sale_id_repeat": 1,
    }


def test_lookup_conflicts_report_ambiguous_clients_models_and_brands_including_nulls(
    spark, inbox
):
    unambiguous_row = make_sale(auto="Ace A", person_name="bo", brand_origin="Zed")
    rows = [
        make_sale(),
        make_sale(),
        make_sale(phone=None, gasoline_consumption=Decimal(5)),
        make_sale(phone=None, brand_origin="Zed"),
    ]
    conflicts_df = jobs.car_lookup_conflicts(
        spark,
        append_input_files(
            inbox, car_sales_raw=[*rows, unambiguous_row, unambiguous_row]
        ),
    )
    assert collect_sorted(conflicts_df) == [
        ("brand", "VOLTA", "", 2),
        ("client", "Ann", "Lee", 3),
        ("model", "VOLTA", "One", 2),
    ]
