"""Tests for the delivery jobs with hand-computed expected results. All accounts are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.delivery import (
    behaviour,
    dishes,
    duckdb_sql,
    logs,
    orders,
    report_jobs,
    statuses,
    store_jobs,
    tastes,
    updates,
    users,
)
from tallyhouse.plans.delivery.parameters import ReportParameters
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_call,
    append_input_files,
    read_input_rows,
    collect_sorted,
    count_shuffled_rows,
    run_sql,
    make_input_df,
)


def make_account(number, **overrides):
    return {"user_id": f"abcdef00-0000-0000-0000-{number:012}", **overrides}


def make_status(order_id, status_id, hour=0, **overrides):
    return {
        "order_id": order_id,
        "status_id": status_id,
        "status_dt": datetime(2021, 1, 1, hour),
        **overrides,
    }


def test_retype_users_casts_valid_rows_and_records_rejection_reasons(
    spark, inbox, output_dir
):
    invalid_rows_by_reason = {
        "id is taken by another spelling": make_account(1),
        "id is not a UUID": {"user_id": make_account(2)["user_id"] + "\n"},
        "name or gender is too long": make_account(3, gender="unknown"),
        "city id does not fit 32 bits": make_account(4, city_id=2**31),
        "birth date is not a date": make_account(5, birth_date=" "),
    }
    padded_id = make_account(1)["user_id"].upper() + " "
    valid_row = {
        "user_id": padded_id,
        "birth_date": "1500-02-28 ",
        "registration_date": "soon",
    }
    typed_users_df = store_jobs.food_retype_users(
        spark,
        append_input_files(
            inbox, food_users=[valid_row, *invalid_rows_by_reason.values()]
        ),
        output_dir,
    )
    assert collect_sorted(
        typed_users_df, "user_id", "birth_date", "registration_date_fixed"
    ) == [(make_account(1)["user_id"], date(1500, 2, 28), None)]
    reasons = collect_sorted(
        Warehouse(spark, output_dir).read("users_rejected"), "reason", "user_id"
    )
    assert dict(reasons) == {
        reason: row["user_id"] for reason, row in invalid_rows_by_reason.items()
    }


def test_birthday_window_wraps_around_new_year():
    birth_dates = ["1990-12-26", "1990-12-27", "2022-01-02", "1990-01-03"]
    raw_users_df = make_input_df(
        "food_users",
        *(
            make_account(n, city_id=1, birth_date=day)
            for n, day in enumerate(birth_dates)
        ),
    )
    birthdays_df = users.find_birthdays_in_window(
        raw_users_df, 1, date(2021, 12, 30), 3
    )
    assert collect_sorted(birthdays_df.drop("user_id")) == [(-3, True), (11_326, False)]


def test_surname_search_excludes_user_rejected_for_duplicate_normalized_id():
    retained_user = {"user_id": make_account(1)["user_id"].upper(), "last_name": "B"}
    raw_users_df = make_input_df(
        "food_users",
        retained_user,
        make_account(1, last_name="A"),
        make_account(2, last_name="A"),
    )
    assert collect_sorted(
        users.find_users_by_surname(raw_users_df, ["A"]), "user_id"
    ) == [(make_account(2)["user_id"],)]


def test_latest_status_can_differ_from_max_status(spark, inbox):
    order_rows = [
        {"order_id": 1, "user_id": "u"},
        {"order_id": 2, "user_id": "u"},
        {"order_id": 3, "user_id": "other"},
    ]
    status_rows = [
        make_status(1, 3, 10),
        make_status(1, 2, 11),
        make_status(2, 1, 10),
        make_status(2, 9, 11),
        make_status(3, 1),
    ]
    append_input_files(inbox, food_orders=order_rows, order_statuses=status_rows)
    assert collect_sorted(
        report_jobs.food_order_latest_status(spark, inbox, "u"),
        "order_id",
        "status_name",
    ) == [(1, "paid")]
    assert collect_sorted(
        report_jobs.food_order_max_status(spark, inbox, "u"), "order_id", "status_name"
    ) == [(1, "cooking")]
    assert collect_sorted(report_jobs.food_user_order_count(spark, inbox, "u")) == [
        ("u", 2)
    ]
    assert collect_sorted(
        report_jobs.food_user_order_count(spark, inbox, "nobody")
    ) == [("nobody", 0)]


@pytest.mark.parametrize(
    ("stray", "expected"),
    [(make_status(None, 1), (2, 1)), (make_status(None, 2), (0, 1))],
)
def test_paid_status_with_null_order_id_zeroes_only_legacy_count(stray, expected):
    orders_df = make_input_df(
        "food_orders", *({"order_id": n, "city_id": 1} for n in (1, 2, 3))
    )
    statuses_df = make_input_df(
        "order_statuses",
        make_status(1, 1),
        make_status(1, None),
        make_status(2, 2),
        stray,
    )
    assert collect_sorted(
        statuses.get_unpaid_order_rows(orders_df, statuses_df, 1)
    ) == [(1,), (1,)]
    assert collect_sorted(statuses.count_unpaid_orders(orders_df, statuses_df, 1)) == [
        expected
    ]


def test_items_with_null_total_lower_the_mean():
    orders_df = make_input_df(
        "food_orders", {"order_items": [("a", 1), ("b", 2), ("c", 3), None]}, {}
    )
    dishes_df = make_input_df(
        "dishes", *({"object_id": item, "name": None} for item in "abc")
    )
    assert collect_sorted(orders.above_average_dishes(orders_df, dishes_df)) == [
        (None, 5)
    ]


def test_repricing_uses_price_with_latest_start_date():
    periods = [(9, 1, None), (5, 2, 3), (4, 2, None), (None, 3, None), (7, 4, None)]
    prices = [
        (price and Decimal(price), date(2021, 1, start), end and date(2021, 1, end))
        for price, start, end in periods
    ]
    dishes_df = make_input_df(
        "dishes", {"object_id": "a", "rest_id": "the grill ", "prices": prices}
    )
    base_order = {"order_dt": datetime(2021, 1, 3, 23), "total_cost": Decimal(12)}
    items_per_order = [[("a", 2)], [("a", 1), ("a", None), ("?", 1), None], None]
    orders_df = make_input_df(
        "food_orders",
        *(
            {"order_id": n, "order_items": items, **base_order}
            for n, items in enumerate(items_per_order)
        ),
    )
    assert collect_sorted(orders.reprice_orders(orders_df, dishes_df)) == [
        (0, 1, 0, 10, 2),
        (1, 4, 3, 5, None),
        (2, 0, 0, 0, 12),
    ]
    assert collect_sorted(
        dishes.compute_mean_price(dishes_df, date(2021, 1, 3), "grill")
    ) == [(6.0,)]


def test_taste_shares_with_legacy_and_fixed_formulas():
    order = {
        "order_dt": datetime(2021, 1, 1),
        "order_items": [("hot", 150), ("plain", 100)],
        **make_account(1),
    }
    dishes_df = make_input_df(
        "dishes", {"object_id": "hot", "spicy": 1}, {"object_id": "plain", "spicy": 0}
    )
    typed_users_df = users.retype_users(
        make_input_df("food_users", make_account(1, birth_date="2000-12-31"))
    )
    shares_df = tastes.compute_taste_shares(
        make_input_df("food_orders", order), dishes_df, typed_users_df, date(2021, 1, 2)
    )
    assert collect_sorted(shares_df, "age", "portions") == [("20-30", 250)]
    assert collect_sorted(shares_df, "spicy", "spicy_fixed", "fish") == [
        (Decimal("0.5"), 60, None)
    ]


def test_appends_continue_id_sequence_and_apply_each_call_once(
    spark, inbox, output_dir
):
    conflicting_payments = [
        make_status(7, 2, payment_id=40, payment_sum=Decimal(n)) for n in (1, 2)
    ]
    append_input_files(
        inbox, food_orders=[{"order_id": 7}], order_statuses=conflicting_payments
    )
    calls = [
        make_call(5, "add_order", user_id="first"),
        make_call(6, "add_payment", order_id=7),
    ]
    for late_calls in (
        [],
        [make_call(1, "add_order", user_id="late"), make_call(2, "add_payment")],
    ):
        append_input_files(inbox, routine_calls=calls + late_calls)
        orders_df = store_jobs.food_append_orders(spark, inbox, output_dir)
        payments_df = store_jobs.food_add_payments(spark, inbox, output_dir)
    assert collect_sorted(orders_df, "order_id", "user_id") == [
        (7, None),
        (8, "first"),
        (9, "late"),
    ]
    assert collect_sorted(payments_df, "payment_id", "call_id") == [(41, 6), (42, 2)]
    assert store_jobs.food_add_paid_statuses(spark, inbox, output_dir).count() == 4
    assert collect_sorted(
        Warehouse(spark, output_dir).read("clashing_payment_ids"), "payment_id"
    ) == [(40,)]


def test_partition_logs_loses_no_rows_and_overwrites_on_rerun(
    spark, rough_dir, output_dir
):
    for _ in range(2):
        partitioned_df = store_jobs.food_partition_logs(spark, rough_dir, output_dir)
    assert_matches_sql(
        partitioned_df.drop("log_id"),
        duckdb_sql.PARTITIONED_LOGS_WITHOUT_IDS,
        rough_dir,
    )
    assert (
        partitioned_df.where("log_id > 0").select("log_id").distinct().count()
        == partitioned_df.count()
    )
    warehouse = Warehouse(spark, output_dir)
    assert partitioned_df.count() + warehouse.read("user_logs_rejected").count() == len(
        read_input_rows(rough_dir, "user_logs")
    )
    assert {file[:13] for file in warehouse.files("user_logs")} == {
        f"log_quarter={n}" for n in (1, 2, 3, 4)
    }
    second_quarter_df = store_jobs.read_partitioned_logs(
        warehouse, date(2021, 4, 1), date(2021, 6, 30)
    )
    assert collect_sorted(second_quarter_df) == collect_sorted(
        partitioned_df.where("log_quarter = 2")
    )


def test_lookups_reuse_one_clustered_log_table(spark, inbox, output_dir):
    append_input_files(
        inbox,
        user_logs=[
            {"log_id": n, "visitor_uuid": f"v{n % 2}", "event": f"e{n}"}
            for n in range(4)
        ],
    )
    for log_id in (1, 2):
        result_df = store_jobs.food_clustered_lookup(
            spark, inbox, output_dir, "log_id", str(log_id), ("event",), "event"
        )
        assert collect_sorted(result_df) == [(log_id, f"e{log_id}")]
    assert Warehouse(spark, output_dir).unused_folders("user_logs_by_log_id") == []
    assert collect_sorted(
        report_jobs.food_visitor_events(spark, inbox, "v1"), "position", "event"
    ) == [(1, "e1"), (2, "e3")]


def test_interrupted_migration_resumes_without_copying_or_appending_twice(
    spark, samples, output_dir, monkeypatch
):
    data_dir = f"{samples}/sf0.001"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(updates, "require", lambda *_: 1 / 0)
        store_jobs.food_store_migration(spark, data_dir, output_dir)
    partial_warehouse = Warehouse(spark, output_dir)
    assert {"orders", "payments", "order_statuses"}.isdisjoint(partial_warehouse.tables)
    copied_files = partial_warehouse.files("user_logs")
    for _ in range(2):
        row_counts_df = store_jobs.food_store_migration(spark, data_dir, output_dir)
        assert_matches_sql(row_counts_df, duckdb_sql.STORE_ROW_COUNTS, data_dir)
    assert Warehouse(spark, output_dir).files("user_logs") == copied_files


def test_report_rerun_overwrites_same_day_reports(
    spark, samples, output_dir, monkeypatch
):
    data_dir = f"{samples}/sf0.001"
    first_counts = dict(
        report_jobs.food_report_run(spark, data_dir, output_dir).collect()
    )
    second_counts = dict(
        report_jobs.food_report_run(
            spark, data_dir, output_dir, ReportParameters(dish_prefix="")
        ).collect()
    )
    [(n_named_dishes,)] = run_sql("SELECT count(name) FROM dishes", data_dir).fetchall()
    assert second_counts == {**first_counts, "food_dishes_by_prefix": n_named_dishes}
    assert Warehouse(spark, f"{output_dir}/2021-12-30").tables == sorted(first_counts)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(orders, "above_average_dishes", lambda *_: 1 / 0)
        report_jobs.food_report_run(spark, data_dir, output_dir)
    assert {
        name: spark.read.parquet(f"{output_dir}/2021-12-30/{name}").count()
        for name in second_counts
    } == second_counts


def test_migration_rerun_ingests_new_rows(spark, inbox, output_dir):
    calls = [
        make_call(1, "add_order", user_id="requested"),
        make_call(2, "add_payment", order_id=1),
    ]
    append_input_files(
        inbox, food_users=[], user_logs=[], dishes=[], routine_calls=calls
    )
    for n in (1, 2):
        append_input_files(
            inbox,
            food_orders=[{"order_id": n}],
            order_statuses=[make_status(n, 2, payment_id=n)],
        )
        store_jobs.food_store_migration(spark, inbox, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted(warehouse.read("orders"), "order_id", "user_id") == [
        (1, None),
        (2, None),
        (3, "requested"),
    ]
    assert collect_sorted(warehouse.read("payments"), "payment_id", "call_id") == [
        (1, None),
        (2, None),
        (3, 2),
    ]
    assert collect_sorted(warehouse.read("order_statuses"), "order_id") == [
        (1,),
        (1,),
        (2,),
    ]


def test_rejected_log_rows_keep_id_and_record_reason(spark, inbox, output_dir):
    valid_row = {"log_date": date(2021, 12, 31)}
    rows = [
        {"log_date": date(2022, 1, 1)},
        {},
        {**valid_row, "event": "x" * 129},
        {**valid_row, "user_id": "?"},
        valid_row,
    ]
    append_input_files(
        inbox,
        food_users=[],
        user_logs=[{"log_id": 10 + n, **row} for n, row in enumerate(rows)],
    )
    assert collect_sorted(
        store_jobs.food_partition_logs(spark, inbox, output_dir), "log_quarter"
    ) == [(4,)]
    reasons = ["log date fits no quarter"] * 2 + [
        "visitor or event is too long",
        "unknown user",
    ]
    rejected_df = Warehouse(spark, output_dir).read("user_logs_rejected")
    assert collect_sorted(rejected_df, "log_id", "reason") == list(
        enumerate(reasons, 10)
    )


def test_payment_range_by_city_and_reconciliation_by_order(spark, inbox):
    costs = {1: 10, 2: 10, 3: 10, 4: None, 5: 10}
    order_rows = [
        {"order_id": n, "city_id": 2 if n < 3 else None, "final_cost": cost}
        for n, cost in costs.items()
    ]
    payments = [(1, 4), (1, 6), (2, None), (3, 11), (4, 1), (9, 99)]
    paid_statuses = [
        make_status(order_id, 2, payment_id=n, payment_sum=amount and Decimal(amount))
        for n, (order_id, amount) in enumerate(payments)
    ]
    append_input_files(
        inbox,
        food_orders=order_rows,
        order_statuses=[
            *paid_statuses,
            paid_statuses[0],
            make_status(1, 2, payment_sum=Decimal(500)),
        ],
    )
    assert collect_sorted(report_jobs.food_city_payment_range(spark, inbox, 2)) == [
        (6, 4)
    ]
    assert collect_sorted(report_jobs.food_city_payment_range(spark, inbox, 7)) == [
        (None, None)
    ]
    assert collect_sorted(report_jobs.food_payment_reconciliation(spark, inbox)) == [
        (1, 10, 2, 10, "settled"),
        (2, 10, 1, 0, "underpaid"),
        (3, 10, 1, 11, "overpaid"),
        (4, None, 1, 1, "no_cost"),
        (5, 10, 0, 0, "unpaid"),
        (9, None, 1, 99, "unknown_order"),
    ]


def test_city_ranking_uses_half_open_interval_and_sorts_nulls_first():
    start = datetime(2021, 1, 1)
    end = datetime(2021, 1, 2)
    sales = [
        ("B", start, 5),
        ("A", start, 2),
        ("A", start, 3),
        ("A", end, 100),
        ("C", start, None),
        (None, start, 9),
    ]
    order_rows = [
        {"city_name": city, "order_dt": timestamp, "final_cost": cost and Decimal(cost)}
        for city, timestamp, cost in sales
    ]
    ranking_df = orders.rank_cities_by_revenue(
        make_input_df("food_orders", *order_rows), start, end
    )
    assert collect_sorted(ranking_df) == [(1, "C", None), (2, "A", 5), (3, "B", 5)]


def test_expensive_share_and_category_means_use_only_open_ended_prices():
    day = date(2021, 1, 1)
    dishes_df = make_input_df(
        "dishes",
        {
            "fish": 1,
            "spicy": 1,
            "prices": [
                (Decimal(1000), day, None),
                (Decimal(5000), day, day),
                (None, day, None),
            ],
        },
        {
            "fish": None,
            "meat": 0,
            "prices": [(Decimal("1000.01"), day, None), (Decimal(1), None, None)],
        },
    )
    assert collect_sorted(dishes.compute_expensive_share(dishes_df, 1000)) == [(0.25,)]
    assert dishes.compute_category_mean_prices(dishes_df).collect() == [
        ("average price of spicy food", 1000),
        ("average price with fish", 1000),
        ("average price with meat", None),
    ]


def test_partner_search_deduplicates_and_requires_exact_match():
    partners = [
        (1, "A", "Town"),
        (1, "A", "Town"),
        (2, None, "Town"),
        (3, "C", "town"),
        (4, "D", None),
    ]
    rows = [
        dict(
            zip(("partner_id", "partner_chain", "partner_city"), row),
            partner_type="bakery",
        )
        for row in partners
    ]
    assert collect_sorted(
        dishes.find_partners_in_city(make_input_df("dishes", *rows), "bakery", "Town")
    ) == [(1, "A"), (2, None)]


def test_audit_counts_constraint_violations_and_allows_nulls(spark, inbox):
    log_row = {"log_id": 1, "log_date": date(2021, 1, 1)}
    append_input_files(
        inbox,
        food_users=[{"user_id": " ID "}],
        dishes=[{"object_id": "a"}],
        food_orders=[
            {"order_id": 1, "user_id": "id"},
            {"order_id": 2, "user_id": "?", "order_items": [("?", 1)] * 2},
        ],
        order_statuses=[
            make_status(1, 5, payment_id=1),
            make_status(3, 6, payment_id=1),
            make_status(None, 0),
            make_status(1, None),
        ],
        user_logs=[log_row, log_row, log_row, {"user_id": "?"}],
    )
    assert dict(report_jobs.food_constraint_audit(spark, inbox).collect()) == {
        "order_user_fk": 1,
        "log_user_fk": 1,
        "item_dish_fk": 2,
        "status_order_fk": 1,
        "status_code": 2,
        "payment_key_repeat": 1,
        "log_key_null": 1,
        "log_key_repeat": 2,
    }


def test_sessions_deduplicate_only_exact_duplicate_rows(spark, inbox):
    start = datetime(2021, 1, 1, 23, 50)
    end = datetime(2021, 1, 2, 0, 20)
    base_row = {"visitor_uuid": "a", "datetime": start}
    overrides = [
        {},
        {"log_id": 1},
        {"log_id": 1, "user_id": ""},
        {"log_id": 1, "event": ""},
        {"log_id": 1, "log_date": date(2021, 1, 5)},
        {"log_id": 1, "datetime": end, "event": logs.ORDER_EVENT},
        {"visitor_uuid": ""},
        {"visitor_uuid": None},
        {"datetime": None},
    ]
    for _ in range(2):
        append_input_files(
            inbox, user_logs=[base_row | override for override in overrides] * 2
        )
    sessions_df = report_jobs.food_visitor_sessions(spark, inbox)
    assert collect_sorted(sessions_df) == [
        ("", start, start, 1, False),
        ("a", start, end, 6, True),
    ]
    assert (
        collect_sorted(logs.build_visitor_sessions(make_input_df("user_logs"), 30))
        == []
    )


def test_sessions_shuffle_log_once_then_only_half_hour_buckets(spark, inbox, scattered):
    start = datetime(2021, 1, 1)
    append_input_files(
        inbox,
        user_logs=[
            {"visitor_uuid": "a", "datetime": start + timedelta(minutes=n)}
            for n in range(600)
        ],
    )
    assert count_shuffled_rows(report_jobs.food_visitor_sessions(spark, inbox)) == [
        600,
        20,
    ]


def test_skewed_duplicates_are_deduplicated_before_shuffle_without_splitting_session(
    spark, inbox, scattered
):
    timestamps = [datetime(2021, 1, 1) + timedelta(minutes=30 * n) for n in range(40)]
    append_input_files(
        inbox,
        user_logs=[
            {"visitor_uuid": "a", "datetime": timestamp}
            for timestamp in timestamps + [timestamps[20]] * 20_000
        ],
    )
    sessions_df = report_jobs.food_visitor_sessions(spark, inbox)
    assert collect_sorted(sessions_df) == [
        ("a", timestamps[0], timestamps[-1], 40, False)
    ]
    assert max(count_shuffled_rows(sessions_df)) == 40


def test_funnel_counts_steps_in_time_order_within_one_session():
    events_by_visitor = {
        "all at once": [(0, 3), (0, 2), (0, 1)],
        "second try": [(0, 2), (5, 1), (9, 3), (1809, 2)],
        "long pause": [(0, 1), (1801, 2)],
    }
    start = datetime(2021, 1, 1)
    rows = [
        {
            "visitor_uuid": visitor_uuid,
            "datetime": start + timedelta(seconds=offset_seconds),
            "event": behaviour.FUNNEL_EVENTS[step - 1],
        }
        for visitor_uuid, events in events_by_visitor.items()
        for offset_seconds, step in events
    ]
    funnel_df = behaviour.compute_order_funnel(
        make_input_df("user_logs", *rows), 30
    ).drop("session_date")
    expected = [
        (0, 4, 3, None),
        (1, 3, 3, 0.75),
        (2, 2, 2, 2 / 3),
        (3, 1, 1, 0.5),
        (4, 0, 0, 0),
        (5, 0, 0, None),
    ]
    assert collect_sorted(funnel_df) == expected


def make_funnel_event(visitor_uuid, offset_seconds, step):
    timestamp = datetime(2021, 1, 1) + timedelta(seconds=offset_seconds)
    return {
        "visitor_uuid": visitor_uuid,
        "datetime": timestamp,
        "event": (None, *behaviour.FUNNEL_EVENTS)[step],
    }


def test_funnel_ignores_null_keys_and_duplicates_but_any_event_extends_session(
    spark, inbox
):
    cross_midnight_events = [
        make_funnel_event("", 86_000, 1),
        make_funnel_event("", 87_800, 0),
        make_funnel_event("", 89_600, 2),
    ]
    null_key_events = [
        make_funnel_event(None, 0, 1),
        make_funnel_event("a", 0, 1) | {"datetime": None},
    ]
    append_input_files(
        inbox,
        user_logs=[
            *cross_midnight_events,
            *null_key_events,
            make_funnel_event("a", 0, 0),
        ]
        * 2,
    )
    funnel_df = report_jobs.food_order_funnel(spark, inbox).drop("conversion")
    assert collect_sorted(funnel_df) == [
        (date(2021, 1, 1), step, n, n) for step, n in enumerate([2, 1, 1, 0, 0, 0])
    ]
    zero_gap_df = report_jobs.food_order_funnel(spark, inbox, gap_minutes=0).where(
        "n_sessions > 0"
    )
    assert collect_sorted(zero_gap_df, "step", "n_sessions", "n_visitors") == [
        (0, 2, 1),
        (0, 2, 2),
        (1, 1, 1),
    ]
    assert (
        collect_sorted(behaviour.compute_order_funnel(make_input_df("user_logs"), 30))
        == []
    )


def test_funnel_shuffles_log_once_then_only_daily_counts(spark, inbox, scattered):
    append_input_files(
        inbox,
        user_logs=[
            make_funnel_event(str(n), 60 * step, step)
            for n in range(100)
            for step in range(6)
        ],
    )
    assert count_shuffled_rows(report_jobs.food_order_funnel(spark, inbox)) == [
        600,
        8 * 6,
        6,
    ]


@pytest.mark.parametrize(
    "seconds_apart, n_slots", [(18, 200), (0.09, 30)], ids=["steady", "burst"]
)
def test_funnel_preaggregates_crawler_events_into_half_hour_or_minute_buckets(
    spark, inbox, scattered, seconds_apart, n_slots
):
    crawler_events = [
        make_funnel_event("crawler", n * seconds_apart, n // 4000)
        for n in range(20_000)
    ]
    append_input_files(inbox, user_logs=crawler_events)
    assert count_shuffled_rows(report_jobs.food_order_funnel(spark, inbox))[:2] == [
        n_slots,
        n_slots,
    ]
    append_input_files(
        inbox,
        user_logs=[
            make_funnel_event(str(n), 700 * step, step)
            for n in range(50)
            for step in range(n % 7)
        ],
    )
    assert_matches_sql(
        report_jobs.food_order_funnel(spark, inbox), duckdb_sql.ORDER_FUNNEL, inbox
    )


def test_fulfilment_times_use_earliest_status_timestamp_and_discrete_percentiles():
    orders_df = make_input_df(
        "food_orders",
        *({"order_id": n, "order_dt": datetime(2021, 1, 1, 1)} for n in range(11)),
    )
    statuses_df = make_input_df(
        "order_statuses",
        *(make_status(n, 2, n) for n in range(11)),
        make_status(0, 2, 5),
        make_status(1, 2, 20),
    )
    fulfilment_times_df = behaviour.compute_fulfilment_times(orders_df, statuses_df)
    assert collect_sorted(fulfilment_times_df) == [
        (None, date(2021, 1, 1), 2, 10, 16200, 14400, 28800)
    ]


def test_co_ordered_dishes_count_baskets_and_break_ties_by_id():
    baskets = ["aab", "ac?", "c", "?", ""]
    order_rows = [
        {"order_id": n, "order_items": [(item, None) for item in items]}
        for n, items in enumerate(baskets)
    ]
    dishes_df = make_input_df("dishes", *({"object_id": item} for item in "abc"))
    pairs_df = behaviour.find_co_ordered_dishes(
        make_input_df("food_orders", *order_rows), dishes_df, 1
    )
    assert collect_sorted(pairs_df) == [
        ("a", 1, "b", 1, 0.5, 1.5),
        ("b", 1, "a", 1, 1, 1.5),
        ("c", 1, "a", 1, 0.5, 0.75),
    ]
