"""Fuzz input tables sampled from a few edge-case values to produce key collisions, ties and boundary conditions.

All names, phone numbers and malformed documents are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal


def _parse_decimals(*texts):
    return [Decimal(text) for text in texts]


def _parse_dates(*texts):
    return [date.fromisoformat(text) for text in texts]


def _box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


_EMPLOYEES = [f"e{number}" for number in range(12)]
_PROJECTS = [f"p{number}" for number in range(25)]
_DISHES = [f"d{number}" for number in range(15)]
_USERS = [f"abcdef00-0000-0000-0000-{number:012}" for number in range(60)]
_TIMES = [
    start + timedelta(minutes=minutes)
    for start in (datetime(2021, 1, 1), datetime(2021, 12, 30), datetime(2021, 12, 31))
    for minutes in (-30, 0, 30, 61)
]


def _generate_rows(chance, size, key=None, **column_values):
    """Generate rows by sampling each column from its values or null. The ``key`` column uses each value once."""
    rows = [
        {
            name: chance.choice([*options, *options, None])
            for name, options in column_values.items()
        }
        for _ in range(size)
    ]
    return (
        rows
        if key is None
        else [{**row, key: value} for row, value in zip(rows, column_values[key])]
    )


def _generate_car_tables(chance):
    yield "car_sales_raw", _generate_rows(
        chance,
        300,
        id=[1, 2],
        auto=[
            "Ace One, red",
            "ACE One, Red",
            "ace Ace, dark red",
            "Ace,",
            "Öko Two ",
            " Ace",
            "",
            "Zed",
            "Zed a, b",
        ],
        gasoline_consumption=_parse_decimals("5.0", "99.9"),
        price=_parse_decimals("0.01", "0.02", "-0.05", "9999999.99"),
        sale_date=_parse_dates("2021-12-31", "2022-01-01", "2022-12-31", "2023-01-01"),
        person_name=[
            "ann lee",
            "ANN x LEE",
            "ann",
            " ann",
            "ann ",
            "",
            "é-2b o'k",
            'a\n"b", c\\',
            "x" * 51,
        ],
        phone=["+1", "+12", " +1", "", "3"],
        discount=[0, 50, 100, 250, -150, 10_000, 20_000],
        brand_origin=["Here", "here", "There", " There", "", " "],
    )


def _generate_cafe_tables(chance):
    yield "cafe_reports", _generate_rows(
        chance,
        400,
        report_date=_parse_dates(
            "2019-01-01",
            "2021-12-31",
            "2022-01-01",
            "2022-01-02",
            "2023-01-01",
            "2024-01-01",
        ),
        cafe_name=["", "Я" * 51, *(f"cafe {number}" for number in range(60))],
        cafe_type=["bar", "pizzeria", "pizzeria", "Bar"],
        avg_check=_parse_decimals("0", "0.01", "-0.02", "9999.99"),
        manager=["Ann", "ann", "Bo", ""],
        manager_phone=["8 (1) 2", "+712", "", "9"],
        longitude=[0.0, 1.0, 2.0, 3.0, 999.0, math.nan],
        latitude=[0.0, 1.0, 2.0],
        menu=[
            "{}",
            "[]",
            '{"Пицца": {"a": 1}',
            '{"Пицца": {"a": 5, "b": "5", "c": 5.5}}',
            '{"Пицца": {"a": 9}, "Пицца": {"b": null, "b": -1, "": "x", "c": {}}}',
            ' {"Пицца": "{}", "": {"a": 1}}',
        ],
    )
    yield "cafe_districts", _generate_rows(
        chance,
        14,
        district_name=["North", "South", "north"],
        district_geom=[
            [],
            [_box(0, 0, 2, 2)],
            [_box(-1, -1, 4, 4), _box(0.5, 0.5, 2, 1.5)],
            [[(0, -1), (4, 3), (4, -1)]],
        ],
    )


def _generate_timesheet_tables(chance):
    work_log_values = {
        "employee_id": [*_EMPLOYEES, "stranger"],
        "project_id": [*_PROJECTS, "unknown"],
        "work_date": _parse_dates(
            "2020-12-25",
            "2020-12-26",
            "2023-09-30",
            "2023-10-01",
            "2023-10-08",
            "2023-10-31",
        ),
        "work_hours": [-3, 0, 1, 16, 17, 24, 25, 160],
    }
    rates = [-25, 0, 25, 1000, 1001, 2**31 - 1]
    percents = [0, 0.05, "50", -100, -300]
    changes = _generate_rows(
        chance,
        40,
        employee_id=[*_EMPLOYEES[:9], "E1", "stranger"],
        rate_change=percents,
    )
    yield "employees", _generate_rows(
        chance, 12, "id", id=_EMPLOYEES, name=["Ann", "Bo"], rate=rates
    )
    yield "projects", _generate_rows(
        chance,
        25,
        "id",
        id=_PROJECTS,
        estimated_time=[0, 300, 500],
        is_active=[True, True, False],
    )
    yield "work_logs", _generate_rows(
        chance,
        250,
        **work_log_values,
        required_review=[False, False, True],
        is_paid=[False, False, True],
    )
    call_args = _generate_rows(
        chance,
        400,
        **work_log_values,
        rate_changes=[
            "[]",
            "[1]",
            "[{",
            *(json.dumps(chance.sample(changes, 3)) for _ in range(20)),
        ],
        index_pct=[-10, 0, 10],
        user_id=_USERS[:2],
        order_id=[1, 999],
        payment_sum=_parse_decimals("1"),
    )
    routine_weights = dict(
        change_rates=8,
        index_rates=1,
        log_work=35,
        close_project=4,
        add_order=5,
        add_payment=5,
    )
    call_times = [
        datetime(2020, 12, 25),
        datetime(2020, 12, 26),
        datetime(2023, 10, 8),
        datetime(2023, 10, 8, 23, 59),
    ]
    call_names = chance.choices(
        list(routine_weights), routine_weights.values(), k=len(call_args)
    )
    calls = [
        {
            "call_id": call_id,
            "called_at": chance.choice(call_times),
            "call_name": name,
            **values,
        }
        for call_id, (name, values) in enumerate(zip(call_names, call_args))
    ]
    yield "routine_calls", calls + chance.sample(calls, 100)


def _generate_delivery_tables(chance):
    user_id_variants = [
        variant
        for user in _USERS
        for variant in (user, f" {user}", user.upper(), user[1:])
    ]
    price_dates = _parse_dates("2021-01-01", "2021-12-29", "2021-12-30", "2021-12-31")
    prices = _generate_rows(
        chance,
        30,
        price=_parse_decimals("0.01", "1000.00", "1000.01"),
        date_begin=price_dates,
        date_end=price_dates,
    )
    line_items = _generate_rows(
        chance, 60, item=[*_DISHES, "unknown"], quantity=[0, 1, 99, 150, -70]
    )
    yield "food_users", _generate_rows(
        chance,
        len(user_id_variants),
        "user_id",
        user_id=user_id_variants,
        first_name=["A", "Я" * 50, "B", "Я" * 51],
        last_name=["ЗАРИТЕНИНА", "ЗАРИТЕНИНА ", "МИРОТАЛЕВА"],
        city_id=[1, 1, 4, 4, -(2**31), 2**31],
        birth_date=[
            "2001-12-31",
            " 2000-12-27 ",
            "1991-01-02",
            "1990-01-03",
            "1980-12-31",
            "2022-01-02",
            "2021-02-29",
        ],
        registration_date=[
            "2020-01-01",
            "2020-01-01 23:59:59 ",
            "2020-01-01 23:60:00",
            "2020-01-01 10:00",
            "",
        ],
    )
    yield "dishes", _generate_rows(
        chance,
        len(_DISHES),
        "object_id",
        object_id=_DISHES,
        name=["salat", "salatik", "Salat", " salat"],
        rest_id=["r", " r ", "R", " "],
        **dict.fromkeys(("spicy", "fish", "meat"), [0, 1, 1, 2]),
        prices=[[], [None], *(chance.choices(prices, k=5) for _ in range(12))],
        partner_id=[1, 2],
        partner_type=["Пекарня"],
        partner_city=["Владивосток", "владивосток"],
    )
    yield "food_orders", _generate_rows(
        chance,
        150,
        "order_id",
        order_id=range(-200, -50),
        order_dt=_TIMES,
        user_id=[*_USERS, _USERS[0].upper()],
        city_id=[1, 2],
        city_name=list("ABCDEFGH"),
        total_cost=_parse_decimals("0", "1000.00"),
        final_cost=_parse_decimals("0", "1", "2"),
        order_items=[[], [None], *(chance.choices(line_items, k=3) for _ in range(30))],
    )
    yield "order_statuses", _generate_rows(
        chance,
        500,
        order_id=range(-190, -40),
        status_id=range(7),
        status_dt=_TIMES[:2],
        payment_id=[-7, -8],
        payment_sum=_parse_decimals("0", "1"),
    )
    yield "user_logs", _generate_rows(
        chance,
        1500,
        log_id=[1],
        visitor_uuid=["", "v" * 128, "v" * 129, "7e57ab1e-20c4-4d19-8b63-5a90f2d7c002"],
        user_id=[*_USERS[:3], _USERS[0].upper()],
        event=["order_submit", "Order_submit", "я" * 128],
        datetime=_TIMES,
        log_date=_parse_dates(
            "2020-12-31", "2021-03-31", "2021-04-01", "2021-12-30", "2022-01-01"
        ),
    )


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        name: rows
        for generate_tables in (
            _generate_car_tables,
            _generate_cafe_tables,
            _generate_timesheet_tables,
            _generate_delivery_tables,
        )
        for name, rows in generate_tables(rng)
    }
