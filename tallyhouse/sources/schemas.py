"""Declared schemas of the input tables.

All columns are nullable and rows may be duplicated, unless a comment says otherwise.
"""

INPUT_SCHEMAS = {
    "car_sales_raw": """
        id bigint, auto string, gasoline_consumption decimal(3,1), price decimal(9,2), sale_date date,
        person_name string, phone string, discount smallint, brand_origin string
    """,
    "cafe_reports": """
        report_date date, cafe_name string, cafe_type string, avg_check decimal(6,2), manager string,
        manager_phone string, longitude double, latitude double, menu string
    """,
    "cafe_districts": "district_name string, district_geom array<array<struct<lon: double, lat: double>>>",
    # id is unique and never null.
    "employees": "id string, name string, rate int",
    # id is unique and never null.
    "projects": "id string, estimated_time int, is_active boolean",
    "work_logs": """
        employee_id string, project_id string, work_date date, work_hours int, required_review boolean,
        is_paid boolean
    """,
    # user_id is unique as a raw string and never null; the same id may still appear in two formats.
    "food_users": """
        user_id string, first_name string, last_name string, city_id bigint, gender string,
        birth_date string, registration_date string
    """,
    # order_id is unique and never null.
    "food_orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, city_id bigint,
        city_name string, total_cost decimal(18,2), discount decimal(18,2), final_cost decimal(18,2),
        order_items array<struct<item: string, quantity: int>>
    """,
    "order_statuses": """
        order_id bigint, status_id int, status_dt timestamp_ntz, payment_id bigint, payment_sum decimal(18,2)
    """,
    # object_id is unique and never null.
    "dishes": """
        object_id string, name string, rest_id string, spicy int, fish int, meat int,
        prices array<struct<price: decimal(18,2), date_begin: date, date_end: date>>,
        partner_id bigint, partner_chain string, partner_type string, partner_city string
    """,
    "user_logs": """
        log_id bigint, visitor_uuid string, user_id string, event string, datetime timestamp_ntz,
        log_date date
    """,
    # call_id, called_at and call_name are never null; rows with the same call_id are exact duplicates.
    "routine_calls": """
        call_id bigint, called_at timestamp_ntz, call_name string, rate_changes string, index_pct int,
        employee_id string, project_id string, work_date date, work_hours int, user_id string,
        device_type string, city_id bigint, total_cost decimal(18,2), discount decimal(18,2),
        final_cost decimal(18,2), order_id bigint, payment_sum decimal(18,2)
    """,
}
