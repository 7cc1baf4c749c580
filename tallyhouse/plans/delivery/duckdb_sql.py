"""DuckDB reference queries for the expected output of the delivery jobs with their default parameters."""

from tallyhouse.plans.delivery.parameters import DEFAULTS
from tallyhouse.plans.duckdb_sql import audit_sql, distinct_calls_sql, ratio_sql

_TODAY = f"DATE '{DEFAULTS.today}'"


def _row_counts_sql(label_col: str, **queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, count(*) AS n_rows FROM ({query})"
        for name, query in queries.items()
    )


_USERS = r"""(
    SELECT DISTINCT ON (1) lower(trim(u.user_id, ' ')) AS user_id, first_name, last_name,
           try_cast(u.city_id AS INT) AS city_id, gender, born AS birth_date,
           born::TIMESTAMP AS registration_date,
           try_cast(regexp_extract(u.registration_date, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP)
               AS registration_date_fixed,
           u.user_id AS raw_user_id
    FROM (SELECT *, try_cast(regexp_extract(birth_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS born
          FROM food_users) u
    WHERE regexp_full_match(u.user_id, '(?i) *[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12} *')
      AND (length(first_name) > 50 OR length(last_name) > 50 OR length(gender) > 6) IS NOT true
      AND (u.city_id IS NULL OR try_cast(u.city_id AS INT) IS NOT NULL)
      AND (u.birth_date IS NULL OR year(born) > 0)
    ORDER BY 1, raw_user_id)"""

RETYPED_USERS = f"SELECT * EXCLUDE (raw_user_id) FROM {_USERS}"

BIRTHDAY_USERS = f"""
    SELECT user_id, first_name, last_name, city_id, gender FROM {_USERS}
    WHERE city_id = 4 AND strftime(birth_date, '%m-%d') = '12-31'"""

BIRTHDAYS_IN_WINDOW = f"""
    SELECT user_id, ({_TODAY} - birth_date)::INT AS days_since_birth, abs(days_since_birth) <= 3 AS born_in_window
    FROM {_USERS} WHERE city_id = 1
      AND strftime(birth_date, '%m-%d') IN (SELECT strftime({_TODAY} + n::INT, '%m-%d') FROM range(-3, 4) t(n))"""

USERS_BY_SURNAME = f"""
    SELECT user_id, first_name FROM {_USERS} WHERE last_name IN {DEFAULTS.surnames} ORDER BY user_id DESC"""

_CALL_NUMBER = "row_number() OVER (ORDER BY called_at, call_id)"

APPENDED_ORDERS = f"""
    SELECT * EXCLUDE (city_name, order_items) FROM food_orders
    UNION ALL
    SELECT (SELECT coalesce(max(order_id), 0) FROM food_orders) + {_CALL_NUMBER}, called_at, user_id, device_type,
           city_id, total_cost, discount, final_cost
    FROM {distinct_calls_sql("add_order")}"""

BOOKED_PAYMENTS = "(SELECT DISTINCT payment_id, order_id, payment_sum FROM order_statuses WHERE payment_id IS NOT NULL)"

ADDED_PAYMENTS = f"""
    SELECT (SELECT coalesce(max(payment_id), 0) FROM order_statuses) + {_CALL_NUMBER} AS payment_id, call_id,
           order_id, payment_sum
    FROM {distinct_calls_sql("add_payment")}"""

APPENDED_STATUSES = f"""
    SELECT order_id, status_id, status_dt FROM order_statuses
    UNION ALL SELECT order_id, 2, called_at FROM {distinct_calls_sql("add_payment")}"""

_LOG_IS_ACCEPTED = f"""(
    year(log_date) = 2021 AND coalesce(length(visitor_uuid), 0) <= 128 AND coalesce(length(event), 0) <= 128
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM {_USERS}))) IS true"""

PARTITIONED_LOGS_WITHOUT_IDS = f"""
    SELECT * EXCLUDE (log_id), quarter(log_date)::INT AS log_quarter FROM user_logs WHERE {_LOG_IS_ACCEPTED}"""

_ORDER_LINES = "(SELECT order_id, order_dt, user_id, unnest(order_items, recursive := true) FROM food_orders)"

ENRICHED_ORDER_LINES = f"""(
    SELECT order_dt::DATE AS order_date, quantity, spicy, fish, meat, year(order_dt) - year(birth_date) AS years,
           if(years <= 20, '0-20', if(years <= 30, '20-30', if(years <= 40, '30-40', '40-100'))) AS age
    FROM {_ORDER_LINES} LEFT JOIN {_USERS} USING (user_id) LEFT JOIN dishes ON object_id = item)"""

_TASTE_FLAGS = ("spicy", "fish", "meat")
_LEGACY_SHARES = (
    f"{ratio_sql(f'sum(l.{flag})', 'sum(quantity) // 100')} AS {flag}"
    for flag in _TASTE_FLAGS
)
_FIXED_SHARES = (
    f"{ratio_sql(f'100 * sum(l.{flag} * quantity)', 'sum(quantity)')} AS {flag}_fixed"
    for flag in _TASTE_FLAGS
)

TASTE_SHARES = f"""
    SELECT order_date, age, sum(quantity)::BIGINT AS portions, {", ".join([*_LEGACY_SHARES, *_FIXED_SHARES])}
    FROM {ENRICHED_ORDER_LINES} l WHERE order_date < {_TODAY} GROUP BY 1, 2"""

STORE_ROW_COUNTS = _row_counts_sql(
    "table_name",
    users=RETYPED_USERS,
    users_rejected=f"SELECT * FROM food_users WHERE user_id NOT IN (SELECT raw_user_id FROM {_USERS})",
    orders=APPENDED_ORDERS,
    payments=f"SELECT * FROM {BOOKED_PAYMENTS} UNION ALL BY NAME {ADDED_PAYMENTS}",
    order_statuses=APPENDED_STATUSES,
    user_logs=PARTITIONED_LOGS_WITHOUT_IDS,
    user_logs_rejected=f"SELECT * FROM user_logs WHERE NOT ({_LOG_IS_ACCEPTED})",
    taste_summary=TASTE_SHARES,
)

VISITOR_LOOKUP = """
    SELECT visitor_uuid, event, datetime FROM user_logs
    WHERE visitor_uuid = '7e57ab1e-20c4-4d19-8b63-5a90f2d7c002' ORDER BY datetime"""

LOGS_RECORDED_TODAY = f"SELECT * FROM user_logs WHERE log_date = {_TODAY}"

ACTIONS_TODAY = (
    f"SELECT * FROM user_logs WHERE datetime >= {_TODAY} AND datetime < {_TODAY} + 1"
)

VISITOR_EVENTS = """
    SELECT visitor_uuid, row_number() OVER (PARTITION BY visitor_uuid ORDER BY datetime, event) AS position,
           event, datetime
    FROM user_logs WHERE visitor_uuid IS NOT NULL"""

VISITOR_SESSIONS = """
    WITH pauses AS (
        SELECT *, datetime - lag(datetime) OVER (PARTITION BY visitor_uuid ORDER BY datetime) AS pause
        FROM (SELECT DISTINCT * FROM user_logs WHERE visitor_uuid IS NOT NULL AND datetime IS NOT NULL)),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY visitor_uuid ORDER BY datetime)
                  AS session
        FROM pauses)
    SELECT visitor_uuid, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_events,
           bool_or(event = 'order_submit') IS true AS ordered
    FROM numbered GROUP BY visitor_uuid, session"""


def _orders_with_status_sql(status_query: str) -> str:
    return f"""
        SELECT user_id, order_id, order_dt, final_cost,
               ['created', 'paid', 'cooking', 'delivered', 'cancelled'][status_id] AS status_name
        FROM food_orders JOIN ({status_query}) USING (order_id) WHERE status_id BETWEEN 1 AND 5"""


LATEST_STATUS = _orders_with_status_sql(
    "SELECT * FROM order_statuses QUALIFY status_dt = max(status_dt) OVER (PARTITION BY order_id)"
)

HIGHEST_STATUS = _orders_with_status_sql(
    "SELECT order_id, max(status_id) AS status_id FROM order_statuses GROUP BY 1"
)

UNPAID_ORDER_ROWS = """
    SELECT order_id FROM order_statuses SEMI JOIN (FROM food_orders WHERE city_id = 1) USING (order_id)
    QUALIFY count(*) FILTER (status_id = 2) OVER (PARTITION BY order_id) = 0"""

UNPAID_ORDER_COUNT = f"""
    SELECT if(EXISTS (FROM order_statuses WHERE status_id = 2 AND order_id IS NULL), 0, count(*)) AS n_status_rows,
           count(DISTINCT order_id) AS n_orders
    FROM ({UNPAID_ORDER_ROWS})"""

PAYMENT_RANGE = f"""
    SELECT max(payment_sum) AS max_payment, min(payment_sum) AS min_payment
    FROM {BOOKED_PAYMENTS} SEMI JOIN (FROM food_orders WHERE city_id = 2) USING (order_id)"""

PAYMENT_RECONCILIATION = f"""
    SELECT order_id, final_cost, count(payment_id) AS n_payments,
           coalesce(sum(payment_sum), 0)::DECIMAL(28, 2) AS paid,
           CASE WHEN count(o.order_id) = 0 THEN 'unknown_order' WHEN n_payments = 0 THEN 'unpaid'
                WHEN final_cost IS NULL THEN 'no_cost' WHEN paid < final_cost THEN 'underpaid'
                WHEN paid = final_cost THEN 'settled' ELSE 'overpaid' END AS state
    FROM food_orders o FULL JOIN {BOOKED_PAYMENTS} USING (order_id) WHERE order_id IS NOT NULL GROUP BY 1, 2"""

CITY_RANKING = """
    SELECT (row_number() OVER (ORDER BY total DESC NULLS FIRST, city_name))::INT AS place, *
    FROM (SELECT city_name, sum(final_cost)::DECIMAL(28, 2) AS total FROM food_orders
          WHERE city_name IS NOT NULL AND order_dt::DATE = DATE '2021-01-01' GROUP BY 1)"""

ORDERS_PER_USER = "SELECT user_id, count(*) AS n_orders FROM food_orders WHERE user_id IS NOT NULL GROUP BY 1"

ABOVE_AVERAGE_DISHES = f"""
    SELECT name, sum(total)::BIGINT AS orders_quantity
    FROM dishes JOIN (SELECT item AS object_id, sum(quantity) AS total FROM {_ORDER_LINES} GROUP BY 1
                      QUALIFY total * count(*) OVER () > sum(total) OVER ()) USING (object_id)
    GROUP BY name ORDER BY 2 DESC, name"""

_PRICES = "(SELECT * EXCLUDE (prices), unnest(prices, recursive := true) FROM dishes)"

REPRICED_ORDERS = f"""
    WITH amounts AS (
        SELECT order_id, quantity * (
            SELECT first(price ORDER BY date_begin DESC, price DESC) FROM {_PRICES}
            WHERE object_id = item AND price IS NOT NULL
              AND order_dt::DATE BETWEEN date_begin AND coalesce(date_end, DATE 'infinity')) AS amount
        FROM {_ORDER_LINES})
    SELECT order_id, count(a.order_id)::INT AS n_lines, (n_lines - count(amount))::INT AS n_unpriced,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS list_total,
           if(n_unpriced = 0, total_cost - list_total, NULL)::DECIMAL(28, 2) AS difference
    FROM food_orders LEFT JOIN amounts a USING (order_id) GROUP BY order_id, total_cost"""

RESTAURANT_PRICES = f"""
    SELECT trim(rest_id, ' ') AS rest_id, sum(price)::DOUBLE / count(price) AS avg_price FROM {_PRICES}
    WHERE rest_id IS NOT NULL AND {_TODAY} BETWEEN date_begin AND coalesce(date_end, {_TODAY}) GROUP BY 1"""

EXPENSIVE_SHARE = f"SELECT avg(((price > 1000) IS true)::INT) AS share FROM {_PRICES} WHERE date_end IS NULL"

CATEGORY_PRICES = f"""
    SELECT label, (SELECT sum(price)::DOUBLE / count(price) FROM {_PRICES}
                   WHERE date_end IS NULL AND [fish, meat, spicy][flag] = 1) AS avg_price
    FROM (VALUES (1, 'average price with fish'), (2, 'average price with meat'), (3, 'average price of spicy food'))
         t(flag, label)
    ORDER BY avg_price, label"""

SALADS = "SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')"

PARTNERS_IN_CITY = f"""
    SELECT DISTINCT partner_id, partner_chain AS partner_name FROM dishes
    WHERE partner_type = '{DEFAULTS.partner_type}' AND partner_city = '{DEFAULTS.partner_city}'"""

REPORT_ROW_COUNTS = _row_counts_sql(
    "report",
    food_avg_dish_price=RESTAURANT_PRICES,
    food_order_latest_status=LATEST_STATUS,
    food_users_by_surname=USERS_BY_SURNAME,
    food_dishes_by_prefix=SALADS,
    food_city_payment_range=PAYMENT_RANGE,
    food_partners_in_city=PARTNERS_IN_CITY,
    food_visitor_events=VISITOR_EVENTS,
    food_logs_by_date=LOGS_RECORDED_TODAY,
    food_unpaid_order_count=UNPAID_ORDER_COUNT,
    food_expensive_dish_share=EXPENSIVE_SHARE,
    food_birth_date_window=BIRTHDAYS_IN_WINDOW,
    food_category_avg_price=CATEGORY_PRICES,
    food_city_sales_rank=CITY_RANKING,
    food_user_order_count=ORDERS_PER_USER,
    food_above_avg_dishes=ABOVE_AVERAGE_DISHES,
)

_ACCOUNT_IDS = "(SELECT lower(trim(user_id, ' ')) AS user_id FROM food_users)"

DELIVERY_VIOLATIONS = audit_sql(
    order_user_fk=f"SELECT count(user_id) FROM food_orders ANTI JOIN {_ACCOUNT_IDS} USING (user_id)",
    log_user_fk=f"SELECT count(user_id) FROM user_logs ANTI JOIN {_ACCOUNT_IDS} USING (user_id)",
    item_dish_fk=f"SELECT count(item) FROM {_ORDER_LINES} ANTI JOIN dishes ON object_id = item",
    status_order_fk="SELECT count(order_id) FROM order_statuses ANTI JOIN food_orders USING (order_id)",
    status_code="SELECT count(*) FROM order_statuses WHERE status_id < 1 OR status_id > 5",
    payment_key_repeat="SELECT count(payment_id) - count(DISTINCT payment_id) FROM order_statuses",
    log_key_null="SELECT count(*) FROM user_logs WHERE log_id IS NULL OR log_date IS NULL",
    log_key_repeat="""SELECT count(*) - count(DISTINCT (log_id, log_date)) FROM user_logs
        WHERE log_id IS NOT NULL AND log_date IS NOT NULL""",
)

KEYED_LOOKUPS = f"""
    SELECT 'paid' AS lookup, order_id, NULL::VARCHAR AS user_id, NULL::INT AS quantity
    FROM order_statuses WHERE status_id = 2
    UNION ALL
    SELECT 'paid_order', order_id, NULL, NULL FROM order_statuses WHERE status_id = 2
    QUALIFY order_id = max(order_id) OVER ()
    UNION ALL SELECT 'city_orders', order_id, user_id, NULL FROM food_orders WHERE city_id = 1
    UNION ALL SELECT 'city_users', NULL, user_id, NULL FROM {_USERS} WHERE city_id = 4
    UNION ALL
    SELECT 'dish_lines', order_id, NULL, line.quantity FROM (SELECT *, unnest(order_items) AS line FROM food_orders)
    WHERE line.item = 'd15b00c4e97a3f6128b5a005'"""

ORDER_FUNNEL = f"""
    WITH RECURSIVE sessions AS MATERIALIZED ({VISITOR_SESSIONS}),
    reached AS (
        SELECT visitor_uuid, started_at, ended_at, 0 AS step, started_at AS moment FROM sessions
        UNION ALL
        SELECT visitor_uuid, started_at, ended_at, step + 1, min(datetime)
        FROM reached JOIN user_logs USING (visitor_uuid)
        WHERE datetime BETWEEN moment AND ended_at
          AND event = ['restaurant_view', 'dish_view', 'cart_add', 'checkout', 'order_submit'][step + 1]
        GROUP BY ALL),
    counts AS (
        SELECT session_date, step, count(visitor_uuid) AS n_sessions, count(DISTINCT visitor_uuid) AS n_visitors
        FROM (SELECT DISTINCT started_at::DATE AS session_date, unnest(range(6))::INT AS step FROM sessions)
        LEFT JOIN (SELECT *, started_at::DATE AS session_date FROM reached) USING (session_date, step) GROUP BY ALL)
    SELECT *, n_sessions / nullif(lag(n_sessions) OVER (PARTITION BY session_date ORDER BY step), 0) AS conversion
    FROM counts"""

FULFILMENT_TIMES = """
    SELECT city_id, date_trunc('month', order_dt)::DATE AS month, status_id, count(*) AS n_orders,
           sum(micros) / count(*) / 1e6 AS mean_seconds,
           list_sort(list(micros))[(50 * count(*) + 99) // 100] / 1e6 AS p50_seconds,
           list_sort(list(micros))[(90 * count(*) + 99) // 100] / 1e6 AS p90_seconds
    FROM (SELECT city_id, order_dt, status_id, epoch_us(min(status_dt)) - epoch_us(order_dt) AS micros
          FROM food_orders JOIN order_statuses USING (order_id) WHERE status_id BETWEEN 2 AND 5
          GROUP BY order_id, city_id, order_dt, status_id)
    WHERE micros >= 0 GROUP BY 1, 2, 3"""

CO_ORDERED_DISHES = """
    WITH baskets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY dish) AS n_holding
        FROM (SELECT DISTINCT order_id, unnest(order_items).item AS dish FROM food_orders)
        WHERE dish IN (SELECT object_id FROM dishes))
    SELECT a.dish AS dish_id, row_number() OVER (PARTITION BY a.dish ORDER BY count(*) DESC, b.dish)::INT AS place,
           b.dish AS companion_id, count(*) AS n_together, count(*) / a.n_holding AS confidence,
           count(*) / a.n_holding / (b.n_holding / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.dish != b.dish
    GROUP BY a.dish, b.dish, a.n_holding, b.n_holding QUALIFY place <= 5"""
