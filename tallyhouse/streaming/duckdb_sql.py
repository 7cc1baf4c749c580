"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tallyhouse.plans.cars.duckdb_sql import INVOICED_SALES
from tallyhouse.plans.delivery.duckdb_sql import ENRICHED_ORDER_LINES
from tallyhouse.plans.timesheets.duckdb_sql import VALIDATED_ENTRIES, RATE_STEPS

CLIENT_TOTALS_WITHOUT_IDS = f"""
    SELECT first_name, last_name, phone, count(*) AS n_invoices,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total
    FROM {INVOICED_SALES} GROUP BY 1, 2, 3, if(phone IS NULL, sale_number, 0)"""

TENURE_SPANS = """
    SELECT cafe_name, manager, min(report_date) AS start_date, max(report_date) AS end_date,
           (end_date - start_date)::INT AS experience_days
    FROM cafe_reports WHERE cafe_name IS NOT NULL AND manager IS NOT NULL AND report_date IS NOT NULL
    GROUP BY 1, 2"""

CHANGE_HISTORY = f"""
    SELECT call_id, position, employee_id, rate, called_at::DATE AS from_date FROM {RATE_STEPS} WHERE step > 0"""

ENTRY_COUNTS = f"""
    SELECT project_id, count(*) - count(message) AS n_accepted,
           count(*) FILTER (flagged AND message IS NULL) AS n_flagged, count(message) AS n_refused,
           coalesce(sum(work_hours) FILTER (message IS NULL), 0)::BIGINT AS accepted_hours
    FROM {VALIDATED_ENTRIES} GROUP BY 1"""

CURRENT_STATUSES = """
    SELECT order_id, status_id, status_dt, max(status_id) OVER per_order AS max_status_id,
           bool_or(status_id = 2) OVER per_order AS is_paid
    FROM order_statuses WHERE order_id IS NOT NULL AND status_id IS NOT NULL
    WINDOW per_order AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_dt DESC NULLS LAST, status_id DESC) = 1"""

LOG_COUNTS = """
    SELECT quarter(log_date)::INT AS log_quarter, log_date, event, count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM user_logs WHERE year(log_date) = 2021) GROUP BY ALL"""

TASTE_PORTIONS = f"""
    SELECT order_date, age, coalesce(sum(quantity), 0)::BIGINT AS portions,
           coalesce(sum(quantity) FILTER (spicy = 1), 0)::BIGINT AS spicy_portions,
           coalesce(sum(quantity) FILTER (fish = 1), 0)::BIGINT AS fish_portions,
           coalesce(sum(quantity) FILTER (meat = 1), 0)::BIGINT AS meat_portions
    FROM {ENRICHED_ORDER_LINES} WHERE order_date IS NOT NULL GROUP BY 1, 2"""
