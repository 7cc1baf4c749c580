"""DuckDB SQL reference queries for the expected results of the car sales jobs."""

from tallyhouse.plans.duckdb_sql import audit_sql, mean, unpivot_measures_sql, ratio_sql


def _initcap_sql(expr: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({expr}, '[\pL\pN]+|[^\pL\pN]+'), lambda run: upper(run[1]) || lower(run[2:])), ''),
        {expr})"""


PARSED_SALES = f"""(
    SELECT *,
           upper(string_split(auto, ' ')[1]) AS brand,
           trim(CASE WHEN string_split(auto, ' ')[1] = '' THEN string_split(auto, ',')[1]
                     ELSE string_split(string_split(auto, ',')[1], string_split(auto, ' ')[1])[-1] END,
                ' ') AS model,
           lower(string_split(auto, ' ')[-1]) AS color,
           CASE WHEN brand_origin = trim(brand_origin, ' ') THEN upper(brand_origin) END AS country,
           {_initcap_sql("string_split(person_name, ' ')[1]")} AS first_name,
           {_initcap_sql("string_split(person_name, ' ')[-1]")} AS last_name
    FROM car_sales_raw)"""

_SALES_WITH_CAR = f"(SELECT * FROM {PARSED_SALES} WHERE auto IS NOT NULL)"
_SALES_WITH_BUYER = f"(SELECT *, row_number() OVER () AS sale_number FROM {PARSED_SALES} WHERE person_name IS NOT NULL)"
INVOICED_SALES = f"(SELECT * FROM {_SALES_WITH_BUYER} WHERE auto IS NOT NULL)"

_BRAND_COUNTRIES = f"""(
    SELECT brand, first(country ORDER BY country IS NULL, n DESC, country) AS brand_country
    FROM (SELECT brand, country, count(*) AS n FROM {_SALES_WITH_CAR} GROUP BY ALL) GROUP BY brand)"""

STAGED_SALES = "SELECT * FROM car_sales_raw"

CLIENTS = f"""
    SELECT row_number() OVER (ORDER BY min(person_name), phone) AS id, first_name, last_name, phone
    FROM {_SALES_WITH_BUYER} GROUP BY first_name, last_name, phone, if(phone IS NULL, sale_number, 0)"""

MERGED_CLIENTS = f"""
    WITH loaded AS (
        SELECT first_name, last_name, phone, coalesce(sale_date >= DATE '2022-01-01', true) AS is_new,
               min(person_name) AS least_name
        FROM {_SALES_WITH_BUYER} GROUP BY 1, 2, 3, 4, if(phone IS NULL, sale_number, 0)),
    kept AS (
        SELECT * FROM loaded
        QUALIFY phone IS NULL OR row_number() OVER (PARTITION BY first_name, last_name, phone ORDER BY is_new) = 1)
    SELECT row_number() OVER (ORDER BY is_new, least_name, phone) AS id, first_name, last_name, phone, is_new
    FROM kept"""

COLORS = f"SELECT row_number() OVER (ORDER BY color) AS id, color FROM {_SALES_WITH_CAR} GROUP BY color"

COUNTRIES = """
    SELECT row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT DISTINCT upper(trim(brand_origin, ' ')) AS name FROM car_sales_raw) WHERE name IS NOT NULL"""

BRANDS = f"""
    SELECT row_number() OVER (ORDER BY brand) AS id, brand AS name, c.id AS country_id
    FROM {_BRAND_COUNTRIES} LEFT JOIN ({COUNTRIES}) c ON c.name = brand_country"""

MODELS = f"""
    SELECT row_number() OVER (ORDER BY brand, model, gasoline_consumption) AS id, model AS name,
           dense_rank() OVER (ORDER BY brand) AS brand_id, gasoline_consumption
    FROM {_SALES_WITH_CAR} GROUP BY brand, model, gasoline_consumption"""

_KEYED_INVOICES = f"""(
    SELECT row_number() OVER (ORDER BY sale_date, s.id, m.id, k.id, c.id, price, discount) AS invoice_id,
           m.id AS car_id, k.id AS color_id, c.id AS client_id, s.*
    FROM {INVOICED_SALES} s
    JOIN ({BRANDS}) b ON b.name = s.brand
    JOIN ({MODELS}) m
      ON m.brand_id = b.id AND m.name = s.model AND m.gasoline_consumption IS NOT DISTINCT FROM s.gasoline_consumption
    JOIN ({COLORS}) k ON k.color = s.color
    JOIN (SELECT min(id) AS id, first_name, last_name, phone FROM ({CLIENTS}) GROUP BY ALL) c
      ON c.first_name = s.first_name AND c.last_name = s.last_name AND c.phone IS NOT DISTINCT FROM s.phone)"""

INVOICES = f"SELECT invoice_id AS id, car_id, color_id, client_id, price, discount, sale_date FROM {_KEYED_INVOICES}"

INVOICE_DETAILS = f"""
    SELECT invoice_id, brand, model, color, brand_country AS country, first_name, last_name, phone, price,
           discount, sale_date
    FROM {_KEYED_INVOICES} JOIN {_BRAND_COUNTRIES} USING (brand)"""

LOOKUP_CONFLICTS = f"""
    SELECT kind, key1, key2, count(*) AS n_matches FROM (
        SELECT 'client' AS kind, first_name AS key1, last_name AS key2 FROM ({CLIENTS})
        UNION ALL SELECT 'model', brand, model FROM {_SALES_WITH_CAR} GROUP BY brand, model, gasoline_consumption
        UNION ALL SELECT 'brand', brand, '' FROM {_SALES_WITH_CAR} GROUP BY brand, country)
    GROUP BY ALL HAVING count(*) > 1"""

CLIENT_IDENTITIES = f"""
    WITH RECURSIVE records AS (SELECT DISTINCT first_name, last_name, phone FROM {_SALES_WITH_BUYER} WHERE phone IS NOT NULL),
    links AS (SELECT a.phone, b.phone AS other FROM records a JOIN records b USING (first_name, last_name)),
    reach AS (
        SELECT phone, other FROM links
        UNION SELECT r.phone, l.other FROM reach r JOIN links l ON l.phone = r.other)
    SELECT first_name, last_name, phone, group_phone, count(*) OVER (PARTITION BY group_phone) AS group_size
    FROM records JOIN (SELECT phone, min(other) AS group_phone FROM reach GROUP BY phone) USING (phone)"""

SALES_VIOLATIONS = audit_sql(
    export_length="""SELECT count(*) FROM car_sales_raw
        WHERE length(auto) > 30 OR length(person_name) > 150 OR length(phone) > 25 OR length(brand_origin) > 50""",
    client_length=f"SELECT count(*) FROM {PARSED_SALES} WHERE length(first_name) > 50 OR length(last_name) > 100",
    car_length=f"""SELECT count(*) FROM {PARSED_SALES}
        WHERE length(color) > 30 OR length(country) > 32 OR length(brand) > 50 OR length(model) > 30""",
    invoice_not_null="SELECT count(*) FROM car_sales_raw WHERE auto IS NULL OR person_name IS NULL",
    discount_range="SELECT count(*) FROM car_sales_raw WHERE discount < 0 OR discount >= 100",
    sale_id_repeat="SELECT count(id) - count(DISTINCT id) FROM car_sales_raw",
)

MISSING_CONSUMPTION_SHARE = f"""
    SELECT count(DISTINCT model) AS n_models,
           count(DISTINCT model) FILTER (gasoline_consumption IS NULL) AS n_without,
           n_models / 100 * n_without AS pct, 100 * n_without / nullif(n_models, 0) AS pct_fixed
    FROM {_SALES_WITH_CAR}"""

BRAND_YEAR_PRICES = f"""
    SELECT brand AS brand_name, year(sale_date)::INT AS year, {mean("price", 9)} AS price_avg
    FROM (SELECT brand, sale_date, price FROM {INVOICED_SALES}
          UNION ALL
          SELECT brand, NULL, NULL FROM {_SALES_WITH_CAR}
          GROUP BY brand, model, gasoline_consumption HAVING count(person_name) = 0)
    GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_PRICES = f"""
    SELECT month(sale_date)::INT AS month, 2022 AS year, {mean("price", 9)} AS price_avg
    FROM {INVOICED_SALES} WHERE year(sale_date) = 2022 GROUP BY 1 ORDER BY 1"""

PURCHASES_BY_NAME = f"""
    SELECT first_name || ' ' || last_name AS person,
           string_agg(brand || ' ' || model, ', ' ORDER BY brand, model) AS cars
    FROM {INVOICED_SALES} GROUP BY 1 ORDER BY 1"""

ORIGIN_PRICE_RANGES = f"""
    SELECT brand_country AS brand_origin, max(legacy) AS price_max, min(legacy) AS price_min,
           max(fixed) AS price_max_fixed, min(fixed) AS price_min_fixed
    FROM (SELECT brand, {ratio_sql("price * 100", "100 - discount::INT // 100")} AS legacy,
                 {ratio_sql("price * 100", "100 - discount::INT")} AS fixed
          FROM {INVOICED_SALES})
    JOIN {_BRAND_COUNTRIES} USING (brand) WHERE brand_country IS NOT NULL GROUP BY 1 ORDER BY 1"""

CLIENTS_WITH_PREFIX = (
    f"SELECT count(*) AS n_clients FROM ({CLIENTS}) WHERE starts_with(phone, '+1')"
)


def _unpivot_report_sql(
    report_name: str,
    query: str,
    *measures: str,
    subject="NULL",
    year="NULL",
    month="NULL",
) -> str:
    label_columns = (
        f"{subject}::VARCHAR AS subject, {year}::INT AS year, {month}::INT AS month"
    )
    number_template, text_template = (
        ("NULL", "{}") if measures == ("cars",) else ("{}", "NULL")
    )
    return unpivot_measures_sql(
        report_name,
        query,
        label_columns,
        f"{number_template}::DOUBLE AS number_value, {text_template}::VARCHAR AS text_value",
        *measures,
    )


_PRICE_RANGE_COLUMNS = "price_max", "price_min", "price_max_fixed", "price_min_fixed"

REPORT_MEASURES = " UNION ALL ".join(
    [
        _unpivot_report_sql(
            "car_null_consumption_pct",
            MISSING_CONSUMPTION_SHARE,
            "n_models",
            "n_without",
            "pct",
            "pct_fixed",
        ),
        _unpivot_report_sql(
            "car_brand_year_price",
            BRAND_YEAR_PRICES,
            "price_avg",
            subject="brand_name",
            year="year",
        ),
        _unpivot_report_sql(
            "car_monthly_price", MONTHLY_PRICES, "price_avg", year="year", month="month"
        ),
        _unpivot_report_sql(
            "car_client_purchases", PURCHASES_BY_NAME, "cars", subject="person"
        ),
        _unpivot_report_sql(
            "car_origin_price_range",
            ORIGIN_PRICE_RANGES,
            *_PRICE_RANGE_COLUMNS,
            subject="brand_origin",
        ),
        _unpivot_report_sql("car_clients_by_prefix", CLIENTS_WITH_PREFIX, "n_clients"),
    ]
)
