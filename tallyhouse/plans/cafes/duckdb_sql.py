"""DuckDB SQL reference queries for the expected results of the cafe chain jobs."""

from tallyhouse.plans.duckdb_sql import audit_sql, mean, ratio_sql


def _uuid_sql(*parts: str) -> str:
    digest = f"sha256(to_json([{', '.join(parts)}])::VARCHAR)"
    groups = ", ".join(
        f"{digest}[{bounds}]" for bounds in ("1:8", "9:12", "13:15", "16:18", "19:30")
    )
    return f"printf('%s-%s-8%s-8%s-%s', {groups})"


_HAS_VALID_TYPE = "cafe_type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')"
_HAS_VALID_MENU = (
    "CASE WHEN json_valid(menu) THEN json_type(menu) = 'OBJECT' ELSE false END"
)

VENUES = f"""
    SELECT {_uuid_sql("'venue'", "cafe_name")} AS restaurant_uuid, cafe_name AS name, cafe_type, longitude, latitude, menu
    FROM (SELECT DISTINCT ON (cafe_name) cafe_name, cafe_type, longitude, latitude
          FROM cafe_reports WHERE {_HAS_VALID_TYPE}
          ORDER BY cafe_name, report_date DESC NULLS LAST, cafe_type, longitude, latitude)
    JOIN (SELECT cafe_name, first(menu ORDER BY report_date DESC NULLS LAST, menu) AS menu
          FROM cafe_reports WHERE {_HAS_VALID_MENU} GROUP BY cafe_name) USING (cafe_name)"""

MANAGERS = f"""
    SELECT {_uuid_sql("'manager'", "name", "phone")} AS manager_uuid, name, phone,
           count(phone) OVER (PARTITION BY phone) > 1 AS phone_shared
    FROM (SELECT DISTINCT manager AS name, '+7' || regexp_replace(manager_phone, '\\D', '', 'g')[2:] AS phone
          FROM cafe_reports)"""

TENURE = f"""
    SELECT restaurant_uuid, manager_uuid, cafe_name, manager, phone, min(report_date) AS start_date,
           max(report_date) AS end_date, date_diff('day', start_date, end_date)::VARCHAR AS experience
    FROM cafe_reports JOIN ({VENUES}) v ON v.name = cafe_name JOIN ({MANAGERS}) m ON m.name = manager
    GROUP BY 1, 2, 3, 4, 5"""

SALES = f"""
    SELECT report_date, restaurant_uuid, cafe_name, max(avg_check) AS avg_check
    FROM cafe_reports JOIN ({VENUES}) ON name = cafe_name WHERE report_date IS NOT NULL GROUP BY ALL"""

_SALES_WITH_VENUE_TYPE = (
    f"(SELECT * FROM ({SALES}) JOIN ({VENUES}) USING (restaurant_uuid))"
)

TOP_BY_CHECK = f"""
    SELECT name, cafe_type, {mean("s.avg_check", 6)} AS avg_check,
           (rank() OVER (PARTITION BY cafe_type
                ORDER BY sum(s.avg_check * 100)::HUGEINT * 10_000_000_000_000_000 // count(s.avg_check)
                DESC NULLS FIRST))::INT AS rank
    FROM {_SALES_WITH_VENUE_TYPE} s GROUP BY name, cafe_type QUALIFY rank <= 3"""

YEARLY_CHECK_CHANGE = f"""
    WITH years AS (
        SELECT year(report_date)::INT AS year, name, cafe_type, {mean("avg_check", 6)} AS avg_current
        FROM {_SALES_WITH_VENUE_TYPE} GROUP BY 1, 2, 3),
    paired AS (
        SELECT *, lag(avg_current) OVER (PARTITION BY name ORDER BY year) AS avg_previous
        FROM years WHERE year != 2023)
    SELECT *, {ratio_sql("(avg_current - avg_previous) * 100", "avg_previous", 12)} AS diff_to_prev_year FROM paired"""

VENUE_OVERVIEW = f"""
    WITH tenure AS ({TENURE}), sales AS ({SALES}), years AS ({YEARLY_CHECK_CHANGE})
    SELECT name, cafe_type, (SELECT count(*) FROM tenure t WHERE t.cafe_name = v.name) AS n_managers,
           count(report_date) AS n_days, (SELECT count(*) FROM years y WHERE y.name = v.name) AS n_years,
           min(report_date) AS first_date, max(report_date) AS last_date,
           sum(avg_check)::DECIMAL(18, 2) AS check_total
    FROM ({VENUES}) v LEFT JOIN sales ON cafe_name = name GROUP BY name, cafe_type"""

MANAGER_TURNOVER = f"""
    SELECT cafe_name AS name, count(*) AS n_managers FROM ({TENURE}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3"""

MENU_DISHES = f"""
    WITH categories AS (
        SELECT name, c.key AS category, last(c.value ORDER BY c.id) AS dishes
        FROM ({VENUES}), json_each(menu) c GROUP BY 1, 2),
    written AS (
        SELECT name, category, d.key AS dish, last(d.value ORDER BY d.id) ->> '$' AS price_text
        FROM categories, json_each(dishes) d WHERE json_type(dishes) = 'OBJECT' GROUP BY 1, 2, 3)
    SELECT name, category, dish,
           CASE WHEN regexp_full_match(price_text, '-?[0-9]{{1,9}}') THEN price_text::INT END AS price
    FROM written"""

_PIZZAS = f"""(
    SELECT d.* FROM ({MENU_DISHES}) d JOIN ({VENUES}) USING (name)
    WHERE cafe_type = 'pizzeria' AND category = 'Пицца')"""

LARGEST_MENUS = f"""
    SELECT name, count(*) AS n_dishes FROM {_PIZZAS} GROUP BY name QUALIFY n_dishes = max(n_dishes) OVER ()"""

MOST_EXPENSIVE_DISHES = f"""
    SELECT name, category, first(dish ORDER BY price DESC, dish) AS pizza_name, max(price) AS price
    FROM {_PIZZAS} WHERE price IS NOT NULL GROUP BY name, category"""

VENUE_DISTRICTS = f"""
    WITH shapes AS MATERIALIZED (
        SELECT row_number() OVER () AS shape, * FROM cafe_districts
        WHERE list_count(district_geom) = len(district_geom)
          AND len(list_filter(flatten(district_geom), lambda p: p.lon IS NULL OR p.lat IS NULL)) = 0),
    edges AS (
        SELECT shape, district_name, ring[i].lon AS x1, ring[i].lat AS y1,
               ring[i % len(ring) + 1].lon AS x2, ring[i % len(ring) + 1].lat AS y2
        FROM (SELECT *, generate_subscripts(ring, 1) AS i
              FROM (SELECT shape, district_name, unnest(district_geom) AS ring FROM shapes))),
    met AS (
        SELECT name, cafe_type, shape, district_name,
               (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side,
               side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2) AS touches,
               (y1 > latitude) != (y2 > latitude) AND (side > 0) = (y2 > y1) AS crosses
        FROM ({VENUES}) JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
        WHERE isfinite(longitude))
    SELECT name, cafe_type, district_name FROM met GROUP BY name, cafe_type, district_name, shape
    HAVING count_if(crosses) % 2 = 1 AND NOT bool_or(touches)"""

DISTRICT_EXTREMES = f"""
    SELECT district_name, count(*) AS n_venues FROM ({VENUE_DISTRICTS}) GROUP BY 1
    QUALIFY row_number() OVER (ORDER BY n_venues DESC, district_name) = 1
         OR row_number() OVER (ORDER BY n_venues, district_name) = 1
    ORDER BY n_venues DESC"""

DISTRICT_CHECKS = f"""
    SELECT district_name, cafe_type, year(report_date)::INT AS year, count(DISTINCT name) AS n_venues,
           count(*) AS n_days, {mean("s.avg_check", 6)} AS avg_check
    FROM (SELECT DISTINCT * FROM ({VENUE_DISTRICTS})) JOIN ({SALES}) s ON cafe_name = name GROUP BY 1, 2, 3"""

REPORT_VIOLATIONS = audit_sql(
    type_label=f"SELECT count(*) FROM cafe_reports WHERE NOT {_HAS_VALID_TYPE}",
    name_length="SELECT count(*) FROM cafe_reports WHERE length(cafe_name) > 50 OR length(manager) > 50",
    menu_json=f"SELECT count(menu) FROM cafe_reports WHERE NOT {_HAS_VALID_MENU}",
    sales_key_null="SELECT count(*) FROM cafe_reports WHERE cafe_name IS NULL OR report_date IS NULL",
    sales_key_repeat="""SELECT count(*) - count(DISTINCT (cafe_name, report_date)) FROM cafe_reports
        WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL""",
    venue_conflict="""SELECT count(cafe_name) FROM (SELECT cafe_name FROM cafe_reports
        GROUP BY 1 HAVING count(DISTINCT (cafe_type, longitude, latitude)) > 1)""",
    menu_missing="""SELECT count(cafe_name) FROM (SELECT cafe_name FROM cafe_reports
        GROUP BY 1 HAVING count(menu) = 0)""",
)
