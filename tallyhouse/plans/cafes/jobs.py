"""Cafe chain jobs. Jobs that write tables publish them to ``output_dir``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import require
from tallyhouse.plans.cafes import forecast, geography, menus, quality, reports, tables
from tallyhouse.plans.report_sets import publish_reports, unpivot_reports
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import input_fingerprint, read_input
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Commit, Warehouse, publish_table

logger = logging.getLogger(__name__)

# The year excluded from the yearly summary, and the menu category for pizzas.
INCOMPLETE_YEAR = 2023
PIZZA_CATEGORY = "Пицца"


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cafe_reports")


def _load_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.build_venues(_read_reports(spark, data_dir))


def _write_managers(commit: Commit, raw: DataFrame) -> DataFrame:
    managers = materialize(tables.get_distinct_managers(raw))
    commit.replace("managers", tables.flag_shared_phones(managers))
    return managers


def _write_sales(commit: Commit, raw: DataFrame, venues: DataFrame) -> DataFrame:
    daily_checks = materialize(tables.build_daily_venue_checks(raw, venues))
    commit.replace("sales", tables.build_sales(daily_checks))
    commit.replace("rejected_checks", quality.find_rejected_checks(raw, daily_checks))
    return commit.read("sales")


def _write_tenure(
    commit: Commit, raw: DataFrame, venues: DataFrame, managers: DataFrame
) -> None:
    commit.replace("tenure", tables.build_tenure(raw, venues, managers))
    require(
        *quality.build_entity_checks(venues, managers),
        *quality.build_tenure_checks(commit.read("tenure"), venues, managers),
    )


def _build_chain_tables(warehouse: Warehouse, data_dir: str, skip_year: int) -> None:
    raw = _read_reports(warehouse.spark, data_dir)

    def write_tables(commit: Commit) -> None:
        commit.replace("venues", tables.build_venues(raw))
        commit.replace("rejected_reports", quality.find_invalid_reports(raw))
        managers = _write_managers(commit, raw)
        venues = commit.read("venues")

        def write_sales_tables() -> None:
            sales = _write_sales(commit, raw, venues)
            commit.replace(
                "yearly_checks",
                reports.compute_yearly_check_change(sales, venues, skip_year),
            )
            require(*quality.build_sales_checks(sales, venues))

        run_in_parallel(
            warehouse.spark,
            write_sales_tables,
            lambda: _write_tenure(commit, raw, venues, managers),
        )

    idempotency_token = f"{input_fingerprint(warehouse.spark, data_dir, 'cafe_reports')}; without {skip_year}"
    warehouse.run_step("tables", idempotency_token, write_tables)


def cafe_chain_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_year: int = INCOMPLETE_YEAR,
) -> DataFrame:
    """Build the venue, manager, tenure, sales and yearly tables, and return an overview of each venue.

    The tables are committed atomically, and only if all key constraints pass. Rerunning on the same input is a no-op.
    """
    warehouse = Warehouse(spark, output_dir)
    _build_chain_tables(warehouse, data_dir, skip_year)
    return reports.build_venue_overview(
        *map(warehouse.read, ("venues", "tenure", "sales", "yearly_checks"))
    )


def publish_chain_reports(
    chain_warehouse: Warehouse,
    districts: DataFrame,
    output_dir: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Publish the seven reports from the chain's tables, each to its own directory, and return one row per measure."""
    venues, tenure, sales = map(chain_warehouse.read, ("venues", "tenure", "sales"))
    yearly_checks = reports.compute_yearly_check_change(sales, venues, INCOMPLETE_YEAR)
    priciest_dishes = menus.find_most_expensive_dishes(
        venues, "pizzeria", PIZZA_CATEGORY
    )
    report_builders = {
        "cafe_top_by_check": lambda: reports.rank_venues_by_check(sales, venues, k),
        "cafe_yearly_check_change": lambda: yearly_checks.drop("restaurant_uuid"),
        "cafe_manager_turnover": lambda: reports.rank_by_manager_count(
            tenure, F.count("*"), k
        ),
        "cafe_largest_menu": lambda: menus.find_largest_menus(
            venues, "pizzeria", PIZZA_CATEGORY
        ),
        "cafe_priciest_dish": lambda: priciest_dishes.withColumnRenamed(
            "dish", "pizza_name"
        ),
        "cafe_closest_pair": lambda: geography.find_closest_competitor_pair(venues),
        "cafe_district_extremes": lambda: geography.find_district_extremes(
            geography.assign_venue_districts(venues, districts)
        ),
    }
    warehouse = Warehouse(chain_warehouse.spark, output_dir)
    publish_reports(warehouse, report_builders)
    label_columns = {
        **dict.fromkeys(["name", "name1", "district_name"], "subject"),
        **dict.fromkeys(["pizza_name", "name2"], "detail"),
        **{name: name for name in ("cafe_type", "year", "category")},
    }
    measures = unpivot_reports(
        warehouse, list(report_builders), label_columns
    ).withColumnRenamed("number_value", "value")
    return measures.select(
        "report", "subject", "detail", "cafe_type", "year", "measure", "value"
    )


def cafe_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the chain's tables unless they are up to date, then publish all seven reports to the same warehouse."""
    warehouse = Warehouse(spark, output_dir)
    _build_chain_tables(warehouse, data_dir, INCOMPLETE_YEAR)
    return publish_chain_reports(
        warehouse, read_input(spark, data_dir, "cafe_districts"), warehouse.root
    )


def cafe_restaurants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the venues with their type, coordinates and menu, quarantining reports with an invalid type or menu."""
    raw = _read_reports(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        commit.replace("venues", tables.build_venues(raw))
        commit.replace("rejected_reports", quality.find_invalid_reports(raw))
    return warehouse.read("venues")


def cafe_managers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the managers with normalized phone numbers, flagging numbers shared by multiple managers."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        _write_managers(commit, _read_reports(spark, data_dir))
    return warehouse.read("managers")


def cafe_manager_tenure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each manager's start date, end date and length of service at each venue."""
    raw = _read_reports(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        commit.replace("venues", tables.build_venues(raw))
        managers = _write_managers(commit, raw)
        venues = commit.read("venues")
        _write_tenure(commit, raw, venues, managers)
    return warehouse.read("tenure")


def cafe_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one check per venue and day, quarantining checks that have no date or are below that day's maximum."""
    raw = _read_reports(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    venues = materialize(tables.build_venues(raw).select("restaurant_uuid", "name"))
    with warehouse.commit() as commit:
        require(*quality.build_sales_checks(_write_sales(commit, raw, venues), venues))
    return warehouse.read("sales")


def cafe_yearly_check_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_year: int = INCOMPLETE_YEAR,
) -> DataFrame:
    """Write each venue's yearly mean check and its year-over-year change, overwriting the previous summary."""
    raw = _read_reports(spark, data_dir)
    summary = reports.compute_yearly_check_change(
        tables.aggregate_daily_checks(raw), tables.build_venues(raw), skip_year
    )
    return publish_table(summary, output_dir, "yearly_checks").drop("restaurant_uuid")


def cafe_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the venue and sales table constraints in the raw reports."""
    return quality.count_report_violations(_read_reports(spark, data_dir))


def cafe_top_by_check(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the top ``k`` venues of each type by mean check, keeping ties."""
    raw = _read_reports(spark, data_dir)
    return reports.rank_venues_by_check(
        tables.aggregate_daily_checks(raw), tables.build_venues(raw), k
    )


def cafe_manager_turnover(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the venues that have had the most managers."""
    raw = _read_reports(spark, data_dir)
    return reports.compute_manager_turnover(
        tables.compute_tenure_ranges(raw),
        tables.build_venues(raw),
        tables.get_distinct_managers(raw),
        k,
    )


def cafe_menu_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every venue's latest menu into rows of category, dish and price."""
    return menus.explode_menu_dishes(_load_venues(spark, data_dir))


def cafe_largest_menu(
    spark: SparkSession,
    data_dir: str,
    cafe_type: str = "pizzeria",
    category: str = PIZZA_CATEGORY,
) -> DataFrame:
    """Find the pizzerias with the most pizzas on their menu."""
    return menus.find_largest_menus(_load_venues(spark, data_dir), cafe_type, category)


def cafe_priciest_dish(
    spark: SparkSession,
    data_dir: str,
    cafe_type: str = "pizzeria",
    category: str = PIZZA_CATEGORY,
) -> DataFrame:
    """Find the most expensive pizza at each pizzeria."""
    priciest_dishes = menus.find_most_expensive_dishes(
        _load_venues(spark, data_dir), cafe_type, category
    )
    return priciest_dishes.withColumnRenamed("dish", "pizza_name")


def cafe_venue_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every venue to the districts that contain it, excluding district boundaries."""
    return geography.assign_venue_districts(
        _load_venues(spark, data_dir), read_input(spark, data_dir, "cafe_districts")
    )


def cafe_district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the districts with the most and the fewest venues."""
    return geography.find_district_extremes(cafe_venue_districts(spark, data_dir))


def cafe_district_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare districts by their number of venues and mean check, per venue type and year."""
    sales = tables.aggregate_daily_checks(_read_reports(spark, data_dir))
    return geography.aggregate_checks_by_district(
        cafe_venue_districts(spark, data_dir), sales
    )


def cafe_closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of venues of the same type, with their distance in metres."""
    return geography.find_closest_competitor_pair(_load_venues(spark, data_dir))


def cafe_nearest_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each venue's nearest neighbour of the same type, with no distance limit."""
    return geography.find_nearest_competitors(_load_venues(spark, data_dir))


def cafe_venue_clusters(
    spark: SparkSession, data_dir: str, radius: float = 100.0
) -> DataFrame:
    """Cluster venues of the same type into connected components, linking those at most ``radius`` metres apart."""
    return geography.cluster_competitors(_load_venues(spark, data_dir), radius)


def cafe_check_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Forecast every cafe's daily checks from ``cutoff`` onward, and write the forecast and its error metrics."""
    checks = materialize(
        tables.aggregate_daily_checks(_read_reports(spark, data_dir)).drop("disputed")
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        commit.replace("check_forecast", forecast.forecast_checks(checks, cutoff))
        commit.replace(
            "check_forecast_errors",
            forecast.evaluate_forecast(commit.read("check_forecast")),
        )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Mean absolute errors: %s",
            warehouse.read("check_forecast_errors").first().asDict(),
        )
    return warehouse.read("check_forecast").drop("baseline")
