"""Geospatial reports on venues: district assignment and proximity to competitors of the same type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import geodesy
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.operators.containment import point_in_polygon_join
from tallyhouse.operators.neighbours import find_closest_pair, find_nearest_neighbours
from tallyhouse.operators.proximity import cluster_by_proximity
from tallyhouse.operators.ranking import get_max_and_min_rows
from tallyhouse.sources.scratch import materialize


def assign_venue_districts(venues: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per venue and district polygon that contains it."""
    joined_df = point_in_polygon_join(
        venues, "longitude", "latitude", districts, "district_geom"
    )
    return joined_df.select("name", "cafe_type", "district_name")


def find_district_extremes(venue_districts: DataFrame) -> DataFrame:
    """Find the district names with the most and the fewest venues, excluding districts with none."""
    counts = venue_districts.groupBy("district_name").agg(
        F.count("*").alias("n_venues")
    )
    return get_max_and_min_rows(counts, "n_venues", "district_name")


def aggregate_checks_by_district(
    venue_districts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the venue count, sales day count and mean check per district name, venue type and year."""
    yearly_sales = sales.groupBy(
        F.col("cafe_name").alias("name"), F.year("report_date").alias("year")
    ).agg(
        F.count("*").alias("n_days"),
        F.sum("avg_check").alias("total"),
        F.count("avg_check").alias("n_checks"),
    )
    return (
        yearly_sales.join(venue_districts.distinct(), "name")
        .groupBy("district_name", "cafe_type", "year")
        .agg(
            F.count("*").alias("n_venues"),
            F.sum("n_days").alias("n_days"),
            rounded_ratio(F.sum("total"), F.sum("n_checks"), precision=6).alias(
                "avg_check"
            ),
        )
    )


def _get_valid_points(venues: DataFrame) -> DataFrame:
    """Return the venues with valid coordinates, in the schema that the distance operators expect."""
    return venues.where(geodesy.is_valid_coordinate("longitude", "latitude")).select(
        F.col("name").alias("id"),
        F.col("cafe_type").alias("group"),
        geodesy.to_ecef("longitude", "latitude").alias("position"),
    )


def find_closest_competitor_pair(venues: DataFrame) -> DataFrame:
    """Find the closest pair of venues of the same type, with their distance in metres."""
    return find_closest_pair(_get_valid_points(venues)).toDF(
        "name1", "name2", "cafe_type", "distance"
    )


def find_nearest_competitors(venues: DataFrame) -> DataFrame:
    """Find each venue's nearest neighbour of the same type, with the distance in metres."""
    return find_nearest_neighbours(materialize(_get_valid_points(venues))).toDF(
        "name", "cafe_type", "rival", "distance"
    )


def cluster_competitors(venues: DataFrame, radius: float) -> DataFrame:
    """Cluster venues of the same type by proximity, labelling each cluster with its lexicographically first name."""
    return cluster_by_proximity(_get_valid_points(venues), radius).toDF(
        "name", "cafe_type", "cluster", "cluster_size"
    )
