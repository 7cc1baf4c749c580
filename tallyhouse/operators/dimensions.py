"""Helpers for loading keyed tables: dimensions, schema conformance, defaults, key conflicts and surrogate key lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import has_any_null
from tallyhouse.operators.numbering import add_global_row_number
from tallyhouse.operators.ranking import ascending, first_per_key
from tallyhouse.operators.skew import null_safe_join


def extract_dimension(df: DataFrame) -> DataFrame:
    """Deduplicate the rows and assign a surrogate ``id`` starting at 1, ordered by all columns."""
    return add_global_row_number(df.distinct(), ascending(*df.columns))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema. A value that does not fit its type fails the job."""
    return df.to(StructType.fromDDL(schema))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column missing from ``df`` with its default value. Explicit nulls are preserved."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def drop_key_conflicts(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    existing_df: DataFrame | None = None,
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row of each key that is not already in ``existing_df``.

    As with a SQL unique constraint, a key that contains a null never conflicts. Passing the ``nullable`` key
    columns avoids computing the others just for the null check.
    """
    has_null = has_any_null(*(nullable or key))
    deduplicated = first_per_key(df.where(~has_null), key, order_by)
    if existing_df is not None:
        deduplicated = deduplicated.join(existing_df, list(key), "left_anti")
    return deduplicated.unionByName(df.where(has_null))


def lookup_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    output_col: str,
    strict: bool = True,
) -> DataFrame:
    """Add the ``id`` of the dimension row that matches on ``key`` as ``output_col``, preserving the row count.

    The join is null-safe, and unmatched rows get null. Multiple matches fail the job if ``strict``, and
    otherwise resolve to the smallest id.
    """
    lookup = dimension.groupBy(*key).agg(
        F.min("id").alias(output_col), F.count("*").alias("_matches")
    )
    joined = null_safe_join(df, lookup, key, "left")
    if strict:
        ambiguity_error = F.raise_error(
            F.concat(F.lit(f"Ambiguous {output_col} for "), F.to_json(F.struct(*key)))
        )
        joined = joined.withColumn(
            output_col,
            F.when(F.col("_matches") > 1, ambiguity_error).otherwise(F.col(output_col)),
        )
    return joined.drop("_matches")
