"""Publish a set of reports in a single commit and read them back as one long-format table of measures."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import run_in_parallel
from tallyhouse.sources.warehouse import Warehouse


def publish_reports(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute reports in parallel and publish them in a single commit, overwriting each report's own directory."""
    with warehouse.commit() as commit:

        def write_report(name: str) -> None:
            commit.replace(name, reports[name]())

        run_in_parallel(
            warehouse.spark, *(partial(write_report, name) for name in reports)
        )


def unpivot_reports(
    warehouse: Warehouse, names: list[str], id_aliases: Mapping[str, str]
) -> DataFrame:
    """Unpivot stored reports to one row per ``report``, input row and ``measure``.

    Each value goes in ``number_value`` or ``text_value``, depending on its type. ``id_aliases`` maps identifier
    columns to their shared output names. All other columns are treated as measures.
    """

    def unpivot_report(name: str) -> DataFrame:
        report = warehouse.read(name)
        measures = [
            F.struct(
                F.lit(column).alias("measure"),
                (F.lit(None) if dtype == "string" else F.col(column))
                .cast("double")
                .alias("number_value"),
                (F.col(column) if dtype == "string" else F.lit(None))
                .cast("string")
                .alias("text_value"),
            )
            for column, dtype in report.dtypes
            if column not in id_aliases
        ]
        id_columns = (
            F.col(column).alias(id_aliases[column])
            for column in report.columns
            if column in id_aliases
        )
        return report.select(
            F.lit(name).alias("report"), *id_columns, F.inline(F.array(*measures))
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(unpivot_report, names),
    )
