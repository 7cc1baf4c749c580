"""Read and write CSV with a header, unquoted ``null`` for missing values, and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.dates import parse_iso_date

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": "null",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, one file per partition."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def _cast_field(field: StructField) -> Column:
    """Strictly cast a string column to its declared type. Spark would parse ``7,5`` as 75 and ``2022`` as a date."""
    raw, data_type = F.col(field.name), field.dataType
    if isinstance(data_type, StringType):
        return raw
    if isinstance(data_type, DateType):
        parsed = parse_iso_date(raw)
    elif isinstance(data_type, DecimalType):
        parsed = F.when(
            raw.rlike(rf"\A[-+]?\d+(?:\.\d{{0,{data_type.scale}}}0*)?\z"),
            raw.try_cast(data_type),
        )
    elif isinstance(data_type, IntegralType):
        parsed = F.when(raw.rlike(r"\A[-+]?\d+\z"), raw.try_cast(data_type))
    else:
        raise TypeError(
            f"There is no strict CSV notation for {data_type.simpleString()}"
        )
    error_message = F.concat(
        F.lit(f"A value does not fit {field.simpleString()}: "), raw
    )
    return F.when(
        raw.isNotNull(), F.coalesce(parsed, F.raise_error(error_message))
    ).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV into typed columns. A header or record that does not match ``schema`` fails the job.

    Quoted values may contain line breaks, so files are not splittable: supply large exports as multiple files.
    The literal string ``null`` is read as a missing value.
    """
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    target_schema = StructType.fromDDL(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    return (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
        .select(*map(_cast_field, target_schema))
    )
