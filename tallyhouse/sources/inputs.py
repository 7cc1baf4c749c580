"""Readers for input tables at ``<data_dir>/<table>.parquet``, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.scratch import measure


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Fingerprint the path, size and modification time of every file under ``paths``, without reading contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = measure(
        files_df,
        F.array(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ),
    )
    return f"{n_files} files with digest {digest}"


def input_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint of the input tables so that a rerun can detect changed input."""
    return fingerprint_paths(spark, *(input_path(data_dir, table) for table in tables))
