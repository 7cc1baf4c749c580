"""A directory of Parquet output tables with atomic multi-table commits.

Each table is a plain Parquet directory, ``<root>/<table>``, containing only its current rows. Spark stages new rows
under ``_drafts``. A small JSON manifest, written last, lists the renames that publish the staged files and move
replaced files to ``_retired``. A job that fails before writing its manifest publishes nothing; if it fails afterward,
its renames are completed the next time the warehouse is opened. Stored rows are never deleted. Only one job may
write at a time.
"""

import json
import logging
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20

_MAX_CONCURRENT_WRITES = 8

Rewrite = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in the manifest."""

    schema: dict
    partition_by: str | None

    def read(
        self,
        spark: SparkSession,
        base_path: str,
        relative_paths: list[str] | None = None,
    ) -> DataFrame:
        """Read ``base_path`` with this table's schema, optionally restricted to ``relative_paths``."""
        schema = StructType.fromJson(self.schema)
        paths = (
            [base_path]
            if relative_paths is None
            else [f"{base_path}/{name}" for name in relative_paths]
        )
        if not paths:
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def file_sizes(self, spark: SparkSession, base_path: str) -> dict[str, int]:
        return files.list_file_sizes(
            spark, base_path, "*=*/part-*" if self.partition_by else "part-*"
        )


@dataclass(frozen=True)
class _Manifest:
    """A snapshot of the warehouse after a commit, with the root-relative renames that publish it."""

    version: int
    owner: str | None
    marks: dict[str, str]
    tables: dict[str, _TableEntry]
    renames: list[tuple[str, str]]

    @classmethod
    def parse(cls, text: str) -> "_Manifest":
        fields = json.loads(text)
        tables = {
            name: _TableEntry(**table) for name, table in fields.pop("tables").items()
        }
        return cls(**fields, tables=tables)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


class Warehouse:
    """The published tables under ``root``. If ``root`` is omitted, a new warehouse in the scratch directory.

    A job that keeps state between runs in its tables sets ``owner``, which prevents other jobs from writing there.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, owner: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self._owner = owner
        latest_manifest = files.find_last_matching_name(
            spark, f"{self.root}/_manifests/*.json"
        )
        if latest_manifest is None:
            self._manifest = _Manifest(
                version=0, owner=owner, marks={}, tables={}, renames=[]
            )
        else:
            self._manifest = _Manifest.parse(
                files.read_text(spark, f"{self.root}/_manifests/{latest_manifest}")
            )
            self._finish_renames()

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest.tables)

    @property
    def marks(self) -> Mapping[str, str]:
        """Key-value metadata recorded by commits, such as the token of each step's last completed run."""
        return self._manifest.marks

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows. The DataFrame is valid until a later commit replaces its files."""
        return self._table(name).read(self.spark, f"{self.root}/{name}")

    def create_views(self) -> None:
        """Register every table as a Spark SQL temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def files(self, name: str) -> list[str]:
        """List a table's current Parquet files, relative to its directory."""
        return sorted(self._table(name).file_sizes(self.spark, f"{self.root}/{name}"))

    def unused_folders(self, name: str = "*") -> list[str]:
        """List the retired or unpublished directories of one table, or of all, for a retention job to reclaim."""
        return [
            f"{self.root}/{path}"
            for path in files.list_file_sizes(
                self.spark, self.root, f"_{{drafts,retired}}/*/{name}"
            )
        ]

    def compact(self, name: str, rewrite: Rewrite | None = None) -> None:
        """Compact the small files left by appends within each partition. Larger files are not rewritten.

        ``rewrite`` may sort the rows, or reduce them in a way that is valid for any subset of the table.
        """
        table = self._table(name)
        sizes = table.file_sizes(self.spark, f"{self.root}/{name}")
        small_files = [path for path, size in sizes.items() if size < SMALL_FILE_BYTES]
        partition_counts = Counter(map(posixpath.dirname, small_files))
        if files_to_compact := [
            path
            for path in small_files
            if partition_counts[posixpath.dirname(path)] > 1
        ]:
            df = table.read(self.spark, f"{self.root}/{name}", files_to_compact)
            compacted = (
                rewrite(df)
                if rewrite
                else df.hint("rebalance", *filter(None, [table.partition_by]))
            )
            with self._publishing({}) as commit:
                commit.replace_files(name, compacted, files_to_compact)

    def commit(
        self, marks: Mapping[str, str] | None = None
    ) -> AbstractContextManager["Commit"]:
        """Atomically publish the ``with`` block's writes and ``marks`` on exit. Publish nothing if it raises."""
        if self._owner != self._manifest.owner:
            raise ValueError(
                f"{self.root} holds the tables of {self._manifest.owner or 'other jobs'}"
            )
        return self._publishing(marks or {})

    def run_step(
        self, step: str, token: str, write_fn: Callable[["Commit"], None]
    ) -> None:
        """Run ``write_fn`` in a commit, unless the step last completed with the same ``token``.

        The token identifies the step's input, so a restarted job skips completed steps and retries are idempotent.
        """
        if self.marks.get(step) == token:
            logger.info(
                "Skipping the step %r, which is already done for %s", step, token
            )
            return
        with self.commit({step: token}) as commit:
            write_fn(commit)

    def _table(self, name: str) -> _TableEntry:
        if name not in self._manifest.tables:
            raise KeyError(f"No table {name!r} has been published in {self.root}")
        return self._manifest.tables[name]

    @contextmanager
    def _publishing(self, marks: Mapping[str, str]) -> Iterator["Commit"]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            commit = Commit(self, self._manifest, pool)
            commit.marks.update(marks)
            try:
                yield commit
                manifest = commit.finish()
            finally:
                commit.cancel()
        path = f"{self.root}/_manifests/{manifest.version:010}.json"
        files.create_text_atomically(self.spark, path, json.dumps(asdict(manifest)))
        self._manifest = manifest
        self._finish_renames()
        commit.remove_emptied_drafts()
        logger.info("Published version %d of %s", manifest.version, self.root)

    def _finish_renames(self) -> None:
        """Apply pending renames in order. The last source path is never reused, so its absence means all are done."""
        renames = [
            (f"{self.root}/{source}", f"{self.root}/{target}")
            for source, target in self._manifest.renames
        ]
        if renames and files.exists(self.spark, renames[-1][0]):
            for source, target in renames:
                files.rename_once(self.spark, source, target)


@dataclass
class _TableChange:
    """A commit's pending changes to one table: its staged writes and the existing files they replace."""

    drafts: dict[str, Future] = field(default_factory=dict)
    replaces_all: bool = False
    replaces_partitions: bool = False
    replaced_files: set[str] = field(default_factory=set)


class Commit:
    """Writes published atomically along with ``marks``. Each write starts immediately and runs in the background."""

    def __init__(
        self, warehouse: Warehouse, previous: _Manifest, pool: ThreadPoolExecutor
    ):
        self.version = previous.version + 1
        self.marks = dict(previous.marks)
        self._spark = warehouse.spark
        self._root = warehouse.root
        self._previous = previous
        self._published = dict(previous.tables)
        self._tables = dict(previous.tables)
        self._pool = pool
        self._id = f"commit-{uuid.uuid4().hex}"
        self._changes: dict[str, _TableChange] = {}

    def before(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return the table as of the start of this commit, or ``default`` if it did not exist."""
        if name not in self._published:
            return default
        return self._published[name].read(self._spark, f"{self._root}/{name}")

    def start_over(self, *names: str) -> None:
        """Drop the named tables, or all tables, in this commit so that they can be rebuilt from scratch."""
        for name in names or list(self._published):
            self._published.pop(name, None)
            self._tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or overwrite the table with ``df``."""
        if name not in self._previous.tables and files.exists(
            self._spark, f"{self._root}/{name}"
        ):
            raise FileExistsError(
                f"{self._root}/{name} is not a table of this warehouse"
            )
        self._tables[name] = _TableEntry(
            df.schema.toNullable().jsonValue(), partition_by
        )
        self._changes[name] = _TableChange(replaces_all=True)
        self._start(name, df)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append ``df``, cast to the table's schema, without rewriting existing files. Create the table if needed."""
        if name in self._tables:
            self._start(name, df)
        else:
            self.replace(name, df, partition_by)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.append(name, df, partition_by)
        self._changes[name].replaces_partitions = True

    def replace_files(self, name: str, df: DataFrame, file_paths: list[str]) -> None:
        """Replace the given files of a table with ``df``."""
        self._start(name, df)
        self._changes[name].replaced_files.update(file_paths)

    def start_from(self, name: str, initial_df: DataFrame) -> DataFrame:
        """Return the table as of the start of this commit, seeding it with ``initial_df`` on first use."""
        if name not in self._tables:
            self.replace(name, initial_df)
        return self.before(name, default=initial_df)

    def read(self, name: str) -> DataFrame:
        """Wait for the table's pending writes and return it as it will be published. Valid until the commit ends."""
        table = self._tables[name]
        change = self._changes.get(name, _TableChange())
        dfs = [
            table.read(self._spark, f"{self._root}/{staging_dir}")
            for staging_dir in self._written(name)
        ]
        if not change.replaces_all:
            retained_files = table.file_sizes(
                self._spark, f"{self._root}/{name}"
            ).keys() - self._replaced_files(name)
            dfs.append(
                table.read(self._spark, f"{self._root}/{name}", sorted(retained_files))
            )
        return reduce(DataFrame.union, dfs)

    def withhold_partition(self, name: str, partition_value: int) -> DataFrame:
        """Exclude one partition of a table's only staged write from publication and return its rows.

        This lets a single pass over a large input both load a table and quarantine the rows that don't belong in it.
        """
        table, (staging_dir,) = self._tables[name], self._written(name)
        staging_path = f"{self._root}/{staging_dir}"
        withheld_path = f"{self._root}/{staging_dir}-withheld"
        partitions = list(
            files.list_file_sizes(
                self._spark, staging_path, f"{table.partition_by}={partition_value}"
            )
        )
        for partition in partitions:
            files.rename_once(
                self._spark,
                f"{staging_path}/{partition}",
                f"{withheld_path}/{partition}",
            )
        return table.read(self._spark, withheld_path, partitions)

    def finish(self) -> _Manifest:
        """Wait for all writes and return the next manifest."""
        tables_to_retire, paths_to_retire, publish_renames = (
            sorted(self._previous.tables.keys() - self._tables.keys()),
            [],
            [],
        )
        for name, change in self._changes.items():
            staging_dirs = self._written(name)
            if not change.replaces_all:
                paths_to_retire += [
                    f"{name}/{path}" for path in sorted(self._replaced_files(name))
                ]
            else:
                tables_to_retire.append(name)
                publish_renames.append((staging_dirs.pop(0), name))
            for staging_dir in staging_dirs:
                paths = self._tables[name].file_sizes(
                    self._spark, f"{self._root}/{staging_dir}"
                )
                publish_renames += [
                    (f"{staging_dir}/{path}", f"{name}/{path}") for path in paths
                ]
        paths_to_retire += [
            name
            for name in tables_to_retire
            if files.exists(self._spark, f"{self._root}/{name}")
        ]
        renames = [
            (path, f"_retired/{self.version:010}/{path}") for path in paths_to_retire
        ] + publish_renames
        return _Manifest(
            self.version, self._previous.owner, self.marks, self._tables, renames
        )

    def cancel(self) -> None:
        """Cancel in-flight writes so that a failed job does not wait for them."""
        futures = [
            future
            for change in self._changes.values()
            for future in change.drafts.values()
        ]
        while wait(futures, timeout=0.2).not_done:
            self._spark.sparkContext.cancelJobsWithTag(self._id)

    def remove_emptied_drafts(self) -> None:
        """Delete this commit's staging directory once its files are published."""
        files.remove(self._spark, f"{self._root}/_drafts/{self._id}")

    def _start(self, name: str, df: DataFrame) -> None:
        spark, table = self._spark, self._tables[name]
        schema = StructType.fromJson(table.schema)
        if set(df.columns) != set(schema.names):
            raise ValueError(
                f"Table {name!r} has the columns {schema.names}, not {df.columns}"
            )
        staging_dir = f"_drafts/{self._id}/{name}/{uuid.uuid4().hex}"

        def write() -> None:
            spark.sparkContext.addJobTag(self._id)
            df.to(schema).write.parquet(
                f"{self._root}/{staging_dir}", partitionBy=table.partition_by
            )

        future = self._pool.submit(inheritable_thread_target(spark)(write))
        self._changes.setdefault(name, _TableChange()).drafts[staging_dir] = future

    def _written(self, name: str) -> list[str]:
        """Wait for a table's staged writes to succeed and return their directories."""
        staged_writes = self._changes.get(name, _TableChange()).drafts
        for future in staged_writes.values():
            future.result()
        return list(staged_writes)

    def _replaced_files(self, name: str) -> set[str]:
        table = self._tables[name]
        change = self._changes.get(name, _TableChange())
        if not change.replaces_partitions:
            return change.replaced_files
        staged_files = (
            table.file_sizes(self._spark, f"{self._root}/{staging_dir}")
            for staging_dir in self._written(name)
        )
        partitions = {
            posixpath.dirname(path) for paths in staged_files for path in paths
        }
        existing_files = (
            files.list_file_sizes(
                self._spark, f"{self._root}/{name}", f"{partition}/part-*"
            )
            for partition in partitions
        )
        return change.replaced_files.union(*existing_files)


def publish_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish a single table, overwriting any previous version, and read it back."""
    warehouse = Warehouse(df.sparkSession, output_dir)
    with warehouse.commit() as commit:
        commit.replace(name, df, partition_by)
    return warehouse.read(name)


def count_table_rows(
    warehouse: Warehouse, names: list[str], name_column: str
) -> DataFrame:
    """Return one row per table, with its name in ``name_column`` and its row count in ``n_rows``."""
    n_rows = F.count("*").alias("n_rows")
    return reduce(
        DataFrame.union,
        (
            warehouse.read(name).select(F.lit(name).alias(name_column), n_rows)
            for name in names
        ),
    )
