"""Modelled tables stored as plain Parquet and updated with the write-audit-publish pattern.

An in-place Parquet overwrite loses data if the job fails midway, cannot read the partition it
replaces, and leaves partial writes indistinguishable from complete ones. Instead, rows are staged
and validated in a separate directory. They become visible only when a small version file that
references that directory is committed::

    users_cumulated/data/write=5f0c.../snapshot_date=2023-01-30/part-....parquet
    users_cumulated/versions/0000000007.json

Files from earlier runs are never deleted; `Table.unreferenced` lists what a retention job can
remove. A table supports one writer at a time and any number of concurrent readers.
"""

import json
import logging
import re
import time
from bisect import bisect_left
from collections.abc import Hashable, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallyfold.operators.merge import replace_rows
from tallyfold.operators.quality import tag_key_problems
from tallyfold.runtime.files import Folder, FolderStats, resolve_hadoop_path
from tallyfold.runtime.scratch import new_scratch_path
from tallyfold.sources.coverage import Coverage
from tallyfold.sources.raw import SchemaMismatchError
from tallyfold.sources.spec import TableSpec

log = logging.getLogger(__name__)

# A partition column's value, or a tuple of values for multiple partition columns.
Partition = Hashable
# Partition name -> its directory, or None for a committed partition that is empty.
Layout = dict[str, str | None]

_PARSERS = {"date": date.fromisoformat, "int": int, "bigint": int}


class MissingTableError(LookupError):
    """Raised when a required table or partition does not exist."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to disk but not yet published. `guarded` means they were validated on write."""

    rows: DataFrame
    layout: Layout
    guarded: bool


@dataclass(frozen=True)
class _VersionMetadata:
    """The contents of a version file. If `columns` is None, the table does not exist."""

    number: int = 0
    columns: str | None = None
    layout: Layout = field(default_factory=dict)
    covers: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table. All state is in files, so any process can resume another's work.

    Writes preserve the table's coverage unless `covers` is given. Input that is `clustered`
    (already partitioned by entity) is validated during the write, as are all SCD Type 2 ranges.
    Other input is validated after the write, which shuffles only the key columns.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._own_writes: list[str] = []

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self._latest().columns is not None

    def coverage(self) -> Coverage:
        """Return the range of source data loaded into the table."""
        return Coverage.decode(self._latest().covers)

    def partitions(self) -> list[Partition]:
        """Return the committed partitions in ascending order."""
        return sorted(map(self._partition, self._current().layout))

    def footprint(self, partition: Partition) -> FolderStats:
        """Return a partition's size, file count and modification time."""
        folder = self._current().layout.get(self._name(partition))
        return self.folder.footprint(folder) if folder else FolderStats()

    def missing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the subset of `partitions` that has not been committed."""
        layout = self._current().layout
        return [
            partition for partition in partitions if self._name(partition) not in layout
        ]

    def holds(self, partition: Partition) -> bool:
        """Return whether `partition` has been committed, even if it is empty."""
        return not self.missing([partition])

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read all or the given partitions at the current version, isolated from later writes."""
        layout = self._existing(self._current()).layout
        names = (
            layout if partitions is None else dict.fromkeys(map(self._name, partitions))
        )
        return self._scan(layout.get(name) for name in names)

    def snapshot(self, partition: Partition) -> DataFrame:
        """Read a required partition, such as the previous day's snapshot; raise if missing."""
        if not self.holds(partition):
            raise MissingTableError(f"{self.spec.name} lacks {self._name(partition)}")
        return self.read([partition])

    def newest(self) -> DataFrame:
        """Read the latest committed partition of a date-partitioned table."""
        layout = self._existing(self._current()).layout
        return self._scan(layout[name] for name in sorted(layout)[-1:])

    def unreferenced(self, min_age: timedelta = timedelta(days=7)) -> list[str]:
        """List directories of superseded, rejected or incomplete writes that are safe to delete.

        Directories written or referenced by the table within `min_age` are excluded. Set `min_age`
        to more than the longest job runtime.
        """
        cutoff = time.time() - min_age.total_seconds()
        version = self._latest()
        referenced = set(version.layout.values())
        while (
            version.number
            and self.folder.modified(_version_file_path(version.number)) > cutoff
        ):
            version = self._version(version.number - 1)
            referenced |= set(version.layout.values())
        orphaned = (name for name in self._folders("*") if name not in referenced)
        expired = (
            name for name in orphaned if self.folder.footprint(name).modified <= cutoff
        )
        return [f"{self.folder.path}/{name}" for name in expired]

    def discard_own_leftovers(self) -> None:
        """Delete directories written by this instance that the latest version does not use."""
        referenced = set(self._latest().layout.values())
        for write_id in self._own_writes:
            for name in set(self._folders(write_id)) - referenced:
                fs, hadoop_path = resolve_hadoop_path(
                    self.spark, f"{self.folder.path}/{name}"
                )
                fs.delete(hadoop_path, True)

    def replace(
        self, df: DataFrame, covers: Coverage | None = None, clustered: bool = False
    ) -> None:
        """Overwrite the entire table with `df`."""
        self.publish(self.stage(df, clustered), covers)

    def write_snapshot(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        covers: Coverage | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite `partitions` (by default, those present in `df`) and keep all others.

        A listed partition with no rows in `df` becomes empty.
        """
        base = self._current()
        staged = self.stage(df, clustered)
        names = staged.layout if partitions is None else map(self._name, partitions)
        cleared = dict.fromkeys(names)
        extra = sorted(staged.layout.keys() - cleared.keys())
        if extra:
            raise ValueError(
                f"{self.spec.name}: rows outside the replaced partitions: {extra}"
            )
        self._publish(staged, base, base.layout | cleared, covers)

    def merge(self, df: DataFrame, covers: Coverage | None = None) -> None:
        """Upsert `df` by key, rewriting only the affected partitions.

        A given key must always map to the same partition.
        """
        base = self._current()
        staged = self.stage(df)
        affected_dirs = [base.layout.get(name) for name in staged.layout]
        if any(affected_dirs):
            staged = self.stage(
                replace_rows(self._scan(affected_dirs), staged.rows, self.spec.key)
            )
        self._publish(staged, base, base.layout, covers)

    def stage(self, df: DataFrame, clustered: bool = False) -> StagedWrite:
        """Write `df` to a new directory without publishing it.

        Each file is sorted by key, which needs no shuffle, improves compression and enables data
        skipping on lookups.
        """
        df, write_id = self.spec.conform(df), uuid4().hex
        self._own_writes.append(write_id)
        guarded = clustered or self.spec.ranges is not None
        with self.spec.guard(df) if guarded else nullcontext(df) as df:
            if self.spec.sort_order:
                df = df.sortWithinPartitions(*self.spec.sort_order)
            writer = df.write.partitionBy(*self.spec.partition_by)
            self._save(writer, f"{self.folder.path}/data/write={write_id}")
        return self.staged(write_id, guarded)

    def staged(self, write_id: str, guarded: bool) -> StagedWrite:
        """Load the staged write identified by `write_id`."""
        folders = self._folders(write_id)
        layout = {unquote("/".join(name.split("/")[2:])): name for name in folders}
        return StagedWrite(self._scan(folders), layout, guarded)

    def publish(self, staged: StagedWrite, covers: Coverage | None = None) -> None:
        """Validate a staged write, then commit it as the table's entire contents."""
        self._publish(staged, self._latest(), {}, covers)

    def create(self) -> None:
        """Create or replace the table with its declared schema and no rows."""
        self._commit(
            _VersionMetadata(self._latest().number + 1, self.spec.struct.simpleString())
        )

    def truncate(self) -> None:
        """Remove all rows from an existing table, keeping its stored schema."""
        base = self._existing(self._latest())
        self._commit(_VersionMetadata(base.number + 1, base.columns))

    def drop(self) -> None:
        """Drop the table without deleting its data files."""
        self._commit(_VersionMetadata(self._latest().number + 1))

    def _publish(
        self,
        staged: StagedWrite,
        base: _VersionMetadata,
        retained: Layout,
        covers: Coverage | None,
    ) -> None:
        self.spec.check(staged.rows, staged.guarded)
        coverage = base.covers if covers is None else covers.encode()
        schema = self.spec.struct.simpleString()
        self._commit(
            _VersionMetadata(
                base.number + 1, schema, retained | staged.layout, coverage
            )
        )

    def _commit(self, version: _VersionMetadata) -> None:
        """Write a version file, failing if another writer has already committed that version."""
        content = json.dumps(asdict(version), indent=1)
        self.folder.create_text(_version_file_path(version.number), content)
        log.info("published %s version %d", self.spec.name, version.number)

    def _latest(self) -> _VersionMetadata:
        """Return the latest version.

        Version numbers are contiguous, so a binary search avoids listing the directory.
        """

        def is_unused(number: int) -> bool:
            return not self.folder.exists(_version_file_path(number))

        upper = 1
        while not is_unused(upper):
            upper *= 2
        return self._version(
            bisect_left(range(upper), True, upper // 2 + 1, key=is_unused) - 1
        )

    def _version(self, number: int) -> _VersionMetadata:
        if number == 0:
            return _VersionMetadata()
        return _VersionMetadata(
            **json.loads(self.folder.read_text(_version_file_path(number)))
        )

    def _current(self) -> _VersionMetadata:
        """Return the latest version, raising if its schema differs from the declared schema."""
        version = self._latest()
        if version.columns not in (None, self.spec.struct.simpleString()):
            raise SchemaMismatchError(
                f"{self.spec.name} is stored as {version.columns}"
            )
        return version

    def _existing(self, version: _VersionMetadata) -> _VersionMetadata:
        if version.columns is None:
            raise MissingTableError(f"there is no table at {self.folder.path}")
        return version

    def _name(self, partition: Partition) -> str:
        values = partition if isinstance(partition, tuple) else (partition,)
        pairs = zip(self.spec.partition_by, values, strict=True)
        return "/".join(f"{column}={value}" for column, value in pairs)

    def _partition(self, name: str) -> Partition:
        columns = self.spec.partition_by
        strings = re.fullmatch(
            "/".join(f"{column}=(.*)" for column in columns), name
        ).groups()
        dtypes = (
            self.spec.struct[column].dataType.simpleString() for column in columns
        )
        values = [
            _PARSERS.get(dtype, str)(s)
            for dtype, s in zip(dtypes, strings, strict=True)
        ]
        return values[0] if len(values) == 1 else tuple(values)

    def _folders(self, write_id: str) -> list[str]:
        segments = [
            f"write={write_id}",
            *(f"{column}=*" for column in self.spec.partition_by),
        ]
        return self.folder.glob("/".join(["data", *segments]))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in folders if name]
        if not paths:
            return self.spec.empty(self.spark)
        schema = StructType([*self.spec.struct]).add("write", "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder.path}/data"
        )
        return reader.parquet(*paths).select(*self.spec.struct.names)


class Warehouse:
    """A directory of tables. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table for `spec`, whether or not it exists."""
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def replace_with_rejects(
        self, df: DataFrame, accepted: TableSpec, rejected: TableSpec
    ) -> None:
        """Overwrite a table and its rejects table with one pass over `df` and a single write.

        Rows that violate the key of `accepted` are routed to `rejected`, which must have the same
        partitioning and columns, plus a `problem` column. This split serves as the key validation.
        """
        write_id = uuid4().hex
        folder = Folder(self.spark, self.path)
        temp_dir = f"{accepted.name}/drafts/{write_id}"
        target = when(col("problem").isNull(), accepted.name).otherwise(rejected.name)
        (
            rejected.conform(tag_key_problems(df, accepted.key))
            .withColumn("target", target)
            .sortWithinPartitions("target", *accepted.sort_order)
            .write.partitionBy("target", *accepted.partition_by)
            .parquet(f"{folder.path}/{temp_dir}")
        )
        for spec in (rejected, accepted):
            if folder.exists(f"{temp_dir}/target={spec.name}"):
                folder.make(f"{spec.name}/data")
                folder.move(
                    f"{temp_dir}/target={spec.name}",
                    f"{spec.name}/data/write={write_id}",
                )
            table = self.table(spec)
            table.publish(
                table.staged(write_id, guarded=not (spec.labels or spec.ranges))
            )


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"
