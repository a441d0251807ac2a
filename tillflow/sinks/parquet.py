"""Versioned Parquet tables with atomic commits and idempotent batch loads.

Spark writes each load to its own staging directory, which is then renamed to ``version=<n>``. A small
manifest in that directory lists the table's committed loads and active data directories. Versions are
never overwritten or deleted: compacting or replacing rows creates a new version whose manifest no longer
references the old data. Like Spark's checkpoints, this requires a file system with atomic renames. A table
supports one writer at a time, with concurrent reads and compaction.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.functions.logic import null_safe_join_condition
from tillflow.functions.time import in_time_range
from tillflow.operators.cleaning import with_load_timestamps
from tillflow.operators.ordered import top_per_group
from tillflow.schemas import TableSpec, to_ddl
from tillflow.sinks.table import TOMBSTONE_COLUMN, LoadId
from tillflow.workspace import make_scratch_path, create_small_dataframe

EVENT_DATE = "event_date"
ROWS_PER_FILE = 1_000_000

# Compact a partition's (or unpartitioned table's) newest small directories once their count exceeds this.
COMPACT_EVERY = 24

# In a table without a key, directories of at least this size don't benefit from further compaction.
_LARGE_BYTES = 1 << 30

# Tables with lookup columns are sorted by a hash of those columns and written in small pages, so a lookup
# of up to _MAX_PROBES keys reads one page per key instead of scanning the whole table.
_HASH = "_hash"
_ROWS_PER_PAGE = 1000
_MAX_PROBES = 256

# Maps each partition name ("" if unpartitioned) to the [version, bytes] of its active directories, oldest first.
_Parts = dict[str, list[list[int]]]


@dataclass(frozen=True)
class _Manifest:
    """The state of a table as of ``version``."""

    version: int = 0
    next_id: int = 1
    loads: dict[str, int] = field(default_factory=dict)
    parts: _Parts = field(default_factory=dict)


class ParquetTable:
    """A versioned Parquet table, partitioned by ``event_date`` if it has a time column.

    Upserts into a keyed table write only the changed rows, and an empty write is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = HadoopPath(spark, path)
        self._dates = (
            [EVENT_DATE] if spec.time_column or EVENT_DATE in spec.columns else []
        )
        self._columns = {
            **spec.all_columns,
            **({TOMBSTONE_COLUMN: "boolean"} if spec.key else {}),
            **dict.fromkeys(self._dates, "date"),
        }
        self._receipt: _Manifest | None = None

    def write(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        self._commit(rows, self._add, load_id)
        candidates = {
            name: self._small_tail(parts)
            for name, parts in self._latest().parts.items()
        }
        self._merge(
            {
                name: parts
                for name, parts in candidates.items()
                if len(parts) > COMPACT_EVERY
            },
            ROWS_PER_FILE,
        )

    def replace(self, rows: DataFrame) -> None:
        self._commit(rows, lambda active, new: new)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact into files of at most ``rows_per_file`` rows, preserving IDs, load timestamps and load history.

        Partitions that are already compact are skipped: those with a single file or, if their rows need
        several, at most twice the minimum number of files.
        """
        active = self._latest().parts
        if self._dates:
            file_row_counts = (
                self._scan(active).groupBy(EVENT_DATE, F.input_file_name()).count()
            )
            min_files = F.ceil(F.sum("count") / rows_per_file)
            max_files = F.when(min_files > 1, 2 * min_files).otherwise(1)
            is_compact_expr = (F.max("count") <= rows_per_file) & (
                F.count("*") <= max_files
            )
            date_statuses = (
                file_row_counts.groupBy(F.col(EVENT_DATE).cast("string"))
                .agg(is_compact_expr)
                .collect()
            )
            partitions_to_compact = [
                f"{EVENT_DATE}={day}"
                for day, is_compact in date_statuses
                if not is_compact
            ]
        else:
            partitions_to_compact = [
                name for name, parts in active.items() if len(parts) > 1
            ]
        self._merge(
            {name: active[name] for name in partitions_to_compact}, rows_per_file
        )

    def read(self) -> DataFrame:
        return self.read_with_dates().select(*self.spec.all_columns)

    def read_with_dates(self) -> DataFrame:
        """Read the table, including ``event_date`` if partitioned. Filtering on it enables partition pruning."""
        active = self._latest().parts
        return self._current(self._scan(active), active)

    def between(self, after: datetime, until: datetime) -> DataFrame:
        rows = self._read_dates(after.date(), until.date())
        return rows.filter(in_time_range(self.spec.time_column, after, until))

    @contextmanager
    def lookup(self, keys: DataFrame) -> Iterator[DataFrame]:
        active = self._latest().parts
        cols = self.spec.lookup_columns
        key_df = keys.select(*(F.col(name).cast(self._columns[name]) for name in cols))
        rows = self._scan(active)
        if (
            active
            and len(
                hashes := key_df.select(F.xxhash64(*cols))
                .distinct()
                .take(_MAX_PROBES + 1)
            )
            <= _MAX_PROBES
        ):
            # Parquet skips pages per value for ORed equalities, but uses only the min and max of a long IN list.
            rows = rows.filter(
                " OR ".join(f"{_HASH} = {value}L" for (value,) in hashes) or "false"
            )
        join_condition = null_safe_join_condition("written", "wanted", cols)
        matched_rows = rows.alias("written").join(
            key_df.alias("wanted"), join_condition, "left_semi"
        )
        yield self._current(matched_rows, active).select(*self.spec.all_columns)

    def superseded_folders(self) -> list[str]:
        """List directories the latest manifest no longer references, so a retention policy can expire them."""
        manifest = self._latest()
        active = {
            (version, name)
            for name, parts in manifest.parts.items()
            for version, _ in parts
        }
        referenced_versions = {manifest.version, *(version for version, _ in active)}
        superseded = []
        for version in (v for v in self._listed_versions() if v <= manifest.version):
            root = self._version(version)
            if version not in referenced_versions:
                superseded.append(root.path)
            elif self._dates:
                superseded += [
                    (root / name).path
                    for name in self._divisions(root)
                    if (version, name) not in active
                ]
        return superseded

    def _read_dates(self, first: date, last: date) -> DataFrame:
        """Read the partitions from ``first`` to ``last`` inclusive, without listing files in other partitions."""
        bounds = f"{EVENT_DATE}={first}", f"{EVENT_DATE}={last}"
        partitions = {
            name: parts
            for name, parts in self._latest().parts.items()
            if bounds[0] <= name <= bounds[1]
        }
        return self._current(self._scan(partitions), partitions).select(
            *self.spec.all_columns
        )

    def _scan(self, partitions: _Parts) -> DataFrame:
        columns = {**self._columns, _HASH: "bigint", "version": "bigint"}
        paths = [
            (self._version(version) / name).path
            for name, parts in partitions.items()
            for version, _ in parts
        ]
        if not paths:
            return create_small_dataframe(self.spark, columns, [])
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _newest(self, rows: DataFrame, partitions: _Parts) -> DataFrame:
        if not self.spec.key or all(len(parts) == 1 for parts in partitions.values()):
            return rows
        return top_per_group(rows, self.spec.key, [F.desc("version")], 1, "_age")

    def _current(self, rows: DataFrame, partitions: _Parts) -> DataFrame:
        latest_rows = self._newest(rows, partitions).select(*self._columns)
        return (
            latest_rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if self.spec.key
            else latest_rows
        )

    def _add(self, active: _Parts, new: _Parts) -> _Parts:
        return {name: active.get(name, []) + new.get(name, []) for name in active | new}

    def _small_tail(self, parts: list[list[int]]) -> list[list[int]]:
        """Return the longest suffix of ``parts`` whose oldest entry would at least double in size if compacted.

        This limits write amplification, since each row is rewritten only a few times.
        """
        start_index, newer_bytes = len(parts), 0
        for index, (_, size) in reversed(list(enumerate(parts))):
            if size >= _LARGE_BYTES and not self.spec.key:
                break
            if size <= newer_bytes:
                start_index = index
            newer_bytes += size
        return parts[start_index:]

    def _merge(self, partitions: _Parts, rows_per_file: int) -> None:
        """Compact the given directories, which must be the newest in each partition, into one version."""
        if not partitions:
            return

        def replace_compacted_parts(active: _Parts, new: _Parts) -> _Parts:
            updated = dict(active)
            for name, compacted in partitions.items():
                current = active.get(name, [])
                # A concurrent overwrite, or a write to a keyed table, takes precedence over the compaction.
                if all(part in current for part in compacted) and not (
                    self.spec.key and current[-1] != compacted[-1]
                ):
                    updated[name] = [
                        part for part in current if part not in compacted
                    ] + new.get(name, [])
            return {name: parts for name, parts in updated.items() if parts}

        # Tombstones must be retained while an older directory may still contain the deleted row.
        is_full_compaction = partitions == self._latest().parts
        rows = (self._current if is_full_compaction else self._newest)(
            self._scan(partitions), partitions
        )
        if self._dates:
            file_counts = rows.groupBy(EVENT_DATE).agg(
                F.ceil(F.count("*") / rows_per_file).alias("_files")
            )
            file_bucket = F.pmod(F.xxhash64(*self.spec.all_columns), "_files")
            # Safe to broadcast: there is only one row per date.
            rows = rows.join(F.broadcast(file_counts), EVENT_DATE).repartition(
                EVENT_DATE, file_bucket
            )
        elif self.spec.lookup_columns:
            rows = rows.repartitionByRange(F.xxhash64(*self.spec.lookup_columns))
        else:
            rows = rows.hint("rebalance")
        self._commit(rows, replace_compacted_parts, rows_per_file=rows_per_file)

    def _commit(
        self,
        rows: DataFrame,
        update_parts: Callable[[_Parts, _Parts], _Parts],
        load_id: LoadId | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Commit ``rows`` as a new version whose active directories are ``update_parts(active, new)``."""
        previous = self._latest()
        if load_id and previous.loads.get(load_id.writer, -1) >= load_id.batch_no:
            return
        staging_dir = self.folder / f"pending-{uuid.uuid4().hex}"
        count, next_id = self._write_files(
            rows, staging_dir, max(previous.next_id, self.spec.first_id), rows_per_file
        )
        sizes = (
            {name: (staging_dir / name).size() for name in self._divisions(staging_dir)}
            if count
            else {}
        )
        while True:
            previous = self._latest()
            version = previous.version + 1
            parts = update_parts(
                previous.parts,
                {name: [[version, size]] for name, size in sizes.items()},
            )
            if parts == previous.parts:
                return staging_dir.remove()
            loads = (
                {**previous.loads, load_id.writer: load_id.batch_no}
                if load_id
                else previous.loads
            )
            manifest = _Manifest(version, max(next_id, previous.next_id), loads, parts)
            (staging_dir / f"_receipt-{version}.json").write_text(
                json.dumps(asdict(manifest))
            )
            # If a concurrent compaction commits this version first, retry with the next one.
            with suppress(FileExistsError):
                staging_dir.move_to(self._version(version))
                self._receipt = manifest
                return

    def _write_files(
        self, rows: DataFrame, target: HadoopPath, first_id: int, rows_per_file: int
    ) -> tuple[int, int]:
        """Write ``rows`` with the table's schema. Return the row count and the next available ID."""
        rows = with_load_timestamps(rows, self.spec)
        exprs = {
            TOMBSTONE_COLUMN: "false",
            EVENT_DATE: f"`{self.spec.time_column}`",
        } | {c: f"`{c}`" for c in rows.columns}
        if id_column := self.spec.id_column:
            # Spark generates IDs as partition_id << 33 | row_index. Moving 16 partition bits below the row index
            # makes IDs grow with the row count of the largest partition instead of by 2^33 per partition.
            rows = rows.withColumn("_number", F.monotonically_increasing_id())
            id_offset_expr = "(_number >> 49 << 49) | (_number % 8589934592 << 16) | (_number >> 33) % 65536"
            exprs[id_column] = (
                f"coalesce({exprs.get(id_column, 'NULL')}, {first_id} + ({id_offset_expr}))"
            )
        rows = rows.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self._columns.items()
            )
        )
        options = {"maxRecordsPerFile": rows_per_file}
        if self.spec.lookup_columns:
            rows = rows.withColumn(_HASH, F.xxhash64(*self.spec.lookup_columns))
            rows = rows.sortWithinPartitions(*self._dates, _HASH)
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        observation = Observation()
        observed = rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(id_column or F.lit(0)).alias("last_id"),
        )
        observed.write.options(**options).partitionBy(*self._dates).parquet(target.path)
        metrics = observation.get
        return metrics["rows"], max(first_id, (metrics["last_id"] or 0) + 1)

    def _latest(self) -> _Manifest:
        """Return the latest manifest. The directory is listed once; later calls only check for newer versions."""
        manifest = self._receipt or _Manifest()
        version = (
            manifest.version
            if self._receipt
            else max(self._listed_versions(), default=0)
        )
        while self._version(version + 1).exists():
            version += 1
        if version != manifest.version:
            manifest = _Manifest(
                **json.loads(
                    (self._version(version) / f"_receipt-{version}.json").read_text()
                )
            )
        self._receipt = manifest
        return manifest

    def _listed_versions(self) -> list[int]:
        names = (name for name in self.folder.names() if name.startswith("version="))
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _divisions(self, version: HadoopPath) -> list[str]:
        return (
            [name for name in version.names() if name.startswith(f"{EVENT_DATE}=")]
            if self._dates
            else [""]
        )

    def _version(self, version: int) -> HadoopPath:
        return self.folder / f"version={version}"


class DatePartitionedTable(ParquetTable):
    """A table that exposes ``event_date`` and writes with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec.with_columns({EVENT_DATE: "date"}))

    def read_date(self, day: date) -> DataFrame:
        return self._read_dates(day, day)

    def _add(self, active: _Parts, new: _Parts) -> _Parts:
        return active | new


@dataclass(frozen=True)
class ParquetStore:
    """A root directory with one subdirectory per table and, by default, one for job checkpoints."""

    spark: SparkSession
    path: str
    checkpoint_dir: str | None = None

    @classmethod
    def new(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "tables"))

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{spec.name}", spec)

    def checkpoint(self, job_name: str) -> str:
        return f"{self.checkpoint_dir or f'{self.path}/checkpoints'}/{job_name}"
