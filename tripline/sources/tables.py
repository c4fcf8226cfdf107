"""Output tables with atomic commits, so a stopped job can safely be restarted.

A table is a folder of numbered loads, ``<table>/load=7/...``. Spark writes each load to a hidden
staging folder, which is then renamed to commit it atomically. A stream numbers its loads by
micro-batch, so replays are idempotent: a load that already exists is skipped. Nothing is
overwritten in place; later loads supersede earlier ones. A table supports one writer at a time.

Streams use tiered compaction: every eight loads are compacted into one, then every eight of those,
and so on. Compacted loads are partitioned by day and a micro-batch reads only the days it needs,
so its cost does not grow with the table's history.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.json_fields import WRITE_OPTIONS
from tripline.functions.times import to_micros, month_of
from tripline.operators.joins import (
    TimeRange,
    filter_by_time_ranges,
    prepare_lookup_side,
    null_safe_semi_join,
    null_safe_anti_join,
    compute_time_ranges,
    union_by_name,
)
from tripline.session import cached, configure, settings
from tripline.sources.files import SharedPath
from tripline.sources.loads import (
    COMPACTED_FOLDER,
    MERGES,
    REPLACES,
    PartitionFolder,
    Load,
    get_current_folders,
    list_loads,
    get_active_loads,
)
from tripline.sources.schemas import empty_table

# Micro-batches use multiples of this as load numbers, and batch jobs use the numbers in between.
# This lets a batch job repair a stopped stream's table and the stream resume afterwards.
STREAM_STRIDE = 1000
LOADS_PER_COMPACTION = 8

# Maximum number of micro-batches rewritten in one compaction, for tables that are pruned by day.
_MAX_COMPACTED_BATCHES = LOADS_PER_COMPACTION**4
# Unlike Spark's default, this encoding has the statistics that let time filters skip files.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_FORMAT_OPTIONS = {"parquet": {}, "json": WRITE_OPTIONS}

# Selects partitions by their partition column values.
PartitionPredicate = Callable[[Mapping[str, str]], bool]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    ``time`` names a column that must be equal for rows with the same ``key``, so key lookups only
    read files in the relevant time ranges. ``monthly`` adds a ``month`` partition derived from it.
    Partition values are never null. ``sort_by`` sorts each load globally across its files.
    A ``streamed`` table retains its original loads, as downstream jobs may not have read them yet.
    With ``combine``, a keyed table aggregates all rows upserted for a key into its current row.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    time: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    monthly: bool = False
    streamed: bool = False
    combine: Callable[[DataFrame], DataFrame] | None = None


class Table:
    """A table whose loads append rows or replace partitions.

    An ``exclusive`` instance is the table's only writer, so it caches the folder listing.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout, exclusive: bool = False
    ):
        self.spark = configure(spark)
        self.layout = layout
        self.path = SharedPath(spark, f"{root}/{layout.name}")
        self.schema = StructType.fromDDL(layout.columns)
        self._partition_by = (*layout.partition_by, *["month"] * layout.monthly)
        self._own_loads: set[int] = set()
        self._listed = self._list_all() if exclusive else None

    def loads(self) -> list[int]:
        """Return the stored load numbers in ascending order."""
        return [load.number for load in self._loads()]

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no loads, or none before the given load number."""
        return not self._loads(before)

    def read(
        self, before: int | None = None, within: PartitionPredicate | None = None
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        ``before`` reads the snapshot preceding that load, and ``within`` filters partitions.
        """
        folders = get_current_folders(self._loads(before))
        return self._rows([f for f in folders if within is None or within(f.values)])

    def read_during(
        self, ranges: Sequence[TimeRange], before: int | None = None
    ) -> DataFrame:
        """Read the rows that fall in any of the time ranges."""
        folders = [
            f for f in get_current_folders(self._loads(before)) if f.may_hold(ranges)
        ]
        return filter_by_time_ranges(self._rows(folders), self.layout.time, ranges)

    def read_near(
        self, df: DataFrame, before: int | None = None, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read a superset of the rows whose time is within ``margin`` of any row in ``df``."""
        if self.layout.time is None or self.is_new(before):
            return self.read(before)
        return self.read_during(
            compute_time_ranges(df, self.layout.time, margin), before
        )

    def read_since(
        self,
        start_times_df: DataFrame,
        before: int | None = None,
        margin: timedelta = timedelta(0),
    ) -> DataFrame:
        """Read each key's rows from ``since - margin`` onward, with the ``since`` column attached.

        ``start_times_df`` provides ``since``, and its other columns form the join key. Pass it
        through ``prepare_lookup_side`` first.
        """
        earliest = start_times_df.agg(F.min(F.unix_micros("since"))).first()[0]
        ranges = [] if earliest is None else [(earliest - to_micros(margin), None)]
        return (
            self.read_during(ranges, before)
            .join(start_times_df, start_times_df.drop("since").columns)
            .filter(F.col(self.layout.time) >= F.col("since") - margin)
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows inserted or updated by a single load."""
        folder = PartitionFolder(f"load={load_id}", load_id)
        return self._rows([folder] if (self.path / folder.path).exists() else [])

    def append(self, df: DataFrame, load_id: int | None = None) -> int:
        """Write ``df`` as the given load, or the next one by default, and return the load number.

        The write is skipped if the load already exists.
        """
        if load_id is None:
            load_id = self._next_load()
        if not (self.path / f"load={load_id}").exists():
            self._merge_before(load_id)
            self._commit(self._stage(self._complete(df, load_id)), load_id)
        return load_id

    def append_new(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Deduplicate ``df``, then append and return the rows whose key is not yet in the table.

        Rows with the same key must be exact duplicates.
        """
        stored_columns = [name for name in df.columns if name in self.schema.names]
        return self.append_unseen(df.select(stored_columns).distinct(), load_id)

    def append_unseen(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Like ``append_new``, for input that is already deduplicated.

        Only the keys are shuffled, unless a very large number of them already exist in the table.
        """
        if self.is_new(load_id):
            return self.read_load(self.append(df, load_id))
        key = self.layout.key
        with cached(df):
            existing_keys_df = prepare_lookup_side(
                null_safe_semi_join(self.read_near(df, load_id).select(*key), df, key)
            )
            return self.read_load(
                self.append(null_safe_anti_join(df, existing_keys_df, key), load_id)
            )

    def replace(self, df: DataFrame, covers: PartitionPredicate | None = None) -> None:
        """Replace the partitions present in ``df``, or the whole table if it is unpartitioned.

        Existing partitions that match ``covers`` are also replaced, and become empty if ``df``
        has no rows for them.
        """
        load_id = self._next_load()
        staging_path = self._stage(self._complete(df, load_id))
        (staging_path / REPLACES).make_folder()
        existing_partitions = {
            f.partition: f.values for f in get_current_folders(self._loads())
        }
        for partition, values in existing_partitions.items():
            if partition and covers and covers(values):
                (staging_path / partition).make_folder()
        self._commit(staging_path, load_id)

    def compact(self) -> None:
        """Rewrite the table as one load, which is faster to read than many small ones."""
        if len(self._loads()) > 1:
            self.replace(self.read(), covers=lambda partition: True)

    def purge(self) -> list[str]:
        """Delete folders written by this instance that a replacement or compaction superseded.

        Superseded folders from earlier runs are not deleted. Their paths are logged and returned
        for the table's owner to clean up.
        """
        loads, skipped_paths = self._loads(), []
        current_folders = set(get_current_folders(loads))
        active_loads = {load.number: load for load in get_active_loads(loads)}
        for load in loads:
            if self.layout.streamed and load.merges_from is None:
                continue
            superseded = [f for f in load.folders if f not in current_folders]
            for path in (
                item.path
                for item in (superseded if load.number in active_loads else [load])
            ):
                if load.number in self._own_loads:
                    (self.path / path).delete()
                else:
                    skipped_paths.append(f"{self.path}/{path}")
                    log.warning(
                        "No longer read, and safe to delete: %s", skipped_paths[-1]
                    )
        if self._listed is not None:
            self._listed = [
                replace(
                    load, folders=tuple(f for f in load.folders if f in current_folders)
                )
                for load in active_loads.values()
            ]
        return skipped_paths

    def _loads(self, before: int | None = None) -> list[Load]:
        loads = self._list_all() if self._listed is None else self._listed
        return [load for load in loads if before is None or load.number < before]

    def _list_all(self) -> list[Load]:
        loads = self._list("load=*") + self._list(f"{COMPACTED_FOLDER}/load=*")
        return sorted(loads, key=lambda load: load.number)

    def _list(self, pattern: str) -> list[Load]:
        by_day = pattern.startswith(COMPACTED_FOLDER) and self.layout.time is not None
        return list_loads(self.path, pattern, self._partition_by, by_day)

    def _next_load(self) -> int:
        next_id = max(self.loads(), default=0) + 1
        return next_id if next_id % STREAM_STRIDE else next_id + 1

    def _merge_before(self, load_id: int) -> None:
        """Compact the preceding loads, which are never replayed, if due at this micro-batch."""
        batch_id, remainder = divmod(load_id, STREAM_STRIDE)
        span = 1
        max_span = (
            min(batch_id, _MAX_COMPACTED_BATCHES) if self.layout.time else batch_id
        )
        while (
            not remainder
            and span < max_span
            and batch_id % (span * LOADS_PER_COMPACTION) == 0
        ):
            span *= LOADS_PER_COMPACTION
        if span == 1 or load_id - 1 in self.loads():
            return
        loads = self._loads(load_id)
        lower_bounds = [load.number + 1 for load in loads if load.replaces]
        first_load_id = max([load_id - span * STREAM_STRIDE, *lower_bounds])
        folders = [f for f in get_current_folders(loads) if f.load >= first_load_id]
        if len({f.load for f in folders}) > 1:
            # Cleanup of the previous compaction is deferred until now so readers can finish.
            self.purge()
            staging_path = self._stage(
                self._versions(folders), by_day=self.layout.time is not None
            )
            (staging_path / f"{MERGES}{first_load_id}").make_folder()
            (self.path / COMPACTED_FOLDER).make_folder()
            self._commit(staging_path, load_id - 1, f"{COMPACTED_FOLDER}/")

    def _rows(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        """Return the rows in ``folders`` that are visible to readers."""
        return self._versions(folders)

    def _versions(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        """Return the rows that a compacted load must retain to supersede ``folders``."""
        return self._scan(folders).drop("load")

    def _scan(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        read_schema = f"{self.layout.columns}, load bigint"
        if not folders:
            return empty_table(self.spark, read_schema)
        # A partition path cannot encode an empty string, so Spark reads it back as null.
        coalesce_exprs = {
            name: f"coalesce({name}, '') AS {name}"
            for name in self.layout.partition_by
            if self.schema[name].dataType.typeName() == "string"
        }
        scans = [
            self.spark.read.schema(read_schema)
            .option("basePath", str(base_path))
            .load(paths, self.layout.format)
            .selectExpr(
                *[coalesce_exprs.get(name, name) for name in self.schema.names], "load"
            )
            for base_path, compacted in (
                (self.path, False),
                (self.path / COMPACTED_FOLDER, True),
            )
            if (
                paths := [
                    f"{self.path}/{f.path}" for f in folders if f.is_merged == compacted
                ]
            )
        ]
        return union_by_name(*scans)

    def _complete(self, df: DataFrame, load_id: int) -> DataFrame:
        """Add any table-generated columns before writing."""
        return df

    def _stage(self, df: DataFrame, by_day: bool = False) -> SharedPath:
        layout = self.layout
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        df = df.selectExpr(*casts)
        partition_by = self._partition_by
        sort_by = layout.sort_by
        if layout.monthly:
            df = df.withColumn("month", month_of(layout.time))
        if by_day:
            df = df.withColumn("day", F.to_date(layout.time))
            partition_by = (*partition_by, "day")
            sort_by = sort_by or (layout.time, *layout.key)
        if sort_by:
            df = df.repartitionByRange(*partition_by, *sort_by)
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        staging_path = self.path / f"_staging/{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by)
        with settings(df.sparkSession, _WRITE_SETTINGS):
            writer.save(
                str(staging_path), layout.format, **_FORMAT_OPTIONS[layout.format]
            )
        return staging_path

    def _commit(self, staging_path: SharedPath, load_id: int, prefix: str = "") -> None:
        path = f"{prefix}load={load_id}"
        staging_path.rename(self.path / path)
        self._own_loads.add(load_id)
        if self._listed is not None:
            self._listed = sorted(
                self._listed + self._list(path), key=lambda load: load.number
            )


class KeyedTable(Table):
    """A table with one current row per key, taken from the latest load that wrote the key.

    Key comparison is null-safe. All versions of a row must belong to the same partition.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout, exclusive: bool = False
    ):
        columns = f"{layout.columns}, removed boolean"
        super().__init__(spark, root, replace(layout, columns=columns), exclusive)

    def upsert(
        self,
        df: DataFrame,
        load_id: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key.

        ``replacing`` holds the existing rows that ``df`` supersedes. Those whose key is missing
        from ``df`` are deleted by writing tombstones.
        """
        if replacing is None or self.is_new(load_id):
            self.append(df, load_id)
            return
        with cached(df), cached(replacing):
            tombstones_df = null_safe_anti_join(
                replacing, df, self.layout.key
            ).withColumn("removed", F.lit(True))
            changed_df = self._changed(df, replacing).withColumn(
                "removed", F.lit(False)
            )
            self.append(union_by_name(changed_df, tombstones_df), load_id)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        load_id: int | None = None,
    ) -> None:
        """Upsert only the new or changed rows of ``df``, which must have one row per key.

        ``combine`` reduces the union of incoming and existing rows to one row per key. Without it,
        incoming rows replace existing ones.
        """
        if self.is_new(load_id):
            self.upsert(df, load_id)
            return
        with cached(df):
            existing_df = null_safe_semi_join(
                self.read_near(df, load_id), df, self.layout.key
            )
            with cached(existing_df):
                merged_df = combine(df.unionByName(existing_df)) if combine else df
                self.upsert(self._changed(merged_df, existing_df), load_id)

    def _changed(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the new or changed rows, ignoring map columns, which Spark cannot compare."""
        fields = [
            field for field in self.schema[:-1] if field.dataType.typeName() != "map"
        ]
        return null_safe_anti_join(df, existing_df, [field.name for field in fields])

    def _rows(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        return self._versions(folders).filter("NOT removed").drop("removed")

    def _versions(self, folders: Sequence[PartitionFolder]) -> DataFrame:
        df = self._scan(folders)
        partitions = {f.partition for f in folders}
        if len({(f.load, f.partition) for f in folders}) == len(partitions):
            return df.drop("load")
        if self.layout.combine:
            return self.layout.combine(df).withColumn("removed", F.lit(False))
        window = Window.partitionBy(*self.layout.key, *self.layout.partition_by)
        row_number = F.row_number().over(window.orderBy(F.desc("load")))
        return df.withColumn("_age", row_number).filter("_age = 1").drop("load", "_age")

    def _complete(self, df: DataFrame, load_id: int) -> DataFrame:
        return df if "removed" in df.columns else df.withColumn("removed", F.lit(False))
