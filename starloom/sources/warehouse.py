"""Versioned Parquet tables with atomic overwrites.

Overwriting a Parquet table in place deletes its data first, so a failed job loses it. Here every write is staged in a
new folder and committed only once complete: a version record references the folder and the catalog is updated to point
to it. Readers see either the old snapshot or the new one, never a partial write.

    <root>/<layer>/<table>/write=<id>/...        immutable Parquet files
    <root>/<layer>/<table>/_versions/<n>.json    the folders that make up version n
    <root>/<layer>/_versions/<n>.json            the same for tables that are published together

Nothing is deleted; `superseded_folders` lists what a retention job may remove. Each table supports a single writer.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.sources.catalog import (
    create_namespace,
    point_keyed_table,
    point_table,
    swap_views_atomically,
)
from starloom.sources.files import Location
from starloom.sources.history import Contents, History, Version
from starloom.sources.partitions import partition_name
from starloom.sources.scratch import new_scratch_path
from starloom.sources.sizing import estimate_bytes
from starloom.sources.tables import write_observed

TRIAL_PREFIX = "trial_"
BATCH_COLUMN = "batch_no"
# A keyed table is compacted when its number of change batches exceeds this threshold.
MOST_BATCHES = 16
# Formatted as a string-valued partition directory so that Spark reads partitions from multiple writes as one table.
_WRITE_PREFIX = "write=w"


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write and the aggregate metrics observed while writing it."""

    table: str
    contents: Contents
    rows: int
    observed: dict = field(default_factory=dict)


class Warehouse:
    """Tables named `layer.table` under one root folder, registered in the catalog as `<prefix>layer.table`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = str(Location(spark, root))
        self.prefix = prefix

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, application-scoped temporary warehouse that never shadows a persistent one."""
        return cls(spark, new_scratch_path(spark), TRIAL_PREFIX)

    def sql_name(self, table: str) -> str:
        """Validate and return the table's catalog name."""
        if not re.fullmatch(r"\w+\.\w+", self.prefix + table):
            raise ValueError(
                f"A table is named layer.table, not {self.prefix + table!r}"
            )
        return self.prefix + table

    def folder(self, table: str) -> str:
        """Return the folder that contains all versions of a table."""
        return f"{self.root}/{table.replace('.', '/')}"

    def version(self, table: str) -> Version | None:
        """Return the table's current version, or None if the table does not exist."""
        publication = self.publication(table.partition(".")[0])
        return (
            publication
            if publication and table in publication.tables
            else self._history(table).latest()
        )

    def publication(self, layer: str) -> Version | None:
        """The tables that were last published together in a layer."""
        return self._history(layer).latest()

    def exists(self, table: str) -> bool:
        return self.version(table) is not None

    def label(self, table: str) -> str | None:
        """Return the label of the table's current version. Jobs use it to detect completed work after a restart."""
        return version.label if (version := self.version(table)) else None

    def contents(self, table: str) -> Contents:
        """Return the schema and file layout of the table's current version."""
        if version := self.version(table):
            return version.tables[table]
        raise LookupError(f"The warehouse at {self.root} has no table {table}")

    def table_scan(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        partitions: Collection[int | None] | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table, optionally selecting `columns`. Later writes do not affect the result.

        If `partitions` is given, all other partitions are pruned before file listing.
        """
        df = self.read(self.contents(table), partitions)
        return df.select(*columns) if columns else df

    def read(
        self, contents: Contents, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read one version of a table, optionally limited to the given partitions."""
        reader = self.spark.read.schema(contents.schema)
        if not contents.partition_by:
            return reader.parquet(contents.folder)
        if partitions is not None:
            selected = contents.partitions.keys() & map(partition_name, partitions)
            contents = replace(
                contents,
                partitions={name: contents.partitions[name] for name in selected},
            )
        base_path = contents.folder.rpartition(f"/{_WRITE_PREFIX}")[0]
        df = reader.option("basePath", base_path).parquet(*contents.data_folders)
        df = df.select(*contents.schema.names)
        return _get_latest_per_key(df, contents) if contents.keys else df

    def scan(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so they can be validated before commit."""
        return self.read(staged.contents)

    def full_refresh(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        label: str | None = None,
    ) -> int:
        """Overwrite a table, creating it if needed, and return the number of rows written."""
        staged = self.stage(table, df, partition_by)
        self.commit(staged, label=label)
        return staged.rows

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        values: Collection[int | None],
    ) -> None:
        """Atomically overwrite the partitions in `values` with `df`. Other partitions are not rewritten."""
        self.commit_partitions(self.stage(table, df, partition_by), values)

    def start_keyed(
        self, table: str, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Create or overwrite a keyed table to be maintained by `upsert`."""
        self.commit(self._stage_batch(table, df, 0, keys), label=label)

    def upsert(self, table: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing all existing rows with matching keys. Key comparison is null-safe.

        Uses merge-on-read: changes are written as a new batch, and readers take each key from its latest batch. Above
        `MOST_BATCHES`, compaction merges from the oldest batch that is no larger than all later batches combined.
        """
        batches = self._batches(table)
        batch_no = max(batches, default=-1) + 1
        staged = self._stage_batch(table, changes, batch_no, keys)
        if staged.rows or not batches:
            self.commit_partitions(staged, [batch_no])
            if len(batches) >= MOST_BATCHES:
                self._compact(table)

    def append(self, table: str, df: DataFrame, batch_no: int | None = None) -> int:
        """Append rows as a new `batch_no` partition, without a shuffle, and return the number of rows written.

        Reusing a batch number overwrites that batch, which makes replays idempotent.
        """
        if batch_no is None:
            batch_no = max(self._batches(table), default=-1) + 1
        staged = self._stage_batch(table, df, batch_no)
        self.commit_partitions(staged, [batch_no])
        return staged.rows

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            contents = Contents(schema, self._new_folder(table))
            Location(self.spark, contents.folder).make_folder()
            self.commit(StagedWrite(table, contents, rows=0))

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **aggregates: Column,
    ) -> StagedWrite:
        """Write the next version of a table without committing it."""
        folder = self._new_folder(table)
        metrics = write_observed(
            df, folder, {"rows": F.count("*"), **aggregates}, partition_by
        )
        return StagedWrite(
            table,
            self._written(df.schema, folder, partition_by),
            metrics.pop("rows"),
            metrics,
        )

    def stage_split(
        self,
        df: DataFrame,
        held: Column,
        passed_to: tuple[str, Sequence[str]],
        held_to: tuple[str, Sequence[str]],
        batch_no: int | None = None,
        **aggregates: Column,
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage two tables in one pass over `df`, routing rows to `passed_to` if `held` is false and `held_to` if true.

        Each destination is a (table, columns) pair, and both are stored in the first table's folder. If `batch_no` is
        given, both are partitioned by the `batch_no` column, which must equal that value. Aggregates cover both tables.
        """
        folder = self._new_folder(passed_to[0], batch_no)
        partition_by = None if batch_no is None else BATCH_COLUMN
        passed_only_cols = {
            name: F.when(~held, df[name])
            for name in passed_to[1]
            if name not in held_to[1]
        }
        held_only_cols = {
            name: F.when(held, df[name])
            for name in held_to[1]
            if name not in passed_to[1]
        }
        flagged_df = df.withColumns(
            {"is_held": held, **passed_only_cols, **held_only_cols}
        )
        flagged_df = flagged_df.select(
            "is_held", *dict.fromkeys([*passed_to[1], *held_to[1]])
        )
        counts = {"false": F.count_if(~F.col("is_held")), "true": F.count_if("is_held")}
        stats = write_observed(
            flagged_df,
            folder,
            counts | aggregates,
            ["is_held", *filter(None, [partition_by])],
        )

        def build_staged_write(
            flag: str, table: str, columns: Sequence[str]
        ) -> StagedWrite:
            schema = StructType([df.schema[name] for name in columns])
            split_folder = f"{folder}/is_held={flag}"
            if not stats[flag]:
                Location(self.spark, split_folder).make_folder()
            metrics = {name: stats[name] for name in aggregates}
            return StagedWrite(
                table,
                self._written(schema, split_folder, partition_by),
                stats[flag],
                metrics,
            )

        return build_staged_write("false", *passed_to), build_staged_write(
            "true", *held_to
        )

    def with_other_partitions(
        self, staged: StagedWrite, values: Collection[int | None]
    ) -> StagedWrite:
        """Return the staged write for the partitions in `values`, extended with the table's other partitions."""
        replaced = set(map(partition_name, values))
        if unexpected := staged.contents.partitions.keys() - replaced:
            raise ValueError(
                f"Rows for {staged.table} fall outside the partitions to replace: {sorted(unexpected)}"
            )
        unchanged = {
            value: folder
            for value, folder in self._partitions(staged.table).items()
            if value not in replaced
        }
        return replace(
            staged,
            contents=replace(
                staged.contents, partitions=unchanged | staged.contents.partitions
            ),
        )

    def commit_partitions(
        self, staged: StagedWrite, values: Collection[int | None]
    ) -> None:
        """Overwrite the partitions in `values` with staged rows, preserving other partitions and the table's label."""
        self.commit(
            self.with_other_partitions(staged, values), label=self.label(staged.table)
        )

    def commit(self, *staged: StagedWrite, label: str | None = None) -> None:
        """Commit each staged write as its table's current version, one at a time in the order given."""
        previous_versions = [self.version(write.table) for write in staged]
        if table_group := next(
            (v.tables for v in previous_versions if v and len(v.tables) > 1), None
        ):
            raise ValueError(
                f"{', '.join(table_group)} are published together, so none can be replaced alone"
            )
        for write in staged:
            self._history(write.table).add(
                Version({write.table: write.contents}, label)
            )
        for write, previous in zip(staged, previous_versions):
            self._show_in_catalog(
                write.table, write.contents, previous and previous.tables[write.table]
            )

    def publish(self, *staged: StagedWrite, label: str | None = None) -> None:
        """Atomically commit staged tables in one layer, so readers see either all new versions or all previous ones.

        The commit is a single version record. If the job fails before the catalog is updated, `attach` syncs it.
        """
        [layer] = {write.table.partition(".")[0] for write in staged}
        version = Version({write.table: write.contents for write in staged}, label)
        self._history(layer).add(version)
        self._show_together(layer, version)

    def tables(self) -> list[str]:
        """Return the names of all stored tables."""
        layers = Location(self.spark, self.root).child_names()
        folders = (
            (layer, Location(self.spark, f"{self.root}/{layer}").child_names())
            for layer in layers
        )
        return [
            f"{layer}.{name}"
            for layer, names in folders
            for name in names
            if self.exists(f"{layer}.{name}")
        ]

    def attach(self) -> None:
        """Register all stored tables in the catalog, for sessions without a persistent metastore."""
        unregistered = set(self.tables())
        for layer in {table.partition(".")[0] for table in unregistered}:
            if publication := self.publication(layer):
                self._show_together(layer, publication)
                unregistered -= publication.tables.keys()
        for table in unregistered:
            self._show_in_catalog(table, self.contents(table))

    def superseded_folders(self) -> list[str]:
        """List folders from old versions and failed writes that no current table uses. Do not call during a load."""
        tables = self.tables()
        in_use = [
            folder for table in tables for folder in self.contents(table).data_folders
        ]
        write_folders = (
            f"{self.folder(table)}/{name}"
            for table in tables
            for name in Location(self.spark, self.folder(table)).child_names()
            if name.startswith(_WRITE_PREFIX)
        )
        return [
            folder
            for folder in write_folders
            if not any(f"{used}/".startswith(f"{folder}/") for used in in_use)
        ]

    def _stage_batch(
        self, table: str, df: DataFrame, batch_no: int, keys: Sequence[str] = ()
    ) -> StagedWrite:
        folder = self._new_folder(table, batch_no)
        partitions = {str(batch_no): f"{folder}/{BATCH_COLUMN}={batch_no}"}
        row_count = write_observed(df, *partitions.values(), {"rows": F.count("*")})[
            "rows"
        ]
        schema = StructType([*df.schema, StructField(BATCH_COLUMN, LongType())])
        return StagedWrite(
            table,
            Contents(schema, folder, BATCH_COLUMN, partitions, tuple(keys)),
            row_count,
        )

    def _compact(self, table: str) -> None:
        contents = self.contents(table)
        sizes = [
            estimate_bytes(self.read(contents, [batch])) for batch in contents.batches
        ]
        start_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if to_merge := contents.batches[next(start_candidates, len(sizes)) :]:
            staged = self._stage_batch(
                table, self.read(contents, to_merge), to_merge[-1], contents.keys
            )
            self.commit_partitions(staged, to_merge)

    def _written(
        self, schema: StructType, folder: str, partition_by: str | None
    ) -> Contents:
        names = Location(self.spark, folder).child_names() if partition_by else []
        partitions = {
            name.partition("=")[2]: f"{folder}/{name}" for name in names if "=" in name
        }
        return Contents(schema, folder, partition_by, partitions)

    def _new_folder(self, table: str, batch_no: int | None = None) -> str:
        """Return a new write path. First attempts use the batch number so version records can store batch ranges."""
        self.sql_name(table)
        prefix = f"{self.folder(table)}/{_WRITE_PREFIX}"
        is_first_attempt = (
            batch_no is not None
            and not Location(self.spark, f"{prefix}-{batch_no}").exists()
        )
        return f"{prefix}-{batch_no}" if is_first_attempt else prefix + uuid.uuid4().hex

    def _history(self, table_or_layer: str) -> History:
        return History(self.spark, self.folder(table_or_layer))

    def _partitions(self, table: str) -> dict[str, str]:
        return (
            version.tables[table].partitions if (version := self.version(table)) else {}
        )

    def _batches(self, table: str) -> list[int]:
        return list(map(int, self._partitions(table)))

    def _show_in_catalog(
        self, table: str, contents: Contents, previous: Contents | None = None
    ) -> None:
        layer = table.partition(".")[0]
        create_namespace(self.spark, self.prefix + layer, self.folder(layer))
        register_table = point_keyed_table if contents.keys else point_table
        register_table(self.spark, self.sql_name(table), contents, previous)

    def _show_together(self, layer: str, version: Version) -> None:
        create_namespace(self.spark, self.prefix + layer, self.folder(layer))
        contents_by_name = {
            table.partition(".")[2]: contents
            for table, contents in version.tables.items()
        }
        swap_views_atomically(self.spark, self.prefix + layer, contents_by_name)


def _get_latest_per_key(rows: DataFrame, contents: Contents) -> DataFrame:
    """Return the rows from each key's latest batch.

    The first batch usually holds most of the table, so it is only anti-joined against later keys, never aggregated.
    """
    base_batch, *delta_batches = contents.batches
    if delta_batches:
        key = F.struct(*contents.keys)
        batch = F.col(BATCH_COLUMN)
        changed_keys = (
            rows.filter(batch > base_batch)
            .groupBy(key.alias("_key"))
            .agg(F.max(batch).alias("_newest"))
        )
        rows = rows.join(
            changed_keys,
            (key == F.col("_key")) & (batch < F.col("_newest")),
            "left_anti",
        )
    return rows.drop(BATCH_COLUMN)
