"""Named, versioned outputs with atomic replace and append.

Overwriting a Parquet folder deletes it first, so an interrupted job loses the data, and a table
cannot be rewritten from itself. Instead, every write here goes to a new subfolder and becomes visible
once its commit marker is written::

    scored_calls/00000001-full/              00000001-full.json     previous version
    scored_calls/00000002-full/              00000002-full.json     current version
    scored_calls/00000002-added/<batch>.0/   <batch>.0.json         batch appended to the current version
    scored_calls/00000003-full/                                     uncommitted write, never read

Each output supports one writer at a time. Nothing is deleted: :meth:`VersionedOutput.superseded` lists the
folders that a retention policy may remove.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from opsloom.sources.filesystem import SharedPath
from opsloom.sources.scratch import create_scratch_folder

FULL, ADDED, MARKER = "-full", "-added", ".json"


class VersionedOutput:
    """A folder of numbered versions of a table, a CSV export or a saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _at(self, path: str) -> SharedPath:
        return SharedPath(self.spark, path)

    def _entries(self) -> list[str]:
        return [name for name in self._at(self.path).children() if name[:8].isdigit()]

    def _newest(self) -> str | None:
        committed = [
            name.removesuffix(MARKER)
            for name in self._entries()
            if name.endswith(FULL + MARKER)
        ]
        return f"{self.path}/{committed[-1]}" if committed else None

    def exists(self) -> bool:
        return self._newest() is not None

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        folder = self._newest()
        if folder is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return folder

    def folders(self) -> list[str]:
        """Return the active data folders, which change with every write."""
        return [self.current()]

    def details(self, folder: str | None = None) -> dict:
        """Return the commit metadata of a version, defaulting to the current one."""
        return json.loads(self._at((folder or self.current()) + MARKER).read_text())

    def publish(
        self, write_fn: Callable[[str], None], metadata: Mapping | None = None
    ) -> str:
        """Call ``write_fn`` with a new folder path, commit it as the current version and return the path."""
        next_version = max((int(name[:8]) for name in self._entries()), default=0) + 1
        folder = f"{self.path}/{next_version:08d}{FULL}"
        write_fn(folder)
        self._at(folder + MARKER).create_text(json.dumps(metadata or {}))
        return folder

    def superseded(self) -> list[str]:
        """List the data folders, committed or not, that are older than the current version."""
        oldest_in_use = _get_append_path(self.current())
        folders = (
            f"{self.path}/{name}"
            for name in self._entries()
            if name.endswith((FULL, ADDED))
        )
        return [folder for folder in folders if folder < oldest_in_use]


def _get_append_path(version_path: str) -> str:
    return version_path.removesuffix(FULL) + ADDED


class Table(VersionedOutput):
    """A Parquet table with snapshot isolation: readers keep their version while a new one is written."""

    def folders(self) -> list[str]:
        """Return the current version's folder, followed by its committed append folders."""
        version_path = self.current()
        markers = (
            name
            for name in self._at(_get_append_path(version_path)).children()
            if name.endswith(MARKER)
        )
        return [
            version_path,
            *(
                f"{_get_append_path(version_path)}/{name.removesuffix(MARKER)}"
                for name in markers
            ),
        ]

    def generation(self) -> int:
        """Return a counter that increments whenever :meth:`replace` discards the rows, including appended ones."""
        version_path = self._newest()
        return self.details(version_path)["generation"] if version_path else 1

    def read_base(self) -> DataFrame:
        """Read the last full write, ignoring subsequent appends."""
        version_path = self.current()
        return self._scan(version_path, [version_path])

    def read_parts(self) -> list[DataFrame]:
        """Return one DataFrame for the last full write and another for subsequent appends, if any."""
        version_path, *append_paths = self.folders()
        return [
            self._scan(version_path, paths)
            for paths in ([version_path], append_paths)
            if paths
        ]

    def read(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.read_parts())

    def create(self, schema: StructType) -> str:
        """Create an empty table, which must not exist yet, and return the folder of its first version."""
        metadata = {"schema": schema.jsonValue(), "generation": 1, "batches": {}}
        return self.publish(lambda folder: self._at(folder).make_folder(), metadata)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Create or replace the table and return the stored rows. ``df`` may read from this table.

        ``notes`` are merged into the commit metadata returned by :meth:`details`.
        """
        version_path = self._newest()
        generation = self.details(version_path)["generation"] + 1 if version_path else 1
        return self._write_version(
            df, partition_by, {**(notes or {}), "generation": generation, "batches": {}}
        )

    def rewrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df``, derived from all its rows, keeping the generation and batch IDs streams rely on."""
        version_path, *append_paths = self.folders()
        metadata = self.details(version_path)
        batches_by_stream = defaultdict(list)
        for folder in append_paths:
            batch_id = folder.rpartition("/")[2].rpartition(".")[0]
            batches_by_stream[batch_id.rpartition("-")[0]].append(batch_id)
        # A stream replays only its last batch, so its older batch IDs can be dropped once it has newer ones.
        return self._write_version(
            df,
            partition_by,
            {**metadata, "batches": metadata["batches"] | batches_by_stream},
        )

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, matching columns by name; missing columns are null. Creates the table if needed.

        An already committed ``batch_id`` is skipped, making replays idempotent. Earlier batches are
        neither listed nor opened, so the cost does not grow with the number of appends.
        """
        version_path = self._newest() or self.create(df.schema)
        metadata, batch_id = self.details(version_path), batch_id or uuid.uuid4().hex
        if any(
            batch_id in compacted_ids for compacted_ids in metadata["batches"].values()
        ):
            return
        for attempt in count():
            folder = f"{_get_append_path(version_path)}/{batch_id}.{attempt}"
            if not self._at(folder).exists():
                break
            if self._at(folder + MARKER).exists():
                return
        _conform_to_schema(df, self._schema(version_path, metadata)).write.parquet(
            folder
        )
        self._at(folder + MARKER).create_text("{}")

    def compact(self) -> None:
        """Compact an append-only table into one folder, superseding a long-running stream's per-batch folders."""
        self.rewrite(self.read())

    def add_column(self, name: str, data_type: str) -> None:
        """Add a null-filled column if it does not exist, without rewriting any data."""
        stored_df = self.read()
        if name not in stored_df.columns:
            evolved_schema = stored_df.withColumn(
                name, lit(None).cast(data_type)
            ).schema
            self._wider_schema(self.current(), stored_df.schema).create_text(
                evolved_schema.json()
            )

    def _scan(self, version_path: str, paths: Sequence[str]) -> DataFrame:
        schema = self._schema(version_path, self.details(version_path))
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def _wider_schema(self, version_path: str, schema: StructType) -> SharedPath:
        return self._at(
            f"{_get_append_path(version_path)}/{len(schema) + 1}-columns.schema"
        )

    def _schema(self, version_path: str, metadata: Mapping) -> StructType:
        schema = StructType.fromJson(metadata["schema"])
        while (schema_file := self._wider_schema(version_path, schema)).exists():
            schema = StructType.fromJson(json.loads(schema_file.read_text()))
        return schema.toNullable()

    def _write_version(
        self, df: DataFrame, partition_by: Sequence[str], metadata: Mapping
    ) -> DataFrame:
        metadata = {**metadata, "schema": df.schema.jsonValue()}
        folder = self.publish(df.write.partitionBy(*partition_by).parquet, metadata)
        return self._scan(folder, [folder])

    def update(
        self,
        assignments: Mapping[str, Column],
        where: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Update the rows matching ``where`` (all by default). Expressions are evaluated on pre-update values."""
        stored_df = self.read()
        condition = lit(True) if where is None else where
        updated_cols = {
            name: when(
                condition, value.cast(stored_df.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
        return self.rewrite(stored_df.withColumns(updated_cols), partition_by)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    unknown_cols = sorted(set(df.columns) - set(schema.names))
    if unknown_cols:
        raise ValueError(f"The table has no columns {unknown_cols}; add them first")
    return df.to(schema)


class Warehouse:
    """The root folder for a job's tables, exports, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.path(name))

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def feeding(self, stream_name: str, table_name: str) -> str:
        """Return the checkpoint name for a stream that writes to a table a batch job may replace.

        The name includes the table's generation, so after a replace the stream starts over and backfills the discarded rows.
        """
        return f"{stream_name}/{self.table(table_name).generation()}"
