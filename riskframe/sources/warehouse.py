"""Versioned Parquet tables with atomic commits, queryable by name from SQL.

Spark cannot overwrite a table that it is reading, and an interrupted overwrite loses the existing rows. Every write
therefore goes to a new version directory, ``<root>/<table>/v<number>``, which is visible only once it has a commit
marker. Each version's manifest lists the table's current data directories, so reads never replay the version history.
Each table supports only one writer at a time.
"""

import json
import re
import time
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.joins import join_null_safe
from riskframe.sources.files import Location, OwnedFolder, VersionedFolder
from riskframe.sources.scratch import cached, scratch_folder

RETENTION = timedelta(hours=6)
# Tiered compaction merges this many appended directories of one tier, so each row is rewritten O(log n) times.
APPENDS_PER_MERGE = 16
INITIAL_NUM_BUCKETS = 16
MAX_BUCKET_BYTES = 64 << 20
_CONTENTS = "_CONTENTS"
_BUCKET_COLUMN = "key_bucket"


class Batch(NamedTuple):
    """A batch identifier: the writer, such as a streaming query, and its monotonically increasing batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class _TableManifest:
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    n_appends: int = 0
    n_buckets: int = 0
    bucket_bytes: int = 0


class Warehouse:
    """Manages the tables under ``root``. Each is registered as a view in ``database`` if given, or as a temporary view.

    Directories written by this instance are deleted after being unreferenced for ``retention``, which must exceed the
    longest-running read. Directories from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._database = database and _validate_name(database)
        self._retention = retention
        self._own_folders: dict[str, dict[str, OwnedFolder]] = defaultdict(dict)
        self._retired: list[tuple[float, OwnedFolder]] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a warehouse in scratch space that is deleted on application exit."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def sql_name(self, name: str) -> str:
        return ".".join(
            f"`{part}`" for part in (self._database, _validate_name(name)) if part
        )

    def has(self, name: str) -> bool:
        return self._home(name).newest() is not None

    def current_folder(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        if version_dir := self._home(name).newest():
            return str(version_dir)
        raise self._no_such_table(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect it within the retention period."""
        manifest = self._contents(name)
        if manifest.schema is None:
            raise self._no_such_table(name)
        return self._read_folders(
            name, manifest.folders, StructType.fromJson(manifest.schema)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table or overwrite its rows and schema, and return it as stored. ``df`` may read the table."""
        return self._commit(name, df, _TableManifest())

    def append(
        self,
        name: str,
        df: DataFrame,
        batch: Batch | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows to the table. Passing ``batch`` makes the write idempotent if it is replayed after a restart.

        Files are sorted by the ``sort_by`` columns to enable data skipping for filters on those columns.
        """
        manifest = self._contents(name)
        if batch and manifest.last_batches.get(batch.writer, -1) >= batch.number:
            # Spark commits streaming state only if the batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        n_appends = manifest.n_appends + 1
        n_retained = len(manifest.folders)
        tier_size = APPENDS_PER_MERGE
        while n_appends % tier_size == 0:
            n_retained = n_retained - (APPENDS_PER_MERGE - 1)
            tier_size = tier_size * APPENDS_PER_MERGE
        if dirs_to_compact := manifest.folders[n_retained:]:
            df = (
                self._read_folders(name, dirs_to_compact, df.schema)
                .unionByName(df)
                .hint("rebalance", *sort_by)
            )
        last_batches = manifest.last_batches | dict([batch] if batch else [])
        base_manifest = _TableManifest(
            None, manifest.folders[:n_retained], last_batches, n_appends
        )
        self._commit(
            name, df.sortWithinPartitions(*sort_by) if sort_by else df, base_manifest
        )

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality. Keys must be unique in ``df``.

        The table is partitioned into hash buckets, and only buckets that receive rows are rewritten. The bucket count
        doubles as buckets fill up, which bounds the write amplification of a single-row change.
        """
        manifest = self._contents(name)
        n_buckets = max(
            manifest.n_buckets
            << (manifest.bucket_bytes // MAX_BUCKET_BYTES).bit_length(),
            INITIAL_NUM_BUCKETS,
        )
        bucket_id = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
        with cached(df):
            affected_suffixes = tuple(
                f"/{_BUCKET_COLUMN}={row[0]}"
                for row in df.select(bucket_id).distinct().collect()
            )
            retained_dirs = {
                path
                for path in manifest.folders
                if n_buckets == manifest.n_buckets
                and not path.endswith(affected_suffixes)
            }
            existing_df = self._read_folders(
                name, sorted(set(manifest.folders) - retained_dirs), df.schema
            )
            merged_df = join_null_safe(
                existing_df, df.select(*keys), keys, "left_anti"
            ).unionByName(df)
            bucketed_df = merged_df.withColumn(_BUCKET_COLUMN, bucket_id).hint(
                "rebalance", _BUCKET_COLUMN
            )
            self._commit(
                name,
                bucketed_df,
                _TableManifest(
                    None,
                    sorted(retained_dirs),
                    manifest.last_batches,
                    n_buckets=n_buckets,
                ),
            )

    def compact(self, name: str) -> DataFrame:
        """Compact the table into well-sized files, preserving committed batch numbers so replays are still detected."""
        base_manifest = _TableManifest(last_batches=self._contents(name).last_batches)
        return self._commit(name, self.read(name).hint("rebalance"), base_manifest)

    def new_version(self, name: str) -> AbstractContextManager[OwnedFolder]:
        """Return a context manager that yields an empty directory and commits it as the current version on success."""
        return self._home(name).new_version()

    def _commit(
        self, name: str, df: DataFrame, base_manifest: _TableManifest
    ) -> DataFrame:
        """Commit a new table version consisting of ``df`` and the directories listed in ``base_manifest``."""
        partition_columns = [_BUCKET_COLUMN] if base_manifest.n_buckets else []
        schema = df.drop(*partition_columns).schema
        with self.new_version(name) as version_dir:
            df.write.mode("append").partitionBy(partition_columns).parquet(
                str(version_dir)
            )
            added_dirs = [version_dir.name]
            if partition_columns:
                added_dirs = [
                    f"{version_dir.name}/{entry}"
                    for entry in version_dir.names()
                    if entry.startswith(_BUCKET_COLUMN)
                ]
                base_manifest = replace(
                    base_manifest,
                    bucket_bytes=version_dir.n_bytes() // max(len(added_dirs), 1),
                )
            manifest = replace(
                base_manifest,
                schema=schema.jsonValue(),
                folders=base_manifest.folders + added_dirs,
            )
            (version_dir / _CONTENTS).write_text(json.dumps(asdict(manifest)))
        table = self._read_folders(name, manifest.folders, schema)
        self._point_view(name, table, manifest.folders)
        self._own_folders[name][version_dir.name] = version_dir
        self._expire(
            name,
            {path.partition("/")[0] for path in [version_dir.name, *manifest.folders]},
        )
        return table

    def _expire(self, name: str, referenced_versions: set[str]) -> None:
        owned_dirs = self._own_folders[name]
        now = time.monotonic()
        self._retired += [
            (now, owned_dirs.pop(version))
            for version in owned_dirs.keys() - referenced_versions
        ]
        while (
            self._retired
            and now - self._retired[0][0] >= self._retention.total_seconds()
        ):
            self._retired.pop(0)[1].remove()

    def _home(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{_validate_name(name)}")

    def _contents(self, name: str) -> _TableManifest:
        version_dir = self._home(name).newest()
        if version_dir and not (version_dir / _CONTENTS).exists():
            raise ValueError(
                f"{version_dir} holds a saved model, or a table of version 0.1 that must be stored again"
            )
        return (
            _TableManifest(**json.loads((version_dir / _CONTENTS).read_text()))
            if version_dir
            else _TableManifest()
        )

    def _read_folders(
        self, name: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}/{folder}" for folder in folders)
        )

    def _point_view(self, name: str, table: DataFrame, folders: Sequence[str]) -> None:
        if not self._database:
            table.createOrReplaceTempView(name)
        elif folders:
            path_glob = f"{self.root}/{name}/{{{','.join(folders)}}}".replace("`", "``")
            ddl_command = (
                "ALTER"
                if self.spark.catalog.tableExists(self.sql_name(name))
                else "CREATE"
            )
            self.spark.sql(
                f"{ddl_command} VIEW {self.sql_name(name)} AS SELECT * FROM parquet.`{path_glob}`"
            )

    def _no_such_table(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(f"there is no table {name!r} in {self.root}")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits and underscores"
        )
    return name
