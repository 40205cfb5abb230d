"""Versioned Parquet tables with atomic commits.

Plain Parquet directories cannot be updated during reads, and an interrupted overwrite leaves them partially written.
A ``Table`` only ever adds files, and commits each change by writing a small manifest that lists its data files.
A failure at any point leaves either the old or the new version. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.filesystem import FileSystem, literal_path
from parcelyard.operators.joins import key_range_filter, split_by_keys, semi_join
from parcelyard.operators.maintenance import drop_replaced_rows
from parcelyard.scratch import materialize

logger = logging.getLogger(__name__)

# Up to this size, a full table rewrite is cheaper than finding the affected files, and it also compacts the table.
SMALL_TABLE_SETTING = "spark.parcelyard.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 128 << 20

# File sizes in bytes, keyed by path relative to the table root.
FileSizes = dict[str, int]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version, including the last committed named step and the files that step inserted."""

    version: int = 0
    schema: dict | None = None
    files: FileSizes = field(default_factory=dict)
    step: str | None = None
    step_files: FileSizes = field(default_factory=dict)

    def has_taken(self, step: str | None) -> bool:
        return step is not None and step == self.step


class Table:
    """A versioned Parquet table stored under ``path``.

    Non-idempotent writes accept a ``step`` name as an idempotency key. A write is skipped if its ``step`` matches
    the last named step committed, which makes it safe to retry after a failure. Rows are sorted by ``order`` within
    each file, so that filters on those columns skip most of the file.
    """

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = FileSystem(spark, path)
        self._order = order
        self._known = Manifest()

    def exists(self) -> bool:
        return self._manifest().version > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later commits do not affect the DataFrame."""
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._scan(manifest, manifest.files)

    def rows_around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the first column of ``keys_df``, using key ranges to skip files."""
        return (
            self.read()
            if self._is_small(self._manifest())
            else self.read().filter(key_range_filter(keys_df))
        )

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        return semi_join(self.rows_around(keys_df), keys_df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table and clear the last committed step."""
        self._commit(
            Manifest(self._manifest().version, df.schema.jsonValue()),
            self._write(df),
            {},
            None,
        )

    def update(
        self, transform: Callable[[DataFrame], DataFrame], step: str | None = None
    ) -> None:
        """Rewrite the table by applying ``transform`` to all rows."""
        updated_df = transform(self.read())
        manifest = self._manifest_for(updated_df)
        if not manifest.has_taken(step):
            self._commit(manifest, self._write(updated_df), {}, step)

    def append(self, df: DataFrame, step: str | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. A retried step returns the rows it originally inserted."""
        manifest = self._manifest_for(df)
        if manifest.has_taken(step):
            return self._scan(manifest, manifest.step_files)
        inserted_files = self._write(df)
        self._commit(manifest, manifest.files, inserted_files, step)
        return self._scan(manifest, inserted_files)

    def replace_by_key(
        self,
        batch_df: DataFrame,
        key_columns: Sequence[str],
        batch_column: str | None = None,
        delete_keys: DataFrame | None = None,
        step: str | None = None,
    ) -> DataFrame:
        """Like ``append``, but first delete the rows whose key is in ``batch_df``. Only affected files are rewritten.

        If a key may have no rows left in the batch, pass ``delete_keys``: its keys are deleted instead of the
        batch's, so it must include the batch's keys. See ``drop_replaced_rows`` for ``batch_column``.
        """
        manifest = self._manifest_for(batch_df)
        if manifest.has_taken(step) or not manifest.files:
            return self.append(batch_df, step)
        inserted_files = self._write(batch_df)
        replaced_keys_df = (
            self._scan(manifest, inserted_files) if delete_keys is None else delete_keys
        )
        retained_files = self._rewrite(
            manifest,
            replaced_keys_df.select(*key_columns),
            lambda df: drop_replaced_rows(
                df, replaced_keys_df, key_columns, batch_column
            ),
        )
        self._commit(manifest, retained_files, inserted_files, step)
        return self._scan(manifest, inserted_files)

    def merge(
        self,
        batch_df: DataFrame,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        step: str | None = None,
    ) -> None:
        """Upsert ``batch_df`` into the table, using ``combine`` to reduce the existing and new rows of each key.

        ``combine`` may also receive other keys from the same files, and must leave already reduced rows unchanged.
        """
        manifest = self._manifest_for(batch_df)
        if manifest.has_taken(step) or not manifest.files:
            self.append(combine(batch_df), step)
            return
        updates_df = (
            batch_df
            if self._is_small(manifest)
            else materialize(combine(batch_df), "merge")
        )
        files = self._rewrite(
            manifest,
            updates_df.select(*key_columns),
            lambda df: combine(df.unionByName(updates_df)),
        )
        self._commit(manifest, files, {}, step)

    def compact(self, key_columns: Sequence[str]) -> None:
        """Rewrite the table into evenly sized files, range-partitioned by ``key_columns``."""
        self.update(lambda df: _repartition_by_key_range(df, key_columns))

    def compact_small_files(self, key_columns: Sequence[str], min_files: int) -> None:
        """Compact only the small files left by appends, once there are at least ``min_files`` of them."""
        manifest = self._manifest()
        target_bytes = self._small_table_bytes()
        small_files = {
            file: size
            for file, size in manifest.files.items()
            if size < target_bytes // 4
        }
        if len(small_files) >= min_files:
            compacted_df = self._scan(manifest, small_files).repartitionByRange(
                1 + sum(small_files.values()) // target_bytes, *key_columns
            )
            retained_files = {
                file: size
                for file, size in manifest.files.items()
                if file not in small_files
            }
            self._commit(manifest, retained_files | self._write(compacted_df), {}, None)

    def unused_files(self) -> list[str]:
        """List files left by old versions and interrupted runs. They can be deleted once no reader or writer is active."""
        manifest = self._manifest()
        data_files = {
            file
            for name in self._fs.names(f"{self.path}/data")
            for file in self._files_in(f"data/{name}")
        }
        unreferenced_files = (
            sorted(data_files - {*manifest.files, *manifest.step_files})
            + sorted(self._files_in("versions"))[:-1]
        )
        return [f"{self.path}/{file}" for file in unreferenced_files]

    def _manifest(self) -> Manifest:
        """Return the latest manifest, listing the versions directory only if the cached manifest is stale."""
        cached_version = self._known.version
        if not self._fs.exists(self._manifest_path(cached_version)) or self._fs.exists(
            self._manifest_path(cached_version + 1)
        ):
            manifest_names = self._fs.names(f"{self.path}/versions")
            latest_metadata = (
                json.loads(
                    self._fs.read_text(f"{self.path}/versions/{manifest_names[-1]}")
                )
                if manifest_names
                else {}
            )
            self._known = Manifest(**latest_metadata)
        return self._known

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"

    def _manifest_for(self, df: DataFrame) -> Manifest:
        manifest = self._manifest()
        if not manifest.version:
            return replace(manifest, schema=df.schema.jsonValue())
        table_schema = StructType.fromJson(manifest.schema).simpleString()
        input_schema = df.schema.simpleString()
        if table_schema != input_schema:
            raise ValueError(
                f"The table at {self.path} holds {table_schema}, not {input_schema}"
            )
        return manifest

    def _commit(
        self,
        base_manifest: Manifest,
        retained_files: FileSizes,
        inserted_files: FileSizes,
        step: str | None,
    ) -> None:
        manifest = replace(
            base_manifest,
            version=base_manifest.version + 1,
            files=retained_files | inserted_files,
        )
        if step is not None:
            manifest = replace(manifest, step=step, step_files=inserted_files)
        self._fs.create_text(
            self._manifest_path(manifest.version), json.dumps(asdict(manifest))
        )
        self._known = manifest
        logger.info(
            "%s is at version %d, with %d files",
            self.path,
            manifest.version,
            len(manifest.files),
        )

    def _scan(self, manifest: Manifest, files: Iterable[str]) -> DataFrame:
        paths = [literal_path(f"{self.path}/{file}") for file in sorted(files)]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame) -> FileSizes:
        data_dir = f"data/{uuid4().hex}"
        (df.sortWithinPartitions(*self._order) if self._order else df).write.parquet(
            f"{self.path}/{data_dir}"
        )
        return self._files_in(data_dir)

    def _files_in(self, directory: str) -> FileSizes:
        return {
            f"{directory}/{name}": size
            for name, size in self._fs.sizes(f"{self.path}/{directory}").items()
        }

    def _small_table_bytes(self) -> int:
        return int(
            self.spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
        )

    def _is_small(self, manifest: Manifest) -> bool:
        return sum(manifest.files.values()) <= self._small_table_bytes()

    def _rewrite(
        self,
        manifest: Manifest,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> FileSizes:
        """Apply ``transform`` to a superset of the rows matching ``keys_df`` and return the table's resulting files.

        A few keys may touch every file of a large table, so the other rows in those files are copied without a shuffle.
        """
        existing_df = self._scan(manifest, manifest.files)
        if self._is_small(manifest):
            return self._write(transform(existing_df))
        source_file = F.substring_index("_metadata.file_path", "/", -3).alias("_file")
        candidates_df, _ = split_by_keys(
            existing_df.filter(key_range_filter(keys_df)).select(
                *keys_df.columns, source_file
            ),
            keys_df,
        )
        affected_files = {
            file
            for (file,) in semi_join(candidates_df, keys_df)
            .select("_file")
            .distinct()
            .collect()
        }
        affected_df, unaffected_df = split_by_keys(
            self._scan(manifest, affected_files), keys_df
        )
        rewritten_df = unaffected_df.unionByName(
            _repartition_by_key_range(transform(affected_df), keys_df.columns)
        )
        return {
            file: size
            for file, size in manifest.files.items()
            if file not in affected_files
        } | self._write(rewritten_df)


def _repartition_by_key_range(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Range-partition by key. Keys increase over time, so old rows cluster in files that later batches do not rewrite.

    The row hash acts as a salt that lets a hot key span several partitions.
    """
    return df.repartitionByRange(*key_columns, F.xxhash64(*df.columns))
