"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a folder corrupts the table if the job fails midway. Every
write therefore goes to a new folder and is committed by adding a numbered manifest to ``versions/`` that lists
the table's folders. Until the commit, readers see the previous version. Nothing is ever deleted.

An incrementally updated table is partitioned into hash buckets on one column, and an update rewrites only
the affected buckets. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstally.operators.joins import join_null_safe, fits_broadcast
from crosstally.storage.files import Location, escape_glob

BUCKET = "bucket"


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version, with a folder for each non-empty bucket.

    ``batch_id`` identifies the micro-batch that wrote this version, for streaming writes. ``built_from`` is
    writer-defined lineage metadata, used to detect whether the inputs have changed since the write.
    """

    schema: StructType
    folders: dict[int, str]
    buckets: int = 1
    version: int = 1
    batch_id: int | None = None
    built_from: dict | None = None

    def read(
        self, spark: SparkSession, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read all buckets, or only those in ``bucket_ids``."""
        folders = [
            folder
            for bucket, folder in self.folders.items()
            if bucket_ids is None or bucket in bucket_ids
        ]
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*map(escape_glob, folders))


class VersionedTable:
    """A table at ``path``, hash-partitioned on the ``bucket_by`` column into at least ``buckets`` buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.bucket_by = bucket_by
        self.buckets = buckets if bucket_by else 1

    def snapshot(self) -> Snapshot | None:
        """Return the current snapshot, or ``None`` if the table does not exist."""
        manifest_name = Location(self.spark, f"{self.path}/versions").last_name(
            "*.json"
        )
        if manifest_name is None:
            return None
        manifest = json.loads(
            Location(self.spark, f"{self.path}/versions/{manifest_name}").read_text()
        )
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        manifest["folders"] = {
            int(bucket): folder for bucket, folder in manifest["folders"].items()
        }
        return Snapshot(**manifest)

    def exists(self) -> bool:
        return self.snapshot() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is isolated from later writes."""
        return self._existing().read(self.spark)

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys in ``keys_df`` hash to. Other buckets are pruned."""
        current = self._existing()
        return current.read(self.spark, self._touched(current, keys_df))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose ``bucket_by`` value appears in ``keys_df``."""
        return self._match(self.read_buckets(keys_df), keys_df, "left_semi")

    def create(self, schema: StructType, source_path: str | None = None) -> None:
        """Create the table, empty or backed by the Parquet data at ``source_path``, which is not copied or modified.

        Raises ``FileExistsError`` if the table exists.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self._commit(
            Snapshot(
                schema,
                (
                    {0: Location(self.spark, source_path).qualified()}
                    if source_path
                    else {}
                ),
            )
        )

    def replace(self, df: DataFrame, built_from: dict | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written data."""
        current = self.snapshot()
        version = current.version + 1 if current else 1
        snapshot = Snapshot(
            df.schema,
            self._write(df, self.buckets),
            self.buckets,
            version,
            built_from=built_from,
        )
        self._commit(snapshot)
        return snapshot.read(self.spark)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        built_from: dict | None = None,
    ) -> None:
        """Apply ``transform`` to the buckets that the keys in ``keys_df`` hash to. Other buckets keep their files.

        If ``keys_df`` is small enough to broadcast, existing rows are written back to their buckets without a shuffle.
        A table with fewer buckets than configured is rebucketed as part of the rewrite.
        """
        current = self._existing()
        buckets = max(current.buckets, self.buckets)
        affected_buckets = (
            self._touched(current, keys_df)
            if buckets == current.buckets
            else set(current.folders)
        )
        df = transform(current.read(self.spark, affected_buckets)).select(
            current.schema.names
        )
        retained = {
            bucket: folder
            for bucket, folder in current.folders.items()
            if bucket not in affected_buckets
        }
        written = self._write(
            df,
            buckets,
            is_bucketed=buckets == current.buckets and fits_broadcast(keys_df),
        )
        if retained.keys() & written.keys():
            raise ValueError(
                f"The change to {self.path} has rows whose {self.bucket_by} was not announced."
            )
        self._commit(
            Snapshot(
                current.schema,
                retained | written,
                buckets,
                current.version + 1,
                built_from=built_from,
            )
        )

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, built_from: dict | None = None
    ) -> None:
        """Upsert by key: delete rows whose ``bucket_by`` value is in ``keys_df`` and insert ``df``. Idempotent."""
        if self.exists():
            self.rewrite(
                keys_df,
                lambda target: self._match(target, keys_df, "left_anti").unionByName(
                    df
                ),
                built_from,
            )
        else:
            self.replace(df, built_from)

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version no longer references, for an external retention job to delete.

        That job may also delete all manifests in ``versions/`` except the latest.
        """
        data_folder = Location(self.spark, f"{self.path}/data")
        referenced = {
            folder.rpartition(f"/{BUCKET}=")[0] or folder
            for folder in self._existing().folders.values()
        }
        return sorted(
            {f"{data_folder.qualified()}/{name}" for name in data_folder.names("*")}
            - referenced
        )

    def _existing(self) -> Snapshot:
        current = self.snapshot()
        if current is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return current

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(buckets)).cast("int")

    def _touched(self, snapshot: Snapshot, keys_df: DataFrame) -> set[int]:
        """Return the keys' bucket IDs. At most ``snapshot.buckets`` values are collected, regardless of key count."""
        if snapshot.buckets == 1:
            return {0}
        return {
            bucket
            for (bucket,) in keys_df.select(self._bucket(snapshot.buckets))
            .distinct()
            .collect()
        }

    def _match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            df, keys_df.select(self.bucket_by).distinct(), [self.bucket_by], how
        )

    def _write(
        self, df: DataFrame, buckets: int, is_bucketed: bool = False
    ) -> dict[int, str]:
        location = Location(self.spark, f"{self.path}/data/{uuid4().hex}")
        folder = location.qualified()
        if buckets == 1:
            df.write.parquet(folder)
            return {0: folder}
        # Rebalancing coalesces each bucket into a few files but splits a skewed bucket across many tasks.
        bucketed = df.withColumn(BUCKET, self._bucket(buckets))
        (
            bucketed if is_bucketed else bucketed.hint("rebalance", BUCKET)
        ).write.partitionBy(BUCKET).parquet(folder)
        return {
            int(name.partition("=")[2]): f"{folder}/{name}"
            for name in location.names(f"{BUCKET}=*")
        }

    def _commit(self, snapshot: Snapshot) -> None:
        manifest_json = json.dumps(
            {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        )
        Location(
            self.spark, f"{self.path}/versions/{snapshot.version:012d}.json"
        ).create_text(manifest_json)
