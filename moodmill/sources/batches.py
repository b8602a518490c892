"""Incremental outputs that are written in numbered batches and can be resumed after a crash."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources import files

SNAPSHOT_EVERY = 32


@dataclass(frozen=True)
class BatchStore:
    """An append-only batch store in which each write attempt gets its own subfolder.

    A batch is committed once Spark writes its `_SUCCESS` marker, so readers never see a partial batch,
    retries are idempotent, and nothing is deleted.
    """

    spark: SparkSession
    path: str

    def finished(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch-*/_SUCCESS")
        matches = (
            re.fullmatch(r"(.*/batch-(\d+)-\w+)/_SUCCESS", marker) for marker in markers
        )
        return {int(match[2]): match[1] for match in matches if match}

    def latest(self) -> str | None:
        """Return the folder of the latest committed batch, or None if there is none."""
        return next(reversed(self.finished().values()), None)

    def next_number(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if the store is empty."""
        return max(self.finished(), default=-1) + 1

    def new_folder(self, batch_id: int | None = None) -> str:
        """Return a unique output path for `batch_id`, which defaults to the next batch."""
        return f"{self._prefix(self.next_number() if batch_id is None else batch_id)}{uuid.uuid4().hex}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` to Parquet as batch `batch_id`, unless that batch is already committed."""
        if not files.glob_paths(self.spark, f"{self._prefix(batch_id)}*/_SUCCESS"):
            df.write.parquet(self.new_folder(batch_id))

    def read(self, schema: str, first: int = 0) -> DataFrame:
        """Read all committed batches with an ID of at least `first`."""
        folders = (
            folder for batch_id, folder in self.finished().items() if batch_id >= first
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def read_latest(self, schema: str) -> DataFrame:
        """Read the latest committed batch, for outputs where each batch supersedes the previous one."""
        return self.read(schema, first=max(self.finished(), default=0))

    def _prefix(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}-"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each batch stores only the changed rows, and reads return the latest version per key.

    Every `SNAPSHOT_EVERY`-th batch is a full snapshot, which bounds the number of batches a reader has to merge.
    """

    folder: BatchStore
    schema: str
    keys: Sequence[str]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in `only`."""
        latest_id = max(self.folder.finished(), default=0)
        versions = self.folder.read(
            f"{self.schema}, batch bigint", first=latest_id - latest_id % SNAPSHOT_EVERY
        )
        if only is not None:
            versions = versions.join(only, list(self.keys), "left_semi")
        payload = F.struct(*versions.drop("batch", *self.keys).columns)
        return (
            versions.groupBy(*self.keys)
            .agg(F.max_by(payload, "batch").alias("row"))
            .select(*self.keys, "row.*")
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Upsert `updates_df` as batch `batch_id`, using `combine` to merge each key's updates with its current row.

        Batch IDs must be consecutive and start at 0, like streaming micro-batch IDs.
        """
        if self.folder.latest():
            changed_keys = updates_df.select(*self.keys).distinct()
            updates_df = updates_df.unionByName(
                self.read(only=changed_keys if batch_id % SNAPSHOT_EVERY else None)
            )
        self.folder.append(
            combine(updates_df).withColumn("batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
