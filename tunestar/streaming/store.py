"""Exactly-once outputs for ``foreachBatch`` sinks.

A micro-batch may run twice when a query restarts after a stop. Each run of
batch ``n`` writes its rows under a fresh attempt folder and then records
``(n, attempt)`` as a one-row commit; readers use only the first committed
attempt of every batch. Replays therefore never duplicate rows and nothing
written earlier has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id bigint, attempt string"


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _data_path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def commits(self, name: str) -> DataFrame:
        try:
            raw = self.spark.read.option("recursiveFileLookup", "true").parquet(self._commits_path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise
        first = Window.partitionBy("batch_id").orderBy("attempt")
        return raw.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")

    def _attempt(self, name: str, batch_id: int) -> str | None:
        found = self.commits(name).where(F.col("batch_id") == batch_id).first()
        return found and found["attempt"]

    def write(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one batch's rows for ``name``; a batch committed before is skipped."""
        if self._attempt(name, batch_id):
            return
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(self._data_path(name, batch_id, attempt))
        marker = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self._commits_path(name)}/{batch_id}-{attempt}")

    def read_batch(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """The rows stored for one committed batch; a replay sees those of the first run."""
        return self.spark.read.schema(schema).parquet(self._data_path(name, batch_id, str(self._attempt(name, batch_id))))

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed rows of ``name`` with their ``batch_id``, in one scan."""
        commits = self.commits(name)
        if commits.limit(1).count() == 0:
            return self.spark.createDataFrame([], f"batch_id bigint, {schema}")
        data = self.spark.read.parquet(f"{self.root}/{name}")
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn(
            "attempt", F.col("attempt").cast("string"))
        kept = data.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")
        return kept.select("batch_id", *[c for c in kept.columns if c != "batch_id"])

    def latest(self, name: str, schema: str, before: int | None = None) -> DataFrame | None:
        """Rows of the newest committed batch of ``name`` (older than ``before``
        when given, so a replayed batch sees the state it first saw)."""
        commits = self.commits(name)
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        commits = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not commits:
            return None
        c = commits[0]
        return self.spark.read.schema(schema).parquet(self._data_path(name, c.batch_id, c.attempt))
