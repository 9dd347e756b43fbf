"""Versioned snapshot tables for ``foreachBatch`` state, and stream sources."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class SnapshotTable:
    """A table rewritten once per micro-batch as ``<root>/<name>/v=<batch>``.

    ``commit(batch)`` records that every table of the batch is complete; a
    reader takes the latest committed version before a given batch, so a batch
    re-run after a failure reads the same input and overwrites its own output.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark, self.root, self.name, self.schema = spark, root.rstrip("/"), name, schema

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/{self.name}/v={batch_id}"

    def read(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._path(batch_id))
        return self.read(batch_id)


class CommitLog:
    """Batch ids whose snapshots are complete, kept as a small Parquet table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_commits"

    def last_before(self, batch_id: int) -> int | None:
        try:
            done = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        row = done.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def last(self) -> int | None:
        return self.last_before(2 ** 62)

    def commit(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(batch_id,)], "batch_id long")
         .write.mode("append").parquet(self.path))


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in path for ch in "*?[") and path.endswith(".parquet"):
        # A single table file: stream it through a glob that matches its name alone.
        folder, _, name = path.rpartition("/")
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming write, process everything available, stop it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


class PartitionedSnapshot:
    """A state table split by a partition value; a batch rewrites only what it touches.

    Every touched partition must still hold rows after the batch, which is the
    case for merges that only add or replace rows.

    Version ``v`` of the table is a manifest (partition value -> folder).  A
    batch writes the partitions it changed to ``<root>/<name>/v=<batch>/`` and
    a new manifest that points the untouched partitions at their earlier
    folders, so the work per batch grows with the batch, not with the state.
    The manifest has one row per partition value and is read on the driver.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType, part):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.schema = schema
        self.part = F.col(part) if isinstance(part, str) else part
        self.manifest = SnapshotTable(spark, root, f"{name}_manifest",
                                      StructType([StructField("part", StringType(), True),
                                                  StructField("path", StringType(), True)]))

    def _paths(self, batch_id: int | None) -> dict[str, str]:
        if batch_id is None:
            return {}
        return {r["part"]: r["path"] for r in self.manifest.read(batch_id).collect()}

    def read(self, batch_id: int | None, parts: list[str] | None = None) -> DataFrame:
        paths = self._paths(batch_id)
        chosen = [p for k, p in paths.items() if parts is None or k in parts]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*chosen).select(*self.schema.fieldNames())

    def write(self, batch_id: int, prev: int | None, df: DataFrame, touched: list[str]) -> None:
        """Store ``df`` (all rows of the ``touched`` partitions) as version ``batch_id``."""
        paths = self._paths(prev)
        if touched:
            out = f"{self.root}/{self.name}/v={batch_id}"
            (df.select(*self.schema.fieldNames()).withColumn("_part", self.part.cast("string"))
             .write.mode("overwrite").partitionBy("_part").parquet(out))
            for part in touched:
                paths[part] = f"{out}/_part={part}"
        self.manifest.write(batch_id, self.spark.createDataFrame(sorted(paths.items()), self.manifest.schema))

    def touched(self, df: DataFrame) -> list[str]:
        """Partition values present in ``df`` (bounded by the number of partitions)."""
        return sorted(r[0] for r in df.select(self.part.cast("string")).distinct().collect())
