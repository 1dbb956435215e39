"""Small helpers for state tables versioned by micro-batch id.

Each micro-batch reads the state written by the previous batch id and writes its own
version. Spark replays a batch with the same id after a failure, so a replay overwrites
the same version with the same content, and a restart from the stream checkpoint
continues after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefile.sources.raw import RAW_SCHEMAS


def version_path(root: str, name: str, batch_id: int) -> str:
    """Folder of one batch version of a state table."""
    return f"{root}/{name}/batch={batch_id}"


def read_previous(spark: SparkSession, root: str, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state written by batch ``batch_id - 1``, or an empty table before the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, name, batch_id - 1))


def write_version(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch version of a state table."""
    df.write.mode("overwrite").parquet(version_path(root, name, batch_id))


def incident_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw incidents of ``folder`` as a stream read with the explicit raw schema.

    By default the stream reads the incident table, a file or a folder of part files. With
    ``pattern`` it reads all files below ``folder`` whose names match. Files are taken oldest
    first, at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS["incidents"]).option("recursiveFileLookup", "true")
    if pattern is None:
        folder = f"{folder}/incident[s].parquet"  # as a glob, the path may name a single file
    else:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_latest(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest version of a state table, or an empty table when none is written."""
    try:
        versions = spark.read.parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, name, int(last)))


BUCKETS = 4096
MANIFEST = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("version", T.LongType())])


class BucketedState:
    """A table keyed by incident id, stored in a fixed number of buckets with versions.

    ``width`` neighbouring ids share a bucket, and ranges of ids are dealt to the buckets in
    turn. Incident ids ascend with the incident date, so a delivery mostly touches few
    buckets, and what the driver knows of them never exceeds ``BUCKETS`` rows. Each micro-batch rewrites only the buckets holding its ids: their rows go to
    ``data/batch=<id>/bucket=<b>``, and a manifest version (one row per bucket, naming
    the batch that last wrote it) is written after the data. A replayed batch reads the
    previous manifest again and rewrites the same folders; readers always follow the
    newest manifest, so they never see a half-written batch.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, bucket_width: int = 100_000):
        self.spark, self.path, self.schema, self.width = spark, f"{root}/{name}", schema, bucket_width

    def bucket(self, id_col: str = "id"):
        return F.pmod(F.floor(F.col(id_col) / F.lit(self.width)), F.lit(BUCKETS)).cast("long")

    def manifest(self, batch_id: int | None) -> dict[int, int]:
        """Bucket to writing batch, as of ``batch_id`` (None: the newest manifest)."""
        if batch_id is not None and batch_id < 0:
            return {}
        try:
            if batch_id is None:
                found = self.spark.read.parquet(f"{self.path}/manifest").agg(F.max("batch")).first()[0]
                if found is None:
                    return {}
                batch_id = int(found)
            rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest/batch={batch_id}").collect()
        except AnalysisException:
            return {}
        return {r["bucket"]: r["version"] for r in rows}

    def read(self, manifest: dict[int, int], buckets: set[int] | None = None) -> DataFrame:
        """Rows of the given buckets (all when None) at the versions the manifest names."""
        wanted = manifest if buckets is None else {b: v for b, v in manifest.items() if b in buckets}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/batch={v}/bucket={b}" for b, v in sorted(wanted.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, ids: DataFrame) -> set[int]:
        """Buckets of the given ids (one value per bucket comes back to the driver)."""
        return {r[0] for r in ids.select(self.bucket()).distinct().collect()}

    def dealt(self, rows: DataFrame, touched: set[int]) -> DataFrame:
        """Rows with their ``bucket``, each bucket whole in one of as many tasks as there are buckets."""
        return rows.withColumn("bucket", self.bucket()).repartition(max(len(touched), 1), "bucket")

    def write(self, rows: DataFrame, manifest: dict[int, int], touched: set[int], batch_id: int) -> dict[int, int]:
        """Write the new rows of the touched buckets, ``dealt`` or not, then the new manifest."""
        if touched:
            rows = rows if "bucket" in rows.columns else self.dealt(rows, touched)
            rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/batch={batch_id}")
        updated = dict(manifest)
        updated.update({b: batch_id for b in touched})
        self.spark.createDataFrame(sorted(updated.items()), MANIFEST).coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/manifest/batch={batch_id}")
        return updated
