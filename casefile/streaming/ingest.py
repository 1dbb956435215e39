"""Streaming ingestion of incident records into a curated table.

Rows are validated exactly as the batch loader does. Each micro-batch appends its
rejected rows to a quarantine table and merges its accepted rows into the curated table
by id: the stored version is replaced only by a row with a later ``loaded_at``. The
merge keeps the latest ``loaded_at`` per id, which is associative and commutative, so
the result does not depend on batch boundaries or order. The curated table is stored in
id-range buckets, and a batch rewrites only the buckets its ids fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.sources.incidents import (
    CLEAN_COLUMNS, LOAD_INCIDENTS_SQL, latest_per_id, rejected_incidents, typed_incidents,
)
from casefile.streaming.state import BucketedState, incident_stream


def curated_schema(spark: SparkSession):
    """The schema of the clean incidents."""
    from casefile.sources.raw import RAW_SCHEMAS
    empty = spark.createDataFrame([], RAW_SCHEMAS["incidents"])
    return typed_incidents(empty).select(*CLEAN_COLUMNS).schema


def merge_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int,
                bucket_width: int = 100_000) -> None:
    """Quarantine the batch's rejects and upsert its accepted rows into the curated table.

    Only the id-range buckets holding the batch's ids are read, merged and rewritten.
    """
    batch = batch.persist()
    rejected_incidents(batch).withColumn("batch_id", F.lit(batch_id)) \
        .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
    accepted = typed_incidents(batch).filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    state = BucketedState(spark, out, "curated", curated_schema(spark), bucket_width)
    manifest = state.manifest(batch_id - 1)
    touched = state.touched(accepted)
    previous = state.read(manifest, touched)
    merged = latest_per_id(state.dealt(previous.unionByName(accepted), touched), dealt_by=["bucket"])
    state.write(merged, manifest, touched, batch_id)
    batch.unpersist()


def run_ingest(spark: SparkSession, source_folder: str, out: str, pattern: str | None = None,
               max_files_per_trigger: int | None = None, bucket_width: int = 100_000) -> DataFrame:
    """Process every available file, resuming from ``out``'s checkpoint, and return the
    curated table as of the last processed batch."""
    stream = incident_stream(spark, source_folder, pattern, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(spark, out, df, batch_id, bucket_width))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return curated(spark, out)


def curated(spark: SparkSession, out: str) -> DataFrame:
    """The curated table as of the newest manifest."""
    state = BucketedState(spark, out, "curated", curated_schema(spark))
    return state.read(state.manifest(None))


# Once every row is processed the curated table equals the clean incidents; this DuckDB
# SQL states them.
CURATED_INCIDENTS_SQL = LOAD_INCIDENTS_SQL
