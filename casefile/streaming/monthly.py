"""Month counts kept current from an incident stream, corrections included.

State per id (its latest accepted ``loaded_at`` and month) lives in id-range buckets,
and a batch reads and rewrites only the buckets its ids fall in. Each batch takes its
latest accepted row per id, keeps those newer than the stored version, and turns them
into count changes: +1 for the new month and -1 for the month the id leaves. The month table (at most twelve rows) is updated with the summed
changes and written as the batch's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefile.plans.counts import COUNT_BY_MONTH_SQL
from casefile.sources.incidents import typed_incidents
from casefile.streaming.state import BucketedState, incident_stream, read_latest, read_previous, write_version

ID_STATE = T.StructType([T.StructField("id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
                         T.StructField("month", T.IntegerType())])
MONTHS = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("n", T.LongType())])


def update_months(spark: SparkSession, out: str, batch: DataFrame, batch_id: int,
                  bucket_width: int = 100_000) -> None:
    """Process one micro-batch: move ids between months and update the counts."""
    accepted = typed_incidents(batch).filter(F.col("reject_reason").isNull())
    latest = accepted.groupBy("id").agg(F.max(F.struct("loaded_at", F.month("date").alias("month"))).alias("_v")) \
        .select("id", F.col("_v.loaded_at").alias("loaded_at"), F.col("_v.month").cast("int").alias("month")).persist()
    ids = BucketedState(spark, out, "ids", ID_STATE, bucket_width)
    manifest = ids.manifest(batch_id - 1)
    touched = ids.touched(latest)
    state = ids.read(manifest, touched)
    months = read_previous(spark, out, "months", batch_id, MONTHS)
    joined = latest.alias("b").join(state.alias("s"), "id", "left")
    newer = joined.filter(F.col("s.loaded_at").isNull() | (F.col("b.loaded_at") > F.col("s.loaded_at")))
    changes = newer.select(F.col("b.month").alias("month"), F.lit(1).alias("d")).unionByName(
        newer.filter(F.col("s.month").isNotNull()).select(F.col("s.month").alias("month"), F.lit(-1).alias("d")))
    delta = changes.groupBy("month").agg(F.sum("d").cast("bigint").alias("d"))
    updated = (months.join(delta, "month", "full")
               .select("month", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("n"))
               .filter(F.col("n") > 0))
    write_version(updated.coalesce(1), out, "months", batch_id)
    new_state = state.join(newer.select("id"), "id", "left_anti").unionByName(
        newer.select("id", F.col("b.loaded_at").alias("loaded_at"), F.col("b.month").alias("month")))
    ids.write(new_state, manifest, touched, batch_id)
    latest.unpersist()


def run_month_counts(spark: SparkSession, source_folder: str, out: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file, resuming from the checkpoint, and return the counts."""
    query = (incident_stream(spark, source_folder, pattern, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: update_months(spark, out, df, batch_id))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return month_counts(spark, out)


def month_counts(spark: SparkSession, out: str) -> DataFrame:
    """The month counts as of the last processed micro-batch."""
    return read_latest(spark, out, "months", MONTHS).orderBy("month")


# Once the whole stream is processed the counts equal the batch month counts; this
# DuckDB SQL states them.
STREAM_MONTH_COUNTS_SQL = COUNT_BY_MONTH_SQL
