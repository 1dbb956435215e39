"""Day-by-day upserts of delivered incident batches into a curated table keyed by id.

Deliveries form one batch per UTC day of ``loaded_at``. The ledger holds the row count and a
checksum of every applied batch. A batch that it doesn't hold is pending: a new day, or an
applied day that has more rows now. Pending days are applied in order, some at a time:

1. their rows are validated as the batch loader does;
2. rejected rows that no earlier run has quarantined go to the quarantine of this run;
3. accepted rows are merged by id with the curated rows of the id-range buckets they
   fall in, keeping the row with the latest ``loaded_at``; only those buckets are
   rewritten, under the run's number, and a manifest names each bucket's current run;
4. the applied batches are appended to the ledger, which is the commit point.

The merge keeps the latest ``loaded_at`` per id: associative, commutative and idempotent.
Applying the days one at a time, all at once, twice, or out of order gives the same
table. A run stopped halfway resumes after its last commit.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefile.functions.parse import utc_day
from casefile.sources.incidents import (
    CLEAN_COLUMNS, LOAD_INCIDENTS_SQL, latest_per_id, rejected_incidents, typed_incidents,
)
from casefile.streaming.ingest import curated_schema
from casefile.streaming.state import BucketedState

LEDGER = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_rows", T.LongType()),
                       T.StructField("n_accepted", T.LongType()), T.StructField("checksum", T.StringType()),
                       T.StructField("version", T.LongType())])


def _ledger(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(f"{out}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def current_version(spark: SparkSession, out: str) -> int | None:
    """The newest run recorded in the ledger."""
    found = _ledger(spark, out).agg(F.max("version")).first()[0]
    return int(found) if found is not None else None


def _state(spark: SparkSession, out: str, bucket_width: int) -> BucketedState:
    return BucketedState(spark, out, "curated", curated_schema(spark), bucket_width)


def curated_table(spark: SparkSession, out: str, bucket_width: int = 100_000) -> DataFrame:
    """The curated table as of the newest run recorded in the ledger."""
    version = current_version(spark, out)
    state = _state(spark, out, bucket_width)
    return state.read(state.manifest(version if version is not None else -1))


def _pending_days(deliveries: DataFrame, ledger: DataFrame) -> list[dict]:
    """Row count and checksum of each delivered day that the ledger lacks (at most one row per day)."""
    columns = [c for c in deliveries.columns if c != "day"]
    delivered = deliveries.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64(*columns).cast("decimal(20)")).cast("string").alias("checksum"))
    known = ledger.select(F.col("day").alias("_day"), F.col("n_rows").alias("_n"), F.col("checksum").alias("_sum"))
    same = F.col("day").eqNullSafe(F.col("_day")) & (F.col("n_rows") == F.col("_n")) & (F.col("checksum") == F.col("_sum"))
    return [r.asDict() for r in delivered.join(known, same, "left_anti").orderBy("day").collect()]


def _quarantine(spark: SparkSession, rejected: DataFrame, days: list[dict], out: str, previous: int | None, run: int) -> None:
    """Write the rejected rows, with their day, that committed runs haven't written; a repeated run replaces its own.

    Files of the quarantine are sorted by day, so only rows of the applied ``days`` are read again."""
    if previous is not None:
        schema = T.StructType([*rejected.schema.fields, T.StructField("run", T.LongType())])
        written = spark.read.schema(schema).parquet(f"{out}/quarantine").filter(F.col("run") <= previous)
        known = [d["day"] for d in days if d["day"] is not None]
        if known:
            written = written.filter(F.col("day").between(min(known), max(known)) | F.col("day").isNull())
        rejected = rejected.exceptAll(written.select(*rejected.columns))
    rejected.sortWithinPartitions("day").write.mode("overwrite").parquet(f"{out}/quarantine/run={run}")


def apply_batches(spark: SparkSession, deliveries: DataFrame, out: str, through_day: str | None = None,
                  bucket_width: int = 100_000, days_per_commit: int = 1000, look_back: int | None = None) -> DataFrame:
    """Apply every pending delivery day (up to ``through_day``) and return the curated table.

    The ledger is written after each ``days_per_commit`` days. With ``look_back``, only rows loaded
    since that many days before the last applied day are read, so that a regular run costs no
    more as the history grows; later rows of older days wait for a run without it.
    """
    ledger = _ledger(spark, out)
    last = ledger.agg(F.max("day")).first()[0] if look_back is not None else None
    if last is not None:
        since = datetime.combine(last - timedelta(days=look_back), time(), timezone.utc)
        deliveries = deliveries.filter(F.col("loaded_at") >= F.lit(since))
    days = deliveries.withColumn("day", utc_day("loaded_at"))
    if through_day is not None:
        days = days.filter(F.col("day") <= F.lit(through_day).cast("date"))
    pending = _pending_days(days, ledger)
    for at in range(0, len(pending), days_per_commit):
        _apply_days(spark, days, pending[at:at + days_per_commit], out, bucket_width)
    return curated_table(spark, out, bucket_width)


def _apply_days(spark: SparkSession, deliveries: DataFrame, days: list[dict], out: str, bucket_width: int) -> None:
    """Merge the rows of ``days`` into the curated table and commit them."""
    previous = current_version(spark, out)
    run = previous + 1 if previous is not None else 1
    wanted = spark.createDataFrame([(d["day"], d["checksum"]) for d in days], "_day date, checksum string")
    rows = deliveries.join(F.broadcast(wanted), F.col("day").eqNullSafe(F.col("_day")), "left_semi").drop("day").persist()
    typed = typed_incidents(rows).withColumn("day", utc_day("loaded_at"))
    _quarantine(spark, rejected_incidents(rows).withColumn("day", utc_day("loaded_at")), days, out, previous, run)
    accepted = typed.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    state = _state(spark, out, bucket_width)
    manifest = state.manifest(previous if previous is not None else -1)
    touched = state.touched(accepted)
    merged = latest_per_id(state.dealt(state.read(manifest, touched).unionByName(accepted), touched), dealt_by=["bucket"])
    state.write(merged, manifest, touched, run)
    stats = typed.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(F.col("reject_reason").isNull()).alias("n_accepted"))
    (stats.join(wanted, F.col("day").eqNullSafe(F.col("_day")))
     .select("day", "n_rows", "n_accepted", "checksum", F.lit(run).cast("bigint").alias("version"))
     .write.mode("append").parquet(f"{out}/ledger"))
    rows.unpersist()


# After the last batch the curated table equals the clean incidents; this DuckDB SQL
# states them.
UPSERTED_INCIDENTS_SQL = LOAD_INCIDENTS_SQL
