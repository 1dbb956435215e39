"""Weekly incident counts from a stream with a lateness limit, reporting late records.

Deliveries are grouped into daily batches by the UTC day of ``loaded_at``. A day's
watermark is the greatest incident date among accepted rows of all earlier days, minus
the allowed lateness. Each id is represented by its first accepted row; a representative
dated before its day's watermark is late: it is left out of the weekly count and
reported in ``n_late``.

The state keeps each delivery day's greatest date (one row per day), so a day's
watermark comes from all earlier days whichever micro-batch brought them: the result is
the same however rows are grouped into micro-batches, as long as they arrive in
``loaded_at`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefile.functions.parse import utc_day
from casefile.sources.incidents import typed_incidents
from casefile.streaming.state import BucketedState, incident_stream, read_latest, read_previous, write_version

SEEN = T.StructType([T.StructField("id", T.LongType())])
DAY_MAX = T.StructType([T.StructField("day", T.DateType()), T.StructField("day_max", T.DateType())])
WEEKS = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("n", T.LongType()),
                      T.StructField("n_late", T.LongType())])


def first_versions(accepted: DataFrame) -> DataFrame:
    """Each id's first accepted row of the batch: id, date and delivery day."""
    days = accepted.withColumn("day", utc_day("loaded_at"))
    return days.groupBy("id").agg(F.min(F.struct("loaded_at", "date", "day")).alias("_r")) \
        .select("id", "_r.date", "_r.day")


def weekly_update(accepted: DataFrame, first: DataFrame, seen: DataFrame, prior_days: DataFrame, weeks: DataFrame,
                  lateness_days: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New (seen ids of the touched buckets, per-day maximum dates, week counts) after the
    rows in ``accepted``; ``first`` holds each id's first accepted row among them.

    A day's watermark is the greatest date of all earlier days, whichever micro-batch
    brought them, so a day split over micro-batches is handled like a whole one.
    """
    days = accepted.withColumn("day", utc_day("loaded_at"))
    batch_days = days.groupBy("day").agg(F.max("date").alias("day_max"))
    all_days = prior_days.unionByName(batch_days).groupBy("day").agg(F.max("day_max").alias("day_max"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = (all_days.select("day", F.date_sub(F.max("day_max").over(earlier), lateness_days).alias("watermark"))
             .join(batch_days.select("day"), "day", "left_semi"))
    reps = first.join(seen, "id", "left_anti").join(marks, "day", "left")
    late = F.coalesce(F.col("date") < F.col("watermark"), F.lit(False))
    added = reps.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.count_if(~late).alias("n"), F.count_if(late).alias("n_late"))
    new_weeks = (weeks.join(added.withColumnsRenamed({"n": "_n", "n_late": "_l"}), "week_start", "full")
                 .select("week_start", (F.coalesce("n", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("n"),
                         (F.coalesce("n_late", F.lit(0)) + F.coalesce("_l", F.lit(0))).cast("bigint").alias("n_late")))
    new_seen = seen.unionByName(reps.select("id"))
    return new_seen, all_days, new_weeks


def update_weeks(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, lateness_days: int,
                 bucket_width: int = 100_000) -> None:
    """Process one micro-batch: update seen ids, the per-day maximum dates and the week counts."""
    accepted = typed_incidents(batch).filter(F.col("reject_reason").isNull()).select("id", "date", "loaded_at").persist()
    first = first_versions(accepted).persist()
    seen_ids = BucketedState(spark, out, "seen", SEEN, bucket_width)
    manifest = seen_ids.manifest(batch_id - 1)
    touched = seen_ids.touched(first)
    seen = seen_ids.read(manifest, touched)
    prior_days = read_previous(spark, out, "day_max", batch_id, DAY_MAX)
    weeks = read_previous(spark, out, "weeks", batch_id, WEEKS)
    new_seen, new_days, new_weeks = weekly_update(accepted, first, seen, prior_days, weeks, lateness_days)
    write_version(new_days.coalesce(1), out, "day_max", batch_id)
    write_version(new_weeks.coalesce(1), out, "weeks", batch_id)
    seen_ids.write(new_seen, manifest, touched, batch_id)
    first.unpersist()
    accepted.unpersist()


def run_weekly_counts(spark: SparkSession, source_folder: str, out: str, lateness_days: int = 30,
                      pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file, resuming from the checkpoint, and return the counts.

    Files must arrive in ``loaded_at`` order; a day may span several files.
    """
    query = (incident_stream(spark, source_folder, pattern, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: update_weeks(spark, out, df, batch_id, lateness_days))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return week_counts(spark, out)


def week_counts(spark: SparkSession, out: str) -> DataFrame:
    """The week counts as of the last processed micro-batch."""
    return read_latest(spark, out, "weeks", WEEKS).filter((F.col("n") + F.col("n_late")) > 0).orderBy("week_start")


def _weekly_sql() -> str:
    from casefile.sources.incidents import ACCEPTED_INCIDENTS_SQL
    return f"""
WITH acc AS (SELECT id, date, loaded_at, CAST(loaded_at AS DATE) AS day FROM ({ACCEPTED_INCIDENTS_SQL})),
per_day AS (SELECT day, max(date) AS day_max FROM acc GROUP BY day),
marks AS (SELECT day, CAST(max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                           - INTERVAL 30 DAY AS DATE) AS watermark FROM per_day),
reps AS (SELECT id, arg_min(date, loaded_at) AS date, arg_min(day, loaded_at) AS day FROM acc GROUP BY id),
flagged AS (SELECT reps.date, coalesce(reps.date < marks.watermark, false) AS late FROM reps JOIN marks USING (day))
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) FILTER (WHERE NOT late) AS n,
       count(*) FILTER (WHERE late) AS n_late
FROM flagged GROUP BY 1"""


# DuckDB SQL stating the weekly counts once every daily batch is processed.
WEEKLY_COUNTS_LATE_SQL = _weekly_sql()
