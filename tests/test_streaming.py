"""Streams and daily upserts: results do not depend on batch boundaries, a restart from
saved progress neither loses nor repeats rows, and replays change nothing.

The delivery files are split from the odd tables by day in the test's scratch folder."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from casefile import jobs
from casefile.functions.parse import utc_day
from casefile.plans import counts
from casefile.sources.incidents import latest_per_id
from casefile.sources.raw import read_raw
from casefile.streaming import ingest, monthly, upsert, weekly
from casefile.streaming.state import BucketedState
from oracle import assert_same


@pytest.fixture(scope="module")
def deliveries(spark, odd, tmp_path_factory):
    """The odd incidents written as one file per group of 200 delivery days, in day order."""
    folder = str(tmp_path_factory.mktemp("deliveries"))
    raw = read_raw(spark, odd, "incidents")
    days = raw.withColumn("_g", F.floor(F.datediff(F.to_date("loaded_at"), F.lit("2015-01-01")) / 200).cast("int"))
    groups = sorted(r["_g"] for r in days.select("_g").distinct().collect())
    for g in groups:
        days.filter(F.col("_g") == g).drop("_g").coalesce(1).write.parquet(f"{folder}/part-{g:03d}")
    return folder, raw


def test_stream_ingest_with_small_batches_and_restart(spark, odd, deliveries, scratch):
    folder, _ = deliveries
    out = f"{scratch}/ingest"
    groups = sorted(os.listdir(folder))
    first, rest = groups[: len(groups) // 2], groups[len(groups) // 2:]
    staging = f"{scratch}/arriving"
    for g in first:
        shutil.copytree(f"{folder}/{g}", f"{staging}/{g}")
    ingest.run_ingest(spark, staging, out, pattern="*.parquet", max_files_per_trigger=2)
    for g in rest:
        shutil.copytree(f"{folder}/{g}", f"{staging}/{g}")
    result = ingest.run_ingest(spark, staging, out, pattern="*.parquet", max_files_per_trigger=3)
    assert_same(result, ingest.CURATED_INCIDENTS_SQL, odd)
    audit = {r["outcome"]: r["n"] for r in jobs.ingest_audit(spark, odd).filter("source = 'incidents'").collect()}
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == audit.get("bad_date", 0) + audit.get("no_body_camera", 0)


def test_month_counts_follow_corrections(spark, odd, deliveries, scratch):
    folder, _ = deliveries
    result = monthly.run_month_counts(spark, folder, f"{scratch}/months", pattern="*.parquet", max_files_per_trigger=4)
    expected = counts.count_by_month(jobs.clean(spark, odd))
    assert [tuple(r) for r in result.collect()] == [tuple(r) for r in expected.collect()]


def test_weekly_counts_do_not_depend_on_grouping_of_days(spark, odd, deliveries, scratch):
    folder, _ = deliveries
    one_by_one = weekly.run_weekly_counts(spark, folder, f"{scratch}/w1", pattern="*.parquet", max_files_per_trigger=1)
    assert_same(one_by_one, weekly.WEEKLY_COUNTS_LATE_SQL, odd)
    all_at_once = weekly.run_weekly_counts(spark, odd, f"{scratch}/w2")
    assert sorted(tuple(r) for r in all_at_once.collect()) == sorted(tuple(r) for r in one_by_one.collect())
    assert one_by_one.agg(F.sum("n_late")).first()[0] > 0


def test_upsert_restart_replay_and_order(spark, odd, scratch):
    raw = read_raw(spark, odd, "incidents")
    out = f"{scratch}/upsert"
    upsert.apply_batches(spark, raw, out, through_day="2018-06-30")
    middle = upsert.apply_batches(spark, raw, out, through_day="2018-06-30")
    assert middle.count() > 0
    final = upsert.apply_batches(spark, raw, out)
    assert_same(final, upsert.UPSERTED_INCIDENTS_SQL, odd)
    replay = upsert.apply_batches(spark, raw, out)
    assert sorted(tuple(r) for r in replay.collect()) == sorted(tuple(r) for r in final.collect())
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() == ledger.select("day").distinct().count()
    late_first = f"{scratch}/upsert_reversed"
    upsert.apply_batches(spark, raw.filter(F.to_date("loaded_at") > F.lit(dt.date(2020, 1, 1))), late_first)
    reversed_order = upsert.apply_batches(spark, raw, late_first)
    assert sorted(tuple(r) for r in reversed_order.collect()) == sorted(tuple(r) for r in final.collect())


def test_upsert_takes_later_rows_of_an_applied_day(spark, odd, scratch):
    raw = read_raw(spark, odd, "incidents")
    half = raw.filter(F.crc32(F.col("id").cast("string")) % 2 == 0)
    rejects = lambda out: spark.read.parquet(f"{out}/quarantine").count()
    at_once, in_parts = f"{scratch}/upsert_at_once", f"{scratch}/upsert_in_parts"
    upsert.apply_batches(spark, raw, at_once)
    upsert.apply_batches(spark, half, in_parts)
    assert 0 < rejects(in_parts) < rejects(at_once)
    for _ in range(2):  # the second time is a replay
        assert_same(upsert.apply_batches(spark, raw, in_parts), upsert.UPSERTED_INCIDENTS_SQL, odd)
        assert rejects(in_parts) == rejects(at_once)


def test_upsert_with_look_back_reads_recent_days_only(spark, odd, scratch):
    rows = jobs.raw(spark, odd, "incidents")
    first = rows.filter("loaded_at < '2020-01-01'")
    ids = lambda table: {r.id for r in table.select("id").collect()}
    upsert.apply_batches(spark, first.filter("id % 2 = 0"), scratch)
    recent = ids(upsert.apply_batches(spark, rows, scratch, look_back=30))
    whole = ids(upsert.apply_batches(spark, rows, scratch))
    assert recent < whole == ids(jobs.clean(spark, odd))


def test_upsert_resumes_after_its_last_commit(spark, odd, scratch, monkeypatch):
    raw, out = read_raw(spark, odd, "incidents"), f"{scratch}/upsert_stopped"
    n_days = raw.select(F.to_date("loaded_at")).distinct().count()
    apply, groups = upsert._apply_days, []

    def stop_in_second_group(spark, deliveries, days, *rest):
        groups.append(len(days))
        if len(groups) == 2:
            raise RuntimeError("stopped")
        apply(spark, deliveries, days, *rest)

    monkeypatch.setattr(upsert, "_apply_days", stop_in_second_group)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert.apply_batches(spark, raw, out, days_per_commit=n_days // 2 + 1)
    assert_same(upsert.apply_batches(spark, raw, out), upsert.UPSERTED_INCIDENTS_SQL, odd)
    assert groups[0] + sum(groups[2:]) == n_days


def test_delivery_days_do_not_depend_on_session_time_zone(spark, odd, scratch):
    utc_weeks = sorted(tuple(r) for r in weekly.run_weekly_counts(spark, odd, f"{scratch}/utc").collect())
    utc_lag = sorted(tuple(r) for r in jobs.delivery_lag_by_year(spark, odd).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        la_weeks = sorted(tuple(r) for r in weekly.run_weekly_counts(spark, odd, f"{scratch}/la").collect())
        la_lag = sorted(tuple(r) for r in jobs.delivery_lag_by_year(spark, odd).collect())
        early_utc = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        day, local_day = early_utc.select(utc_day("t"), F.to_date("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert la_weeks == utc_weeks
    assert la_lag == utc_lag
    assert day == dt.date(2020, 1, 2) and local_day == dt.date(2020, 1, 1)


def test_weekly_counts_with_days_split_across_files(spark, odd, scratch):
    """Files cut by row count in load order, so delivery days span files."""
    from pyspark.sql import Window
    raw = read_raw(spark, odd, "incidents")
    n = raw.count()
    ranked = raw.withColumn("_k", F.floor((F.row_number().over(Window.orderBy("loaded_at", "id")) - 1) * 12 / n))
    folder = f"{scratch}/chunks"
    for k in range(12):
        ranked.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")
    result = weekly.run_weekly_counts(spark, folder, f"{scratch}/w", pattern="*.parquet", max_files_per_trigger=1)
    assert_same(result, weekly.WEEKLY_COUNTS_LATE_SQL, odd)


def test_merged_buckets_are_shuffled_once(spark, scratch):
    accepted = spark.range(5000).selectExpr("id % 3000 as id", "concat('v', id) as city", "timestamp_seconds(id) as loaded_at")
    state = BucketedState(spark, scratch, "curated", accepted.schema, 1000)
    merged = latest_per_id(state.dealt(accepted, state.touched(accepted)), dealt_by=["bucket"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.bucket, r.id, r.city) for r in merged.collect()) == [(i // 1000, i, f"v{i + 3000 if i < 2000 else i}") for i in range(3000)]
