"""Cohort shares and breakdowns over the clean incidents.

Every share is one aggregation pass with conditional counts; breakdowns aggregate per
value first and divide by a window sum over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefile.operators.aggregate import count_by, key_order, pct, ranked, share_within, top_k
from casefile.sources.incidents import with_clean_incidents


def unarmed_not_fleeing() -> Column:
    """armed is 'unarmed' and flee is 'not fleeing'; nulls are outside."""
    return F.coalesce((F.col("armed") == "unarmed") & (F.col("flee") == "not fleeing"), F.lit(False))


def unjust() -> Column:
    """Unarmed, not attacking (null threat counts as not attacking), and not fleeing."""
    not_attack = F.coalesce(F.col("threat_level") != "attack", F.lit(True))
    return unarmed_not_fleeing() & not_attack


def suspicious() -> Column:
    """No body camera, unarmed, and not attacking (null threat counts as not attacking)."""
    not_attack = F.coalesce(F.col("threat_level") != "attack", F.lit(True))
    return (~F.col("body_camera")) & F.coalesce(F.col("armed") == "unarmed", F.lit(False)) & not_attack


def cohort_share(clean: DataFrame, cond: Column, n_name: str, pct_name: str) -> DataFrame:
    """One row: incidents meeting ``cond``, all incidents, and the percentage."""
    agg = clean.agg(F.count_if(cond).alias(n_name), F.count(F.lit(1)).alias("n_total"))
    return agg.select(n_name, "n_total", pct(F.col(n_name), F.col("n_total")).alias(pct_name))


def gender_cohort_share(clean: DataFrame) -> DataFrame:
    """Female incidents as a percentage of all incidents."""
    return cohort_share(clean, F.coalesce(F.col("gender") == "F", F.lit(False)), "n_female", "pct_female")


def unarmed_cohort_share(clean: DataFrame) -> DataFrame:
    """Unarmed, not-fleeing incidents as a percentage of all incidents."""
    return cohort_share(clean, unarmed_not_fleeing(), "n_cohort", "pct")


def gender_cohort_breakdown(clean: DataFrame) -> DataFrame:
    """Weapons among male victims and races among female victims, as percentages.

    Both cohorts come from one pass: each row names its cohort and the value of that
    cohort's dimension.
    """
    tagged = clean.select(
        F.when(F.col("gender") == "M", "male").when(F.col("gender") == "F", "female").alias("cohort"),
        F.when(F.col("gender") == "M", F.col("armed")).otherwise(F.col("race")).alias("value"),
    ).filter(F.col("cohort").isNotNull())
    counts = count_by(tagged, ["cohort", "value"])
    out = share_within(counts, "n", "cohort", "pct").withColumn(
        "dimension", F.when(F.col("cohort") == "male", "armed").otherwise("race"))
    return out.select("cohort", "dimension", "value", "n", "pct") \
        .orderBy("cohort", F.col("n").desc(), *key_order("value"))


def unarmed_cohort_breakdown(clean: DataFrame) -> DataFrame:
    """Within the unarmed, not-fleeing cohort: percentages per race and per camera value.

    Grouping sets compute both breakdowns in one aggregation; ``grouping_id`` tells the
    dimension apart.
    """
    cohort = clean.filter(unarmed_not_fleeing()).select(
        "race", F.when(F.col("body_camera"), "true").otherwise("false").alias("camera"))
    sets = cohort.groupingSets([["race"], ["camera"]], "race", "camera") \
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    rows = sets.select(
        F.when(F.col("_gid") == 1, "race").otherwise("body_camera").alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("race")).otherwise(F.col("camera")).alias("value"),
        "n")
    return share_within(rows, "n", "dimension", "pct").orderBy("dimension", F.col("n").desc(), *key_order("value"))


def unjust_kills_by_race(clean: DataFrame) -> DataFrame:
    """Per race: all incidents, those unarmed, not attacking and not fleeing, and both percentages."""
    per_race = clean.groupBy("race").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(unjust()).alias("n_cohort"))
    with_cohort = share_within(per_race, "n_cohort", None, "pct_of_cohort")
    return with_cohort.select("race", "n_total", "n_cohort",
                              pct(F.col("n_cohort"), F.col("n_total")).alias("pct_of_race"),
                              "pct_of_cohort").orderBy(*key_order("race"))


def unjust_kills_by_state_and_race(clean: DataFrame) -> DataFrame:
    """Which races the unjust killings of each state hit, states with most of them first."""
    groups = clean.groupBy("state", "race").agg(F.count_if(unjust()).alias("n_cohort"), F.count(F.lit(1)).alias("n_total"))
    in_state = groups.withColumn("n_state_cohort", F.sum("n_cohort").over(Window.partitionBy("state")))
    rows = in_state.filter(F.col("n_cohort") > 0)
    return rows.withColumn("pct_of_state_cohort", pct(F.col("n_cohort"), F.col("n_state_cohort"))).orderBy(
        F.col("n_state_cohort").desc(), *key_order("state"), F.col("n_cohort").desc(), *key_order("race"))


def top_states_unjust_kills(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k states with most unarmed, non-attacking, non-fleeing incidents."""
    per_state = clean.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count_if(unjust()).alias("n_cohort"), F.count(F.lit(1)).alias("n_total"))
    top = top_k(per_state.filter(F.col("n_cohort") > 0), [F.col("n_cohort").desc(), F.col("state").asc()], k)
    return top.select(F.col("rank").cast("int"), "state", "n_cohort", "n_total").orderBy("rank")


def suspicious_cases_by_race(clean: DataFrame) -> DataFrame:
    """Per race, unfilmed incidents of unarmed, non-attacking people and their share."""
    counts = count_by(clean.filter(suspicious()).select("race"), "race")
    return ranked(share_within(counts, "n", None, "pct"), "n", "race")


def mental_illness_vs_threat_level(clean: DataFrame) -> DataFrame:
    """Incidents per (signs of mental illness, threat level), as counts and row percentages."""
    counts = count_by(clean.select("signs_of_mental_illness", "threat_level"),
                      ["signs_of_mental_illness", "threat_level"])
    return share_within(counts, "n", "signs_of_mental_illness", "pct") \
        .orderBy("signs_of_mental_illness", *key_order("threat_level"))


def threat_level_cohorts(clean: DataFrame) -> DataFrame:
    """Per threat level, the shares unarmed, fleeing, filmed and with signs of mental illness."""
    fleeing = F.coalesce(F.col("flee") != "not fleeing", F.lit(False))
    agg = clean.groupBy("threat_level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("armed") == "unarmed").alias("_u"),
        F.count_if(fleeing).alias("_f"),
        F.count_if(F.col("body_camera")).alias("_b"),
        F.count_if(F.col("signs_of_mental_illness")).alias("_m"))
    return agg.select("threat_level", "n",
                      pct(F.col("_u"), F.col("n")).alias("pct_unarmed"),
                      pct(F.col("_f"), F.col("n")).alias("pct_fleeing"),
                      pct(F.col("_b"), F.col("n")).alias("pct_body_camera"),
                      pct(F.col("_m"), F.col("n")).alias("pct_mental_illness")).orderBy(*key_order("threat_level"))


# DuckDB SQL stating each result above from the raw tables.
_UNARMED = "coalesce(armed = 'unarmed' AND flee = 'not fleeing', false)"
UNJUST_SQL = f"({_UNARMED} AND coalesce(threat_level <> 'attack', true))"
_SUSPICIOUS = "(NOT body_camera AND coalesce(armed = 'unarmed', false) AND coalesce(threat_level <> 'attack', true))"

GENDER_COHORT_SHARE_SQL = with_clean_incidents("""
SELECT count(*) FILTER (WHERE gender = 'F') AS n_female, count(*) AS n_total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE gender = 'F')) * 100.0::DOUBLE / count(*) END AS pct_female
FROM clean_incidents""")
UNARMED_COHORT_SHARE_SQL = with_clean_incidents(f"""
SELECT count(*) FILTER (WHERE {_UNARMED}) AS n_cohort, count(*) AS n_total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {_UNARMED})) * 100.0::DOUBLE / count(*) END AS pct
FROM clean_incidents""")
GENDER_COHORT_BREAKDOWN_SQL = with_clean_incidents("""
SELECT cohort, dimension, value, n, n * 100.0::DOUBLE / sum(n) OVER (PARTITION BY cohort) AS pct FROM (
  SELECT 'male' AS cohort, 'armed' AS dimension, armed AS value, count(*) AS n FROM clean_incidents
  WHERE gender = 'M' GROUP BY armed
  UNION ALL
  SELECT 'female', 'race', race, count(*) FROM clean_incidents WHERE gender = 'F' GROUP BY race)""")
UNARMED_COHORT_BREAKDOWN_SQL = with_clean_incidents(f"""
SELECT dimension, value, n, n * 100.0::DOUBLE / sum(n) OVER (PARTITION BY dimension) AS pct FROM (
  SELECT 'race' AS dimension, race AS value, count(*) AS n FROM clean_incidents WHERE {_UNARMED} GROUP BY race
  UNION ALL
  SELECT 'body_camera', CASE WHEN body_camera THEN 'true' ELSE 'false' END, count(*) FROM clean_incidents
  WHERE {_UNARMED} GROUP BY 2)""")
UNJUST_KILLS_BY_RACE_SQL = with_clean_incidents(f"""
SELECT race, n_total, n_cohort, n_cohort * 100.0::DOUBLE / n_total AS pct_of_race,
       CASE WHEN sum(n_cohort) OVER () > 0 THEN n_cohort * 100.0::DOUBLE / sum(n_cohort) OVER () END AS pct_of_cohort
FROM (SELECT race, count(*) AS n_total, count(*) FILTER (WHERE {UNJUST_SQL}) AS n_cohort FROM clean_incidents GROUP BY race)""")
TOP_STATES_UNJUST_KILLS_SQL = with_clean_incidents(f"""
SELECT CAST(row_number() OVER (ORDER BY n_cohort DESC, state) AS INTEGER) AS rank, state, n_cohort, n_total FROM (
  SELECT state, count(*) FILTER (WHERE {UNJUST_SQL}) AS n_cohort, count(*) AS n_total FROM clean_incidents
  WHERE state IS NOT NULL GROUP BY state)
WHERE n_cohort > 0 QUALIFY rank <= 10""")
UNJUST_KILLS_BY_STATE_AND_RACE_SQL = with_clean_incidents(f"""
SELECT *, n_cohort * 100.0::DOUBLE / n_state_cohort AS pct_of_state_cohort FROM (
  SELECT state, race, count(*) FILTER (WHERE {UNJUST_SQL}) AS n_cohort, count(*) AS n_total,
         CAST(sum(count(*) FILTER (WHERE {UNJUST_SQL})) OVER (PARTITION BY state) AS BIGINT) AS n_state_cohort
  FROM clean_incidents GROUP BY state, race)
WHERE n_cohort > 0""")
SUSPICIOUS_CASES_BY_RACE_SQL = with_clean_incidents(f"""
SELECT race, count(*) AS n, count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct FROM clean_incidents
WHERE {_SUSPICIOUS} GROUP BY race""")
MENTAL_ILLNESS_VS_THREAT_LEVEL_SQL = with_clean_incidents("""
SELECT signs_of_mental_illness, threat_level, count(*) AS n,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY signs_of_mental_illness) AS pct
FROM clean_incidents GROUP BY 1, 2""")
THREAT_LEVEL_COHORTS_SQL = with_clean_incidents("""
SELECT threat_level, count(*) AS n,
       (count(*) FILTER (WHERE armed = 'unarmed')) * 100.0::DOUBLE / count(*) AS pct_unarmed,
       (count(*) FILTER (WHERE flee IS NOT NULL AND flee <> 'not fleeing')) * 100.0::DOUBLE / count(*) AS pct_fleeing,
       (count(*) FILTER (WHERE body_camera)) * 100.0::DOUBLE / count(*) AS pct_body_camera,
       (count(*) FILTER (WHERE signs_of_mental_illness)) * 100.0::DOUBLE / count(*) AS pct_mental_illness
FROM clean_incidents GROUP BY threat_level""")

# The order each result promises.
TOP_STATES_UNJUST_KILLS_SQL += " ORDER BY rank"
UNJUST_KILLS_BY_STATE_AND_RACE_SQL += " ORDER BY n_state_cohort DESC, state ASC NULLS LAST, n_cohort DESC, race ASC NULLS LAST"
