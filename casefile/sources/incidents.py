"""Incident ingestion: type and validate every field, keep the latest valid version of
each incident, and quarantine the rest.

Deliveries repeat: an identical copy, or a corrected version of the same ``id`` loaded
later. The clean table holds, per id, the accepted row with the latest ``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefile.functions.parse import (
    clean_text, first_char_upper, parse_day_month_year, parse_flag, parse_whole,
    strip_enclosing_quotes,
)

CLEAN_COLUMNS = [
    "id", "name", "date", "manner_of_death", "armed", "age", "gender", "race", "city",
    "state", "signs_of_mental_illness", "threat_level", "flee", "body_camera", "loaded_at",
]

# Reject reasons in the order the rules are checked.
BAD_DATE = "bad_date"
NO_BODY_CAMERA = "no_body_camera"

PART_ROWS = 500_000


def _lower(c: str) -> Column:
    return F.lower(clean_text(c))


def typed_incidents(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns of every raw row plus ``reject_reason`` (null when accepted) and the raw columns in ``keep``."""
    date = parse_day_month_year("date")
    body_camera_text = clean_text("body_camera")
    age = parse_whole("age", "int")
    return raw.select(
        F.col("id"),
        strip_enclosing_quotes(clean_text("name")).alias("name"),
        date.alias("date"),
        _lower("manner_of_death").alias("manner_of_death"),
        _lower("armed").alias("armed"),
        F.when(age >= 0, age).alias("age"),
        first_char_upper("gender").alias("gender"),
        first_char_upper("race").alias("race"),
        clean_text("city").alias("city"),
        F.upper(clean_text("state")).alias("state"),
        parse_flag("signs_of_mental_illness").alias("signs_of_mental_illness"),
        _lower("threat_level").alias("threat_level"),
        _lower("flee").alias("flee"),
        parse_flag("body_camera").alias("body_camera"),
        F.col("loaded_at"),
        F.when(date.isNull(), F.lit(BAD_DATE))
         .when(body_camera_text.isNull(), F.lit(NO_BODY_CAMERA))
         .alias("reject_reason"),
        *keep,
    )


def accepted_incidents(raw: DataFrame) -> DataFrame:
    """Every accepted raw row, typed; repeated deliveries are all still there."""
    return typed_incidents(raw).filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_incidents(raw: DataFrame) -> DataFrame:
    """Rejected raw rows as delivered, with the first rule they fail."""
    date_bad = parse_day_month_year("date").isNull()
    camera_bad = clean_text("body_camera").isNull()
    reason = F.when(date_bad, F.lit(BAD_DATE)).when(camera_bad, F.lit(NO_BODY_CAMERA))
    return raw.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def latest_per_id(rows: DataFrame, key: str = "id", order: str = "loaded_at", dealt_by: Sequence[str] = ()) -> DataFrame:
    """Keep, for each key, the values of the row with the greatest ``order`` value.

    One aggregation with a ``max_by`` per column: partial aggregation runs before the
    shuffle, so repeated deliveries of an id are reduced on the map side and no id's
    versions are ever gathered as a group. Because each column is its own aggregate,
    Catalyst drops the ones a query does not use, and the scan reads only the key, the
    order column, the validation inputs and the columns the query needs. Rows equal in
    key and order are identical, so every column comes from the same version.

    Rows already partitioned by ``dealt_by``, columns that follow from the key, are not shuffled again.
    """
    others = [c for c in rows.columns if c not in (key, order, *dealt_by)]
    aggs = [F.max_by(F.col(c), F.col(order)).alias(c) for c in others]
    return rows.groupBy(*dealt_by, key).agg(*aggs, F.max(order).alias(order)).select(*rows.columns)


def latest_in_parts(rows: DataFrame, n_rows: int) -> DataFrame:
    """``latest_per_id`` of all columns of about ``n_rows`` rows, for writing whole tables.

    Texts are aggregated by sorting them. Whole rows are therefore dealt by id to as many tasks
    as keep each sort to about ``PART_ROWS`` rows, whatever the size of the table.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // PART_ROWS))
    return latest_per_id(rows.repartition(parts, "id"))


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incidents: one row per id with at least one accepted row."""
    return latest_per_id(accepted_incidents(raw)).select(*CLEAN_COLUMNS)


def incident_history(raw: DataFrame) -> DataFrame:
    """Every accepted version of each incident with the time it was current.

    ``valid_to`` is the load time of the next accepted version, null for the latest. Copies
    of a version are removed first, so an id delivered again and again stays a short group.
    """
    versions = accepted_incidents(raw).dropDuplicates(["id", "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy("id").orderBy("loaded_at"))
    return versions.select(*CLEAN_COLUMNS[:-1], F.col("loaded_at").alias("valid_from"), following.alias("valid_to"))


# DuckDB SQL over the raw ``incidents`` table stating the typed rows with their reject
# reason, the accepted rows and the clean incidents: the same trimming, patterns and
# latest-version rule, written independently of the code above.
TYPED_INCIDENTS_SQL = r"""
WITH typed AS (
  SELECT
    id,
    nullif(trim(name), '') AS name0,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
         THEN TRY_CAST(concat('20', split_part(trim(date), '/', 3), '-', lpad(split_part(trim(date), '/', 2), 2, '0'),
                              '-', lpad(split_part(trim(date), '/', 1), 2, '0')) AS DATE) END AS date,
    lower(nullif(trim(manner_of_death), '')) AS manner_of_death,
    lower(nullif(trim(armed), '')) AS armed,
    CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age0,
    upper(substr(nullif(trim(gender), ''), 1, 1)) AS gender,
    upper(substr(nullif(trim(race), ''), 1, 1)) AS race,
    nullif(trim(city), '') AS city,
    upper(nullif(trim(state), '')) AS state,
    coalesce(lower(trim(signs_of_mental_illness)) = 'true', false) AS signs_of_mental_illness,
    lower(nullif(trim(threat_level), '')) AS threat_level,
    lower(nullif(trim(flee), '')) AS flee,
    coalesce(lower(trim(body_camera)) = 'true', false) AS body_camera,
    nullif(trim(body_camera), '') IS NULL AS no_camera,
    loaded_at
  FROM incidents
)
SELECT id,
       CASE WHEN name0 LIKE '"%"' AND length(name0) >= 2 THEN substr(name0, 2, length(name0) - 2) ELSE name0 END AS name,
       date, manner_of_death, armed, CASE WHEN age0 >= 0 THEN age0 END AS age, gender, race, city, state,
       signs_of_mental_illness, threat_level, flee, body_camera, loaded_at,
       CASE WHEN date IS NULL THEN 'bad_date' WHEN no_camera THEN 'no_body_camera' END AS reject_reason
FROM typed
"""

_COLUMNS_SQL = ", ".join(CLEAN_COLUMNS)

ACCEPTED_INCIDENTS_SQL = f"SELECT {_COLUMNS_SQL} FROM ({TYPED_INCIDENTS_SQL}) WHERE reject_reason IS NULL"

CLEAN_INCIDENTS_SQL = f"""
SELECT * FROM ({ACCEPTED_INCIDENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""


INCIDENT_HISTORY_SQL = f"""
SELECT * EXCLUDE (loaded_at), loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to
FROM (SELECT DISTINCT * FROM ({ACCEPTED_INCIDENTS_SQL}))
"""


def with_clean_incidents(body: str) -> str:
    """DuckDB SQL with the clean incidents available as ``clean_incidents``."""
    return f"WITH clean_incidents AS ({CLEAN_INCIDENTS_SQL}) {body}"


LOAD_INCIDENTS_SQL = with_clean_incidents("SELECT * FROM clean_incidents")
