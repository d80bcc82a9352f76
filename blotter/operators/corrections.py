"""Current incident rows: de-duplicating deliveries and applying the
corrections feed.

Corrections are folded per incident with order-insensitive aggregates
(maxima over (changed_at, correction_id)), so re-deliveries and arrival
order cannot change the outcome and applying a feed twice changes nothing.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.common import materialize
from blotter.schema import RAW_COLUMNS

# Fields a correction can change; latitude and longitude change together.
CORRECTED_FIELDS = ("arrest", "domestic", "category", "district")


def latest_reports(raw: DataFrame, key: str = "incident_id", order: str = "ingested_at") -> DataFrame:
    """One row per incident: the most recently delivered version, unchanged.

    A single grouped maximum over (arrival present, arrival time, row values)
    keeps the newest row of each key; exact repeats collapse, rows lacking
    the arrival time rank below every dated row, and ties between different
    rows are broken by their values (largest first, column by column, nulls
    lowest), so the choice is repeatable.
    """
    cols = [c for c in raw.columns if c != key]
    ranked = F.struct(
        F.col(order).isNotNull().alias("_dated"),
        F.col(order).alias("_at"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    newest = raw.groupBy(key).agg(F.max(ranked).alias("_m"))
    return newest.select(key, *[F.col(f"_m._row.{c}").alias(c) for c in cols]).select(*raw.columns)


def normalized_op(op: Column | str = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(c))


def fold_corrections(corrections: DataFrame) -> DataFrame:
    """Per incident, the net effect of its corrections, in a mergeable form.

    Each column is the largest (key, value) pair, key = (changed_at,
    correction_id): ``_last`` holds the last operation, ``_<field>`` the last
    update carrying that field non-null and ``_point`` the last update with a
    latitude (latitude and longitude together). Maxima ignore re-delivered
    copies and arrival order, and two folds combine by taking maxima again
    (:func:`merge_folds`), so the fold needs no de-duplication and can be
    kept up to date batch by batch.
    """
    c = corrections.withColumn("op", normalized_op("op")).where(F.col("op").isin("update", "delete"))
    key = F.struct("changed_at", "correction_id").alias("k")
    is_update = F.col("op") == "update"
    aggs = [F.max(F.struct(key, F.col("op").alias("v"))).alias("_last")]
    for f in CORRECTED_FIELDS:
        aggs.append(
            F.max(F.when(is_update & F.col(f).isNotNull(), F.struct(key, F.col(f).alias("v")))).alias(f"_{f}")
        )
    point = F.struct(F.col("latitude"), F.col("longitude")).alias("v")
    aggs.append(
        F.max(F.when(is_update & F.col("latitude").isNotNull(), F.struct(key, point))).alias("_point")
    )
    return c.groupBy("incident_id").agg(*aggs)


NET_COLUMNS = ("_last", *[f"_{f}" for f in CORRECTED_FIELDS], "_point")


def merge_folds(folds: DataFrame, keys: tuple[str, ...] = ("incident_id",)) -> DataFrame:
    """Combine several folds of the same incidents (stacked rows) into one."""
    return folds.groupBy(*keys).agg(*[F.max(c).alias(c) for c in NET_COLUMNS])


def apply_net_effects(current: DataFrame, net: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Apply folded corrections to incident rows.

    An incident whose last correction is a delete is removed (or, with
    ``keep_deleted``, kept with ``_deleted`` true as a tombstone); corrected
    fields take the latest value; net effects for unknown incidents insert
    nothing.
    """
    joined = current.join(net.select("incident_id", *NET_COLUMNS), "incident_id", "left")
    out = []
    for col in current.columns:
        if col == "_deleted":
            continue
        if col in CORRECTED_FIELDS:
            out.append(F.coalesce(F.col(f"_{col}.v"), F.col(col)).alias(col))
        elif col in ("latitude", "longitude"):
            out.append(
                F.when(F.col("_point").isNotNull(), F.col(f"_point.v.{col}")).otherwise(F.col(col)).alias(col)
            )
        else:
            out.append(F.col(col))
    deleted = F.coalesce(F.col("_last.v") == F.lit("delete"), F.lit(False))
    if keep_deleted:
        return joined.select(*out, deleted.alias("_deleted"))
    return joined.where(~deleted).select(*out)


def apply_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge the corrections feed into the current incident table.

    Both sides are partitioned by incident_id, so the merge is one shuffle
    join, and a current table already partitioned by the key is not shuffled
    again. Applying the same feed twice gives the same rows.
    """
    return apply_net_effects(current, fold_corrections(corrections))


def out_of_order_flags(distinct: DataFrame) -> DataFrame:
    """Flag each correction that a later-changed correction of the same
    incident arrived before (``_ooo``).

    The earliest arrival among strictly later changes is found in two levels,
    so that no incident's whole history has to sit in one task: per
    (incident, change day) the earliest arrival, carried across later days by
    a window over those day rows; and inside each (incident, day) a window
    over its own corrections.
    """
    day = F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).alias("_day")
    d = distinct.withColumn("_day", day).withColumn("_t", F.unix_micros("changed_at"))
    per_day = d.groupBy("incident_id", "_day").agg(F.min("received_at").alias("_day_min"))
    later_days = Window.partitionBy("incident_id").orderBy(F.desc("_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.withColumn("_later_days_min", F.min("_day_min").over(later_days)).drop("_day_min")
    later_same_day = (
        Window.partitionBy("incident_id", "_day")
        .orderBy(F.desc("_t"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_same_day_min", F.min("received_at").over(later_same_day))
    joined = d.join(per_day, ["incident_id", "_day"], "left")
    earliest_later = F.least(F.col("_later_days_min"), F.col("_same_day_min"))
    return joined.withColumn(
        "_ooo", F.coalesce(earliest_later < F.col("received_at"), F.lit(False))
    ).drop("_day", "_t", "_later_days_min", "_same_day_min")


def correction_feed_audit(corrections: DataFrame, reports: DataFrame) -> DataFrame:
    """Per corrected incident: corrections, re-deliveries, first and last
    change, out-of-order arrivals, deletes, and whether the incident exists.

    Re-deliveries are exact copies, so one hash aggregation over all columns
    yields each distinct correction with its number of copies; out-of-order
    arrivals come from :func:`out_of_order_flags`, which forms no pairs.
    """
    distinct = corrections.groupBy(*corrections.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = out_of_order_flags(distinct)
    per_incident = flagged.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.sum("_copies").alias("_rows"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.count_if("_ooo").cast("bigint").alias("out_of_order"),
        F.count_if(normalized_op("op") == "delete").cast("bigint").alias("deletes"),
    )
    known = reports.select("incident_id").distinct().withColumn("_known", F.lit(True))
    return per_incident.join(known, "incident_id", "left").select(
        "incident_id",
        "corrections",
        (F.col("_rows") - F.col("corrections")).cast("bigint").alias("redeliveries"),
        "first_changed_at",
        "last_changed_at",
        "out_of_order",
        "deletes",
        F.col("_known").isNotNull().alias("known"),
    )


_RAW_SELECT = ", ".join(
    "timezone('UTC', ingested_at) AS ingested_at" if c == "ingested_at" else c for c in RAW_COLUMNS
)

_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS if c != "incident_id")

# Newest delivery per incident; ties broken by the largest row values.
DEDUPE_INCIDENT_REPORTS_SQL = f"""
SELECT {_RAW_SELECT} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY incident_id ORDER BY ingested_at DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM incident_reports)
WHERE rn = 1
"""

APPLY_REPORT_CORRECTIONS_SQL = f"""
WITH cur AS ({DEDUPE_INCIDENT_REPORTS_SQL}),
c AS (SELECT DISTINCT ON (correction_id) * REPLACE (lower(trim(op)) AS op)
      FROM report_corrections),
c2 AS (SELECT * FROM c WHERE op IN ('update', 'delete')),
last_op AS (SELECT incident_id, arg_max(op, (changed_at, correction_id)) AS op
            FROM c2 GROUP BY incident_id),
f AS (
    SELECT incident_id,
        arg_max(arrest, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND arrest IS NOT NULL) AS arrest,
        arg_max(domestic, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND domestic IS NOT NULL) AS domestic,
        arg_max(category, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND category IS NOT NULL) AS category,
        arg_max(district, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND district IS NOT NULL) AS district,
        arg_max(latitude, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND latitude IS NOT NULL) AS latitude,
        arg_max(longitude, (changed_at, correction_id)) FILTER (WHERE op = 'update' AND latitude IS NOT NULL) AS longitude,
        bool_or(op = 'update' AND latitude IS NOT NULL) AS has_point
    FROM c2 GROUP BY incident_id
)
SELECT r.incident_id, r.case_number, r.occurred_at, r.block, r.iucr,
    coalesce(f.category, r.category) AS category, r.description, r.location_description,
    coalesce(f.arrest, r.arrest) AS arrest, coalesce(f.domestic, r.domestic) AS domestic,
    r.beat, coalesce(f.district, r.district) AS district, r.ward, r.area, r.fbi_code, r.year,
    r.updated_on,
    CASE WHEN coalesce(f.has_point, false) THEN f.latitude ELSE r.latitude END AS latitude,
    CASE WHEN coalesce(f.has_point, false) THEN f.longitude ELSE r.longitude END AS longitude,
    r.ingested_at
FROM cur r
LEFT JOIN last_op l ON l.incident_id = r.incident_id
LEFT JOIN f ON f.incident_id = r.incident_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""

CORRECTION_FEED_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (correction_id) * FROM report_corrections),
per_row AS (SELECT incident_id, count(*) AS n FROM report_corrections GROUP BY incident_id),
ooo AS (
    SELECT a.incident_id, a.correction_id,
        EXISTS (SELECT 1 FROM d b WHERE b.incident_id = a.incident_id
                AND b.changed_at > a.changed_at AND b.received_at < a.received_at) AS o
    FROM d a
)
SELECT d.incident_id, count(*) AS corrections, any_value(per_row.n) - count(*) AS redeliveries,
    timezone('UTC', min(d.changed_at)) AS first_changed_at,
    timezone('UTC', max(d.changed_at)) AS last_changed_at,
    count(*) FILTER (WHERE ooo.o) AS out_of_order,
    count(*) FILTER (WHERE lower(trim(d.op)) = 'delete') AS deletes,
    d.incident_id IN (SELECT incident_id FROM incident_reports) AS known
FROM d JOIN per_row USING (incident_id)
JOIN ooo ON ooo.correction_id = d.correction_id AND ooo.incident_id = d.incident_id
GROUP BY d.incident_id
"""


#: Corrected values that can differ between two updates.
CORRECTED_VALUES = ("arrest", "domestic", "category", "district")


def late_correction_impact(reports: DataFrame, *feeds: DataFrame) -> DataFrame:
    """How often applying corrections as they arrive would undo a later change.

    A correction is late if one of the same incident that changed after it had
    arrived before it. It undoes that one, if an update, by deleting the
    incident or by carrying another value. Counted by year of arrival. The
    reports are matched once, before corrections meet each other.
    """
    numbered = [feed.dropDuplicates(["correction_id"]).withColumn("feed", F.lit(i)) for i, feed in enumerate(feeds)]
    every = functools.reduce(DataFrame.unionByName, numbered).withColumn("op", F.lower(F.btrim("op")))
    every = every.where(F.col("op").isin("update", "delete")).join(reports.select("incident_id"), "incident_id", "left_semi")
    point = F.when(F.col("latitude").isNotNull(), F.struct("latitude", "longitude"))
    every = materialize(every.select("incident_id", "feed", "correction_id", "op", "changed_at", "received_at", *CORRECTED_VALUES, point.alias("point")))
    newer = every.select("incident_id", *(F.col(c).alias(f"newer_{c}") for c in every.columns if c != "incident_id"))
    met = every.join(newer, "incident_id").where("newer_changed_at > changed_at and newer_received_at < received_at")
    other = functools.reduce(Column.__or__, [F.coalesce(F.col(c) != F.col(f"newer_{c}"), F.lit(False)) for c in CORRECTED_VALUES])
    moved = F.col("point").isNotNull() & F.col("newer_point").isNotNull() & ~F.col("point").eqNullSafe(F.col("newer_point"))
    undoes = (F.col("newer_op") == "update") & ((F.col("op") == "delete") | other | moved)
    late = met.groupBy("feed", "correction_id").agg(F.max(undoes.cast("int")).alias("undoes"))
    return (
        every.join(late, ["feed", "correction_id"], "left")
        .groupBy(F.year("received_at").alias("year"))
        .agg(F.count("*").alias("corrections"), F.count("undoes").alias("late"), F.count_if(F.col("undoes") == 1).alias("undoing"))
        .withColumn("undoing_share", F.col("undoing") / F.col("corrections"))
    )


LATE_CORRECTION_IMPACT_SQL = """
WITH feeds AS (
  SELECT DISTINCT 0 AS feed, * FROM report_corrections UNION ALL SELECT DISTINCT 1, * FROM field_corrections
), c AS (
  SELECT * REPLACE (lower(trim(op)) AS op) FROM feeds
  WHERE lower(trim(op)) IN ('update', 'delete') AND incident_id IN (SELECT incident_id FROM incident_reports)
), met AS (
  SELECT e.feed, e.correction_id, max(coalesce(l.op = 'update' AND (e.op = 'delete' OR e.arrest <> l.arrest
    OR e.domestic <> l.domestic OR e.category <> l.category OR e.district <> l.district
    OR (e.latitude IS NOT NULL AND l.latitude IS NOT NULL AND (e.latitude IS DISTINCT FROM l.latitude
      OR e.longitude IS DISTINCT FROM l.longitude))), false)) AS undoes
  FROM c e JOIN c l ON e.incident_id = l.incident_id AND l.changed_at > e.changed_at AND l.received_at < e.received_at
  GROUP BY ALL
)
SELECT year(received_at)::INT AS year, count(*) AS corrections, count(undoes) AS late,
  count(*) FILTER (undoes) AS undoing, count(*) FILTER (undoes) / count(*) AS undoing_share
FROM c LEFT JOIN met USING (feed, correction_id) GROUP BY 1
"""
