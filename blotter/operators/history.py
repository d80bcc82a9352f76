"""The versions that an incident's corrected values have gone through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.corrections import CORRECTED_FIELDS, DEDUPE_INCIDENT_REPORTS_SQL, normalized_op

VALUES = (*CORRECTED_FIELDS, "latitude", "longitude")


def incident_history(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every version of each incident's values, with the time it was valid.

    The first version holds the delivered values and has no start. Each time at
    which updates changed an incident starts the next one, with all values as they
    were from then on: the latest non-null one of each field, latitude and
    longitude together. The last version is open, unless the last correction
    deletes the incident. Versions that end as they start are left out.

    Updates of the same time are merged before the incident's versions are put
    in order. Arrival order and re-deliveries change nothing, and corrections of
    unknown incidents are ignored.
    """
    changes = corrections.withColumn("op", normalized_op("op")).where(F.col("op").isin("update", "delete"))
    point = F.when(F.col("latitude").isNotNull(), F.struct("latitude", "longitude"))
    carried = {**{name: F.col(name) for name in CORRECTED_FIELDS}, "point": point}

    def newest(value) -> F.Column:
        return F.max(F.when(value.isNotNull(), F.struct(F.col("correction_id"), value.alias("v"))))["v"]

    updates = changes.where("op = 'update'").groupBy("incident_id", F.col("changed_at").alias("valid_from"))
    updates = updates.agg(*(newest(value).alias(name) for name, value in carried.items()))
    delivered = current.select("incident_id", F.lit(None).cast("timestamp").alias("valid_from"), *CORRECTED_FIELDS, F.struct("latitude", "longitude").alias("point"))
    rows = delivered.withColumn("known", F.lit(1)).unionByName(updates.withColumn("known", F.lit(0)))

    last = changes.groupBy("incident_id").agg(F.max(F.struct("changed_at", "correction_id", "op")).alias("last"))
    removed = last.where("last.op = 'delete'").select("incident_id", F.col("last.changed_at").alias("removed_at"))

    incident = Window.partitionBy("incident_id").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = incident.rowsBetween(Window.unboundedPreceding, 0)
    versions = rows.select(
        "incident_id",
        "valid_from",
        F.lead("valid_from").over(incident).alias("next"),
        F.max("known").over(so_far).alias("known"),
        *(F.last(name, ignorenulls=True).over(so_far).alias(name) for name in carried),
    ).where("known = 1")
    ends = F.coalesce("next", "removed_at").alias("valid_to")
    versions = versions.join(removed, "incident_id", "left").select("incident_id", "valid_from", ends, *CORRECTED_FIELDS, "point.*")
    kept = versions.where("valid_from is null or valid_to is null or valid_from < valid_to")
    return kept.select("incident_id", F.row_number().over(incident).alias("version"), "valid_from", "valid_to", *VALUES)


_CARRIED = ", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in (*CORRECTED_FIELDS, "point"))
_MERGED = ", ".join(f"arg_max({name}, correction_id) FILTER ({name} IS NOT NULL) AS {name}" for name in (*CORRECTED_FIELDS, "point"))

INCIDENT_HISTORY_SQL = f"""
WITH cur AS ({DEDUPE_INCIDENT_REPORTS_SQL}),
c AS (
    SELECT DISTINCT ON (correction_id) * REPLACE (lower(trim(op)) AS op, timezone('UTC', changed_at) AS changed_at),
        CASE WHEN latitude IS NOT NULL THEN {{'latitude': latitude, 'longitude': longitude}} END AS point
    FROM report_corrections WHERE incident_id IN (SELECT incident_id FROM cur)
),
finals AS (SELECT incident_id, arg_max(op, (changed_at, correction_id)) AS op, max(changed_at) AS at
           FROM c WHERE op IN ('update', 'delete') GROUP BY ALL),
rows AS (
    SELECT incident_id, NULL::TIMESTAMP AS valid_from, {', '.join(CORRECTED_FIELDS)},
        {{'latitude': latitude, 'longitude': longitude}} AS point FROM cur
    UNION ALL
    SELECT incident_id, changed_at, {_MERGED} FROM c WHERE op = 'update' GROUP BY ALL
),
versions AS (
    SELECT incident_id, valid_from, lead(valid_from) OVER w AS next, {_CARRIED} FROM rows
    WINDOW w AS (PARTITION BY incident_id ORDER BY valid_from NULLS FIRST)
),
ended AS (
    SELECT v.*, coalesce(next, CASE WHEN f.op = 'delete' THEN f.at END) AS valid_to
    FROM versions v LEFT JOIN finals f USING (incident_id)
)
SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY valid_from NULLS FIRST)::INT AS version,
    valid_from, valid_to, {', '.join(CORRECTED_FIELDS)}, point.latitude AS latitude, point.longitude AS longitude
FROM ended WHERE valid_from IS DISTINCT FROM valid_to OR valid_from IS NULL
"""
