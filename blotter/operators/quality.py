"""Data-quality reports on raw and clean incident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from blotter.functions.text import category_key, is_blank
from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import broadcast_if_small, union_parts
from blotter.schema import INCIDENT_REPORTS


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs, blank texts and exact distinct values.

    One plain aggregate counts everything but the distinct values, and gives a
    row for each column of an empty table too. Distinct values are counted column
    by column: each scan reads its own column alone, and a task holds values of
    one column at a time, in their own type. -0.0 is 0.0, and NaN is one value.
    """
    counts, distinct = [], []
    for f in raw.schema.fields:
        c, name = F.col(f"`{f.name}`"), F.lit(f.name).alias("column_name")
        nan = F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else F.lit(False)
        blank = is_blank(c) if isinstance(f.dataType, StringType) else F.lit(False)
        counts.append(
            F.struct(
                name,
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(c.isNull()).alias("null_count"),
                F.count_if(nan).alias("nan_count"),
                F.count_if(blank).alias("blank_count"),
            )
        )
        distinct.append(raw.agg(F.count_distinct(c).alias("distinct_count")).select(name, "distinct_count"))
    profile = raw.agg(F.array(*counts).alias("c")).select(F.inline("c"))
    return profile.join(F.broadcast(union_parts(*distinct)), "column_name")


def validate_reference_keys(
    clean: DataFrame, codes: DataFrame, districts: DataFrame, areas: DataFrame
) -> DataFrame:
    """Clean rows whose offense code, district or area is unknown to the
    reference tables. The three fixed-size tables are broadcast."""
    code_keys = broadcast_if_small(codes.select("iucr", F.lit(True).alias("_code_ok")).dropDuplicates(["iucr"]))
    district_keys = broadcast_if_small(
        districts.select(F.col("district").cast("int").alias("district"), F.lit(True).alias("_district_ok"))
    )
    area_keys = broadcast_if_small(
        areas.select(F.col("area").cast("int").alias("area"), F.lit(True).alias("_area_ok"))
    )
    flagged = (
        clean.select("incident_id", "iucr", "district", "area")
        .join(code_keys, "iucr", "left")
        .join(district_keys, "district", "left")
        .join(area_keys, "area", "left")
        .select(
            "incident_id",
            "iucr",
            "district",
            "area",
            (F.col("iucr").isNotNull() & F.col("_code_ok").isNull()).alias("bad_iucr"),
            (F.col("district").isNotNull() & F.col("_district_ok").isNull()).alias("bad_district"),
            (F.col("area").isNotNull() & F.col("_area_ok").isNull()).alias("bad_area"),
        )
    )
    return flagged.where(F.col("bad_iucr") | F.col("bad_district") | F.col("bad_area"))


def category_variants(clean: DataFrame) -> DataFrame:
    """Category spellings that share a normalised key with another spelling.

    Counting per raw spelling comes first, so the window runs over one row per
    distinct spelling, not over incident rows.
    """
    per_value = (
        clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .withColumn("category_key", category_key("category"))
    )
    w = Window.partitionBy("category_key")
    return (
        per_value.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("category", "category_key", "incident_count")
    )


def offense_code_usage(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per stored offense code: rows, whether the reference knows it, its
    reference category and description, and rows whose category differs."""
    ref = broadcast_if_small(
        codes.select(
            "iucr",
            F.col("category").alias("ref_category"),
            F.col("description").alias("ref_description"),
            F.lit(True).alias("_known"),
        ).dropDuplicates(["iucr"])
    )
    joined = clean.select("iucr", "category").join(ref, "iucr", "left")
    known = F.col("_known").isNotNull()
    mismatch = known & ~F.col("category").eqNullSafe(F.col("ref_category"))
    return joined.groupBy("iucr", "ref_category", "ref_description", "_known").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(mismatch).cast("bigint").alias("mismatch_count"),
    ).select(
        "iucr",
        "incident_count",
        F.col("_known").isNotNull().alias("known"),
        "ref_category",
        "ref_description",
        "mismatch_count",
    )


def inactive_code_usage(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (offense code, year): clean rows still filed under a code the
    reference marks inactive, with the code's category and description."""
    inactive = broadcast_if_small(
        codes.where(~F.col("active")).select(
            "iucr", F.col("category").alias("code_category"), F.col("description").alias("code_description")
        ).dropDuplicates(["iucr"])
    )
    return (
        clean.select("iucr", "year")
        .join(inactive, "iucr", "inner")
        .groupBy("iucr", "year", "code_category", "code_description")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .select("iucr", "year", "code_category", "code_description", "incident_count")
    )


def district_boundary_mismatch(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (reported district, district covering the incident's area) pair
    that differ: rows, and their share of the reported district's rows whose
    area is listed. Rows with a null district or an unlisted area are left out."""
    covering = broadcast_if_small(
        areas.select(F.col("area").cast("int").alias("area"), F.col("district").alias("area_district"))
    )
    rows = clean.where(F.col("district").isNotNull()).select("district", "area").join(covering, "area", "inner")
    pairs = rows.groupBy("district", "area_district").agg(F.count(F.lit(1)).alias("incident_count"))
    share = F.col("incident_count") / F.sum("incident_count").over(Window.partitionBy("district"))
    return (
        pairs.withColumn("share", share)
        .where(F.col("district") != F.col("area_district"))
        .select("district", "area_district", "incident_count", "share")
    )


def repeat_case_numbers(raw: DataFrame) -> DataFrame:
    """Case numbers carried by more than one incident id: per case number,
    the distinct incident ids, the rows and the first and last arrival.

    Distinct ids are counted in two aggregation steps, (case, id) then case,
    each with a map-side partial step, so no case's ids are gathered in one
    place.
    """
    per_id = (
        raw.where(F.col("case_number").isNotNull())
        .groupBy("case_number", "incident_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("ingested_at").alias("_first"),
            F.max("ingested_at").alias("_last"),
        )
    )
    per_case = per_id.groupBy("case_number").agg(
        F.count(F.lit(1)).alias("incident_ids"),
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return per_case.where(F.col("incident_ids") >= 2)


def _null_profile_sql() -> str:
    parts = []
    for f in INCIDENT_REPORTS.fields:
        c = f.name
        is_double = isinstance(f.dataType, DoubleType)
        is_text = isinstance(f.dataType, StringType)
        nan = f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0"
        blank = (
            f"count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x{{00A0}}]*'))" if is_text else "0"
        )
        distinct = (
            f"count(DISTINCT CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} + 0.0 AS VARCHAR) END)"
            if is_double
            else f"count(DISTINCT {c})"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"{nan} AS nan_count, {blank} AS blank_count, {distinct} AS distinct_count FROM incident_reports"
        )
    return "\nUNION ALL\n".join(parts)


# Per-column profile of the raw reports.
NULL_PROFILE_SQL = _null_profile_sql()

VALIDATE_REFERENCE_KEYS_SQL = CLEAN_INCIDENTS_CTE + """
SELECT * FROM (
    SELECT c.incident_id, c.iucr, c.district, c.area,
        c.iucr IS NOT NULL AND c.iucr NOT IN (SELECT iucr FROM offense_codes) AS bad_iucr,
        c.district IS NOT NULL AND c.district NOT IN (SELECT district FROM police_districts) AS bad_district,
        c.area IS NOT NULL AND c.area NOT IN (SELECT area FROM community_areas) AS bad_area
    FROM clean c)
WHERE bad_iucr OR bad_district OR bad_area
"""

CATEGORY_VARIANTS_SQL = CLEAN_INCIDENTS_CTE + """,
per_value AS (
    SELECT category, upper(regexp_replace(
               regexp_replace(category, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'),
               '[\\s\\x{00A0}]+', ' ', 'g')) AS category_key,
           count(*) AS incident_count
    FROM clean WHERE category IS NOT NULL GROUP BY category
)
SELECT category, category_key, incident_count FROM per_value
WHERE category_key IN (SELECT category_key FROM per_value GROUP BY category_key HAVING count(*) >= 2)
"""

OFFENSE_CODE_USAGE_SQL = CLEAN_INCIDENTS_CTE + """
SELECT c.iucr, count(*) AS incident_count, bool_or(o.iucr IS NOT NULL) AS known,
    any_value(o.category) AS ref_category, any_value(o.description) AS ref_description,
    count(*) FILTER (WHERE o.iucr IS NOT NULL AND c.category IS DISTINCT FROM o.category)
        AS mismatch_count
FROM clean c LEFT JOIN offense_codes o ON o.iucr = c.iucr
GROUP BY c.iucr
"""

INACTIVE_CODE_USAGE_SQL = CLEAN_INCIDENTS_CTE + """
SELECT c.iucr, c.year, o.category AS code_category, o.description AS code_description,
    count(*) AS incident_count
FROM clean c JOIN offense_codes o ON o.iucr = c.iucr
WHERE NOT o.active
GROUP BY c.iucr, c.year, o.category, o.description
"""

DISTRICT_BOUNDARY_MISMATCH_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, area_district, incident_count, share FROM (
    SELECT c.district, a.district AS area_district, count(*) AS incident_count,
        count(*) / sum(count(*)) OVER (PARTITION BY c.district) AS share
    FROM clean c JOIN community_areas a ON a.area = c.area
    WHERE c.district IS NOT NULL
    GROUP BY c.district, a.district)
WHERE district <> area_district
"""

REPEAT_CASE_NUMBERS_SQL = """
SELECT case_number, count(DISTINCT incident_id) AS incident_ids, count(*) AS row_count,
    timezone('UTC', min(ingested_at)) AS first_ingested_at,
    timezone('UTC', max(ingested_at)) AS last_ingested_at
FROM incident_reports WHERE case_number IS NOT NULL
GROUP BY case_number HAVING count(DISTINCT incident_id) >= 2
"""
