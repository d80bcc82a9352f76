"""Model-ready incident rows: area density, time risk, severity, composite
score and the high-risk label.

Area density is aggregate-then-join: the per-area counts (one row per area)
are computed once, checkpointed, size-checked and broadcast back to the
incident rows. A window partitioned by area would instead shuffle every
incident onto a few heavily skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from blotter.config import FEATURE_COLUMNS, RiskWeights, Severity, TimeBands
from blotter.functions.risk import composite_risk, density_norm, high_risk_label, severity, time_risk
from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import broadcast_if_small, materialize

# Columns a row needs to enter the model.
REQUIRED_COLUMNS = (
    "latitude",
    "longitude",
    "district",
    "area",
    "hour",
    "day_of_week",
    "month",
    "category",
)

FEATURE_TABLE_COLUMNS = (
    "incident_id",
    "latitude",
    "longitude",
    "category",
    "district",
    "area",
    "hour",
    "day_of_week",
    "month",
    "year",
    "area_count",
    "density_norm",
    "time_risk",
    "severity",
    "risk_score_raw",
    "high_risk",
)


def drop_incomplete_features(clean: DataFrame) -> DataFrame:
    """Rows holding every model input (spelled as IS NOT NULL so it is pushed down)."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return clean.where(cond & ~F.isnan("latitude") & ~F.isnan("longitude"))


def area_density(rows: DataFrame) -> DataFrame:
    """Rows per non-null area: a plain count, not per km² or per resident."""
    return (
        rows.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("area_count"))
    )


def max_area_density(density: DataFrame) -> DataFrame:
    """One row: the largest area count (null for no areas)."""
    return density.agg(F.max("area_count").cast("bigint").alias("max_area_count"))


def density_table(rows: DataFrame) -> DataFrame:
    """Per area: area_count and density_norm = area_count / the largest count.

    Checkpointed, so the scan behind it runs once however often it is joined.
    The maximum is taken with a window over this small table (one row per
    area), not over incident rows.
    """
    dens = area_density(rows)
    dens = dens.withColumn(
        "density_norm", density_norm("area_count", F.max("area_count").over(Window.partitionBy()))
    )
    return materialize(dens)


def with_risk_columns(
    df: DataFrame,
    weights: RiskWeights = RiskWeights(),
    bands: TimeBands = TimeBands(),
    table: Severity = Severity(),
) -> DataFrame:
    """Add time_risk, severity, risk_score_raw and high_risk to rows with density_norm."""
    return (
        df.withColumn("time_risk", time_risk("hour", bands))
        .withColumn("severity", severity("category", table))
        .withColumn(
            "risk_score_raw", composite_risk("density_norm", "time_risk", "severity", weights)
        )
        .withColumn("high_risk", high_risk_label("risk_score_raw", weights))
    )


def attach_density(rows: DataFrame, density: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join rows to their area's count and norm, broadcasting the area table
    after checking its size."""
    return rows.join(broadcast_if_small(density), "area", how)


def incident_features(
    clean: DataFrame,
    weights: RiskWeights = RiskWeights(),
    bands: TimeBands = TimeBands(),
    table: Severity = Severity(),
    density: DataFrame | None = None,
) -> DataFrame:
    """Model-ready rows with density, time risk, severity, score and label.

    ``density`` lets a caller supply area counts from other rows (such as the
    training years); by default they come from the complete rows themselves.
    """
    complete = drop_incomplete_features(clean)
    dens = density if density is not None else density_table(complete)
    joined = attach_density(complete, dens, "left")
    return with_risk_columns(joined, weights, bands, table).select(*FEATURE_TABLE_COLUMNS)


def attach_density_inner(clean: DataFrame) -> DataFrame:
    """Density over every clean row with an area (no completeness filter), joined
    with an inner join, so rows without an area drop out."""
    dens = density_table(clean)
    return attach_density(clean, dens, "inner")


def strict_training_rows(clean: DataFrame) -> DataFrame:
    """Training rows of the strict variant: every incident with an area, scored
    and labelled, none left out for another missing value."""
    return with_risk_columns(attach_density_inner(clean))


def feature_validity(rows: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature the rows that lack it, and whether a model may be trained:
    only if there are rows and none lacks any feature. One pass over ``rows``."""
    invalid = [F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in columns]
    counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *invalid)
    can_train = (F.col("row_count") > 0) & (F.greatest(*columns) == 0)
    features = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("invalid_count")) for c in columns)))
    return counts.select("row_count", can_train.alias("can_train"), features.alias("f")).select("f.feature", "row_count", "f.invalid_count", "can_train")


def assemble_features(features: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """The model's input vector per feature row, as an array of 8 doubles."""
    assembler = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features_vec", handleInvalid=on_invalid
    )
    return assembler.transform(features).select(
        "incident_id", vector_to_array("features_vec").alias("features")
    )


def high_risk_label_balance(features: DataFrame) -> DataFrame:
    """Rows and share per label value; the share uses a window over two rows."""
    counts = features.groupBy("high_risk").agg(F.count(F.lit(1)).alias("incident_count"))
    return counts.withColumn(
        "share", F.col("incident_count") / F.sum("incident_count").over(Window.partitionBy())
    )


def area_risk_profile(features: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: rows, mean composite score and high-risk share, with the area's
    name; highest mean first."""
    prof = features.groupBy("area").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("risk_score_raw").alias("mean_risk_raw"),
        F.avg("high_risk").alias("high_risk_share"),
    )
    names = broadcast_if_small(
        areas.select(F.col("area").cast("int").alias("area"), "area_name")
    )
    return (
        prof.join(names, "area", "left")
        .select("area", "area_name", "incident_count", "mean_risk_raw", "high_risk_share")
        .orderBy(F.desc("mean_risk_raw"), F.col("area").asc_nulls_last())
    )


def hour_histogram(rows: DataFrame, bins: int = 24, col: str = "hour") -> DataFrame:
    """Equal-width histogram of ``col`` over its observed range.

    Rows are counted per value first, so that only the distinct values are
    binned. The largest value falls in the last bin, and a single value in bin 1.
    """
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.agg(F.min(col).alias("_lo_v"), F.max(col).alias("_hi_v"))
    w = (F.col("_hi_v") - F.col("_lo_v")) / F.lit(float(bins))
    raw_bin = F.floor((F.col(col) - F.col("_lo_v")) / w) + F.lit(1)
    b = F.when(F.col("_hi_v") == F.col("_lo_v"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    binned = counts.crossJoin(F.broadcast(stats)).select(
        b.cast("int").alias("bin"), F.col("_lo_v"), w.alias("_w"), "_n"
    )
    return binned.groupBy("bin", "_lo_v", "_w").agg(F.sum("_n").alias("incident_count")).select(
        "bin",
        (F.col("_lo_v") + (F.col("bin") - F.lit(1)) * F.col("_w")).cast("double").alias("lo"),
        (F.col("_lo_v") + F.col("bin") * F.col("_w")).cast("double").alias("hi"),
        "incident_count",
    )


def area_side_summary(features: DataFrame, areas: DataFrame) -> DataFrame:
    """Per side of the city: feature rows, areas holding them, mean composite
    score and high-risk share. Rows whose area is not listed fall under a
    null side."""
    sides = broadcast_if_small(areas.select(F.col("area").cast("int").alias("area"), "side"))
    return (
        features.join(sides, "area", "left")
        .groupBy("side")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.count_distinct("area").alias("areas"),
            F.avg("risk_score_raw").alias("mean_risk_raw"),
            F.avg("high_risk").alias("high_risk_share"),
        )
    )


# DuckDB statement of the feature rows, on top of the clean table; ``features``
# is the model-ready table and ``density`` the per-area counts.
INCIDENT_FEATURES_CTE = CLEAN_INCIDENTS_CTE + """,
complete AS (
    SELECT * FROM clean
    WHERE district IS NOT NULL AND area IS NOT NULL AND category IS NOT NULL
      AND hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
),
density AS (SELECT area, count(*) AS area_count FROM complete GROUP BY area),
scored AS (
    SELECT c.incident_id, c.latitude, c.longitude, c.category, c.district, c.area, c.hour,
        c.day_of_week, c.month, c.year, d.area_count,
        d.area_count / (SELECT max(area_count) FROM density) AS density_norm,
        CASE WHEN c.hour BETWEEN 22 AND 23 OR c.hour BETWEEN 0 AND 4 THEN 1.0e0
             WHEN c.hour BETWEEN 18 AND 21 THEN 0.6e0 ELSE 0.2e0 END AS time_risk,
        CASE WHEN c.category IN ('HOMICIDE', 'ROBBERY') THEN 1.0e0
             WHEN c.category IN ('ASSAULT', 'BATTERY') THEN 0.7e0
             WHEN c.category IN ('THEFT', 'BURGLARY') THEN 0.5e0 ELSE 0.3e0 END AS severity
    FROM complete c JOIN density d USING (area)
),
features AS (
    SELECT *, CASE WHEN risk_score_raw > 0.6e0 THEN 1 ELSE 0 END AS high_risk
    FROM (SELECT *, density_norm * 0.5e0 + time_risk * 0.3e0 + severity * 0.2e0 AS risk_score_raw
          FROM scored)
)
"""

INCIDENT_FEATURES_SQL = INCIDENT_FEATURES_CTE + "SELECT * FROM features"

AREA_DENSITY_SQL = INCIDENT_FEATURES_CTE + "SELECT area, area_count FROM density"

MAX_AREA_DENSITY_SQL = INCIDENT_FEATURES_CTE + "SELECT max(area_count) AS max_area_count FROM density"

ATTACH_DENSITY_INNER_SQL = CLEAN_INCIDENTS_CTE + """,
dens AS (SELECT area, count(*) AS area_count FROM clean WHERE area IS NOT NULL GROUP BY area)
SELECT c.incident_id, c.area, d.area_count,
    d.area_count / (SELECT max(area_count) FROM dens) AS density_norm
FROM clean c JOIN dens d USING (area)
"""

HOUR_HISTOGRAM_SQL = CLEAN_INCIDENTS_CTE + """,
rows AS (SELECT c.hour FROM clean c WHERE c.area IS NOT NULL),
st AS (SELECT min(hour) AS m, max(hour) AS mx, (max(hour) - min(hour)) / 24e0 AS w FROM rows),
binned AS (
    SELECT CAST(CASE WHEN st.mx = st.m THEN 1
                     ELSE least(floor((r.hour - st.m) / st.w) + 1, 24) END AS INTEGER) AS bin,
           st.m, st.w
    FROM rows r, st
)
SELECT bin, m + (bin - 1) * w AS lo, m + bin * w AS hi, count(*) AS incident_count
FROM binned GROUP BY bin, m, w
"""

# Time risk and severity have a value for every row, missing hours and categories included.
_STRICT_FEATURES = {name: name for name in FEATURE_COLUMNS} | {"time_risk": "1", "severity": "1"}

STRICT_TRAINING_CHECK_SQL = CLEAN_INCIDENTS_CTE + """,
rows AS (SELECT *, 1 AS density_norm FROM clean WHERE area IS NOT NULL),
checks AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS feature, count(*) AS row_count, count(*) FILTER (({given}) IS NULL) AS invalid_count FROM rows"
    for name, given in _STRICT_FEATURES.items()
) + """)
SELECT *, row_count > 0 AND (SELECT max(invalid_count) FROM checks) = 0 AS can_train FROM checks
"""

ASSEMBLE_FEATURES_SQL = INCIDENT_FEATURES_CTE + """
SELECT incident_id, [CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE),
    CAST(district AS DOUBLE), CAST(area AS DOUBLE), density_norm, time_risk, severity] AS features
FROM features
"""

HIGH_RISK_LABEL_BALANCE_SQL = INCIDENT_FEATURES_CTE + """
SELECT high_risk, count(*) AS incident_count,
    count(*) / (SELECT count(*) FROM features) AS share
FROM features GROUP BY high_risk
"""

AREA_RISK_PROFILE_SQL = INCIDENT_FEATURES_CTE + """
SELECT f.area, a.area_name, count(*) AS incident_count, avg(f.risk_score_raw) AS mean_risk_raw,
    avg(f.high_risk) AS high_risk_share
FROM features f LEFT JOIN community_areas a ON a.area = f.area
GROUP BY f.area, a.area_name
ORDER BY mean_risk_raw DESC
"""


AREA_SIDE_SUMMARY_SQL = INCIDENT_FEATURES_CTE + """
SELECT a.side, count(*) AS incident_count, count(DISTINCT f.area) AS areas,
    avg(f.risk_score_raw) AS mean_risk_raw, avg(f.high_risk) AS high_risk_share
FROM features f LEFT JOIN community_areas a ON a.area = f.area
GROUP BY a.side
"""
