"""Trends over time and place: delays, rolling counts, year-on-year change,
near repeats and category mixes.

Windows here run over aggregated rows (one per key and day or month), whose
number is bounded by keys times calendar units, not by incident rows. The one
row-level window, for near repeats, is partitioned by block and week so no
single block's history lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import LATE_AFTER_DAYS
from blotter.functions.text import block_key
from blotter.functions.time import delay_days
from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import broadcast_if_small

_DAY_MICROS = 86_400_000_000


def reporting_delay_by_year(clean: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per occurrence year: rows, mean and largest delay in days, late rows."""
    d = delay_days("ingested_at", "occurred_at")
    return (
        clean.select("year", d.alias("delay"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.count_if(F.col("delay") > F.lit(float(late_days))).cast("bigint").alias("late_count"),
        )
    )


def arrest_rate_by_category_year(clean: DataFrame) -> DataFrame:
    """Per (category, year): rows, arrests and arrests over rows with a known flag."""
    agg = clean.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("arrest") == 1).cast("bigint").alias("arrests"),
        F.count("arrest").alias("_known"),
    )
    return agg.select(
        "category",
        "year",
        "incident_count",
        "arrests",
        F.when(F.col("_known") > 0, F.col("arrests") / F.col("_known")).alias("arrest_rate"),
    )


def category_share_by_district(clean: DataFrame) -> DataFrame:
    """Per (district, category): rows and their share of the district's rows."""
    counts = clean.groupBy("district", "category").agg(F.count(F.lit(1)).alias("incident_count"))
    total = F.sum("incident_count").over(Window.partitionBy("district"))
    return counts.withColumn("share", F.col("incident_count") / total)


def monthly_area_trend(clean: DataFrame) -> DataFrame:
    """Per (area, year, month): rows, rows a year earlier and the relative change."""
    counts = (
        clean.where(F.col("area").isNotNull())
        .groupBy("area", "year", "month")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    prev = counts.select(
        "area",
        (F.col("year") + F.lit(1)).alias("year"),
        "month",
        F.col("incident_count").alias("prev_year_count"),
    )
    joined = counts.join(prev, ["area", "year", "month"], "left").withColumn(
        "prev_year_count", F.coalesce(F.col("prev_year_count"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "area",
        "year",
        "month",
        "incident_count",
        "prev_year_count",
        F.when(
            F.col("prev_year_count") > 0,
            (F.col("incident_count") - F.col("prev_year_count")) / F.col("prev_year_count"),
        ).alias("yoy_change"),
    )


def rolling_district_counts(clean: DataFrame, days: int = 28) -> DataFrame:
    """Per (district, day): rows that day and rows over the trailing ``days`` days."""
    daily = (
        clean.where(F.col("district").isNotNull())
        .select("district", F.to_date("occurred_at").alias("day"))
        .groupBy("district", "day")
        .agg(F.count(F.lit(1)).alias("daily_count"))
    )
    w = (
        Window.partitionBy("district")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(f"rolling_{days}d", F.sum("daily_count").over(w).cast("bigint"))


def repeat_block_incidents(clean: DataFrame, days: int = 7) -> DataFrame:
    """Rows preceded on the same block (case and outer spaces ignored) by at
    least one row within ``days`` days, strictly earlier.

    Rows are partitioned by (block, time bucket of ``days`` days). Each row is
    also emitted, as a look-back copy, into the next bucket, so the range
    window in a bucket sees every row of the previous ``days`` days while a
    busy block's history is spread over many tasks. Both copies come from one
    scan (an explode of two offsets).
    """
    span = days * _DAY_MICROS
    t = F.unix_micros("occurred_at")
    rows = clean.where(F.col("block").isNotNull()).select(
        "incident_id",
        block_key("block").alias("block_key"),
        "occurred_at",
        t.alias("_t"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"),
    )
    rows = rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(span)) + F.col("_shift"))
    w = Window.partitionBy("block_key", "_bucket").orderBy("_t").rangeBetween(-span, -1)
    counted = rows.withColumn("prior_7d", F.count(F.lit(1)).over(w))
    return counted.where((F.col("_shift") == 0) & (F.col("prior_7d") >= 1)).select(
        "incident_id", "block_key", "occurred_at", F.col("prior_7d").cast("bigint")
    )


def area_incident_rates(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Per listed community area: rows, rows per 1000 residents and per km²."""
    counts = (
        clean.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = areas.select(
        F.col("area").cast("int").alias("area"), "area_name", "population", "land_sq_km"
    )
    joined = broadcast_if_small(listed).join(counts, "area", "left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    return joined.select(
        "area",
        "area_name",
        n.alias("incident_count"),
        F.when(
            F.col("population").isNotNull() & (F.col("population") != 0),
            n * F.lit(1000.0) / F.col("population"),
        ).alias("per_1000"),
        F.when(F.col("land_sq_km") != 0, n / F.col("land_sq_km")).alias("per_sq_km"),
    )


def index_offense_share(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (district, year): rows under index offense codes (index_code I),
    non-index codes (N) and codes the reference lacks, and the index share of
    the rows with a known code."""
    ref = broadcast_if_small(codes.select("iucr", "index_code").dropDuplicates(["iucr"]))
    rows = clean.select("district", "year", "iucr").join(ref, "iucr", "left")
    agg = rows.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("index_code") == "I").cast("bigint").alias("index_count"),
        F.count_if(F.col("index_code") == "N").cast("bigint").alias("non_index_count"),
        F.count_if(F.col("index_code").isNull()).cast("bigint").alias("unknown_code_count"),
    )
    known = F.col("index_count") + F.col("non_index_count")
    return agg.withColumn("index_share", F.when(known > 0, F.col("index_count") / known))


def beat_shift_load(clean: DataFrame) -> DataFrame:
    """Per (beat, eight-hour shift): rows, arrests and the shift's share of
    the beat's rows. Shifts start at hours 0, 8 and 16; a null beat is a
    beat of its own."""
    rows = clean.select("beat", (F.floor(F.col("hour") / 8) * 8).cast("int").alias("shift_start"), "arrest")
    agg = rows.groupBy("beat", "shift_start").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("arrest") == 1).cast("bigint").alias("arrests"),
    )
    share = F.col("incident_count") / F.sum("incident_count").over(Window.partitionBy("beat"))
    return agg.withColumn("share", share)


def ward_year_trend(clean: DataFrame) -> DataFrame:
    """Per (ward, year) holding rows: rows, rows the year before (0 when
    none) and the relative change (null when the year before had none)."""
    counts = (
        clean.where(F.col("ward").isNotNull())
        .groupBy("ward", "year")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    prev = counts.select(
        "ward", (F.col("year") + F.lit(1)).alias("year"), F.col("incident_count").alias("prev_year_count")
    )
    joined = counts.join(prev, ["ward", "year"], "left").withColumn(
        "prev_year_count", F.coalesce(F.col("prev_year_count"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "ward",
        "year",
        "incident_count",
        "prev_year_count",
        F.when(
            F.col("prev_year_count") > 0,
            (F.col("incident_count") - F.col("prev_year_count")) / F.col("prev_year_count"),
        ).alias("yoy_change"),
    )


REPORTING_DELAY_BY_YEAR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT year, count(*) AS incident_count, avg(d) AS mean_delay_days, max(d) AS max_delay_days,
    count(*) FILTER (WHERE d > 30) AS late_count
FROM (SELECT year, (epoch_us(ingested_at) - epoch_us(occurred_at)) / 86400e6 AS d FROM clean)
GROUP BY year
"""

ARREST_RATE_BY_CATEGORY_YEAR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT category, year, count(*) AS incident_count,
    count(*) FILTER (WHERE arrest = 1) AS arrests,
    CASE WHEN count(arrest) > 0 THEN (count(*) FILTER (WHERE arrest = 1)) / count(arrest) END
        AS arrest_rate
FROM clean GROUP BY category, year
"""

CATEGORY_SHARE_BY_DISTRICT_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, category, count(*) AS incident_count,
    count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM clean GROUP BY district, category
"""

MONTHLY_AREA_TREND_SQL = CLEAN_INCIDENTS_CTE + """,
m AS (SELECT area, year, month, count(*) AS incident_count FROM clean
      WHERE area IS NOT NULL GROUP BY area, year, month)
SELECT a.area, a.year, a.month, a.incident_count,
    coalesce(p.incident_count, 0) AS prev_year_count,
    CASE WHEN coalesce(p.incident_count, 0) > 0
         THEN (a.incident_count - p.incident_count) / p.incident_count END AS yoy_change
FROM m a LEFT JOIN m p ON p.area = a.area AND p.month = a.month AND p.year = a.year - 1
"""

ROLLING_28DAY_DISTRICT_COUNTS_SQL = CLEAN_INCIDENTS_CTE + """,
d AS (SELECT district, CAST(occurred_at AS DATE) AS day, count(*) AS daily_count
      FROM clean WHERE district IS NOT NULL GROUP BY district, day)
SELECT district, day, daily_count,
    CAST(sum(daily_count) OVER (PARTITION BY district ORDER BY day
        RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28d
FROM d
"""

REPEAT_BLOCK_INCIDENTS_SQL = CLEAN_INCIDENTS_CTE + """,
b AS (SELECT incident_id, upper(regexp_replace(block, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'))
          AS block_key, occurred_at, epoch_us(occurred_at) AS t
      FROM clean WHERE block IS NOT NULL)
SELECT incident_id, block_key, occurred_at, prior_7d FROM (
    SELECT *, count(*) OVER (PARTITION BY block_key ORDER BY t
        RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS prior_7d
    FROM b)
WHERE prior_7d >= 1
"""

AREA_INCIDENT_RATES_SQL = CLEAN_INCIDENTS_CTE + """,
n AS (SELECT area, count(*) AS c FROM clean WHERE area IS NOT NULL GROUP BY area)
SELECT CAST(a.area AS INTEGER) AS area, a.area_name, coalesce(n.c, 0) AS incident_count,
    CASE WHEN a.population IS NOT NULL AND a.population <> 0
         THEN coalesce(n.c, 0) * 1000e0 / a.population END AS per_1000,
    CASE WHEN a.land_sq_km <> 0 THEN coalesce(n.c, 0) / a.land_sq_km END AS per_sq_km
FROM community_areas a LEFT JOIN n ON n.area = a.area
"""


INDEX_OFFENSE_SHARE_SQL = CLEAN_INCIDENTS_CTE + """
SELECT *, CASE WHEN index_count + non_index_count > 0
               THEN index_count / (index_count + non_index_count) END AS index_share
FROM (
    SELECT c.district, c.year, count(*) AS incident_count,
        count(*) FILTER (WHERE o.index_code = 'I') AS index_count,
        count(*) FILTER (WHERE o.index_code = 'N') AS non_index_count,
        count(*) FILTER (WHERE o.index_code IS NULL) AS unknown_code_count
    FROM clean c LEFT JOIN offense_codes o ON o.iucr = c.iucr
    GROUP BY c.district, c.year)
"""

BEAT_SHIFT_LOAD_SQL = CLEAN_INCIDENTS_CTE + """
SELECT beat, shift_start, count(*) AS incident_count,
    count(*) FILTER (WHERE arrest = 1) AS arrests,
    count(*) / sum(count(*)) OVER (PARTITION BY beat) AS share
FROM (SELECT beat, CAST(floor(hour / 8) * 8 AS INTEGER) AS shift_start, arrest FROM clean)
GROUP BY beat, shift_start
"""

WARD_YEAR_TREND_SQL = CLEAN_INCIDENTS_CTE + """,
w AS (SELECT ward, year, count(*) AS incident_count FROM clean WHERE ward IS NOT NULL GROUP BY ward, year)
SELECT a.ward, a.year, a.incident_count, coalesce(p.incident_count, 0) AS prev_year_count,
    CASE WHEN coalesce(p.incident_count, 0) > 0
         THEN (a.incident_count - p.incident_count) / p.incident_count END AS yoy_change
FROM w a LEFT JOIN w p ON p.ward = a.ward AND p.year = a.year - 1
"""


def area_rates_by_year(clean: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents and residents of each area and year that either table names.

    The newest estimate of an area-year with a population counts, and of those
    published together the one of the greatest number. A rate is null where no
    estimate or no resident is known.
    """
    counts = clean.where("area is not null").groupBy("area", "year").agg(F.count("*").alias("incident_count"))
    newest = F.max(F.when(F.col("population").isNotNull(), F.struct("published_at", "estimate_id", "population")))
    residents = population.where("area is not null").groupBy(F.col("area").cast("int").alias("area"), "year").agg(newest.alias("e"))
    joined = counts.join(residents, ["area", "year"], "full").withColumn("population", F.col("e.population"))
    count = F.coalesce("incident_count", F.lit(0))
    rate = F.when(F.col("population") != 0, count * 1000 / F.col("population"))
    return joined.select("area", "year", count.alias("incident_count"), "population", rate.alias("per_1000"))


AREA_RATES_BY_YEAR_SQL = CLEAN_INCIDENTS_CTE + """
, counts AS (SELECT area, year, count(*) AS n FROM clean WHERE area IS NOT NULL GROUP BY ALL),
estimates AS (SELECT DISTINCT ON (area, year) area, year, population FROM area_population
  ORDER BY area, year, population IS NULL, published_at DESC, estimate_id DESC)
SELECT area::INT AS area, year, coalesce(n, 0) AS incident_count, population,
  CASE WHEN population <> 0 THEN coalesce(n, 0) * 1000 / population END AS per_1000
FROM counts FULL JOIN estimates USING (area, year)
"""
