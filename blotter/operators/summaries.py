"""Counts over the clean table by place, time and category.

Each is one hash aggregation with a partial (map-side) step, so only one row
per group and partition crosses the shuffle, however skewed the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import materialize

HOURS = tuple(range(24))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key combination; null keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("incident_count"))


def counts_by_hour(clean: DataFrame) -> DataFrame:
    return count_by(clean, "hour").orderBy("hour")


def counts_by_year(clean: DataFrame) -> DataFrame:
    return count_by(clean, "year").orderBy("year")


def counts_by_district_hour(clean: DataFrame) -> DataFrame:
    return count_by(clean, "district", "hour")


def district_hour_matrix(clean: DataFrame) -> DataFrame:
    """One row per district with h00..h23 counts, 0 for empty cells.

    The 24 pivot values are given, so no job is spent discovering them, and
    only the hour columns are filled so a null district stays null.
    """
    names = [f"h{h:02d}" for h in HOURS]
    wide = clean.groupBy("district").pivot("hour", list(HOURS)).agg(F.count(F.lit(1)))
    wide = wide.fillna(0, subset=[str(h) for h in HOURS])
    return wide.select(
        "district", *[F.col(f"`{h}`").cast("bigint").alias(n) for h, n in zip(HOURS, names)]
    )


def top_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k key values with the most rows; ties broken by key, nulls last.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps k rows and only those meet in one task.
    """
    return (
        count_by(df, key)
        .orderBy(F.desc("incident_count"), F.col(key).asc_nulls_last())
        .limit(k)
    )


def top_districts(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(clean, "district", k)


def top_categories(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(clean, "category", k)


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of the input, for a quick look."""
    return raw.limit(n)


def analytics_report(clean: DataFrame, k: int = 10) -> DataFrame:
    """The five chart tables as one long table keyed by ``summary``.

    One aggregation over (district, hour, year, category) feeds all five
    summaries, so the clean rows are scanned and shuffled once; the summaries
    are re-aggregations of that much smaller table.
    """
    base = count_by(clean, "district", "hour", "year", "category")
    base = materialize(base)

    def part(name: str, keys: list[str], top: bool) -> DataFrame:
        agg = base.groupBy(*keys).agg(F.sum("incident_count").cast("bigint").alias("incident_count"))
        if top:
            agg = agg.orderBy(F.desc("incident_count"), F.col(keys[0]).asc_nulls_last()).limit(k)
        cols = {
            "district": F.lit(None).cast("int"),
            "hour": F.lit(None).cast("int"),
            "year": F.lit(None).cast("int"),
            "category": F.lit(None).cast("string"),
        }
        for key in keys:
            cols[key] = F.col(key)
        return agg.select(
            F.lit(name).alias("summary"),
            cols["district"].alias("district"),
            cols["hour"].alias("hour"),
            cols["year"].alias("year"),
            cols["category"].alias("category"),
            "incident_count",
        )

    return (
        part("top_districts", ["district"], True)
        .unionByName(part("by_hour", ["hour"], False))
        .unionByName(part("by_year", ["year"], False))
        .unionByName(part("district_hour", ["district", "hour"], False))
        .unionByName(part("top_categories", ["category"], True))
    )


COUNTS_BY_HOUR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT hour, count(*) AS incident_count FROM clean GROUP BY hour ORDER BY hour
"""

COUNTS_BY_YEAR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT year, count(*) AS incident_count FROM clean GROUP BY year ORDER BY year
"""

COUNTS_BY_DISTRICT_HOUR_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, hour, count(*) AS incident_count FROM clean GROUP BY district, hour
"""

DISTRICT_HOUR_MATRIX_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district,
""" + ",\n".join(
    f"    count(*) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in HOURS
) + """
FROM clean GROUP BY district
"""

TOP_DISTRICTS_SQL = CLEAN_INCIDENTS_CTE + """
SELECT district, count(*) AS incident_count FROM clean GROUP BY district
ORDER BY incident_count DESC, district ASC NULLS LAST LIMIT 10
"""

TOP_CATEGORIES_SQL = CLEAN_INCIDENTS_CTE + """
SELECT category, count(*) AS incident_count FROM clean GROUP BY category
ORDER BY incident_count DESC, category ASC NULLS LAST LIMIT 10
"""

ANALYTICS_REPORT_SQL = CLEAN_INCIDENTS_CTE + """
SELECT * FROM (
    SELECT 'top_districts' AS summary, district, NULL::INTEGER AS hour, NULL::INTEGER AS year,
        NULL::VARCHAR AS category, count(*) AS incident_count
    FROM clean GROUP BY district ORDER BY incident_count DESC, district ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'by_hour', NULL, hour, NULL, NULL, count(*) FROM clean GROUP BY hour
UNION ALL
SELECT 'by_year', NULL, NULL, year, NULL, count(*) FROM clean GROUP BY year
UNION ALL
SELECT 'district_hour', district, hour, NULL, NULL, count(*) FROM clean GROUP BY district, hour
UNION ALL
SELECT * FROM (
    SELECT 'top_categories', NULL, NULL, NULL, category, count(*) AS n
    FROM clean GROUP BY category ORDER BY n DESC, category ASC NULLS LAST LIMIT 10)
"""
