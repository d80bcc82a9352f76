"""Latitude-longitude grid cells: where incidents and risk concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.config import GRID_CELL_DEG
from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import broadcast_if_small, materialize


def grid_cells(cell_deg: float = GRID_CELL_DEG, lat: str = "latitude", lon: str = "longitude") -> dict[str, F.Column]:
    """Grid cell of each point: floor(lat / c) and floor(lon / c), in doubles."""
    return {
        "cell_y": F.floor(F.col(lat) / F.lit(cell_deg)).cast("bigint"),
        "cell_x": F.floor(F.col(lon) / F.lit(cell_deg)).cast("bigint"),
    }


def hot_grid_cells(clean: DataFrame, k: int = 25, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """The k grid cells holding the most rows, with their lower corners."""
    counts = (
        clean.select(*[v.alias(n) for n, v in grid_cells(cell_deg).items()])
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    return (
        counts.orderBy(F.desc("incident_count"), "cell_y", "cell_x")
        .limit(k)
        .select(
            "cell_y",
            "cell_x",
            (F.col("cell_y") * F.lit(cell_deg)).alias("lat_lo"),
            (F.col("cell_x") * F.lit(cell_deg)).alias("lon_lo"),
            "incident_count",
        )
    )


def hotspot_backtest(clean: DataFrame, k: int = 25, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """How well the ``k`` busiest cells of a year predict the next year.

    For each year whose preceding one has rows too: its rows, those in the cells
    that led the year before (``hits``), and those in its own leading cells,
    which no choice of ``k`` cells can beat (``best_hits``). Of equal cells the
    smaller ones lead.
    """
    cells = [cell.alias(name) for name, cell in grid_cells(cell_deg).items()]
    counts = materialize(clean.select("year", *cells).groupBy("year", "cell_y", "cell_x").agg(F.count(F.lit(1)).alias("n")))
    busiest = Window.partitionBy("year").orderBy(F.desc("n"), "cell_y", "cell_x")
    hot = materialize(counts.withColumn("place", F.row_number().over(busiest)).where(F.col("place") <= k))
    led = hot.select((F.col("year") + 1).alias("year"), "cell_y", "cell_x")
    years = counts.groupBy("year").agg(F.sum("n").alias("incident_count"))
    best = hot.groupBy("year").agg(F.sum("n").alias("best_hits"))
    hits = counts.join(broadcast_if_small(led), ["year", "cell_y", "cell_x"]).groupBy("year").agg(F.sum("n").alias("hits"))
    found = years.join(led.select("year").distinct(), "year").join(best, "year").join(hits, "year", "left")
    hit = F.coalesce("hits", F.lit(0))
    return found.select(
        "year", "incident_count", hit.alias("hits"), "best_hits", (hit / F.col("incident_count")).alias("hit_share"), (hit / F.col("best_hits")).alias("efficiency")
    )


def risk_density_grid(predictions: DataFrame, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Per non-empty grid cell: rows and summed risk, over all rows (no sample)."""
    cells = grid_cells(cell_deg)
    return (
        predictions.select(cells["cell_y"].alias("cell_y"), cells["cell_x"].alias("cell_x"), "risk_score")
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("incident_count"), F.sum("risk_score").alias("risk_sum"))
    )


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
# Upper edges (km) of the distance bands around a district station; the last
# band is open.
STATION_BANDS_KM = (1.0, 2.0, 5.0, 10.0)


def haversine_km(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km: F.Column, edges: tuple[float, ...] = STATION_BANDS_KM) -> F.Column:
    """Label of the band holding ``km``: '0-1 km', ..., '10+ km'."""
    expr = None
    lo = 0.0
    for hi in edges:
        label = F.lit(f"{lo:g}-{hi:g} km")
        expr = F.when(km < hi, label) if expr is None else expr.when(km < hi, label)
        lo = hi
    return expr.otherwise(F.lit(f"{lo:g}+ km"))


def district_station_distance(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and distance band from the district's station: rows, their
    share of the district's rows and the mean distance.

    The station table is a fixed list of districts and is broadcast after a
    size check; rows whose district has no station are left out.
    """
    st = broadcast_if_small(
        stations.select(F.col("district").cast("int").alias("district"), "station_lat", "station_lon")
    )
    rows = clean.select("district", "latitude", "longitude").join(st, "district", "inner")
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("station_lat"), F.col("station_lon"))
    banded = rows.select("district", km.alias("_km")).withColumn("distance_band", distance_band(F.col("_km")))
    counts = banded.groupBy("district", "distance_band").agg(
        F.count(F.lit(1)).alias("incident_count"), F.avg("_km").alias("mean_distance_km")
    )
    share = F.col("incident_count") / F.sum("incident_count").over(Window.partitionBy("district"))
    return counts.select(
        "district", "distance_band", "incident_count", share.alias("share"), "mean_distance_km"
    )


HOT_GRID_CELLS_SQL = CLEAN_INCIDENTS_CTE + """
SELECT cell_y, cell_x, cell_y * 0.005e0 AS lat_lo, cell_x * 0.005e0 AS lon_lo,
    count(*) AS incident_count
FROM (SELECT CAST(floor(latitude / 0.005e0) AS BIGINT) AS cell_y,
             CAST(floor(longitude / 0.005e0) AS BIGINT) AS cell_x FROM clean)
GROUP BY cell_y, cell_x
ORDER BY incident_count DESC, cell_y, cell_x LIMIT 25
"""


HOTSPOT_BACKTEST_SQL = CLEAN_INCIDENTS_CTE + """,
cells AS (
    SELECT year, floor(latitude / 0.005e0) AS y, floor(longitude / 0.005e0) AS x, count(*) AS n
    FROM clean GROUP BY ALL
),
hot AS (SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY year ORDER BY n DESC, y, x) <= 25),
years AS (SELECT year, sum(n)::BIGINT AS incident_count FROM cells GROUP BY year),
found AS (
    SELECT year, incident_count,
        coalesce((SELECT sum(c.n) FROM cells c JOIN hot h ON h.year = c.year - 1 AND h.y = c.y AND h.x = c.x
                  WHERE c.year = years.year), 0)::BIGINT AS hits,
        (SELECT sum(n) FROM hot WHERE hot.year = years.year)::BIGINT AS best_hits
    FROM years WHERE year - 1 IN (SELECT year FROM years)
)
SELECT *, hits / incident_count AS hit_share, hits / best_hits AS efficiency FROM found
"""


DISTRICT_STATION_DISTANCE_SQL = CLEAN_INCIDENTS_CTE + """,
d AS (
    SELECT c.district,
        2 * 6371.0088e0 * asin(sqrt(
            pow(sin((radians(s.station_lat) - radians(c.latitude)) / 2), 2)
            + cos(radians(c.latitude)) * cos(radians(s.station_lat))
              * pow(sin((radians(s.station_lon) - radians(c.longitude)) / 2), 2))) AS km
    FROM clean c JOIN police_districts s ON s.district = c.district
),
b AS (
    SELECT district, km,
        CASE WHEN km < 1 THEN '0-1 km' WHEN km < 2 THEN '1-2 km' WHEN km < 5 THEN '2-5 km'
             WHEN km < 10 THEN '5-10 km' ELSE '10+ km' END AS distance_band
    FROM d
)
SELECT district, distance_band, count(*) AS incident_count,
    count(*) / sum(count(*)) OVER (PARTITION BY district) AS share, avg(km) AS mean_distance_km
FROM b GROUP BY district, distance_band
"""
