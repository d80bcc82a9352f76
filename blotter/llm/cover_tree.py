"""Near-duplicate vectors by dual traversal of cover trees.

Vectors of a label are dealt into blocks, and each pair of blocks is compared by
one task. A block is covered by nested levels of balls with halving radii; pairs
of balls that are too far apart for any link are dropped with all they cover, so
that exact comparisons are left for close pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.graph import connected_components
from blotter.llm.storage import stored

#: Vectors in a block, about: two blocks and their distances fit in 100 MB.
BLOCK = 1_500
#: Radii of the levels below the root. Unit vectors are at most 2 apart.
RADII = (1.0, 0.5, 0.25)


def cover_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of balls over unit vectors, largest first.

    Each level is ``centres, radii, parents``: row numbers of the centres, the
    distance to the farthest point each covers, and the ball above. A ball's
    points lie within the level's radius of its centre, and each ball is
    covered by one of the level above. The last level holds every point.
    """
    owner = np.zeros(len(points), np.int64)
    levels = []
    for radius in (*RADII, 0.0):
        centres, parents = [], []
        below = np.full(len(points), -1)
        reach = np.zeros(len(points))
        if radius:
            for ball in range(int(owner.max(initial=-1)) + 1):
                left = np.flatnonzero(owner == ball)
                while len(left):
                    apart = np.sqrt(np.maximum(2 - 2 * points[left] @ points[left[0]], 0))
                    near = apart <= radius
                    near[0] = True
                    below[left[near]] = len(centres)
                    reach[left[near]] = apart[near]
                    centres.append(left[0])
                    parents.append(ball)
                    left = left[~near]
        else:
            centres, parents, below = np.arange(len(points)), owner, np.arange(len(points))
        radii = np.zeros(len(centres))
        np.maximum.at(radii, below, reach)
        levels.append((np.array(centres, np.int64), radii, np.array(parents, np.int64)))
        owner = below
    return levels


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` have a cosine of ``least`` or more.

    Both trees are descended together: a pair of balls stays only while its
    centres are no farther apart than both radii and the link distance.
    """
    limit = np.sqrt(2 - 2 * least) + 1e-6
    alive = np.ones((1, 1), bool)
    for (centre_a, radius_a, parent_a), (centre_b, radius_b, parent_b) in zip(cover_levels(a), cover_levels(b)):
        rows, columns = np.flatnonzero(alive.any(1)[parent_a]), np.flatnonzero(alive.any(0)[parent_b])
        cosines = a[centre_a[rows]] @ b[centre_b[columns]].T
        last = len(centre_a) == len(a) and not radius_a.any() and len(centre_b) == len(b) and not radius_b.any()
        if last:
            near = cosines >= least
        else:
            near = np.sqrt(np.maximum(2 - 2 * cosines, 0)) <= radius_a[rows, None] + radius_b[columns] + limit
        near &= alive[parent_a[rows][:, None], parent_b[columns]]
        alive = np.zeros((len(centre_a), len(centre_b)), bool)
        alive[np.ix_(rows, columns)] = near
    return alive


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Count and group each vector's near duplicates with the same label.

    Two vectors link if their labels are equal and not null and their cosine,
    in double precision, is ``least`` or more. Returns one row per input row:
    ``id, n_links, component_id, kept``, where the component is the smallest id
    reachable over links. Null, empty and zero vectors, and those with a null,
    infinite or NaN component, link with nothing; neither do vectors of
    different lengths. Equal vectors are compared once and count as links of
    each other. A row without an id stays alone. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    length = F.size("vector")
    sizes = distinct.groupBy("label", length.alias("length")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.withColumn("length", length).join(sizes, ["label", "length"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("label", "length", "id", "copies", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        return _compare_blocks(pair, least)

    found = paired.groupBy("label", "length", "low", "high").applyInPandas(compare, "id long, n_links long, low_id long")
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low_id").alias("b"))).withColumnRenamed("vertex", "id")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    answers = distinct.join(counts, "id", "left").join(groups, "id", "left")
    answers = answers.select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    ).where("n_links > 0")
    joined = rows.join(answers, ["label", "vector"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        "id",
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _compare_blocks(pair: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks, or within one: for every linked vector, their
    number and the smallest id that they reach inside this pair."""
    points = np.stack(pair["vector"].to_numpy())
    points /= np.abs(points).max(1, keepdims=True)
    points /= np.sqrt((points**2).sum(1, keepdims=True))
    first = (pair["block"] == pair["low"]).to_numpy()
    within = bool((pair["low"] == pair["high"]).all())
    a = np.flatnonzero(first)
    b = a if within else np.flatnonzero(~first)
    if not len(a) or not len(b):
        return pd.DataFrame({"id": [], "n_links": [], "low_id": []}, dtype="int64")
    links = linked(points[a], points[b], least)
    if within:
        np.fill_diagonal(links, False)
    ids, copies = pair["id"].to_numpy(), pair["copies"].to_numpy()
    counts, low = np.zeros(len(pair), np.int64), ids.copy()
    counts[a] += links @ copies[b]
    if not within:
        counts[b] += links.T @ copies[a]
    rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    links = links[np.ix_(rows, columns)]
    top = np.iinfo(np.int64).max
    while len(rows):
        before = low.copy()
        low[a[rows]] = np.minimum(low[a[rows]], np.where(links, low[b[columns]], top).min(1))
        low[b[columns]] = np.minimum(low[b[columns]], np.where(links, low[a[rows], None], top).min(0))
        if (before == low).all():
            break
    found = counts > 0
    return pd.DataFrame({"id": ids[found], "n_links": counts[found], "low_id": low[found]})
