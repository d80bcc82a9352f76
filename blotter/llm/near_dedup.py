"""Near-duplicate documents by MinHash with tensored bands.

Two collections of short bands are hashed, and every pair of one band from
each forms the key of a table. ``bands`` squared tables thus cost only
2 * ``bands`` bands of hashing: 72 hash functions here instead of 864. Two
documents of similarity 0.8 share a table key in 99.96 % of cases, and those
of 0.9 in all but one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.graph import connected_components
from blotter.llm.storage import broadcast_up_to, stored, stored_in_batches
from blotter.llm.text import MIX, flat_lists, list_array, mix, pair_hash, word_hashes

#: Bands in each of the two collections, and hash functions in a band.
BANDS, ROWS = 12, 3
#: Of the hash functions' lowest bits, so many may differ in a pair worth an
#: exact comparison: five standard deviations above the mean at 0.8.
MOST_BITS_APART = 20
#: Orders of the ids by which table keys choose their pivots. Keys with the same
#: members then share few pivots, however many tables they come from.
ORDERS = 4
#: Likeliest partners that each document is compared with first.
TRIED = 3
#: Documents that may be compared pair by pair for sharing a table key; a larger
#: crowd is searched by the edits that its texts have in common.
CROWD = 100
SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>, bits_a long, bits_b long"


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``width`` words and their offsets by document;
    a shorter text counts as one shingle. Each document's shingles come sorted."""
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    pairs = hashes
    for k in range(1, width):
        after = np.append(hashes[k:], np.zeros(k, np.uint64))[: len(hashes)]
        pairs = pair_hash(pairs, np.where(left > k, after, np.uint64(0)))
    keep = left >= width
    keep[offsets[:-1][counts > 0]] = True
    pairs = pairs[keep]
    offsets = np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, np.minimum(counts, 1)))])
    for start, end in zip(offsets[:-1], offsets[1:]):
        pairs[start:end].sort()
    return pairs, offsets


def _distinct(pairs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first of equal shingles within each document."""
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return new


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(8)
    factors = rng.integers(1, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        ids = batch.column(0)
        for row, end, hashes, offsets in flat_lists(batch, "hashes"):
            pairs, offsets = shingles(hashes, offsets, width)
            new = _distinct(pairs, offsets)
            full = np.diff(offsets) > 0
            starts = offsets[:-1][full]
            columns = np.zeros((5, end - row), np.uint64)
            bands = np.zeros((int(full.sum()), 2 * BANDS), np.uint64)
            if len(starts):
                columns[0][full] = np.add.reduceat(new.astype(np.uint64), starts)
                columns[1][full] = np.add.reduceat(np.where(new, mix(pairs), 0), starts)
                columns[2][full] = np.add.reduceat(np.where(new, mix(pairs ^ np.uint64(MIX[2])), 0), starts)
                for k, factor in enumerate(factors):
                    low = np.minimum.reduceat(mix_fast(pairs, factor), starts)
                    band = k // ROWS
                    bands[:, band] = pair_hash(bands[:, band] + np.uint64(band + 1), low)
                    columns[3 + (k >= 64)][full] |= ((mix(low) & np.uint64(1)) << np.uint64(k % 64))
            ends = np.concatenate([[0], np.cumsum(full * 2 * BANDS)])
            signed = columns.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, end - row), *map(pa.array, signed[:3]), list_array(bands.ravel().view(np.int64), ends), *map(pa.array, signed[3:])],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "bits_a", "bits_b"],
            )


def mix_fast(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A cheap family of hash functions on already scrambled integers."""
    y = x * factor
    return y ^ (y >> np.uint64(32))


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, hashes, offsets in flat_lists(batch, "hashes"):
            pairs, offsets = shingles(hashes, offsets, width)
            new = _distinct(pairs, offsets)
            ends = np.concatenate([[0], np.cumsum(new)])[offsets]
            part = batch.slice(row, end - row)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), list_array(pairs[new].view(np.int64), ends)], names=["id", "other", "shingles"]
            )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 80, width: int = 2) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike.

    Documents link where 100 * intersection >= ``least`` * union of their
    distinct shingles (words between white space, A-Z lower-cased). Returns
    one row per input row: ``id, n_shingles, component_id, kept``, where the
    component is the smallest id reachable over links and ``kept`` marks it.

    Equal sets are grouped first and compared once. The documents that share a
    table key are then held against one of them, by one of ``ORDERS`` orders of the
    ids, which joins most of those that belong together. What is still apart is
    compared pair by pair, only between different components; in large crowds,
    only pairs that have enough edits in common. Null, empty and blank texts have
    no shingles and link with nothing; a row without an id stays alone and is
    kept. Other columns are ignored. Rows that repeat an id are grouped by their
    texts.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored_in_batches(
        source.select("id", word_hashes(F.col("text")).alias("hashes")).mapInArrow(partial(_sketches, width=width), SKETCH), "sketches"
    )
    sets = stored(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits_a", "bits_b")),
        ),
        "shingle-sets",
    )
    groups = (
        sets.join(_components(source, sets, least, width), "id", "left")
        .where("copies > 1 or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    )
    return sketches.join(groups, ["set_a", "set_b"], "left").select(
        "id",
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def _components(source: DataFrame, sets: DataFrame, least: int, width: int) -> DataFrame:
    """``id, component`` for every set that links with another one."""
    keys = sets.select("id", F.slice("bands", 1, BANDS).alias("left"), F.slice("bands", BANDS + 1, BANDS).alias("right"))
    keys = keys.select("id", "right", F.explode("left").alias("l")).select("id", "l", F.explode("right").alias("r"))
    keys = keys.select("id", F.xxhash64("l", "r").alias("key"))
    members = stored(keys.join(_pivots(keys), "key"), "table-members")

    brief = sets.select("id", "n_shingles", "bits_a", "bits_b")
    tried = _likeliest(members.where("id <> pivot"), brief, least)
    links = stored(_exact(source, tried, least, width), "links")
    found, apart = _still_apart(members, links)
    crowds = stored(apart.groupBy("crowd", "id", "component").agg(F.count("*").alias("keys")), "crowds")
    large = stored(crowds.groupBy("crowd").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("crowd"), "large-crowds")
    rest = _between(apart.join(broadcast_up_to(large), "crowd", "left_anti"), ["key"], brief, least)
    if not large.isEmpty():
        rest = rest.union(_crowded_pairs(source, crowds.join(broadcast_up_to(large), "crowd"), brief, least, width))
    rest = _alike(rest.distinct(), brief, least).select("id", "other").join(tried, ["id", "other"], "left_anti")
    rest = stored(rest, "pairs")
    if rest.isEmpty():
        return found
    return connected_components(links.union(_exact(source, rest, least, width))).withColumnRenamed("vertex", "id")


def _pivots(members: DataFrame) -> DataFrame:
    """``key, pivot`` for each key of two members or more: the member that comes
    first in the key's order of the ids, one of ``ORDERS``."""
    order = F.xxhash64(F.pmod("key", F.lit(ORDERS)))
    first = members.groupBy("key").agg(F.min(F.col("id").bitwiseXOR(order)).alias("low"), F.count("*").alias("n"))
    return first.where("n > 1").select("key", F.col("low").bitwiseXOR(order).alias("pivot"))


def _likeliest(pairs: DataFrame, brief: DataFrame, least: int) -> DataFrame:
    """The ``TRIED`` pivots most like each document, as ``id, other`` with the
    larger id first."""
    best = F.slice(F.sort_array(F.collect_list(F.struct("apart", "other"))), 1, TRIED)
    stars = _alike(pairs.select("id", F.col("pivot").alias("other")).distinct(), brief, least).groupBy("id").agg(best.alias("best"))
    chosen = stars.select("id", F.explode("best.other").alias("other"))
    return stored(chosen.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct(), "pairs")


def _still_apart(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components of the links, and the members of the keys that still hold
    more than one. Of keys with the same members, one is enough. Keys in which
    the same component has most members are one ``crowd``, named after it."""
    found = connected_components(links).withColumnRenamed("vertex", "id")
    placed = members.select("key", "id").join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
    span = parts.groupBy("key").agg(
        F.count("*").alias("parts"), F.sum("n").alias("n"), F.bit_xor("members").alias("members"), F.max_by("component", F.struct("n", "component")).alias("crowd")
    )
    open_keys = span.where("parts > 1").groupBy("members", "n", "parts", "crowd").agg(F.min("key").alias("key"))
    return found, stored(placed.join(open_keys.select("key", "crowd"), "key"), "open-members")


def _between(members: DataFrame, shared: list[str], brief: DataFrame, least: int, condition: str = "true") -> DataFrame:
    """Pairs of members of different components that share some values, unless their
    set sizes or hash bits rule a link out, which the join itself tests."""
    known = members.join(brief.withColumnRenamed("n_shingles", "whole"), "id")
    same = " and ".join(f"x.{c} = y.{c}" for c in shared)
    near = f"100 * least(x.whole, y.whole) >= {least} * greatest(x.whole, y.whole)"
    alike = f"bit_count(x.bits_a ^ y.bits_a) + bit_count(x.bits_b ^ y.bits_b) <= {MOST_BITS_APART}"
    pairs = known.alias("x").join(known.alias("y"), F.expr(f"{same} and x.component < y.component and {near} and {alike} and {condition}"))
    return pairs.select(F.greatest("x.id", "y.id").alias("id"), F.least("x.id", "y.id").alias("other"))


def _crowded_pairs(source: DataFrame, members: DataFrame, brief: DataFrame, least: int, width: int) -> DataFrame:
    """Pairs of a crowd's members that may link, without comparing all of them.

    Each text is described by its edits: the shingles in which it differs from
    the crowd's base, those that most members hold. To find the base, all texts
    are held against the one that shares most table keys, and only differences
    are counted; those that most texts have are the base's own. Two texts differ
    in the edits that only one of them has, and link if these are few for their
    sizes. A text's ``excess`` is the number of its edits above its share of that
    bound, so two texts link for certain if their excesses add up to zero or
    less; each such text also links with the one of least excess. All others
    must have half of the sum in common. Their edits are put in one
    order, rare ones first, and the first one in common has to leave enough
    edits behind it in both texts. No link is lost.
    """
    wanted = stored(members.select("id").distinct().withColumn("other", F.col("id")), "crowd")
    sets = stored_in_batches(_sets_of(source, wanted, width).drop("other"), "crowd-sets")
    model = members.groupBy("crowd").agg(F.max_by("id", F.struct("keys", F.negative("id"))).alias("id"), (F.count("*") / 2).alias("half"))
    model = model.join(sets, "id").groupBy("crowd", "half").agg(F.first("shingles").alias("model"))
    model = stored(model, "crowd-models")
    texts = members.join(sets, "id").join(model, "crowd")
    texts = texts.select("crowd", "id", "component", "half", F.size("shingles").alias("whole"), _differences("shingles", "model").alias("edits"))
    texts = stored(texts, "crowd-differences")
    counted = texts.select("crowd", "half", F.explode("edits").alias("edit")).groupBy("crowd", "half", "edit").agg(F.count("*").alias("n"))
    usual = stored(counted.where("n > half").groupBy("crowd").agg(F.collect_list("edit").alias("usual")), "crowd-bases")
    edits = texts.join(usual, "crowd", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
    edits = edits.withColumn("edits", _differences("edits", "usual"))
    excess = (100 + least) * F.size("edits") - (100 - least) * F.col("whole")
    edits = edits.select("crowd", "id", "component", excess.alias("excess"), "edits", F.monotonically_increasing_id().alias("text_no"))
    edits = stored(edits, "crowd-edits")

    centre = edits.groupBy("crowd").agg(F.min(F.struct("excess", "id", "component")).alias("centre"))
    edits = edits.join(stored(centre, "crowd-centres"), "crowd").withColumn("central", F.col("excess") + F.col("centre.excess") <= 0)
    certain = edits.where("central and component <> centre.component")
    certain = certain.select(F.greatest("id", "centre.id").alias("id"), F.least("id", "centre.id").alias("other"))

    held = edits.select("crowd", "id", "component", "excess", "central", "text_no", F.explode("edits").alias("edit"))
    spread = held.groupBy("crowd", "edit").agg(F.count("*").alias("n")).where("n > 1")
    order = Window.partitionBy("text_no").orderBy(F.desc("n"), "edit")
    held = held.join(spread, ["crowd", "edit"]).withColumn("behind", F.row_number().over(order)).drop("n", "text_no")
    enough = f"not (x.central and y.central) and {2 * (100 + least)} * least(x.behind, y.behind) >= x.excess + y.excess"
    return certain.union(_between(stored(held, "crowd-index"), ["crowd", "edit"], brief, least, enough))


def _differences(one: str, other: str) -> Column:
    """The values that only one of two array columns holds."""
    return F.concat(F.array_except(one, other), F.array_except(other, one))


def _alike(pairs: DataFrame, brief: DataFrame, least: int) -> DataFrame:
    """Drop the pairs whose set sizes or hash bits rule a link out."""
    other = brief.select(*(F.col(c).alias("other" if c == "id" else f"{c}2") for c in brief.columns))
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}2"))) for c in ("bits_a", "bits_b"))
    size, size2 = F.col("n_shingles"), F.col("n_shingles2")
    return (
        pairs.join(brief, "id")
        .join(other, "other")
        .select("id", "other", apart.alias("apart"), (100 * F.least(size, size2) >= least * F.greatest(size, size2)).alias("near"))
        .where(F.col("near") & (F.col("apart") <= MOST_BITS_APART))
        .drop("near")
    )


def _sets_of(source: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the wanted ids, beside their ``other`` column."""
    texts = source.join(broadcast_up_to(wanted), "id")
    rows = texts.select("id", "other", word_hashes(F.col("text")).alias("hashes"))
    return rows.mapInArrow(partial(_shingle_sets, width=width), "id long, other long, shingles array<long>")


def _exact(source: DataFrame, pairs: DataFrame, least: int, width: int) -> DataFrame:
    """The pairs that link by their full shingle sets, as ``a, b``. Each text is
    cut into shingles once, however many pairs it is in."""
    wanted = pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct().withColumn("other", F.col("id"))
    sets = stored_in_batches(_sets_of(source, stored(wanted, "compared"), width).drop("other"), "compared-sets")
    others = sets.select(F.col("id").alias("other"), F.col("shingles").alias("shingles2"))
    both = sets.join(broadcast_up_to(pairs), "id").join(others, "other")
    common = F.size(F.array_intersect("shingles", "shingles2"))
    union = F.size("shingles") + F.size("shingles2") - F.col("common")
    return (
        both.withColumn("common", common)
        .where(100 * F.col("common") >= least * union)
        .select(F.col("id").alias("a"), F.col("other").alias("b"))
    )
