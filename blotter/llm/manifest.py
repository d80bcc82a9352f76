"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves, ordered by id within their group, and every two neighbouring
nodes are hashed into one until a single root is left. A leaf's place comes from
bitmaps of the ids: bits of earlier bitmaps, summed in a directory, plus the bits
below its own. Places say which slot array a leaf belongs to, and each array
climbs ``LEVELS`` levels of the tree at once, so no row is ever sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from blotter.llm.storage import broadcast_up_to, stored

#: Levels that one slot array climbs, so it holds 1024 nodes at most.
LEVELS = 10
#: Ids in one bitmap, as a power of two, and bitmaps of 4 KB a join may broadcast.
BITMAP_BITS, BROADCAST_BITMAPS = 15, 4096
#: Paths of at most a few KB that a join may broadcast.
BROADCAST_PATHS = 20_000
#: Each directory entry sums up this many bits of bitmap numbers.
DIRECTORY_BITS = 25


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' UTF-8 text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row. Each field counts as its length in bytes, a colon and
    its text, or as ``-`` if null, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its ``path`` of siblings."""

    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.when(step.startswith("<"), digest(sibling, node)).when(step.startswith(">"), digest(node, sibling)).otherwise(digest(node))

    return F.aggregate(path, leaf, parent)


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up."""
    return F.sha2(F.translate(F.concat_ws("", path), "<>=", ""), 256)


def build_manifest(docs: DataFrame, fields: Sequence[str], group_col: str, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Leaf, roots and path of every row of ``docs``.

    ``fields`` are hashed into the leaf. Groups are ordered by their UTF-8
    bytes, the one of null first, and their roots lead to the common root.
    Returns ``id, leaf, subroot, root, path`` and the columns in ``keep``;
    ``path`` lists the siblings on the way up, each marked ``<`` (left of the
    node), ``>`` (right) or ``=`` (the node was alone).

    Ids are whole numbers that name one row each. Of different rows of a group
    that repeat an id, the one with the smallest digest has the place, so
    :func:`fold` of another one's leaf misses the root; equal rows share it. Rows
    without an id have no place: their roots and path are null. An empty table
    gives no rows, and null fields, empty and long texts are hashed as they are.
    """
    group = F.col(group_col).cast("string")
    rows = docs.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"),
        F.col(id_col).cast("long").alias("id"),
        leaf_digest(*map(F.col, fields)).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
    )
    rows = stored(rows, "leaves")
    index = stored(_bitmaps(rows), "bitmaps")
    unique = rows.count() == (index.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0)
    leaves = rows if unique else rows.where("id is not null").groupBy("tree", "id").agg(F.min("leaf").alias("leaf"))
    found = _climb(_placed(leaves, index).withColumnRenamed("leaf", "node"))
    found = found.withColumnRenamed("node", "leaf") if unique else rows.join(found.drop("node"), ["tree", "id"], "left")
    return found.select("id", "leaf", "subroot", "root", "path", *(F.col("kept")[name].alias(name) for name in keep))


def _bitmaps(rows: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each tree, merged from those of all tasks."""
    bit = F.col("id").bitwiseAND((1 << BITMAP_BITS) - 1)
    return rows.where("id is not null").groupBy("tree", F.shiftright("id", BITMAP_BITS).alias("map")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def _placed(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """``leaves`` with their rank among the ids of the tree and its size."""
    counts = index.select("tree", F.col("map").alias("entry"), F.bitmap_count("bits").alias("n"))
    sizes = counts.groupBy("tree").agg(F.sum("n").alias("size"))
    directory = stored(_bits_before(counts).withColumnRenamed("entry", "map").join(sizes, "tree"), "directory")
    index = index.join(directory, ["tree", "map"])
    index = F.broadcast(index) if directory.count() <= BROADCAST_BITMAPS else index
    bit = F.col("id").bitwiseAND((1 << BITMAP_BITS) - 1)
    byte = F.floor(bit / 8).cast("int")
    whole = F.bitmap_count(F.substring("bits", F.lit(1), byte))
    last = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(last.bitwiseAND((F.pow(F.lit(2), bit % 8) - 1).cast("int")))
    joined = leaves.withColumn("map", F.shiftright("id", BITMAP_BITS)).join(index, ["tree", "map"])
    return joined.select(*leaves.columns, (F.col("before") + whole + below).alias("slot"), "size")


def _bits_before(counts: DataFrame, bits: int = 64 - BITMAP_BITS) -> DataFrame:
    """``tree, entry, before``: the sum of ``n`` over earlier entries of a tree.

    Entries are summed within runs of ``2 ** DIRECTORY_BITS``, the runs in the
    same way, and so on, so that scattered ids don't put a tree in one task.
    """
    run = F.shiftright("entry", DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", "run").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("run", run).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if bits <= DIRECTORY_BITS:
        runs = counts.where("entry < 0").groupBy("tree").agg(F.sum("n").alias("base")).withColumn("run", F.lit(0).cast("long"))
    else:
        runs = _bits_before(counts.groupBy("tree", run.alias("entry")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
        runs = runs.withColumnsRenamed({"entry": "run", "before": "base"})
    joined = within.join(runs, ["tree", "run"], "left")
    return joined.select("tree", "entry", (F.col("before") + F.coalesce("base", F.lit(0))).alias("before"))


def _climb(nodes: DataFrame, forest: bool = True) -> DataFrame:
    """``nodes`` (``tree, slot, size, node`` and others) with the root of their
    tree of ``size`` nodes, and their ``path`` to it. The roots of a ``forest``
    are ``subroot``, and the path goes on to the ``root`` of them all."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return _join_trees(nodes) if forest else nodes.select("*", F.col("node").alias("root"), F.array().cast("array<string>").alias("path"))
    array = F.shiftright("slot", LEVELS).alias("array")
    arrays = stored(nodes.groupBy("tree", "size", array).agg(F.collect_list(F.struct(*nodes.columns)).alias("slots")), "slots")
    places = F.transform("slots.slot", lambda slot: slot.bitwiseAND((1 << LEVELS) - 1).cast("int"))
    levels = F.when(F.col("size") > 1, F.least(F.lit(LEVELS), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    slots = places, F.col("slots.node"), levels
    above = F.shiftright(F.col("size") - 1, LEVELS) + 1
    upper = _climb(arrays.select("tree", F.col("array").alias("slot"), above.alias("size"), _top(*slots).alias("node")), forest)
    roots = ["subroot", "root"] if forest else ["root"]
    upper = stored(upper.select("tree", F.col("slot").alias("array"), *roots, F.col("path").alias("above")), "upper")
    each = F.explode(F.arrays_zip("slots", _paths(*slots).alias("steps"))).alias("each")
    found = arrays.join(broadcast_up_to(upper, BROADCAST_PATHS), ["tree", "array"]).select(each, *roots, "above")
    steps = F.filter(F.split("each.steps", ","), lambda step: step != "")
    return found.select("each.slots.*", *roots, F.concat(steps, "above").alias("path"))


def _join_trees(trees: DataFrame) -> DataFrame:
    """As :func:`_climb`, for trees that are down to one node each."""
    place = F.row_number().over(Window.partitionBy().orderBy("below")) - 1
    roots = trees.select(F.lit("").alias("tree"), F.col("tree").alias("below"), F.lit(trees.count()).cast("long").alias("size"), "node")
    top = stored(_climb(roots.withColumn("slot", place.cast("long")), forest=False).select(F.col("below").alias("tree"), "root", "path"), "top")
    return trees.withColumn("subroot", F.col("node")).join(broadcast_up_to(top, BROADCAST_PATHS), "tree")


def _levels(places: Sequence[int], nodes: Sequence[str], levels: int) -> list[list[str]]:
    """The nodes of an array by level: itself first, then each made of pairs."""
    first = [""] * len(nodes)
    for place, node in zip(places, nodes):
        first[place] = node
    found = [first]
    for _ in range(levels):
        last = found[-1]
        found.append([hashlib.sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return found


@F.pandas_udf(StringType())
def _top(places: pd.Series, nodes: pd.Series, levels: pd.Series) -> pd.Series:
    """The one node that each array ends in."""
    return pd.Series([_levels(*array)[-1][0] for array in zip(places, nodes, levels)], dtype=object)


@F.pandas_udf(ArrayType(StringType()))
def _paths(places: pd.Series, nodes: pd.Series, levels: pd.Series) -> pd.Series:
    """For each slot of an array its siblings within, joined by commas."""
    found = []
    for array in zip(places, nodes, levels):
        marked = []
        for level in _levels(*array)[:-1]:
            marked.append([("<" if i % 2 else ">") + level[i ^ 1] if i ^ 1 < len(level) else "=" for i in range(len(level))])
        found.append([",".join([steps[place >> up] for up, steps in enumerate(marked)]) for place in array[0]])
    return pd.Series(found, dtype=object)
