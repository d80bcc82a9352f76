"""The Merkle manifest against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def root_and_siblings(nodes):
    """The root of ``nodes`` and the siblings of each on the way to it."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for found, place in zip(siblings, places):
            found.extend(nodes[place ^ 1 : (place ^ 1) + 1])
        places = [place // 2 for place in places]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    """subroot, root and siblings of each id."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append(row)
    trees = {group: root_and_siblings([leaf(row) for row in members]) for group, members in groups.items()}
    root, above = root_and_siblings([trees[group][0] for group in sorted(trees)])
    return {
        row[0]: (trees[group][0], root, below + top)
        for group, top in zip(sorted(trees), above)
        for row, below in zip(groups[group], trees[group][1])
    }


def made_up(ids):
    langs = ["en", "en", "en", "é", "z", None, ""]
    return [(i, None if k % 5 == 0 else "web", langs[k % 7] if k % 50 else "rare", None if k % 4 == 0 else k, ["a b", "", None, "ü" * 40][k % 4]) for k, i in enumerate(ids)]


@pytest.mark.parametrize("levels", [10, 2])
def test_roots_and_paths_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = made_up([*range(-70, 90), 2**40, 2**40 + 9, -(2**50), 2**62, *range(40_000, 40_040)])
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, "lang", keep=["n_chars"])
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn("siblings", manifest.siblings_digest(F.col("path")))
    wanted, by_id = expected(rows), {row[0]: row for row in rows}
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        subroot, root, siblings = wanted[row.id]
        assert (row.leaf, row.subroot, row.root, row.n_chars) == (leaf(by_id[row.id]), subroot, root, by_id[row.id][3])
        assert row.siblings == sha(*siblings)
        assert row.folded == root


def test_repeated_and_missing_ids(spark):
    once = [(1, "s", "en", 1, "a"), (2, "s", "en", 1, "b"), (3, "s", "en", 1, "c")]
    other = (2, "s", "en", 1, "other")
    rows = [*once, once[0], other, (None, "s", "en", 1, "d"), (None, "s", "en", 1, "d")]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang")
    found = found.withColumn("verified", F.col("root") == manifest.fold(F.col("leaf"), F.col("path"))).collect()
    first, second = sorted([once[1], other], key=leaf)
    root = expected([once[0], first, once[2]])[1][1]
    assert sorted((r.leaf, r.root, r.verified) for r in found) == sorted(
        [(leaf(r), root, True) for r in (once[0], once[0], first, once[2])] + [(leaf(second), root, False)] + [(leaf(rows[-1]), None, None)] * 2,
        key=lambda r: r[0],
    )


def test_empty_table_and_clashing_names(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA), FIELDS, "lang").count() == 0
    named = spark.createDataFrame([(5, "a", "x", 1)], "doc_id long, tree string, slot string, size int")
    row = manifest.build_manifest(named, ("doc_id", "slot"), "tree", keep=["size", "slot"]).first()
    assert (row.leaf, row.subroot, row.size, row.slot) == (sha("1:5", "1:x"), row.leaf, 1, "x")
    assert row.root == row.leaf and row.path == []
