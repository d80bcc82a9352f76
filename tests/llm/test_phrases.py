"""Mined phrases against plain counting."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from blotter.llm import phrases


def plain_phrases(docs, least, most):
    """Rows by rank of each group, from counts of every word group."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        held = counts.setdefault(lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            held.update(tuple(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = []
    for lang, held in counts.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (held[p[:k]] + held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up(count):
    """Random words with set phrases, in odd spacing and punctuation."""
    draw = np.random.default_rng(3)
    common = ["New York City", "new york", "état d'âme", "a b c", "one two three four five", "THE", "the of", "x"]
    docs = []
    for i in range(count):
        words = [common[draw.integers(len(common))] if draw.random() < 0.5 else f"w{int(draw.pareto(0.7))}" for _ in range(40)]
        gaps = draw.choice([" ", "  ", "\t", ", ", ".", "\n", " ! "], 40, p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])
        docs.append((["en", "fr", None, "und"][i % 4], "".join(a + b for a, b in zip(words, gaps))))
    return docs + [("en", None), ("en", ""), (None, " . "), ("de", "too few words")]


@pytest.mark.parametrize("chunk, held, ranged", [(1 << 20, 1_500_000, 16 << 20), (300, 900, 500)])
def test_phrases_match_plain_counts(spark, monkeypatch, chunk, held, ranged):
    docs = made_up(240)
    monkeypatch.setattr(phrases, "RANGE_BYTES", ranged)
    table = spark.createDataFrame([(*row, "x") for row in docs], "lang string, text string, words string").repartition(3)
    found = phrases.mine_phrases(table, least=12, most=25).collect()
    assert sorted(map(tuple, found)) == plain_phrases(docs, 12, 25)
    # Small chunks and frequent sending, outside Spark's workers.
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "HELD", held)
    import pyarrow as pa

    everything = np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array([a or "und" for a, _ in docs]), pa.array([b for _, b in docs])], ["lang", "text"])
    parts = pa.Table.from_batches(phrases._automata(everything, 4, 1)(iter([batch, batch])))
    total = sum(phrases._united(1)(parts.filter(pa.compute.equal(parts["lang"], lang)))["n"].to_numpy().sum() for lang in ("en", "fr", "und", "de"))
    words = [re.findall("[^ \t]+", piece) for _, text in docs for piece in re.split("[.,;:!?\n-\r]", text or "")]
    assert total == 2 * sum(len(w) + sum(max(len(w) - m, 0) for m in range(4)) for w in words)


def test_no_text_gives_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")).collect() == []


def test_the_filter_of_frequent_phrases_travels_small(spark, monkeypatch):
    table = spark.createDataFrame(made_up(60), "lang string, text string")
    sizes, run = [], type(table).mapInArrow

    def spy(df, function, *rest):
        sizes.append(len(cloudpickle.dumps(function)))
        return run(df, function, *rest)

    monkeypatch.setattr(type(table), "mapInArrow", spy)
    assert phrases.mine_phrases(table, least=12, most=25).count()
    assert len(sizes) == 5 and max(sizes) < 1 << 20
