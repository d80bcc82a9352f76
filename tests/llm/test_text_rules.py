"""Quality rules, personal data, languages and toxicity on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import language, pii, quality, toxicity

ODD = [None, "", " \t\n", "\x1e", "one", "É É é", "a " * 5000]


def documents(spark, texts, **extra):
    rows = [(i, text, *(values[i] for values in extra.values())) for i, text in enumerate(texts)]
    kinds = {"score": "string", "lang": "string"}
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} {kinds[c]}" for c in extra)]))


def test_quality_counts_match_plain_python(spark):
    texts = [*ODD, "a b c d e f g h " * 3 + "x", "same line\nsame line\n\n \nother #*$", "x\n" * 40, "A b " * 30]
    docs = documents(spark, texts, score=["x"] * len(texts))
    found = {r.id: r for r in quality.quality_rules(docs, docs.select("doc_id")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_prefers_texts_like_the_trusted_ones(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice([f"w{k}" for k in range(60)], 60)) for _ in range(60)]
    junk = [" ".join(rng.choice([f"z{k}$" for k in range(60)], 60)) for _ in range(30)]
    docs = documents(spark, good + junk)
    judged = {r.id: r.kept for r in quality.quality_rules(docs, docs.where("doc_id < 30").select("doc_id")).collect()}
    assert all(judged[i] for i in range(60)) and not any(judged[i] for i in range(60, 90))


def test_quality_of_no_documents(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert quality.quality_rules(docs, docs.select("doc_id")).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e", [(0, 5, "email")]),
        ("mail x.y@host.example now", [(5, 21, "email")]),
        ("1.2.3.4 and 300.1.1.1", [(0, 7, "ip")]),
        ("4111 1111-11111111", [(0, 18, "card")]),
        ("4111111111111112", []),
        ("call +1 (988) 555-2485.", [(5, 22, "phone")]),
        ("+1 +2 @ a@b", []),
    ],
)
def test_patterns(text, expected):
    """The addresses and numbers are made up for the test."""
    assert pii.pattern_spans(text) == expected


def test_repeated_number_is_found_without_its_prefix(spark):
    """The numbers are made up for the test."""
    full = "reach me at +1 (988) 555-2485 today; again: 555-2485 or mail a@b.example"
    docs = documents(spark, [full] * 40 + ODD)
    field = pii.fit_field(docs)
    rows = docs.select("doc_id", pii.personal_data(F.col("text"), field).alias("p")).select("doc_id", "p.*").collect()
    assert len(rows) == 40 + len(ODD)
    for row in rows:
        if row.doc_id < 40:
            by_pattern = [(s.start, s.end, s.kind) for s in row.spans if s.by_pattern]
            assert by_pattern == pii.pattern_spans(full)
            assert (44, 52, "phone") in [(s.start, s.end, s.kind) for s in row.spans]
            assert "555" not in row.masked
        else:
            assert row.spans == [] and row.masked == ODD[row.doc_id - 40]


@pytest.mark.parametrize("full", ["+1 (988) 555-2485", "+1-988-555-2485"])
def test_similar_numbers_are_found(spark, full):
    """The numbers are made up for the test."""
    others = ["988-555-2485", "9885552485", "988 555 2485"]
    texts = [text for other in others for text in (f"call {full} today or {other} at night", f"call {other} today or {full} at night")]
    docs = documents(spark, [*texts, f"call {full} today or 212-555-2486 at night"])
    field = pii.fit_field(docs)
    rows = docs.select("doc_id", pii.personal_data(F.col("text"), field)["masked"].alias("masked")).orderBy("doc_id").collect()
    assert [r.masked for r in rows[:-1]] == ["call <phone> today or <phone> at night"] * 6
    assert "212-555-2486" in rows[-1].masked


def test_language_is_learned_and_blank_texts_are_unknown(spark):
    words = {"xx": ["kalo", "mira", "tolu"], "yy": ["grsk", "plfn", "wrzt"]}
    rng = np.random.default_rng(2)
    names = ["xx", "yy"] * 60
    docs = documents(spark, [" ".join(rng.choice(words[n], 12)) for n in names], lang=names)
    model = language.fit_language(docs)
    tests = documents(spark, ["mira tolu", "wrzt plfn", None, "", "12 $%"])
    found = {r.doc_id: r.p for r in tests.select("doc_id", language.language(F.col("text"), model).alias("p")).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= found[i].score <= 1 for i in range(5)) and not found[3].accepted


def test_toxicity_neighbours_are_those_of_a_full_comparison(spark):
    """The insults are made up for the test."""
    rng = np.random.default_rng(3)
    plain, bad = [f"w{k}" for k in range(40)], ["zorg", "blarf", "kwib"]
    toxic = [int(k % 5 == 0) for k in range(400)]
    texts = [" ".join([*rng.choice(plain, 20), *(rng.choice(bad, 2) if t else [])]) for t in toxic]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    hashes = [r.terms for r in docs.orderBy("doc_id").select(toxicity.term_hashes(F.col("text")).alias("terms")).collect()]
    vectors = np.zeros((len(model.ids), len(model.terms)))
    doc, term, weight = model.vectors(hashes)
    vectors[doc, term] = weight
    assert len(model.terms) == 43 and np.allclose((vectors**2).sum(1), 1)
    for i in range(0, 400, 5):
        rows, cosines = model.nearest(hashes[i : i + 1])[0]
        assert len(rows) == toxicity.NEIGHBOURS and np.allclose(cosines, (vectors @ vectors[i])[rows])
        assert np.allclose(cosines, np.sort(vectors @ vectors[i])[::-1][: len(cosines)])
    tests = documents(spark, ["w1 zorg blarf", "w1 w2", None, ""])
    judged = tests.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).orderBy("doc_id").collect()
    assert [r.t.predicted for r in judged] == [1, 0, 0, 0]
