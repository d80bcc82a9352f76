"""Duplicates, passages, tokens, sequences, scores and vectors on small rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import byte_bpe, cover_tree, graph, line_dedup, near_dedup, ngram_lm, packing, toxicity

ODD = [None, "", " \n ", "one", "one"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")


def prose(seed, count):
    return np.random.default_rng(seed).choice([f"w{k}" for k in range(3000)], count).tolist()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 130)}}


@pytest.mark.parametrize("crowd", [100, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    base = prose(1, 200)
    texts = [*ODD, " ".join(base), " ".join(base).upper()]
    for k in range(12):
        changed = list(base)
        for j in range(k):
            changed[15 * j + 3] = f"new{k}-{j}"
        texts.append(" ".join(changed))
    texts += [" ".join(prose(k, 50)) for k in range(2, 8)]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    found = {r.id: r for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.id == r.component_id) for r in found.values())


def test_a_large_group_of_edited_copies_needs_few_comparisons(spark, monkeypatch):
    base, random = prose(1, 150), np.random.default_rng(5)
    texts = []
    for k in range(400):
        changed = list(base)
        for place in random.choice(150, k % 13, replace=False):
            changed[place] = f"new{random.integers(3000)}"
        texts.append(" ".join(changed))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    links = [(a, b) for b in range(400) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = list(range(400))
    while (lower := [min(component[a], component[b]) for a, b in links]) != [component[b] for _, b in links] or lower != [component[a] for a, _ in links]:
        for (a, b), low in zip(links, lower):
            component[a], component[b] = min(component[a], low), min(component[b], low)
    compared, exact = [], near_dedup._exact
    monkeypatch.setattr(near_dedup, "_exact", lambda source, pairs, *rest: compared.append(pairs.count()) or exact(source, pairs, *rest))
    found = {r.id: r.component_id for r in near_dedup.near_duplicates(documents(spark, texts), width=5).collect()}
    assert [found[i] for i in range(400)] == component
    assert len(set(component)) > 50
    assert sum(compared) < 10 * len(texts)


def test_a_large_group_of_edited_copies_is_listed_by_its_differences(spark, monkeypatch):
    """What is counted follows the edits of the texts, and grows in step with them."""
    base, random = prose(1, 150), np.random.default_rng(5)
    listed, stored = {}, near_dedup.stored

    def spy(df, name):
        out = stored(df, name)
        if name == "crowd-differences":
            listed[len(texts)] = out.agg(F.sum(F.size("edits"))).first()[0]
        return out

    monkeypatch.setattr(near_dedup, "stored", spy)
    for count in (200, 400):
        texts = []
        for k in range(count):
            changed = list(base)
            for place in random.choice(150, k % 13, replace=False):
                changed[place] = f"new{random.integers(3000)}"
            texts.append(" ".join(changed))
        near_dedup.near_duplicates(documents(spark, texts), width=5)
    assert listed[400] < 400 * 146 / 2
    assert listed[400] < 2.5 * listed[200]


def test_near_duplicates_hand_few_texts_to_python_at_once(spark, monkeypatch):
    sketches, setting = near_dedup._sketches, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def few(batches, width):
        for batch in batches:
            assert batch.num_rows <= 1000
            yield from sketches(iter([batch]), width)

    monkeypatch.setattr(near_dedup, "_sketches", few)
    before = spark.conf.get(setting)
    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert near_dedup.near_duplicates(docs).where("kept").count() == 3000
    assert spark.conf.get(setting) == before


def test_pipeline_keeps_documents_with_scattered_edits(spark):
    base = prose(1, 200)
    texts = [" ".join(base)]
    for edits in (2, 8):
        texts.append(" ".join(f"new{edits}-{j}" if j % 20 == 3 and j < 20 * edits else word for j, word in enumerate(base)))
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [*texts, "a b c", "a b c", "a b d"]), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 5]


def test_pasted_passage_is_cut_from_all_but_the_first(spark):
    passage = " ".join(prose(9, 55))
    texts = [f"{' '.join(prose(20 + k, 40))} {passage} {' '.join(prose(40 + k, 40))}" for k in range(5)]
    docs = documents(spark, [*texts, *ODD])
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(docs).collect()}
    assert rows[0].text == texts[0] and len(rows) == 10 and rows[0].component == "x"
    for k in range(1, 5):
        left = rows[k].text.split()
        assert 80 <= len(left) <= 80 + 2 * line_dedup.SPACING
        assert all(" ".join(prose(20 + k, 40)) in rows[k].text for _ in rows[k].removed)
        assert len(texts[k]) - sum(s.end - s.start for s in rows[k].removed) == len(rows[k].text)
    assert [rows[5 + i].text for i in range(5)] == ODD


def test_repeated_line_is_cut_with_its_offsets(spark):
    line = "this very line of ten words or more comes twice here"
    rows = line_dedup.remove_repeats(documents(spark, [f"first\n{line}\nend", f"{line}\nrest"])).orderBy("doc_id").collect()
    assert rows[0].removed == [] and rows[1].text == "rest" and (rows[1].removed[0].start, rows[1].removed[0].end) == (0, len(line) + 1)


def test_short_lines_are_cut_alone_or_with_their_paragraph(spark):
    texts = ["Share this page\nalpha beta gamma delta", "one two three four\nShare this page\nfive six seven", "Call\nus now\n\nred green blue", "cyan pink grey\n\nCall\nus now", "Call\nhim then"]
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "one two three four\nfive six seven", 2: texts[2], 3: "cyan pink grey\n\n", 4: texts[4]}


def test_token_ids_match_the_library_and_decode_to_the_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [*ODD, "It's  12 naïve\n\n tests " * 90, "a" * 900, " " * 700 + "x", "漢字 \U0001f600 " * 80]
    encoded = byte_bpe.encode(documents(spark, texts), ranks, chunk=300, overlap=60)
    rows = {r.id: r for r in encoded.withColumn("text", byte_bpe.decode(F.col("ids"), ranks)).collect()}
    for i, text in enumerate(texts):
        expected = byte_bpe.encoding(ranks).encode_ordinary(text or "")
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected
        assert bytes(rows[i].text).decode() == (text or "")


def test_pieces_cover_each_document_and_fill_sequences(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *(" ".join(prose(k, 40 * k + 1)) for k in range(30))]
    pieces = packing.pack_documents(documents(spark, texts), file).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = packing.word_encoder(file).encode(texts[doc] or "")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == len(ids) // 4 + 1 == own["doc_tokens"].iloc[0]
    ordered = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (ordered.cumsum() - pieces["length"] == pieces["offset"]).all() and ordered.sum().max() <= packing.WINDOW


@pytest.mark.parametrize("sizes", [[], [5], [2048] * 3, [700] * 9, list(range(1, 257)) * 4])
def test_balanced_windows_hold_every_piece_once(sizes):
    windows = packing.balanced_windows(sizes)
    assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in w) <= packing.WINDOW for w in windows)


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "\n"]


@pytest.mark.parametrize("filter_bytes", [1 << 27, 0])
@pytest.mark.parametrize("frequent", [1 << 18, 60])
def test_scores_match_plain_counting(spark, monkeypatch, frequent, filter_bytes):
    """With a sparse filter, scores are those of a plain model with rounded
    counts, whether the filter is broadcast or asked block by block."""
    for name, value in {"FREQUENT": frequent, "FILTER_BYTES": filter_bytes, "BLOCK_WORDS": 300, "ENTRY_BITS": 512}.items():
        monkeypatch.setattr(ngram_lm, name, value)
    texts = [*ODD, *(" ".join(prose(k, 300)) for k in range(8)), "A b a b a b"]
    docs = documents(spark, texts)
    model = ngram_lm.fit_language_model(docs.where("doc_id < 10"))
    held = set(model.words.tolist())
    hashes = {r.w: r.h % 2**64 for r in spark.createDataFrame([(w,) for t in texts for w in _tokens(t)], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    tokens = [_tokens(t) for t in texts]
    counts = Counter(w for words in tokens[:10] for w in words)
    pairs = Counter(pair for words in tokens[:10] for pair in zip(["\n", *words], words))
    size = sum(counts.values()) + 0.1 * (len(counts) + 1)

    def rounded(n):
        return ngram_lm.level_values()[ngram_lm.levels(np.array([n]))[0]] if n else 0

    def count(word):
        return counts[word] if hashes[word] in held else rounded(counts[word])

    def log(before, word):
        pair = min(rounded(pairs[before, word]), count(before))
        return math.log10((pair + ngram_lm.SMOOTHING * (count(word) + 0.1) / size) / (count(before) + ngram_lm.SMOOTHING))

    scores = ngram_lm.score_texts(docs, model).collect()
    assert len(scores) == len(texts)
    for row in scores:
        words = tokens[row.id]
        assert row.n_tokens == len(words) and row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / size) for w in words), rel_tol=1e-9)
        assert math.isclose(row.score, sum(map(log, ["\n", *words], words)), rel_tol=1e-3)


def test_block_by_block_scores_store_no_row_larger_than_a_text(spark, monkeypatch):
    widest = []

    def stored(df, name, store=ngram_lm.stored):
        table = store(df, name)
        lists = [c for c, kind in table.dtypes if kind.startswith("array")]
        widest.extend(n or 0 for n in table.agg(*(F.max(F.size(c)) for c in lists)).first()) if lists else None
        return table

    monkeypatch.setattr(ngram_lm, "FILTER_BYTES", 0)
    monkeypatch.setattr(ngram_lm, "stored", stored)
    docs = documents(spark, [" ".join(prose(k, 50)) for k in range(40)]).coalesce(1)
    assert ngram_lm.score_texts(docs, ngram_lm.fit_language_model(docs)).count() == 40
    assert max(widest) == 51


def test_scores_without_training_texts(spark):
    docs = documents(spark, ["a b", None])
    scores = ngram_lm.score_texts(docs, ngram_lm.fit_language_model(docs.where("false"))).collect()
    assert sorted((r.id, r.n_tokens, r.n_known, r.base_score, r.score) for r in scores) == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.09 * (i % 5)).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None), (305, [1.0], 0)]
    found = {r.id: r for r in cover_tree.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:301]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    low = np.arange(301)
    for _ in range(301):
        low = np.minimum(low, np.where(near, low, 999).min(1))
    assert [(found[i].n_links, found[i].component_id) for i in range(301)] == list(zip(near.sum(1).tolist(), low.tolist()))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(301, 306))


def test_rare_toxic_words_find_their_neighbours(spark):
    # The texts and the word "zorgle" are made up for the test.
    texts = [" ".join([*prose(k, 60), *["zorgle"] * (k % 10 == 0)]) for k in range(60)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(50)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.judged for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("judged")).collect()}
    assert [k for k in range(len(found)) if found[k].predicted] == [0, 10, 20, 30, 40, 50]
    assert set(found[50].evidence) == {0, 10, 20, 30, 40} and found[60].evidence == []
