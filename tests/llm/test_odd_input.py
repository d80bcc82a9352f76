"""Odd texts, empty tables and clashing columns in the corpus operators."""

import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import byte_bpe, language, line_dedup, pii, toxicity


def test_long_words_and_zeros_among_personal_data():
    # Made up: an address with thousands of leading zeros, and text without spaces.
    zeros = "1." + "0" * 5000 + ".2.3"
    assert pii.pattern_spans(f"x {zeros} y") == [(2, 2 + len(zeros), "ip")]
    began = time.time()
    words, _ = pii._candidates("字" * 200_000 + " a1, b@c " + "x" * 200_000, [])
    assert words == [(200_001, 200_003), (200_005, 200_008)] and time.time() - began < 5


def test_numerals_are_no_letters_and_no_rows_no_language(spark):
    words = {"ab": ["alba", "baab", "abal"], "xy": ["xyly", "yxox", "oxyx"]}
    docs = spark.createDataFrame([(i, " ".join(words[lang]), lang) for i in range(40) for lang in words], "doc_id long, text string, lang string")
    model = language.fit_language(docs)
    texts = spark.createDataFrame([("½ ²",), ("Ⅷ 12",), ("baab alba",), ("oxyx ½",), (None,), ("",)], "text string")
    found = texts.select(language.language(F.col("text"), model).alias("x")).select("x.*").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "ab", "xy", "und", "und"]
    untaught = language.fit_language(docs.limit(0))
    assert {r.x.lang_pred for r in texts.select(language.language(F.col("text"), untaught).alias("x")).collect()} == {"und"}


@pytest.mark.parametrize("text", ["a" + " " * 60_000 + "b", " " * 60_000, "x \n" + "\n" * 60_000 + "　y", " " * 50_001 + "\n1"])
def test_long_gaps_are_encoded_as_the_library_does(text):
    codec = byte_bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert byte_bpe.encode_text(text, codec) == codec.encode_ordinary(text)
    longer = text * 25
    assert codec.decode(byte_bpe.encode_text(longer, codec)) == longer


def test_extra_columns_may_have_any_name(spark):
    names = "doc_id long, text string, units int, unit_owner int, dropped_id int, row int, doc int, id int, cut int, removed int"
    line = "one two three four five"
    docs = spark.createDataFrame([(i, f"{line}\nown {i} word{i} here{i}", *[7] * 8) for i in (1, 2)], names)
    cut = line_dedup.remove_repeats(docs).orderBy("doc_id").collect()
    assert [r.text.split("\n")[0] for r in cut] == [line, "own 2 word2 here2"] and cut[1].units == cut[1].unit_owner == cut[1].doc == 7
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and left.count() == 2


def test_one_of_equal_rows_stays(spark):
    texts = {1: "a b c d e f g", 2: "h i j k l m n", 3: "o p q r s t u"}
    # Id 1 comes three times, once with the text of 2.
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[2]), (2, texts[2]), (3, texts[3]), (None, texts[3])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in left.collect()) == sorted(texts.values())


def test_long_texts_are_compared_few_at_a_time(monkeypatch):
    monkeypatch.setattr(toxicity, "TERMS_TOGETHER", 100)
    docs = pd.Series([np.arange(n) for n in (10, 90, 1, 500, 0, 0, 100, 1)] + [np.arange(1)] * 40)
    groups = list(toxicity._groups(docs))
    assert [first for first, _ in groups] == [0, 2, 3, 4, 7, 39]
    assert [len(x) for _, part in groups for x in part] == [len(x) for x in docs]
    assert all(len(part) == 1 or sum(map(len, part)) <= 100 for _, part in groups)
