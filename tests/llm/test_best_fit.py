"""Whole-document packing against plain loops and the tokenizer library."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import best_fit
from blotter.llm.best_fit import Capacity

TEXTS = [None, "", " ", "One, two; THREE!", "one two three", "one two three", "naïve 中文 don't", "x" * 3000, "word " * 700, *("a b c " * k for k in range(60))]


def plain_place(lengths, capacity):
    """The sequence of each document, one comparison at a time."""
    limits = (capacity.tokens, capacity.documents, capacity.attention)
    left, found = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = (lengths[i], 1, lengths[i] ** 2)
        rests = {}
        for number, room in enumerate(left):
            rest = [a - b for a, b in zip(room, need)]
            if min(rest) >= 0:
                rests[number] = sum((r * w / m) ** 2 for r, w, m in zip(rest, capacity.weights, limits))
        best = min(rests, key=lambda number: (round(rests[number], 12), number), default=len(left))
        if best == len(left):
            left.append(limits)
        left[best] = tuple(a - b for a, b in zip(left[best], need))
        found[i] = best
    return [found[i] for i in range(len(lengths))]


@pytest.mark.parametrize("capacity", [Capacity(), Capacity(tokens=500, documents=6, attention=120_000), Capacity(500, 500, 250_000)])
def test_each_document_goes_where_it_fits_best(capacity):
    lengths = np.random.default_rng(1).integers(1, capacity.tokens + 1, 400) // np.random.default_rng(2).integers(1, 30, 400) + 1
    lengths = np.minimum(lengths, capacity.tokens)
    placed = best_fit.place(lengths, capacity)
    assert placed.tolist() == plain_place(lengths.tolist(), capacity)
    for number in range(placed.max() + 1):
        held = lengths[placed == number]
        assert held.sum() <= capacity.tokens and len(held) <= capacity.documents
        assert len(held) == 1 or (held**2).sum() <= capacity.attention


@pytest.mark.parametrize("group", [512, 2])
def test_pieces_hold_the_ids_of_the_tokenizer(spark, monkeypatch, group):
    monkeypatch.setattr(best_fit, "GROUP", group)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    capacity = Capacity(tokens=256)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, piece string")
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in best_fit.pack_whole(docs, path, capacity).collect():
        pieces[row.doc_id][row.piece] = (row.start, row.length, row.ids_crc32)
        sequences[row.sequence_id].append((row.offset, row.length))
    total = 0
    for doc, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        total += len(ids)
        parts = [(start, ids[start : start + 256]) for start in range(0, len(ids), 256)]
        assert pieces[doc] == {i: (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))) for i, (start, part) in enumerate(parts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-total // 256) * (1.04 if group > 100 else 2)


def test_no_documents_and_no_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert best_fit.pack_whole(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
    rows = best_fit.pack_whole(spark.createDataFrame([(None, "a"), (3, "a"), (3, "a")], "doc_id long, text string"), path).collect()
    assert sorted((r.doc_id or 0, r.length, r.offset) for r in rows) in ([(0, 2, 0), (3, 2, 2), (3, 2, 4)], [(0, 2, 2), (3, 2, 0), (3, 2, 4)], [(0, 2, 4), (3, 2, 0), (3, 2, 2)])
