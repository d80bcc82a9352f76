"""Pack tokenised documents whole, each into the sequence that it fits best.

A sequence has three capacities: tokens, documents and attention cost (the
squared lengths of its documents, as each attends only to itself). Documents go
in by falling length. Of the sequences with room under all three, each takes the
one that is left with the smallest weighted residual.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.packing import END_ID, word_encoder
from blotter.llm.storage import stored


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each residual weighs.

    Documents of ``tokens`` in all never cost more than ``tokens ** 2``; a lower
    ``attention`` evens out the cost of sequences at the price of more of them.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)


#: Tokens that are packed together, as a number of full sequences, and such
#: groups in one task.
GROUP, GROUPS_PER_TASK = 512, 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_whole(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in as few sequences as best fit can.

    Each document is its text's ids followed by ``END_ID``; null and empty texts
    hold only that id. Only documents longer than ``capacity.tokens`` are cut,
    into pieces of that length and a rest. Returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``; pieces of a sequence
    follow each other from offset 0. Rows that repeat an id, or have none, are
    documents of their own; an empty table gives no rows and other columns are
    ignored. A piece that costs more than ``capacity.attention`` by itself gets a
    sequence of its own.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                found = [piece for doc, text in zip(part["id"], part["text"]) for piece in _pieces(doc, encoder.encode(text or ""), capacity.tokens)]
                yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})
        encoder.forget()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        for group in _groups(batches, GROUP * capacity.tokens):
            placed = place(group["length"].to_numpy(), capacity)
            yield _numbered(group, placed, sequence)
            sequence += int(placed.max()) + 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(rows.mapInPandas(cut, PIECES), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (GROUPS_PER_TASK * GROUP * capacity.tokens)
    return pieces.repartition(tasks).mapInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def _pieces(doc: int, ids: bytes, most: int) -> Iterator[tuple[int, int, int, int, int]]:
    ids += np.array([END_ID], "<u4").tobytes()
    for piece, start in enumerate(range(0, len(ids) // 4, most)):
        part = ids[4 * start : 4 * (start + most)]
        yield doc, piece, start, len(part) // 4, zlib.crc32(part)


def _groups(batches: Iterator[pd.DataFrame], tokens: int) -> Iterator[pd.DataFrame]:
    """Join and cut batches into groups of about so many tokens; the last one
    takes what is left, so that no small group ends in a half-empty sequence."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        while waiting["length"].sum() >= 2 * tokens:
            end = int(np.searchsorted(waiting["length"].cumsum(), tokens)) + 1
            yield waiting.iloc[:end]
            waiting = waiting.iloc[end:].reset_index(drop=True)
    if waiting is not None and len(waiting):
        yield waiting


def place(lengths: np.ndarray, capacity: Capacity = Capacity()) -> np.ndarray:
    """The sequence, numbered from 0, that each document belongs in."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    scale = np.array(capacity.weights) / limits
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(np.int64)
    left = np.repeat(limits[:, None], len(lengths), axis=1)
    found, used = np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        rest = left[:, :used] - needs[:, i, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            best = fits[np.argmin(((rest[:, fits] * scale[:, None]) ** 2).sum(axis=0))]
        else:
            best, used = used, used + 1
        left[:, best] -= needs[:, i]
        found[i] = best
    return found


def _numbered(pieces: pd.DataFrame, placed: np.ndarray, first: int) -> pd.DataFrame:
    """``pieces`` by sequence, each with its offset there."""
    order = np.argsort(placed, kind="stable")
    lengths, placed = pieces["length"].to_numpy()[order], placed[order]
    before = np.cumsum(lengths) - lengths
    starts = np.flatnonzero(np.diff(placed, prepend=-1))
    offsets = before - np.repeat(before[starts], np.diff(starts, append=len(placed)))
    return pieces.iloc[order].assign(sequence_id=first + placed, offset=offsets)
