"""Remove lines and passages that an earlier document already holds.

Units of text are normalised, hashed and grouped over the whole corpus; the
earliest document keeps each unit. Units are whole lines, paragraphs with lines
too short to stand alone and, so that a passage pasted into the middle of a line is
found as well, windows of words that start where a hash of the text itself says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.llm.text import flat_lists, list_array, mix, word_hashes

#: Fewest words of a line that counts as a unit. Shorter ones count as part of
#: their paragraph, which needs as many.
LINE_WORDS = 3
#: Words of a window, and among how many starts at least one is taken: every
#: passage of WINDOW + SPACING - 1 words gives the same windows wherever it is.
WINDOW, SPACING = 24, 12
#: Stands for a line break among the words.
BREAK = "\x1e"
WORD = re.compile(r"[^\x20\x09-\x0D\x1e]+")


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def units(words: np.ndarray, doc: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and number of words of every unit.

    ``words`` are the word hashes of several texts end to end, ``doc`` and
    ``line`` the numbers of the text and of the line that each belongs to. A
    line number left out within a text stands for a blank line.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    count = len(words)
    if count:
        powers = np.cumprod(np.full(count, 0x9E3779B97F4A7C15, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * powers)])
        starts = np.flatnonzero(np.diff(line, prepend=line[0] - 1))
        sizes = np.diff(starts, append=count)
        short = sizes < LINE_WORDS
        opening = np.flatnonzero((np.diff(line[starts], prepend=line[0] - 2) > 1) | (np.diff(doc[starts], prepend=doc[0]) > 0))
        lengths = np.add.reduceat(sizes, opening)
        mixed = np.logical_or.reduceat(short, opening) & (lengths >= LINE_WORDS)
        starts = np.concatenate([starts[~short], starts[opening][mixed]])
        sizes = np.concatenate([sizes[~short], lengths[mixed]])
        inverse = np.cumprod(np.full(count, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
        found.append((mix((sums[starts + sizes] - sums[starts]) * inverse[starts]) ^ sizes.astype(np.uint64), starts, sizes))
    if count >= WINDOW + SPACING:
        digests = mix((sums[WINDOW:] - sums[:-WINDOW]) * inverse[: count - WINDOW + 1])
        whole = doc[: count - WINDOW + 1] == doc[WINDOW - 1 :]
        digests[~whole] = np.iinfo(np.uint64).max
        least = _sliding(digests, SPACING, np.minimum)
        edge = np.zeros(SPACING - 1, np.uint64)
        taken = whole & (digests == _sliding(np.concatenate([edge, least, edge]), SPACING, np.maximum))
        at = np.flatnonzero(taken)
        found.append((digests[at], at, np.full(len(at), WINDOW)))
    return tuple(np.concatenate(part) for part in zip(*found))


UNITS = "id long, units array<long>, starts array<int>, sizes array<int>, again array<boolean>"


def _document_units(break_hash: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, offsets in flat_lists(batch, "hashes"):
                breaks = hashes == np.uint64(break_hash)
                doc = np.repeat(np.arange(end - row), np.diff(offsets))
                line = (np.cumsum(breaks) + doc)[~breaks]
                words, doc = hashes[~breaks], doc[~breaks]
                first = np.searchsorted(doc, np.arange(end - row))
                digest, start, size = units(words, doc, line)
                owner = doc[start] if len(start) else start
                order = np.lexsort((start, digest, owner))
                digest, start, size, owner = (x[order] for x in (digest, start, size, owner))
                again = np.zeros(len(digest), bool)
                again[1:] = (digest[1:] == digest[:-1]) & (owner[1:] == owner[:-1])
                ends = np.searchsorted(owner, np.arange(end - row + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        list_array(digest.view(np.int64), ends),
                        list_array((start - first[owner]).astype(np.int32), ends),
                        list_array(size.astype(np.int32), ends),
                        list_array(again, ends),
                    ],
                    names=["id", "units", "starts", "sizes", "again"],
                )

    return run


def repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Units that occur more than once: ``id, start, size, again, earlier``.

    ``start`` and ``size`` count words. ``earlier`` tells that a smaller id
    holds the unit too, ``again`` that this document does further up. Rows
    without an id take no part.
    """
    marked = F.replace(F.col(text_col), F.lit("\n"), F.lit(f" {BREAK} "))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), word_hashes(F.replace(marked, F.lit(BREAK), F.lit(f" {BREAK} "))).alias("hashes"))
    break_hash = docs.sparkSession.range(1).select(F.xxhash64(F.lit(BREAK))).first()[0] % 2**64
    found = rows.where("id is not null").mapInArrow(_document_units(break_hash), UNITS)
    found = found.select("id", F.explode(F.arrays_zip("units", "starts", "sizes", "again")).alias("u"))
    found = found.select("id", F.col("u.units").alias("unit"), F.col("u.starts").alias("start"), F.col("u.sizes").alias("size"), F.col("u.again").alias("again"))
    first = found.groupBy("unit").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(first, "unit").select("id", "start", "size", "again", (F.col("id") > F.col("first")).alias("earlier"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines and passages cut out of ``text_col``.

    Adds ``removed``, the ranges of code points (end exclusive) that went, in
    terms of the original text. Words are compared after lower-casing A-Z and
    without regard to white space. Lines need ``LINE_WORDS`` words, shorter ones
    go with their whole paragraph, and every
    shared passage of ``WINDOW + SPACING - 1`` words or more is found. Words of
    units that a smaller id holds go; those of units that only this document
    repeats go but for their first occurrence. All rows stay, also those left empty; null and empty texts don't change.
    Rows that repeat an id are one document. An existing column ``removed`` is
    replaced.
    """
    spans = repeated_units(docs, id_col, text_col).select("id", F.struct("start", "size", "again", "earlier").alias("unit"))
    touched = spans.groupBy("id").agg(F.collect_set("unit").alias("units")).where(F.exists("units", lambda u: u["again"] | u["earlier"]))
    touched = stored(touched, "repeats")
    rows = docs.drop("removed").select(F.struct("*").alias("doc"))
    joined = rows.join(touched, F.col("doc")[id_col] == F.col("id"), "left")

    @F.pandas_udf("text string, removed array<struct<start: int, end: int>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            done = [(text, []) if text is None or marks is None else cut_words(text, marks) for text, marks in zip(texts, found)]
            yield pd.DataFrame(done, columns=["text", "removed"])

    result = joined.select("doc", cut(F.col("doc")[text_col], F.col("units")).alias("cut"))
    kept = [F.col("cut.text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.drop("removed").columns]
    return result.select(*kept, "cut.removed")


def cut_words(text: str, marks: list[dict]) -> tuple[str, list[dict]]:
    """Remove the words of repeated units, each run with the space after it."""
    words = [match.span() for match in WORD.finditer(text)]
    earlier, again, first = np.zeros((3, len(words) + 1), bool)
    for mark in marks:
        which = earlier if mark["earlier"] else again if mark["again"] else first
        which[mark["start"] : mark["start"] + mark["size"]] = True
    gone = earlier | again & ~first
    gone[-1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
    removed, parts, done = [], [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        start, end = words[first][0], words[after][0] if after < len(words) else len(text)
        parts.append(text[done:start])
        removed.append({"start": start, "end": end})
        done = end
    return "".join([*parts, text[done:]]), removed
