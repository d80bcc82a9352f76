"""Language-model scores from a log-frequency Bloom filter.

The model is of words given the word before. Counts of the most frequent words
are exact; those of all pairs of neighbouring words, and of the rarer words, are
quantised on a log scale. An entry of level q stands q times in a Bloom filter:
probing for level 1, 2, ... until the first miss gives its count back.

The filter consists of blocks, each built by one task. While it is small it goes
to all workers; beyond ``FILTER_BYTES`` the probes are sent to the blocks, which
gives the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.llm.text import flat_lists, list_array, mix, pair_hash, word_hashes

#: Words whose counts every task holds, at most.
FREQUENT = 1 << 18
#: Added to each word count.
ADDED = 0.1
#: Ratio between the counts of neighbouring levels.
BASE = 1.5
#: Bits set for an entry, all in one 64-bit slot, and bits of the filter for each.
PROBES, ENTRY_BITS = 4, 9
#: Running words of the corpus for each block of the filter.
BLOCK_WORDS = 1 << 21
#: The largest filter that is broadcast.
FILTER_BYTES = 1 << 27
#: Weight of the word's own frequency against the pair's.
SMOOTHING = 500.0
END = "\n"


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


def level_values(most: int = 100) -> np.ndarray:
    """The mean whole count of each level; level 0 stands for none."""
    edges = np.ceil(BASE ** np.arange(most + 1) - 1e-6)
    return np.concatenate([[0.0], (edges[:-1] + np.maximum(edges[1:] - 1, edges[:-1])) / 2])


def entry_bits(names: np.ndarray, level: int | np.ndarray, slots: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each entry within its block, and its bits there, one row per probe."""
    seed = mix(names.astype(np.uint64) * np.uint64(128) + np.asarray(level, np.uint64))
    slot = (seed >> np.uint64(32)) * np.asarray(slots, np.uint64) >> np.uint64(32)
    return slot.astype(np.int64), np.stack([seed >> np.uint64(6 * k) & np.uint64(63) for k in range(PROBES)])


def probe(names: np.ndarray, starts: np.ndarray, sizes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The level of each name, whose block has ``sizes`` slots from ``starts`` on."""
    level, left = np.zeros(len(names), np.int64), np.arange(len(names))
    while len(left):
        slot, bits = entry_bits(names[left], level[left] + 1, sizes[left])
        wanted = np.bitwise_or.reduce(np.uint64(1) << bits, axis=0)
        left = left[slots[starts[left] + slot] & wanted == wanted]
        level[left] += 1
        left = left[level[left] < 100]
    return level


@dataclass
class LanguageModel:
    """Counts of a training corpus. ``words`` (sorted hashes) and ``counts``
    are its most frequent words, ``all_words`` the stored table of all.
    ``filter`` is the stored table of the filter's blocks; ``slots`` holds them
    one after another, from ``starts`` on, unless they are too large."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    blocks: int
    all_words: DataFrame | None
    filter: DataFrame | None = None
    starts: np.ndarray | None = None
    slots: np.ndarray | None = None

    def local(self) -> LanguageModel:
        """The part that tasks use."""
        return replace(self, all_words=None, filter=None)

    def share(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.total + ADDED * (self.distinct + 1))

    def frequent(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the words, and which of them are frequent; 0 for others."""
        if not len(self.words):
            return np.zeros(len(hashes)), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], 0).astype(float), known

    def entries(self, hashes: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> np.ndarray:
        """What the filter knows about texts: the pair that ends at each word,
        then each rarer word. The first word of a text follows an end token.
        The upper 32 bits are the block, the lower ones the name in it."""
        before = np.concatenate([hashes[-1:], hashes[:-1]])
        before[offsets[:-1]] = hashes[-1]
        rare = hashes[~known]
        keys = np.concatenate([pair_hash(before, hashes), pair_hash(np.zeros_like(rare), rare)])
        low = np.uint64(0xFFFFFFFF)
        return ((keys >> np.uint64(32)) * np.uint64(self.blocks) & ~low) | (keys & low)

    def levels(self, entries: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(entries, return_inverse=True)
        block = (distinct >> np.uint64(32)).astype(np.int64)
        return probe(distinct.astype(np.uint32), self.starts[block], np.diff(self.starts)[block], self.slots)[back]


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words and all pairs of neighbouring words of all texts.

    Words lie between white space with A-Z lower-cased; each text, also a null
    or empty one, ends with an end token. A table without rows gives a model
    that finds every word equally unlikely.
    """
    hashes = docs.select(_tokens(text_col).alias("hashes"))
    words = stored(hashes.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = _most_frequent(words).sort_values("word", ignore_index=True)
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    model = LanguageModel(total, distinct, known[order], frequent["n"].to_numpy(np.int64)[order], max(1, -(-total // BLOCK_WORDS)), words)
    model.filter = stored(_filter_blocks(hashes, model.local()), "count-filter")
    if (model.filter.agg(F.sum(F.octet_length("slots"))).first()[0] or 0) <= FILTER_BYTES:
        held = model.filter.toArrow()
        blocks = dict(zip(held["block"].to_pylist(), held["slots"]))
        parts = [np.frombuffer(blocks[k].as_buffer(), np.uint64) if k in blocks else np.zeros(1, np.uint64) for k in range(model.blocks)]
        model.starts, model.slots = np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
    return model


def _tokens(text_col: str):
    return F.concat(word_hashes(F.col(text_col)), F.array(F.xxhash64(F.lit(END))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words, _ in flat_lists(batch, "hashes", 4_000_000):
            distinct, n = np.unique(words.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], names=["word", "n"])


def _most_frequent(words: DataFrame) -> pd.DataFrame:
    """All words from the least count on that keeps them to ``FREQUENT``."""
    step = F.floor(F.log2("n") * 8)
    steps = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, None
    for row in steps:
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["step"]
    return words.where(step >= least).toArrow().to_pandas() if least is not None else words.limit(0).toArrow().to_pandas()


def _by_block(entries: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The range of each block in sorted entries."""
    block = entries >> np.uint64(32)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(entries)]])
    return ((int(block[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def _filter_blocks(hashes: DataFrame, model: LanguageModel) -> DataFrame:
    """``block, slots``. Tasks count their own entries first, so a frequent
    pair reaches its block once for some millions of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, offsets in flat_lists(batch, "hashes", 4_000_000):
                entries, n = np.unique(model.entries(words, offsets, model.frequent(words)[1]), return_counts=True)
                names, n = entries.astype(np.uint32), n.astype(np.uint32)
                rows = [(block, names[at].tobytes(), n[at].tobytes()) for block, at in _by_block(entries)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["block", "names", "n"])

    def fill(part: pa.Table) -> pa.Table:
        names, n = (np.frombuffer(b"".join(part[k].to_pylist()), np.uint32) for k in ("names", "n"))
        order = np.argsort(names)
        first = np.flatnonzero(np.diff(names[order], prepend=np.int64(-1)))
        most = levels(np.add.reduceat(n[order].astype(np.int64), first))
        entered = np.repeat(names[order][first], most)
        level = np.arange(len(entered)) - np.repeat(np.cumsum(most) - most, most) + 1
        slots = -(-len(entered) * ENTRY_BITS // 64)
        slot, bits = entry_bits(entered, level, slots)
        held = np.zeros(slots * 64, bool)
        for row in bits:
            held[slot * 64 + row.astype(np.int64)] = True
        return pa.table({"block": part["block"].slice(0, 1), "slots": [np.packbits(held, bitorder="little").tobytes()]})

    return hashes.mapInArrow(count, "block long, names binary, n binary").groupBy("block").applyInArrow(fill, "block long, slots binary")


PARTS = "row long, id long, n_tokens long, n_known long, base_score double, score double, rest array<long>"


def _judged(model: LanguageModel, rows: pa.Array, ids: pa.Array, words: np.ndarray, offsets: np.ndarray, look_up: Callable) -> pa.RecordBatch:
    """``PARTS`` of some texts; ``look_up`` gives the levels of entries."""
    counts, known = model.frequent(words)
    base = np.where(known, np.log10(model.share(counts)), 0.0)
    found = level_values()[look_up(model.entries(words, offsets, known))]
    counts[~known] = found[len(words) :]
    before = np.concatenate([counts[-1:], counts[:-1]])
    before[offsets[:-1]] = counts[-1]
    pairs = np.minimum(found[: len(words)], before)
    score = np.log10((pairs + SMOOTHING * model.share(counts)) / (before + SMOOTHING))
    sums = [np.add.reduceat(x, offsets[:-1]) for x in (known.astype(np.int64), base, score)]
    left = np.concatenate([[0], np.cumsum(~known)])[offsets]
    columns = [rows, ids, pa.array(np.diff(offsets)), *map(pa.array, sums), list_array(words[~known].view(np.int64), left)]
    return pa.RecordBatch.from_arrays(columns, names=["row", "id", "n_tokens", "n_known", "base_score", "score", "rest"])


def _by_broadcast(rows: DataFrame, model: LanguageModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model.local())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, end, words, offsets in flat_lists(batch, "hashes"):
                yield _judged(model, *(batch.column(k).slice(row, end - row) for k in (0, 1)), words, offsets, model.levels)

    return rows.mapInArrow(judge, PARTS)


def _by_blocks(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Send each run of texts' distinct entries to their blocks and the levels back.

    Texts stay rows of their own, numbered by run: Spark's readers hold thousands
    of rows at once, which must not be thousands of runs."""
    light = model.local()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in flat_lists(batch, "hashes"):
                part = batch.slice(row, end - row)
                run = pa.array(np.full(end - row, part.column(0)[0].as_py()))
                yield pa.RecordBatch.from_arrays([run, *part.columns], names=["run", *part.schema.names])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(runs)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                for _, _, words, offsets in flat_lists(batch.slice(a, b - a), "hashes"):
                    entries = np.unique(light.entries(words, offsets, light.frequent(words)[1]))
                    asked = [(int(runs[a]), block, entries[part].tobytes()) for block, part in _by_block(entries)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*asked)], names=["run", "block", "entries"])

    def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
        slots = np.frombuffer(block["slots"][0].as_buffer(), np.uint64) if block.num_rows else np.zeros(1, np.uint64)
        found = []
        for entries in asked["entries"]:
            names = np.frombuffer(entries.as_buffer(), np.uint64).astype(np.uint32)
            found.append(probe(names, np.zeros(len(names), np.int64), np.full(len(names), len(slots)), slots).astype(np.uint8).tobytes())
        return pa.table({"run": asked["run"], "entries": asked["entries"], "levels": pa.array(found, pa.binary())})

    def judge(run: pa.Table, answers: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(answers["entries"].to_pylist()), np.uint64)
        found = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)
        order = np.argsort(entries)
        entries, found = entries[order], found[order]
        judged = []
        for batch in run.select(["row", "id", "hashes"]).combine_chunks().to_batches():
            for row, end, words, offsets in flat_lists(batch, "hashes"):
                held = (batch.column(k).slice(row, end - row) for k in (0, 1))
                judged.append(_judged(light, *held, words, offsets, lambda wanted: found[np.searchsorted(entries, wanted)]))
        return pa.Table.from_batches(judged)

    texts = stored(rows.mapInArrow(number, "run long, row long, id long, hashes array<long>"), "text-runs")
    asked = texts.mapInArrow(ask, "run long, block long, entries binary")
    answers = asked.groupBy("block").cogroup(model.filter.groupBy("block")).applyInArrow(answer, "run long, entries binary, levels binary")
    answered = answers.where("run is not null").groupBy("run")
    return texts.groupBy("run").cogroup(answered).applyInArrow(judge, PARTS)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts: ``id, n_tokens, n_known,
    base_score, score``, one row per input row.

    ``base_score`` uses the words alone, with ``ADDED`` to each count. ``score``
    also uses the word before, of all words: a pair's count is smoothed by the
    word's own frequency, and the probabilities of all words still sum to 1 but
    for the filter's rounding. Null and empty texts are scored by their end
    token. Repeated ids are scored row by row.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), _tokens(text_col).alias("hashes")
    )
    parts = stored((_by_blocks if model.slots is None else _by_broadcast)(rows, model), "text-scores")
    counts = parts.select("row", F.explode("rest").alias("word")).join(model.all_words, "word", "left")
    size = float(model.total + ADDED * (model.distinct + 1))
    rare = counts.groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + ADDED) / size)).alias("log")
    )
    return parts.join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("log", F.lit(0.0))).alias("base_score"),
        "score",
    )
