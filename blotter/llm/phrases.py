"""Phrases whose words stand together more often than their parts predict.

Phrases are counted in weighted acyclic automata: an arc leads from the state of
a phrase to that of the phrase with one more word, and carries how often that one
occurs. Each task builds such an automaton from its sorted word groups, chunk by
chunk. Tasks' automata are cut by ranges of their first words, and those of a
range are united by adding up the weights of equal arcs. Parts of a phrase are
then looked up by joining states.

Most word groups are rare, and a phrase is rare if any part of it is. So a filter is
filled first, one phrase length after the other, and only what passes it gets arcs.
Few of its bits are set, so it travels compressed between the tasks and the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import broadcast_up_to, stored
from blotter.llm.text import MIX, list_array, mix, pair_hash

#: Characters that end a piece of text, and those between words of a piece.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Text that is split at once, and arcs that a task holds before it sends them.
CHUNK_BYTES, HELD = 1 << 20, 1_500_000
#: Text whose words share a range of states, on average.
RANGE_BYTES = 16 << 20
#: Text that a task should see at least, so that phrases which repeat meet in it
#: and are sent once. Fewer tasks than cores are never used for it.
TASK_BYTES = 128 << 20
#: Bits of the filter of frequent phrases: 32 MB at every input size.
FILTER_BITS = 28
#: An arc: the state it leads to, the one it comes from, its word, the number of
#: words in the phrase and how often the phrase occurs. The root has no words.
ARC = np.dtype([("state", "<u8"), ("source", "<u8"), ("word", "<u8"), ("size", "u1"), ("count", "<u4")])

_KINDS = np.zeros(256, np.uint8)
_KINDS[list(BLANKS)], _KINDS[list(BREAKS)] = 1, 2
#: A random number for each byte; those of A-Z are those of a-z.
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MIX[2]))
_LETTERS[65:91] = _LETTERS[97:123]


def mine_phrases(
    docs: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = 30, longest: int = 4, most: int = 2000, covered: int = 80
) -> DataFrame:
    """The ``most`` phrases of each group that are bound together most.

    A phrase has 2 to ``longest`` words of a piece of text and occurs at least
    ``least`` times. Its score is 2,000,000 times its count over the counts of
    its two parts, cut where that is lowest. Phrases within a longer one that
    has ``covered`` percent of their occurrences are left out. Returns ``lang,
    rank, phrase, a, l, r, n, score``: counts of the phrase, its first part, the
    rest and all words of the group.

    Upper-case A-Z count as lower-case. A null group is ``und``; null, empty and
    blank texts hold no words; repeated rows count each time; an empty table
    gives no rows; other columns are ignored. Words and phrases are told apart by
    their 64-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, (size // RANGE_BYTES).bit_length())
    rows = rows.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES))
    frequent = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for length in range(2, longest + 1):
        frequent |= _frequent(rows, least, bits, length, frequent)
    arcs = rows.mapInArrow(_automata(frequent, longest, bits), "lang string, range long, arcs binary")
    phrases = arcs.groupBy("lang", "range").applyInArrow(_united(least), "lang string, words array<long>, n long")
    phrases = stored(phrases.withColumn("id", F.xxhash64("words")), "phrases")
    top = _best(phrases, most, covered)
    return _ranked(top, _spelled(rows, top), phrases.where(F.size("words") == 0).select("lang", "n"), most)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each group as bytes, cut between pieces of text."""
    langs, texts = batch.column(0), batch.column(1).fill_null("")
    for lang in langs.unique():
        held = texts.filter(pc.equal(langs, lang))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held), "\n")
        data = np.frombuffer(joined[0].as_buffer(), np.uint8)
        low = 0
        while low < len(data):
            high = low + CHUNK_BYTES
            while high < len(data) and not (ends := np.flatnonzero(_KINDS[data[low:high]] == 2)).size:
                high += CHUNK_BYTES
            high = low + int(ends[-1]) + 1 if high < len(data) else len(data)
            yield lang.as_py(), data[low:high]
            low = high


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, and whether the next one follows it in
    the same piece of text."""
    kinds = _KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, np.zeros(0, bool)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    powers = np.multiply.accumulate(np.full(int(sizes.max()), MIX[0], np.uint64))
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    hashes = mix(np.add.reduceat(_LETTERS[data[inside]] * powers[place], first))
    piece = np.searchsorted(np.flatnonzero(kinds == 2), starts)
    return hashes, starts, ends, np.append(piece[1:] == piece[:-1], False)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a position of each and their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], order[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(keys) else counts


def _ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The slice of sorted ``keys`` in each range of their first ``bits``."""
    cuts = np.flatnonzero(np.diff(keys >> np.uint64(64 - bits))) + 1
    for low, high in zip([0, *cuts], [*cuts, len(keys)]):
        if high > low:
            yield int(keys[low] >> np.uint64(64 - bits)), slice(low, high)


def _frequent(rows: DataFrame, least: int, bits: int, length: int, known: np.ndarray) -> np.ndarray:
    """A filter that all phrases of ``length`` words pass which occur ``least``
    times, in any group, and few others; single words go with the pairs.

    ``known`` is the filter of shorter ones. Of a state only the 32 bits after
    those of its range are kept, and its count only up to ``least``.
    """
    small, shorter = np.min_scalar_type(least), _packed(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, passing = [], 0, _unpacked(shorter)

        def sent() -> pa.RecordBatch:
            keys, _, counts = _summed(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
            short, counts = (keys >> np.uint64(32 - bits)).astype("<u4"), np.minimum(counts, least).astype(small)
            parts = [(number, short[part].tobytes(), counts[part].tobytes()) for number, part in _ranges(keys, bits)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int64(), pa.binary(), pa.binary()))], ["range", "keys", "counts"])

        for batch in batches:
            for _, data in _pieces(batch):
                words, _, _, followed = _words(data)
                if length == 2:
                    states = np.concatenate([words, pair_hash(words[:-1], words[1:])[followed[:-1]]])
                else:
                    states = _phrases(words, followed, passing, length)[-1][1]
                held.append(np.unique(states, return_counts=True))
                size += len(held[-1][0])
                if size > 2 * HELD:
                    yield sent()
                    held, size = [], 0
        if size:
            yield sent()

    segment = max(8, (1 << FILTER_BITS) >> bits)

    def mark(parts: pa.Table) -> pa.Table:
        keys, _, counts = _summed(*(np.concatenate([np.frombuffer(x.as_buffer(), t) for x in parts[name]]) for name, t in (("keys", "<u4"), ("counts", small))))
        states = (np.uint64(parts["range"][0].as_py()) << np.uint64(64 - bits)) | (keys[counts >= least].astype(np.uint64) << np.uint64(32 - bits))
        marks = np.zeros(segment, np.uint8)
        marks[(states >> np.uint64(64 - FILTER_BITS)) % np.uint64(segment)] = 1
        return pa.table({"range": parts["range"][:1], "marks": pa.array([_packed(np.packbits(marks, bitorder="little"))], pa.binary())})

    counted = rows.mapInArrow(count, "range long, keys binary, counts binary")
    marked = counted.groupBy("range").applyInArrow(mark, "range long, marks binary").toArrow()
    found = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for number, marks in zip(marked["range"].to_pylist(), marked["marks"]):
        start = (number << FILTER_BITS >> bits) // 8
        found[start : start + segment // 8] |= _unpacked(marks.as_buffer(), segment // 8)
    return found


def _packed(marks: np.ndarray) -> bytes:
    return pa.compress(marks, codec="zstd", asbytes=True)


def _unpacked(packed: bytes | pa.Buffer, size: int = 1 << FILTER_BITS - 3) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8)


def _passes(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - FILTER_BITS)
    return (frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrases(words: np.ndarray, followed: np.ndarray, frequent: np.ndarray, longest: int) -> list[tuple[np.ndarray, ...]]:
    """For each length from 2 on the phrases whose shorter parts all pass the
    filter: start, state, source and the state of the first two words. Those
    of the last length needn't pass themselves."""
    at = np.flatnonzero(followed)
    source, prefix, found = words[at], None, []
    for size in range(2, longest + 1):
        states = pair_hash(source, words[at + size - 1])
        prefix = states if prefix is None else prefix
        found.append((at, states, source, prefix))
        passing = _passes(frequent, states)
        ends = np.zeros(len(words) + 1, bool)
        ends[at[passing]] = True
        passing &= ends[at + 1]
        at, source, prefix = at[passing], states[passing], prefix[passing]
    return found


def _arcs(words: np.ndarray, followed: np.ndarray, frequent: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Arcs of all frequent phrases that ``words`` hold, and the state by which
    each is dealt to a range: that of its first two words."""
    known = words[_passes(frequent, words)]
    parts = [(known, np.zeros(len(known), np.uint64), known, known)]
    for size, (at, states, source, prefix) in enumerate(_phrases(words, followed, frequent, longest), 2):
        kept = _passes(frequent, states)
        parts.append((states[kept], source[kept], words[at[kept] + size - 1], prefix[kept]))
    arcs = np.zeros(sum(len(part[0]) for part in parts) + 1, ARC)
    arcs["count"][1:] = 1
    arcs["count"][0] = len(words)
    for field, values in zip(("state", "source", "word"), zip(*parts)):
        arcs[field][1:] = np.concatenate(values)
    arcs["size"][1:] = np.repeat(np.arange(1, longest + 1), [len(part[0]) for part in parts])
    return arcs, np.concatenate([np.zeros(1, np.uint64), *(part[3] for part in parts)])


def _automata(frequent: np.ndarray, longest: int, bits: int) -> Callable:
    """Build the automata of a task, one for each group and range."""
    packed = _packed(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size, passing = 0, _unpacked(packed)

        def sent() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                arcs, prefixes = _merged(parts)
                order = np.argsort(prefixes, kind="stable")
                arcs, prefixes = arcs[order], prefixes[order]
                for number, part in _ranges(prefixes, bits):
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([number]), pa.array([arcs[part].tobytes()])], ["lang", "range", "arcs"])

        for batch in batches:
            for lang, data in _pieces(batch):
                words, _, _, followed = _words(data)
                part = _merged([_arcs(words, followed, passing, longest)])
                held.setdefault(lang, []).append(part)
                size += len(part[0])
                if size > HELD:
                    held = {lang: [_merged(parts)] for lang, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size > HELD // 2:
                        yield from sent()
                        held, size = {}, 0
        yield from sent()

    return build


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One automaton of several: arcs to the same state become one."""
    arcs, prefixes = (np.concatenate(x) for x in zip(*parts))
    _, places, counts = _summed(arcs["state"], arcs["count"])
    arcs = arcs[places]
    arcs["count"] = counts
    return arcs, prefixes[places]


def _united(least: int) -> Callable:
    """Unite the automata of a range and list its phrases by their words."""

    def unite(parts: pa.Table) -> pa.Table:
        arcs = np.concatenate([np.frombuffer(x.as_buffer(), ARC) for x in parts["arcs"]])
        _, places, counts = _summed(arcs["state"], arcs["count"])
        kept = (counts >= least) | (arcs["size"][places] == 0)
        arcs, counts = arcs[places[kept]], counts[kept]
        words, sizes = np.zeros((len(arcs), max(int(arcs["size"].max(initial=0)), 1)), np.uint64), arcs["size"].astype(np.int64)
        for size in range(1, int(sizes.max(initial=0)) + 1):
            at = np.flatnonzero(sizes == size)
            if size == 2:
                words[at, 0] = arcs["source"][at]
            elif size > 2:
                words[at] = words[np.searchsorted(arcs["state"], arcs["source"][at])]
            words[at, size - 1] = arcs["word"][at]
        flat = words[np.arange(words.shape[1]) < sizes[:, None]].view(np.int64)
        lists = list_array(flat, np.concatenate([[0], np.cumsum(sizes)]))
        return pa.table({"lang": pa.array([parts["lang"][0].as_py()] * len(arcs), pa.string()), "words": lists, "n": counts})

    return unite


def _best(phrases: DataFrame, most: int, covered: int) -> DataFrame:
    """Score the counted ``phrases``, leave out those within longer ones and keep
    the ``most`` best of each group, with all that tie for the last place."""
    size = F.size("words")
    found = phrases.where(size > 1).withColumnRenamed("n", "a")

    def count_of(name: str, part: str) -> DataFrame:
        return broadcast_up_to(phrases.where(size > 0).select("lang", F.col("id").alias(part), F.col("n").alias(name)), 200_000)

    first, rest = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size - F.col("k"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "id", "a", "k", F.xxhash64(first).alias("first"), F.xxhash64(rest).alias("rest"))
    cuts = cuts.join(count_of("l", "first"), ["lang", "first"]).join(count_of("r", "rest"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)").alias("score")
    scored = cuts.groupBy("lang", "id", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    def inner(words: Column) -> Column:
        def of_length(m: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), F.size(words) - m + 1), lambda start: F.xxhash64(F.slice(words, start, m)))

        return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_length))

    longer = found.where(size > 2).select("lang", F.explode(inner(F.col("words"))).alias("id"), "a")
    longer = longer.groupBy("lang", "id").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "id"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a")))
    top = free.withColumn("place", place).where(F.col("place") <= most).select("lang", "id", "a", "cut.*")
    return stored(top.join(phrases.select("lang", "id", "words"), ["lang", "id"]), "top")


def _spelled(rows: DataFrame, top: DataFrame) -> DataFrame:
    """``word, text`` for every word of the ``top`` phrases, found once more in
    the texts: far fewer words than all tasks would have to send along."""
    wanted = np.sort(top.select(F.explode("words").alias("word")).distinct().toArrow()["word"].to_numpy().view(np.uint64))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = wanted
        for batch in batches:
            for _, data in _pieces(batch) if len(left) else ():
                words, starts, ends, _ = _words(data)
                places = np.searchsorted(left, words) % max(len(left), 1)
                at = np.flatnonzero(left[places] == words) if len(left) else places
                found, first = np.unique(words[at], return_index=True)
                texts = [data[starts[i] : ends[i]].tobytes().lower().decode() for i in at[first]]
                left = np.setdiff1d(left, found)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(texts, pa.string())], ["word", "text"])

    return rows.mapInArrow(spell, "word long, text string").groupBy("word").agg(F.min("text").alias("text"))


def _ranked(top: DataFrame, spelled: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """Put the ``top`` phrases into words and number them."""
    words = top.select("lang", "id", F.posexplode("words").alias("at", "word")).join(spelled, "word")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ")
    ranked = top.join(words.groupBy("lang", "id").agg(phrase.alias("phrase")), ["lang", "id"]).join(totals, "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
