"""Pack tokenised documents into fixed-length training sequences.

Documents are cut into pieces; whole windows stand alone, and the rest is
spread over windows by Karmarkar-Karp differencing: the two partial partitions
with the largest imbalance are merged so that their imbalances cancel.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
#: Longest piece of a document's rest; small pieces balance better.
PIECE = 256
#: Windows that are balanced together, at most.
BATCH_WINDOWS = 256
END_ID = 1
#: Encoded words that a worker remembers before it starts anew: about 200 MB.
REMEMBERED = 1_000_000
#: ASCII and precomposed Latin letters, which normalising leaves as they are.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u017f]+")
#: The tokenizer's split of plain chunks.
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Separators that Python splits at and the tokenizer doesn't.
KEPT_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte:
    itself if printable, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class WordEncoder:
    """Token ids of whole texts for a lower-casing tokenizer whose pre-tokens
    never cross white space, so each chunk between white space is encoded once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.bytes = byte_characters()
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        """Ids of one chunk. Latin letters take a short way past the
        tokenizer's normaliser, which costs more than the merges."""
        if not PLAIN.fullmatch(chunk):
            return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        found = []
        for word in PRE_TOKEN.findall(chunk.lower()):
            if (ids := self.words.get(word)) is None:
                tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.bytes))
                ids = self.words[word] = np.array([token.id for token in tokens], "<u4").tobytes()
            found.append(ids)
        return b"".join(found)

    def forget(self) -> None:
        """Free the memory of the encoded words, as a task should at its end:
        its worker goes on to other tasks."""
        self.chunks.clear()
        self.words.clear()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        odd = any(c in text for c in KEPT_SEPARATORS)
        chunks = re.findall(r"[^\x20\x09-\x0D]+", text) if odd else text.split()
        if len(self.chunks) + len(self.words) > REMEMBERED:
            self.forget()
        known = self.chunks
        for chunk in set(chunks).difference(known):
            known[chunk] = self._chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file)


def balanced_windows(sizes: list[int], capacity: int = WINDOW) -> list[list[int]]:
    """Put pieces into as few windows as differencing can fill evenly.

    Returns the indices of ``sizes`` by window. Starts from the fewest windows
    that could hold the total and takes one more whenever the fullest window
    exceeds ``capacity``. No size may exceed ``capacity``.
    """
    count = -(-sum(sizes) // capacity)
    while True:
        windows = _difference(sizes, count)
        if max((total for total, _ in windows), default=0) <= capacity:
            return [_flat(tree) for _, tree in windows if tree is not None]
        count += 1


def _difference(sizes: list[int], count: int) -> list[tuple[int, object]]:
    """Multiway differencing of ``sizes`` into ``count`` sums. A partial
    partition lists its non-empty sums, fullest first."""
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    ticket = len(sizes)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        if len(a) + len(b) <= count:
            merged = a + b
        else:
            free = count - len(a)
            lone, met = b[:free], b[free:]
            merged = a[: len(a) - len(met)] + lone
            merged += [(x + y, (s, t)) for (x, s), (y, t) in zip(a[len(a) - len(met) :], reversed(met))]
        merged.sort(key=lambda part: -part[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == count else 0)
        heapq.heappush(heap, (-spread, ticket, merged))
        ticket += 1
    return heap[0][2] if heap else []


def _flat(tree: object) -> list[int]:
    found, open_ = [], [tree]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple):
            open_.extend(node)
        else:
            found.append(node)
    return found


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document's tokens into sequences of ``WINDOW`` ids.

    Each document is its text's ids followed by ``END_ID``; null and empty
    texts hold only that id. Returns one row per piece: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``. Pieces of a sequence
    follow each other from offset 0; what is missing to ``WINDOW`` is padding.
    Rows that repeat an id are packed as documents of their own. Other columns
    are ignored. The result doesn't depend on the order of rows.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                yield pd.DataFrame(
                    [piece for doc, text in zip(part["id"], part["text"]) for piece in _pieces(doc, encoder.encode(text or ""))],
                    columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                ).astype({"doc_id": "Int64"})
        encoder.forget()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = rows.mapInPandas(cut, PIECES)
    whole = pieces.repartition("doc_id").sortWithinPartitions("doc_id", "start", "ids_crc32")
    return whole.mapInPandas(_pack, f"{PIECES}, sequence_id long, offset long")


def _pieces(doc: int, ids: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    ids += np.array([END_ID], "<u4").tobytes()
    count, start = len(ids) // 4, 0
    while start < count:
        length = WINDOW if count - start >= WINDOW else min(PIECE, count - start)
        yield doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), count
        start += length


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the sequences of one partition and place its pieces in them."""
    sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
    waiting: list[pd.DataFrame] = []
    held = 0
    for batch in batches:
        full = batch["length"] == WINDOW
        done = batch[full]
        yield done.assign(sequence_id=np.arange(sequence, sequence + len(done)), offset=0)
        sequence += len(done)
        waiting.append(batch[~full])
        held += int(waiting[-1]["length"].sum())
        if held >= BATCH_WINDOWS * WINDOW:
            rest = pd.concat(waiting)
            group = (rest["length"].cumsum() - 1) // (BATCH_WINDOWS * WINDOW)
            for _, ready in list(rest.groupby(group))[:-1]:
                packed, sequence = _place(ready, sequence)
                yield packed
            waiting = [rest[group == group.iloc[-1]]]
            held = int(waiting[0]["length"].sum())
    if held:
        yield _place(pd.concat(waiting), sequence)[0]


def _place(pieces: pd.DataFrame, sequence: int) -> tuple[pd.DataFrame, int]:
    lengths = pieces["length"].to_numpy()
    windows = balanced_windows(lengths.tolist())
    order = np.array([i for window in windows for i in window])
    sizes = np.array([len(window) for window in windows])
    ends = np.cumsum(lengths[order])
    before = np.concatenate([[0], ends[np.cumsum(sizes) - 1][:-1]])
    placed = pieces.iloc[order].assign(
        sequence_id=sequence + np.repeat(np.arange(len(windows)), sizes),
        offset=ends - lengths[order] - np.repeat(before, sizes),
    )
    return placed, sequence + len(windows)
