"""Byte-level BPE encoding and decoding of whole texts.

Very long texts are cut into overlapping chunks that are pre-tokenised in
parallel. Where the boundaries of two neighbours first agree again, the text can
be cut without changing any token, so the pieces are encoded apart and joined.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored

#: Splits text before byte pairs are merged; merges never cross a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 65_536, 4_096
#: The longest run of white space that is left to the split pattern.
LONGEST_GAP = 50_000
LONG_GAP = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONGEST_GAP},}}")


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """The encoding of a file with a base64 token and its rank in each line."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def seam(text: str, start: int) -> int | None:
    """Where pre-tokens from 0 and from ``start`` first share a boundary.

    The end of ``text`` doesn't count, as the text may go on there. None if
    they don't agree before it.
    """
    import regex

    pattern = regex.compile(SPLIT)
    later = {match.end() for match in pattern.finditer(text, start)} - {len(text)}
    return next((match.end() for match in pattern.finditer(text) if match.end() in later), None)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text: ``id, ids``, ids as little-endian unsigned
    32-bit integers in one binary value.

    Null and empty texts have no ids. Texts of up to ``chunk`` characters are
    encoded at once, longer ones in pieces. Rows that repeat an id are encoded
    one by one, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    long_text = F.char_length("text") > chunk
    short = rows.where(~long_text).select("id", _encoder(ranks_file)("text").alias("ids"))
    long = stored(rows.where(long_text).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    return short.unionByName(_encode_long(long, ranks_file, chunk, overlap))


def encode_text(text: str, codec) -> list[int]:
    """Ids of a text. Very long gaps, which the library's search gives up on, are
    split off by the pattern's own rule: a gap is one match, but for its last
    character if a word follows."""
    ids, done = [], 0
    for gap in LONG_GAP.finditer(text) if len(text) > LONGEST_GAP else ():
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        ids += codec.encode_ordinary(text[done : gap.start()])
        ids += codec._encode_single_piece(text[gap.start() : end])
        done = end
    return ids + codec.encode_ordinary(text[done:])


def _encoder(ranks_file: str):
    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks_file)
        for batch in texts:
            yield batch.map(lambda text: np.array(encode_text(text, codec), "<u4").tobytes())

    return ids


def _encode_long(long: DataFrame, ranks_file: str, chunk: int, overlap: int) -> DataFrame:
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for start in range(0, len(text) - chunk, chunk):
                    yield pd.DataFrame({"row": [row], "start": [start], "part": [text[start : start + chunk + overlap]]})

    def seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = [(start, seam(part, chunk)) for start, part in zip(batch["start"], batch["part"])]
            cut = [None if found is None else start + found for start, found in at]
            yield pd.DataFrame({"row": batch["row"], "cut": pd.array(cut, "Int64")})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, cuts in zip(batch["row"], batch["text"], batch["cuts"]):
                ends = [0, *sorted(cuts), len(text)]
                for start, end in zip(ends, ends[1:]):
                    yield pd.DataFrame({"row": [row], "start": [start], "part": [text[start:end]]})

    parts = "row long, start long, part string"
    cuts = long.mapInPandas(chunks, parts).repartition("row", "start").mapInPandas(seams, "row long, cut long")
    cuts = cuts.groupBy("row").agg(F.collect_list("cut").alias("cuts"))
    cut_texts = long.join(cuts, "row").mapInPandas(pieces, parts).repartition("row", "start")
    encoded = cut_texts.select("row", "start", _encoder(ranks_file)("part").alias("ids"))
    whole = encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("found"))

    @F.pandas_udf("binary")
    def join_bytes(found: pd.Series) -> pd.Series:
        return found.map(b"".join)

    joined = whole.select("row", join_bytes(F.transform("found", lambda x: x["ids"])).alias("ids"))
    return long.select("id", "row").join(joined, "row").select("id", "ids")


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that the ids of ``encode`` stand for, put end to end."""

    @F.pandas_udf("binary")
    def text_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_ids = encoding(ranks_file).decode_bytes
        for batch in batches:
            yield batch.map(lambda x: decode_ids(np.frombuffer(x, "<u4").tolist()))

    return text_bytes(ids)
