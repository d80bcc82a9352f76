"""Words of whole texts, as Spark columns and as flat hash arrays for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Odd 64-bit multipliers of the integer mixing function.
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words between runs of white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash per word, in order, after lower-casing A-Z."""
    return F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(a * np.uint64(MIX[2]) + mix(b))


def flat_lists(batch: pa.RecordBatch, column: str, most: int = 250_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``most`` list elements.

    Yields (first row, end row, elements as unsigned integers, offsets from 0),
    so that a task's memory follows ``most`` or its longest row, not the batch.
    """
    lists = batch.column(batch.schema.get_field_index(column))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield row, end, values[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))
