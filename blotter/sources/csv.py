"""Header CSV folders: writing part files and reading every part back.

Quotes inside values are doubled (not backslash-escaped) so that other tools
read the files, white space is written as it is, and values may span lines.
Reading takes only files ending in ``.csv`` (so ``_SUCCESS`` and other marker
files are skipped), finds each file's columns by its own header and casts their
text to the declared types, so files whose columns come in different orders or
carry extra columns load correctly side by side.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from blotter.operators.common import union_parts
from blotter.session import file_system

# Timestamps in CSV: ISO 8601 with microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Values may span lines, so each file is read by one task: keep files small.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Only a missing value is null; a quoted empty one stays empty text.
    "nullValue": "\x00",
    "pathGlobFilter": "*.csv",
    "mode": "PERMISSIVE",
}


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV part files under ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def append_csv_parts(df: DataFrame, path: str) -> None:
    """Add ``df`` as further header CSV part files to those under ``path``."""
    df.write.mode("append").options(**_WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, already ordered result as one CSV file with a header.

    Only for aggregates whose size is bounded by their keys (such as one row
    per district); the rows pass through one task to keep their order.
    """
    df.coalesce(1).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv_parts(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Read every ``*.csv`` part under ``path`` as one table with declared types.

    Each file's own header says where its columns are, whatever their order,
    and letter case doesn't matter. A column is found under its name in
    ``headers``, or else under its own. A declared column that a file lacks reads
    as null there, or raises ``ValueError`` before anything is read if it is
    ``required``; further columns are left out. Repeated rows are kept.
    """
    layouts = _files_by_header(spark, path)
    wanted = {field.name: ((headers or {}).get(field.name, field.name), field.name) for field in schema.fields}
    parts = []
    for header, files in layouts.items():
        places = {name.lower(): place for place, name in reversed(list(enumerate(header)))}
        at = {column: next((places[n.lower()] for n in names if n.lower() in places), None) for column, names in wanted.items()}
        missing = [wanted[column][0] for column in required if at[column] is None]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        parts.append((files, len(header), at))
    tables = [
        spark.read.options(**_READ_OPTIONS).schema(", ".join(f"c{i} string" for i in range(width))).csv(files).select(*_typed(schema, at))
        for files, width, at in parts
    ]
    return union_parts(*tables) if tables else spark.createDataFrame([], schema)


def _typed(schema: StructType, places: Mapping[str, int | None]) -> list[Column]:
    """The declared columns, cast from the text at their places in a file."""
    cols = []
    for field in schema.fields:
        if places[field.name] is None:
            typed = F.lit(None).cast(field.dataType)
        else:
            text = F.col(f"c{places[field.name]}")
            typed = text.try_cast(field.dataType)
            if isinstance(field.dataType, TimestampType):
                typed = F.coalesce(F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT)), typed)
        cols.append(typed.alias(field.name))
    return cols


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by their column names. Only the first line
    of each file is read; files without one hold no rows."""
    fs, root = file_system(spark, path)
    io, found = spark.sparkContext._jvm.java.io, {}
    for status in sorted(fs.listStatus(root), key=lambda status: status.getPath().getName()):
        file = status.getPath()
        if status.isFile() and file.getName().endswith(".csv") and not file.getName().startswith(("_", ".")):
            reader = io.BufferedReader(io.InputStreamReader(fs.open(file), "UTF-8"))
            line = reader.readLine()
            while line and line.count('"') % 2 and (more := reader.readLine()) is not None:
                line = f"{line}\n{more}"
            reader.close()
            if line:
                found.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), []).append(file.toString())
    return found
