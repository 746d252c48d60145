"""CSV readers and writers.

The options are chosen so that text survives a round trip exactly: values are
not trimmed on write, quotes are escaped by doubling, null is an empty field
and the empty string is a quoted empty field (``""``). Reading uses the same
quote and escape characters. Every column of a CSV read with a header is text.
"""

from __future__ import annotations

import csv as pycsv
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterkit.functions.text import column
from rosterkit.sources.split_csv import CsvFiles, broken_records, csv_records, parse_records

# Options shared by readers and writers: RFC 4180 quoting and UTF-8.
CSV_FORMAT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}

# Read marker of a quoted empty field. Spark reads both an unquoted empty field
# and a quoted one ("") as null by default; marking the quoted one lets the
# reader turn it back into the empty string. It is a private-use character.
EMPTY_MARK = "\ue000"

# Writer options that keep leading and trailing spaces.
CSV_WRITE = {
    **CSV_FORMAT,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    schema: StructType | str | None = None,
    multiline: bool = True,
    keep_empty: bool = True,
    partitions: Sequence[str] = (),
    where: Column | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header line; every column is text named by the header.

    ``multiline`` lets quoted values hold line breaks. Spark itself then reads
    each file by one task. So the quotes are counted first: files without such
    line breaks are read in parts, and so are large files with them, if their
    quotes follow RFC 4180 (values with quotes are quoted, and theirs doubled).
    With
    ``keep_empty`` a quoted empty field reads as the empty string and only an
    unquoted empty field as null, so tables written by :func:`write_csv` come
    back exactly. ``partitions`` names partition columns, whose values come
    from folder names and are left as they are; ``where`` picks folders by them,
    and files of other folders are never opened.
    """
    typed = [f for f in schema.fields if f.name in partitions] if isinstance(schema, StructType) else []
    files = CsvFiles(path, typed, where)
    broken, in_parts = broken_records(spark, files) if multiline else (False, False)
    settings = {"header": "true", "inferSchema": "false", "multiLine": str(broken and not in_parts).lower()}
    if keep_empty:
        settings["emptyValue"] = EMPTY_MARK
    reader = spark.read.options(**CSV_FORMAT).options(**settings).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if in_parts:
        records = csv_records(spark, files)
        names = [c for c in df.columns if c not in records.columns]
        df = parse_records(records, names, {**CSV_FORMAT, **settings, **options}).select(*map(column, df.columns))
    elif where is not None:
        df = df.filter(where)
    if not keep_empty:
        return df
    text = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in partitions
    ]
    return df.withColumns(
        {n: F.when(column(n) == EMPTY_MARK, F.lit("")).otherwise(column(n)) for n in text}
    )


def read_csv_headerless(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    names: Sequence[str] | None = None,
    infer_types: bool = True,
    **options: str,
) -> DataFrame:
    """Read headerless CSV with guessed types and positional names ``_c0, _c1, ...``.

    Blank lines give no row. With ``names`` the columns are renamed by
    position; a different number of names than columns is an error.
    """
    df = (
        spark.read.options(**CSV_FORMAT)
        .options(header="false", inferSchema=str(infer_types).lower(), **options)
        .csv(path)
    )
    if names is not None:
        if len(names) != len(df.columns):
            raise ValueError(
                f"{len(names)} names given for {len(df.columns)} columns: {list(names)}"
            )
        df = df.toDF(*names)
    return df


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = True,
    order_by: Sequence[str | Column] | None = None,
    **options: str,
) -> None:
    """Replace the folder ``path`` with ``df`` as CSV with a header.

    With ``single_file`` exactly one data file is written: the rows are
    gathered into one partition after all upstream work has run in parallel,
    sorted by ``order_by`` if given, and an empty input gives a file holding
    only the header. Otherwise every partition of ``df`` is written as one
    file as it stands, with no extra shuffle: scans and adaptive shuffles
    already give partitions of a sensible size.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*[column(c) for c in order_by])
    df.write.mode("overwrite").options(**CSV_WRITE).options(**options).csv(path)


def write_partitioned_csv(
    df: DataFrame, path: str, by: str, *, few_values: bool = False, **options: str
) -> None:
    """Replace ``path`` with one ``by=value`` folder of CSV files per value of ``by``.

    The column is taken out of the files and kept in the folder names; null and
    the empty string go to Spark's default partition folder. Every earlier
    folder under ``path`` is replaced, whatever the session's overwrite mode. Rows are
    rebalanced by the column first, so a large value is split over several
    writers and files instead of one task. With ``few_values`` they are written
    from where they are: no row is shuffled, and every partition of ``df``
    gives a file for each value that it holds.
    """
    (
        (df if few_values else df.hint("rebalance", by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .options(**CSV_WRITE)
        .options(**options)
        .csv(path)
    )


def read_partition(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: str,
    value: str,
) -> DataFrame:
    """Read the rows of one ``by=value`` folder of a partitioned CSV export.

    ``schema`` lists the file columns and the partition column. The filter on
    the partition column prunes the listing, so no file of another folder is
    opened; a value without a folder gives no rows.
    """
    return read_csv(spark, path, schema=schema, partitions=[by], where=column(by) == value)


def text_schema(names: Iterable[str]) -> StructType:
    """A schema of nullable string columns."""
    return StructType([StructField(n, StringType(), True) for n in names])


def first_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The first line that is not blank of every file under ``path``.

    Returns ``(source_file, line)``; ``line`` is null for a file without any.
    Files are scanned as plain text, which is much cheaper than parsing them,
    and the line is looked for in the first split of each file. Spark skips
    files of no bytes, so those come from the listing of the files.
    """
    text = spark.read.text(path)
    lines = (
        text.select(
            "value",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_line_id"),
        )
        .filter((F.col("_split_start") == 0) & (F.length("value") > 0))
        .groupBy("source_file")
        .agg(F.min_by("value", "_line_id").alias("line"))
    )
    # The listing writes local files as file:///a, the column as file:/a.
    listed = [(re.sub("^file:/+", "file:/", f),) for f in text.inputFiles()]
    return spark.createDataFrame(listed, "source_file string").join(lines, "source_file", "left")


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark would read as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _header_names(line: str) -> list[str]:
    names = next(pycsv.reader([line.lstrip("\ufeff")], quotechar='"', doublequote=True), [])
    return [n.strip("\r") for n in names]


def read_csv_by_header(
    spark: SparkSession,
    path: str | Sequence[str],
    required: Sequence[str],
    *,
    multiline: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files whose headers may order their columns differently.

    Every file is matched to ``required`` by the names in its own first line
    that is not blank, and every value is text. A file whose header lacks a
    required name is rejected whole, and so is an empty file. Returns
    ``(rows, rejected_files)``: ``rows`` has the required columns and
    ``source_file``; ``rejected_files`` has ``source_file`` and ``missing``,
    the absent names.

    The headers are found by one text scan. Each header layout is then read by
    Spark's CSV reader with its own column order from ``path`` itself, limited
    to its files by a filter that Spark applies to the listing. The most
    common layout is the one that takes all files but those of the others.
    """
    headers = first_lines(spark, path).persist()
    try:
        layouts = headers.groupBy("line").count().orderBy(F.desc("count"), "line").collect()
        names = {r["line"]: _header_names(r["line"] or "") for r in layouts}
        missing = {line: [n for n in required if n not in found] for line, found in names.items()}
        accepted = [line for line in names if not missing[line]]
        others = headers
        if accepted:
            others = headers.filter(~F.col("line").eqNullSafe(accepted[0]))
        files: dict[str | None, list[str]] = {}
        for r in others.collect():
            files.setdefault(r["line"], []).append(r["source_file"])
    finally:
        headers.unpersist()

    files_read = CsvFiles(path)
    broken, in_parts = broken_records(spark, files_read) if multiline and accepted else (False, False)
    settings = {**CSV_FORMAT, "header": "true", "multiLine": str(broken).lower()}
    # Large files with line breaks in their values are put together once for all layouts.
    records = csv_records(spark, files_read) if in_parts else None
    source = F.col("_metadata.file_path" if records is None else "__file")
    parts = []
    for line in accepted:
        found = names[line]
        unique = [n if n not in found[:i] else f"{n}__{i}" for i, n in enumerate(found)]
        if records is None:
            part = spark.read.options(**settings).schema(text_schema(unique)).csv(path)
        else:
            part = parse_records(records, unique, settings)
        if line in files:
            part = part.filter(source.isin(files[line]))
        elif files:
            part = part.filter(~source.isin([f for some in files.values() for f in some]))
        parts.append(part.select(*[column(n) for n in required], source.alias("source_file")))
    if parts:
        rows = reduce(DataFrame.unionByName, parts)
    else:
        rows = spark.createDataFrame([], text_schema([*required, "source_file"]))
    rejected = [(f, missing[line]) for line, some in files.items() if missing[line] for f in some]
    return rows, spark.createDataFrame(rejected, "source_file string, missing array<string>")
