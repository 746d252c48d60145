"""Reading large CSV files with many tasks, though quoted values hold line breaks.

A line break ends a record unless it stands in quotes, and it does so if an odd
number of quotes precedes it in the file. Tasks count the quotes of their own
part of a file; the counts of the parts before it tell each part whether it
begins inside a quoted value. Only records of several lines are put together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rosterkit.functions.text import column
from rosterkit.sources.tables import shared_folder

PART = ["__file", "__part"]


def _odd_quotes() -> Column:
    """1 for a line with an odd number of quotes, else 0."""
    return F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))), F.lit(2))


@dataclass(frozen=True)
class CsvFiles:
    """CSV files below ``path``; ``folders`` types the columns that folder names
    give (guessed by default), and ``where`` picks folders by them."""

    path: str | Sequence[str]
    folders: Sequence[StructField] = ()
    where: Column | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """All lines, with their file, part of it, and a number that rises within the part."""
        reader = spark.read.option("lineSep", "\n")
        if self.folders:
            reader = reader.schema(StructType([*self.folders]).add("value", "string"))
        lines = reader.text(self.path)
        return (lines if self.where is None else lines.filter(self.where)).select(
            "*",
            F.col("_metadata.file_path").alias("__file"),
            F.col("_metadata.file_block_start").alias("__part"),
            F.monotonically_increasing_id().alias("__line"),
            _odd_quotes().alias("__odd"),
        )


def broken_records(spark: SparkSession, files: CsvFiles) -> tuple[bool, bool]:
    """Whether quoted values hold line breaks in any file, and in one of several parts."""
    quotes = files.lines(spark).groupBy("__file").agg(
        F.max("__odd").alias("broken"), F.count_distinct("__part").alias("parts")
    )
    found = quotes.agg(
        F.max("broken").alias("any"), F.max(F.when(F.col("broken") == 1, F.col("parts"))).alias("parts")
    ).first()
    return bool(found["any"]), (found["parts"] or 0) > 1


def csv_records(spark: SparkSession, files: CsvFiles) -> DataFrame:
    """The records of CSV files with a header, as text in ``value``; headers are left out.

    ``__file`` names a record's file, and the columns of folder names follow.
    The lines are stored once in the session's checkpoint folder, so that the
    steps below see the same parts of the files.
    """
    shared_folder(spark)
    lines = files.lines(spark).checkpoint()
    folders = [column(c) for c in lines.columns if c not in ("value", *PART, "__line", "__odd")]
    earlier = Window.partitionBy("__file").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*PART).orderBy("__line").rowsBetween(Window.unboundedPreceding, 0)

    parts = lines.groupBy(*PART).agg(F.sum("__odd").alias("odd"))
    opened = parts.select(*PART, F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("__before"))
    inside = F.pmod(F.col("__before") + F.sum("__odd").over(so_far), F.lit(2))
    marked = lines.join(opened, PART).withColumn("__open", inside).withColumn(
        "__begins", F.col("__open") == F.col("__odd")
    )
    whole = F.col("__begins") & (F.col("__open") == 0)
    # The header is the first line with text. It stands in the first part.
    first = lines.filter((F.col("__part") == 0) & ~F.col("value").isin("", "\r", "\ufeff"))
    headers = first.groupBy("__file").agg(F.min("__line").alias("__line"))
    single = marked.filter(whole).join(headers, ["__file", "__line"], "left_anti").select("value", "__file", *folders)

    # Lines of longer records go by the line that begins the record, which may
    # stand in an earlier part.
    pieces = marked.filter(~whole)
    start = F.when(F.col("__begins"), F.col("__line"))
    last = pieces.groupBy(*PART).agg(F.max(start).alias("last"))
    carried = last.select(*PART, F.last("last", ignorenulls=True).over(earlier).alias("__carried"))
    record = F.coalesce(F.last(start, ignorenulls=True).over(so_far), F.col("__carried"))
    place = F.struct("__part", "__line", "value")
    joined = (
        pieces.join(carried, PART)
        .withColumn("__record", record)
        .groupBy("__file", "__record", *folders)
        .agg(F.array_sort(F.collect_list(place)).alias("lines"))
        .select(F.array_join("lines.value", "\n").alias("value"), "__file", *folders)
    )
    return single.unionByName(joined).filter(~F.col("value").isin("", "\r"))


def parse_records(records: DataFrame, names: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """Records of text as the columns ``names``; other columns follow."""
    schema = ", ".join("`" + n.replace("`", "``") + "` string" for n in names)
    text = F.regexp_replace("value", "\r$", "")
    row = F.from_csv(text, schema, {**options, "multiLine": "true"}).alias("__row")
    others = [column(c) for c in records.columns if c != "value"]
    return records.select(row, *others).select("__row.*", *others)
