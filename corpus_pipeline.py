"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over a table
like ``documents``; ``folder`` holds the other tables. ``run`` applies them in
turn and stores each result before the next stage reads it, so a lost executor
or a stopped run never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm import contamination, languages, near_duplicates, packing, repeated_text
from rosterkit.llm.tables import documents
from rosterkit.llm.tokens import tokenizer_file
from rosterkit.sources.tables import read_table, run_folder

# A text is in no language if the network is this sure and has this much to read.
NO_LANGUAGE, LEAST_CHARS = 0.9, 100


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language.

    The network learns from the documents that carry a language, and from
    their letters in random order what is none. Texts of 100 characters or
    more that it takes for the latter with a probability of 0.9 go, and so do
    those without any letters. If no document carries a language there is no
    network, and every document with letters stays.
    """
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    network = languages.train_on(docs, with_noise=True)
    if network is None:
        return docs
    # Whole rows travel as one column, so their names cannot clash.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = languages.identify(rows, network)
    certain = (F.col("score") >= NO_LANGUAGE) & (F.length("text") >= LEAST_CHARS)
    return found.filter((F.col("lang_pred") != languages.UNKNOWN) | ~certain).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words.

    Of repeated rows, with one ``doc_id`` and text, one stays. Rows without a
    ``doc_id`` are linked with nothing and all stay.
    """
    loose, docs = docs.filter("doc_id IS NULL"), docs.filter("doc_id IS NOT NULL")
    kept = near_duplicates.near_duplicates(docs, words=5, percent=80).filter("kept")
    distinct = docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return distinct.select(*loose.columns).unionByName(loose)


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove strings of 100 bytes that stood in an earlier document or place."""
    return repeated_text.without_repeats(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of the ``benchmark`` table; drop documents that are mostly such."""
    return contamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicate removal", distinct_documents),
    ("repeated text removal", distinct_text),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every result stays in the run's folder."""
    output = run_folder(spark, "corpus")
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{output}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{number}")
    return docs
