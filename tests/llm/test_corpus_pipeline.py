"""Stages of the corpus pipeline on invented documents."""

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterkit.llm import near_duplicates, repeated_text
from tests.llm.helpers import documents, rows


def passage(seed, words=60):
    """Invented words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, [passage(0), passage(1), passage(0)])
    docs = docs.unionByName(docs.filter("doc_id = 1"))
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert rows(kept, "doc_id") == [(0,), (1,)]
    assert rows(corpus_pipeline.distinct_text(spark, kept, ""), "doc_id", "text") == [(0, passage(0)), (1, passage(1))]


def test_rows_without_an_id_stay(spark):
    docs = documents(spark, [passage(0), passage(1), passage(0), passage(2)])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 2, F.col("doc_id"))).repartition(1)
    groups = near_duplicates.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, groups), key=str) == [(0, 0, True), (1, 1, True), (None, None, True), (None, None, True)]
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(r["text"] for r in docs.collect())
    assert sorted(map(tuple, corpus_pipeline.distinct_text(spark, kept, "").collect()), key=str) == sorted(
        map(tuple, docs.collect()), key=str
    )
    assert [r["n_removed"] for r in repeated_text.repeat_digests(docs).collect()] == [0] * 4


def test_documents_stay_when_none_has_a_language(spark):
    docs = documents(spark, [passage(0), "123 !", None, "été"]).withColumn("lang", F.lit(None).cast("string"))
    assert rows(corpus_pipeline.identified_languages(spark, docs, ""), "doc_id") == [(0,), (3,)]


def test_random_letters_go_and_languages_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    draw = random.Random(4)
    noise = ["".join(draw.choices(string.ascii_letters + "  ", k=draw.randint(150, 3000))) for _ in range(40)]
    mixed = docs.unionByName(documents(spark, noise).withColumns({"doc_id": F.col("doc_id") + 10**9, "lang": F.lit(None)}))
    kept = corpus_pipeline.identified_languages(spark, mixed, "")
    lettered = docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert kept.filter("doc_id >= 1000000000").count() <= 1
    assert kept.filter("doc_id < 1000000000").count() >= 0.998 * lettered


# Names that the stages use themselves, and some that users might add.
CLASHING = (
    "texts", "score", "lang_pred", "_has_letter", "row", "_cut", "repeats", "kept", "component_id", "piece",
    "start", "length", "ids", "rank", "sequence_id", "offset", "_bucket", "chosen", "a b",
)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_lose_no_row_and_clash_with_no_column(spark, scratch, name, stage):
    items = spark.createDataFrame([(1, "some words of a test"), (2, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    texts = [passage(k) for k in range(6)]
    docs = documents(spark, texts, extra=CLASHING)
    # Rows without an id, one id for two texts, and a repeated row.
    lost = docs.filter("doc_id > 3").withColumn("doc_id", F.lit(None).cast("long"))
    odd = docs.filter("doc_id < 3").unionByName(docs.filter("doc_id = 3").withColumn("doc_id", F.lit(2).cast("long")))
    odd = odd.unionByName(lost).unionByName(docs.filter("doc_id = 0"))
    found = stage(spark, odd, scratch)
    if name == "sequence packing":
        assert sum(len(r["doc_ids"]) for r in found.collect()) == 7
    else:
        assert found.columns == odd.columns
        kept = sorted(r["text"] for r in found.collect())
        repeated = [] if name == "near-duplicate removal" else [texts[0]]
        assert kept == sorted(texts + repeated)
    assert stage(spark, odd.limit(0), scratch).count() == 0
