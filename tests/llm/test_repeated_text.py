"""Repeated strings against a dictionary of all windows."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterkit.llm import repeated_text
from rosterkit.llm.suffix_array import suffix_array
from tests.llm.helpers import documents, rows, saved


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_equals_sorting(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def searched(table):
    """Digest rows by remembering every window of 100 bytes."""
    seen, found = set(), []
    for doc_id, text in sorted(table):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(window)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        found.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


def invented():
    """Texts made of shared passages with small changes, long runs and odd rows."""
    draw = random.Random(8)
    letters = lambda n, kinds="abcdefgh é": "".join(draw.choice(kinds) for _ in range(n))
    passages = [letters(draw.randrange(60, 400)) for _ in range(12)] + ["x" * 250, "ab" * 120]
    texts = [None, "", "short", passages[0], passages[0], "y" * 99, "y" * 100, "y" * 101, "y" * 350]
    for _ in range(90):
        text = ""
        for _ in range(draw.randrange(1, 6)):
            part = draw.choice(passages)
            k = draw.randrange(len(part))
            text += draw.choice([part, part[k:], part[:k] + "Q" + part[k + 1 :], letters(30)])
        texts.append(text)
    return texts


@pytest.mark.parametrize("parts", [1, 7])
def test_matches_the_search_over_all_windows(spark, parts):
    texts = invented()
    docs = documents(spark, texts, extra=["repeats", "gram"]).repartition(parts)
    assert rows(repeated_text.repeat_digests(docs)) == searched(enumerate(texts))


def test_passage_with_many_surroundings(spark):
    """Invented texts around one passage, which is too short to be a repeat by itself."""
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage, ends = letters(94), [letters(9) for _ in range(150)]
    texts = [letters(9) + draw.choice(ends) + passage + draw.choice(ends) + letters(9) for _ in range(12_000)]
    # Every other text goes on as a text before it does.
    texts += [draw.choice(texts)[k % 40 :] + letters(5) for k in range(300)]
    docs = documents(spark, texts).repartition(9)
    runs = docs.select("doc_id", "text").mapInArrow(repeated_text._find, repeated_text.FOUND)
    crowded = runs.repartition("gram").mapInArrow(repeated_text._settle, repeated_text.RUNS).filter("crowded")
    assert crowded.count() > repeated_text.CROWD
    assert rows(repeated_text.repeat_digests(docs)) == searched(enumerate(texts))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_given_table(spark, data_root, scale):
    table = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text")
    found = rows(repeated_text.repeated_document_text(spark, f"{data_root}/{scale}"))
    assert found == searched(tuple(r) for r in table.collect())


def test_texts_without_repeats(spark):
    passage = "".join(random.Random(2).choices("abcdefghij ", k=150))
    docs = documents(spark, [passage, passage, f"é{passage}ß", None, "", "plain"], extra=["_text"])
    got = repeated_text.without_repeats(docs)
    assert got.columns == docs.columns
    assert rows(got, "doc_id", "text", "n_chars") == [
        (0, passage, 150), (2, "éß", 2), (3, None, None), (4, "", 0), (5, "plain", 5),
    ]


@pytest.mark.parametrize("parts", [1, 5])
def test_repeated_rows_are_one_document(spark, parts):
    texts = invented()
    docs = documents(spark, texts)
    twice = docs.unionByName(docs.filter("doc_id % 3 = 0")).repartition(parts)
    once = searched(enumerate(texts))
    assert rows(repeated_text.repeat_digests(twice)) == sorted(once + [r for r in once if r[0] % 3 == 0])
    cut = rows(repeated_text.without_repeats(docs), "doc_id", "text")
    again = [r for r in cut if r[0] % 3 == 0]
    assert rows(repeated_text.without_repeats(twice), "doc_id", "text") == sorted(cut + again, key=lambda r: r[0])


def test_empty_table(spark, scratch):
    folder = saved(spark, scratch, documents=documents(spark, []))
    assert repeated_text.repeated_document_text(spark, folder).count() == 0
