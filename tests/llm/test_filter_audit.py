"""The filter audit against trying every order document by document."""

import random
import re
from itertools import permutations

import pytest

import tests.helpers
from rosterkit.llm import filter_audit
from tests.helpers import assert_matches_sql

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, data_root, monkeypatch, scale):
    monkeypatch.setattr(tests.helpers, "TABLES", ("documents", "labels"))
    folder = f"{data_root}/{scale}"
    assert_matches_sql(
        filter_audit.document_filter_audit(spark, folder), filter_audit.DOCUMENT_FILTER_AUDIT_SQL, folder
    )


def fails(text, earlier):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    return {
        name
        for name, bad in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in earlier,
        }.items()
        if bad
    }


def test_audit_equals_trying_every_order(spark):
    draw = random.Random(3)
    # Invented texts: short and long, varied and not, some with capitals and symbols.
    texts = [None, "", "x" * 100_000, "a b " * 200_000]
    for _ in range(40):
        many = draw.choice([3, 199, 200, 400])
        words = [f"w{draw.randrange(draw.choice([50, 5000]))}" for _ in range(many)]
        texts.append(draw.choice([" ", "  ", "\n\v"]).join(words) + draw.choice(["", "", " $", " ABC" * 30]))
    texts += draw.sample(texts, 12)
    sources = [draw.choice([None, "", "s1", "s2"]) for _ in texts]
    rows = [(k, t, s) for k, (t, s) in enumerate(zip(texts, sources))]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, len(texts), 2)]
    marks = {k: (q == 1, t == 1) for k, q, t in labels}
    judged, earlier = [], set()
    for k, text, source in rows:
        judged.append((source or "", fails(text or "", earlier), *marks.get(k, (False, False))))
        earlier.add(text or "")
    # Rows without an id are copies of nothing; repeated rows count each time.
    rows += [(None, "lost words", "s1"), (None, "lost words", "s1"), rows[5]]
    judged += [("s1", fails("lost words", ()), False, False)] * 2 + [judged[5]]

    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("key", "part", "fails", "filter", "has_id"):
        docs = docs.withColumn(name, docs["text"])
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {
        (r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) + (r["shapley"],)
        for r in filter_audit.audit_filters(docs, marked).collect()
    }
    assert len(found) == 3 * 120 * 5
    for part in ("", "s1", "s2"):
        shapley = dict.fromkeys("ABCDE", 0)
        expected = {}
        for order in permutations("ABCDE"):
            left = [(set(f), g, t) for p, f, g, t in judged if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                hit = [d for d in everyone if name in d[0]]
                expected["".join(order), step] = (
                    len(left), len(gone), len(hit) - len(gone), sum(d[0] == {name} for d in hit),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
                shapley[name] += len(gone)
        for (order, step), counts in expected.items():
            assert found[part, order, step] == (*counts, shapley[order[step - 1]])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
