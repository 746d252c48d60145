"""Benchmark contamination against a search over all windows."""

import hashlib
import random
import re
from types import SimpleNamespace

import pyarrow as pa

from rosterkit.llm import contamination
from tests.llm.helpers import documents, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    """Hit flags and items by trying every window at every place."""
    doc = words(text)
    hit, found = [False] * len(doc), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(10, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(doc) - n + 1):
            if tuple(doc[k : k + n]) in windows:
                hit[k : k + n] = [True] * n
                found.add(item)
    return doc, hit, sorted(found)


def cases():
    """Invented items and documents over few words, so that much repeats."""
    draw = random.Random(5)
    some = lambda n, kinds: " ".join(draw.choice(kinds) for _ in range(n))
    items = [(str(k), some(draw.choice([2, 4, 9, 10, 11, 25]), "abcd")) for k in range(25)]
    items += [("none", None), ("blank", " - "), ("one", "Zebra"), ("é", "Été à la mer"), ("7", "a b a b a b")]
    texts = [some(draw.randrange(60), "abcdx") for _ in range(150)]
    texts += [None, "", "...", "a zebra, ZEBRA!", "l'été à la mer.", items[3][1], items[3][1] + " x"]
    return items, texts + [a[1] + "\n" + b[1] for a, b in zip(items[:20], items[1:21])]


def test_matches_the_search_over_all_windows(spark, monkeypatch):
    items, texts = cases()
    table = spark.createDataFrame(items, "item_id string, text string")
    for most in (contamination.AUTOMATON_WORDS, 40):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", most)
        got = rows(contamination.contamination(documents(spark, texts, extra=["items"]), table))
        for (_, n_words, n_hit, names, digest), text in zip(got, texts, strict=True):
            doc, hit, found = searched(text, items)
            assert (n_words, n_hit, names) == (len(doc), sum(hit), found)
            assert digest == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_long_items_only(spark):
    items = [("a", " ".join(f"w{k}" for k in range(30)))]
    texts = ["w1 " * 50, "x " + " ".join(f"w{k}" for k in range(5, 20)) + " y", "w0 w1 w2 w3 w4 w5 w6 w7 w8"]
    found = contamination.contamination(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    )
    assert [r[2] for r in rows(found)] == [0, 15, 0]


def test_passages_are_cut_out(spark):
    item = "The quick brown fox jumps over the lazy dog and runs"
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    rest = "Much else stands here that nobody tests, and it stays as it was written."
    texts = [f"{rest} {item}. {rest}", item, rest, None, ""]
    docs = documents(spark, texts, extra=["hit"])
    got = contamination.decontaminated(docs, items)
    assert got.schema == docs.schema
    assert rows(got, "doc_id", "text", "n_chars") == [
        (0, f"{rest} . {rest}", 2 * len(rest) + 3), (2, rest, len(rest)), (3, None, None), (4, "", 0),
    ]


def test_no_items(spark):
    items = spark.createDataFrame([], "item_id string, text string")
    assert rows(contamination.contamination(documents(spark, ["a b"]), items), "n_hit", "items") == [(0, [])]
    assert contamination.word_hashes(pa.array([], pa.string()))[0].size == 0


def test_automata_of_several_groups_are_built_once(monkeypatch):
    monkeypatch.setattr(contamination, "_built", {})
    groups = {n: SimpleNamespace(value=[(n, contamination.word_hashes(pa.array([f"{n} x"]))[0])]) for n in "abcd"}
    first = {n: contamination._automaton(n, group, 10) for n, group in groups.items()}
    assert all(contamination._automaton(n, group, 10) is first[n] for n, group in groups.items())
