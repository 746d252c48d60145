"""URL filters, chat repair and language identification on invented rows."""

import itertools
import re

from rosterkit.llm import chat, languages, url_templates
from tests.llm.helpers import documents, rows


def test_urls(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/2#t", "http://b.example.com/de/3", None,
            "http://x.org/fr/", "no url", "http://host.net", "http://notexample.com/de/1", "a://b?c://d/e"]
    bad = [f"http://bad.io/spam/{k}" for k in range(60)] + [f"http://bad.io/news/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    labels = spark.createDataFrame([(9 + k, k >= 60) for k in range(0, 120, 2)], "page_id long, good boolean")
    found = rows(url_templates.filter_urls(pages, labels), "page_id", "host", "path", "rule", "verdict")
    assert found[:9] == [
        (0, "a.example.net", "/en/1", "example.net/en/", "allow"), (1, "example.net", "/de/2", "net/", "block"),
        (2, "b.example.com", "/de/3", "example.com/de/", "block"), (3, "", "", None, "allow"),
        (4, "x.org", "/fr/", "org/fr/", "allow"), (5, "", "", None, "allow"), (6, "host.net", "", None, "allow"),
        (7, "notexample.com", "/de/1", None, "allow"), (8, "b", "", None, "allow"),
    ]
    assert {r[4] for r in found[9:69]} == {"block"} and {r[4] for r in found[69:]} == {"allow"}


def test_least_repair_equals_trying_all():
    for roles in itertools.product(range(4), repeat=4):
        tried = min(
            sum(chat.STEPS[r][0][a, b] for r, a, b in zip(roles, (0, *new), new))
            for new in itertools.product(range(1, 4), repeat=4)
        )
        assert chat.span_costs(list(roles))[0].min() == tried


def test_parts_join_to_the_same_conversation(spark):
    # Invented turns, some out of order.
    turns = [(1, k, r, f"t{k}") for k, r in enumerate(["user", "user", "assistant", None, "system", "assistant"] * 3)]
    turns += [(None, 0, "user", "<|im_end|>"), (2, None, "assistant", None), (1, 0, "user", "t0")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    texts = []
    for size in (512, 4):
        parts = sorted(chat.format_conversations(df, size).collect(), key=lambda r: (r["conv_id"] or 0, r["part"]))
        texts.append("".join(r["text"] for r in parts))
    assert texts[0] == texts[1]
    assert texts[0].count("<|im_start|>") == texts[0].count("<|im_end|>")


def test_many_rows_of_one_turn_are_cut_into_parts(spark):
    # Invented turns without a conversation, all of one number, some of them equal.
    turns = [(None, 0, "user", f"t{k % 70:02}") for k in range(90)] + [(None, 9, "assistant", "end"), (1, 0, "user", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    whole, parts = (
        sorted(chat.format_conversations(df.repartition(3), size).filter("conv_id IS NULL").collect(), key=lambda r: r["part"])
        for size in (512, 8)
    )
    assert len(whole) == 1 and len({r["part"] for r in parts}) == len(parts) > 10
    assert max(r["text"].count("t") - r["text"].count("|im_start|") for r in parts) < 12
    assert "".join(r["text"] for r in parts) == whole[0]["text"]
    assert re.findall(r"t\d\d", whole[0]["text"]) == sorted(t[3] for t in turns[:90])


def test_languages_without_letters_or_labels(spark):
    docs = documents(spark, ["the cat and the dog " * 9, None, "", "123 !"])
    found = rows(languages.identify(docs, languages.train_on(docs)), "doc_id", "lang_pred")
    assert found == [(0, "en"), (1, "und"), (2, "und"), (3, "und")]
    assert languages.train_on(docs.filter("doc_id > 0")) is None


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = languages.document_languages(spark, folder).filter("held_out").join(known, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) > 0.97 * len(held)
