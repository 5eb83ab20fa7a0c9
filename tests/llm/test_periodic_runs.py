"""Runs of repeating words against a plain search of all periods."""

import random
import re

from pyspark.sql import functions as F

from apilens.llm.periodic_runs import periodic_runs, spaced_words, text_key
from apilens.llm.queries import run_report


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_of(words):
    """All (start, period, length), by comparing every word with that of every period further on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "\ta\x0ba\fa a\r\na a b ", "é\xa0é " * 7, "x" * 90_000]
    for _ in range(250):
        words = []
        while len(words) < rng.randrange(1, 400):
            root = rng.choices("abc", k=rng.randrange(1, 60))
            words += (root * 12)[:rng.randrange(1, 12 * len(root))]
        texts.append("".join(w + rng.choice([" ", " ", "\n"]) for w in words))
    texts += ["go on " * 20_000, " ".join(f"w{i % 3000}" for i in range(13_000)) + " end"]
    return texts


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = repeating_texts()
    docs = spark.createDataFrame([(i % 50, t, "clash") for i, t in enumerate(texts + texts[:40])], "doc_id bigint, text string, runs string")
    keys = {r.text: bytes(r.k) for r in docs.select("text", text_key(F.col("text")).alias("k")).collect()}
    got = {bytes(r.text_key): ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs.repartition(5)).collect()}
    assert len(got) > 150
    for text in set(texts[:-2]):
        words = words_of(text)
        runs = runs_of(words)
        assert got.get(keys[text]) == ((runs, collapsed(words, runs)) if runs else None)
    assert got[keys[texts[-2]]] == ([(0, 2, 40_000)], "go on")
    assert got[keys[texts[-1]]] == ([(0, 3000, 13_000)], " ".join(f"w{i}" for i in range(3000)) + " end")


def test_words_of_texts_without_runs_are_joined_by_one_space(spark):
    texts = repeating_texts()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[1] for r in df.select("text", spaced_words(F.col("text"))).collect()} == {" ".join(words_of(t)) for t in texts}


def test_report_gives_the_most_repeated_run(spark):
    rows = [(1, "a b " * 4 + "c " * 8), (2, "a " * 6 + "b " * 6), (3, "no run"), (4, None)]
    got = {r.doc_id: tuple(r)[1:6] for r in run_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (2, 8, 8, 1, 8000), 2: (2, 0, 6, 1, 6000), 3: (0,) + (None,) * 4, 4: (0,) + (None,) * 4}


def test_no_documents_give_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
