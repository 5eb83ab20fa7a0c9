"""Rearranged texts against a plain Python version."""

import hashlib
import random
import re

from apilens.llm.infilling import infilling, restored
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, rate=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    letters = "ab  \t\n\r\x0b\x0c\x08\x0e\x1f\x00\x7f\x85\xa0é語😀<>PSM "
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(600)]
    return texts + [None, "", " ", "\n\n", "a", "é", "word", " word ", "<P>", "a <S> b", "語 " * 30_000, "x" * 100_000, " " * 9]


def test_forms_cuts_and_texts_equal_plain_python(spark):
    texts = odd_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b c", "clash"), (3, texts[3], "clash"), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(3)
    for rate, suffix_first in ((50, 80), (100, 30)):
        found = infilling(docs, rate=rate, suffix_first=suffix_first).withColumn("back", restored(F.col("output"), F.col("form")))
        assert found.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "back"]
        got = found.collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text, rate, suffix_first)
            assert r.back == (r.text or "")
        assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_no_documents_give_no_rows(spark):
    assert infilling(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
