"""Exact and near copies against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from apilens.llm.components import components
from apilens.llm.exact_copies import drop_copies, mark_copies
from apilens.llm.near_copies import drop_near_copies, mark_near_copies

SCHEMA = "doc_id bigint, text string, kept string"


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_exact_copies_ignore_runs_of_white_space(spark):
    rows = [(1, "a b"), (2, "a\t\nb"), (3, "a  b"), (4, " a b"), (5, None), (6, ""), (7, "A b"), (8, "x" * 50_000), (9, "x" * 50_000),
            (10, "a\xa0b"), *((i, "copied everywhere") for i in range(100, 160))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_copies(docs, salts=3).collect()}
    assert found == expected_groups(rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({k for k, _ in expected_groups(rows).values()})


def test_texts_that_stay_keep_their_white_space(spark):
    texts = ["a b", " a\n\nb ", "\t", "  ", "w ww\r\nw  w", "a", "\na", "", None, "é \x0b\x0c語"]
    docs = spark.createDataFrame([(i, f"{i} {t}" if t and i % 2 else t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    before = {r.doc_id: r.text for r in docs.collect()}
    left = drop_copies(docs).collect()
    assert len(left) >= 8 and all(before[r.doc_id] == r.text for r in left)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a", None)] * 3 + [(None, "b", None)] * 2 + [(None, "a", None)], SCHEMA)
    assert sorted((r["text"], r["doc_id"]) for r in drop_copies(docs).collect()) == [("a", 1), ("b", None)]


def test_texts_that_share_a_digest_are_never_merged(spark):
    docs = spark.createDataFrame([(1, "ab", None), (2, "cd", None), (3, "ab", None)], SCHEMA)
    with pytest.raises(Exception, match="same digest"):
        mark_copies(docs, digest=F.length).collect()


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200, 202: 200}


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_near_copies_equal_all_pairs(spark):
    # Made-up texts: families of edited copies, one of them large, among texts of their own.
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"v{rng.randrange(4000)}" for _ in range(n))
    texts = [fresh(rng.randrange(1, 300)) for _ in range(60)]
    for size in (2, 3, 5, 40):
        base = fresh(200)
        texts += [base] + [edited(base, rng.randrange(1, 8), rng) for _ in range(size)]
    texts += [texts[0]] * 12 + ["", None, "one two", "one two", "line " * 3000, "line " * 2800]
    rows = list(enumerate(texts))
    rng.shuffle(rows)

    def runs(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both, either = sum((sets[i] & sets[j]).values()), sum((sets[i] | sets[j]).values())
            if either == 0 or both / either >= 0.8:
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert {r["doc_id"]: r["group_id"] for r in mark_near_copies(docs).collect()} == dict(enumerate(root))
    assert sorted(r["doc_id"] for r in drop_near_copies(docs).collect()) == sorted(set(root))


def test_copies_among_texts_of_common_lines_are_found(spark):
    # Made-up texts: each is put together from a small pool of lines, so bands are crowded with texts that are not alike.
    rng = random.Random(9)
    pool = [" ".join(f"c{rng.randrange(3000)}" for _ in range(30)) for _ in range(14)]
    texts = ["\n".join(rng.sample(pool, 8)) for _ in range(4000)]
    pairs = {}
    for i in rng.sample(range(4000), 400):
        pairs[i] = len(texts)
        texts.append(edited(texts[i], 5, rng))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    group = {r["doc_id"]: r["group_id"] for r in mark_near_copies(docs).collect()}
    assert [i for i, j in pairs.items() if group[i] != group[j]] == []


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).count() == 0
    assert mark_near_copies(none).count() == 0
