"""Components of texts with common shingles against all pairs in plain Python."""

import random
import re

from apilens.llm.shingle_join import shingle_components


def shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(rows, percent=80):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(x)] = find(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[find(x)] = min(i, least.get(find(x), i))
    return sorted((i, len(s), least[find(x)]) for x, (i, s) in enumerate(sets))


def made_up_texts(rng):
    passage = " ".join(f"p{i}" for i in range(60))
    base = [f"b{i}" for i in range(150)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A b\tc D", "a b c d e", "É b c d e", "é b c d e", "x y " * 9_000]
    for i in range(160):  # edits by steps, so that some are alike only through others
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(150)] = f"e{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    for i in range(80):  # a passage in many texts that are otherwise different
        texts.append(" ".join(f"q{rng.randrange(10**9)}" for _ in range(rng.randrange(1, 40))) + " " + passage)
    for i in range(60):
        start = rng.randrange(100)
        texts.append(" ".join(f"s{j}" for j in range(start, start + 100 + rng.randrange(30))))
    return texts + texts[12:20]


def test_components_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = [*enumerate(made_up_texts(rng))]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, size string").repartition(5)
    for percent in (80, 60):
        got = shingle_components(docs, percent=percent)
        assert got.columns == ["doc_id", "n_shingles", "component_id"]
        assert sorted(map(tuple, got.collect())) == expected(rows, percent)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, None), (4, None)], "doc_id bigint, text string")
    assert sorted(map(str, map(tuple, shingle_components(docs).collect()))) == sorted(map(str, [
        (None, 1, 3), (3, 1, 3), (3, 1, 3), (None, 0, None), (4, 0, 4)]))
    assert shingle_components(docs.where("false")).count() == 0
