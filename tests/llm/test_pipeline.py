"""The pipeline over a small table of made-up documents."""

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_dir):
    def text(i, n=120):
        return " ".join(f"w{(i * 7919 + k * k * 31) % 5003}" for k in range(n))

    rows = [(i, text(i), "en", f"s{i % 3}", 5) for i in range(200)]
    rows += [(300 + i, text(i), "en", "s0", 5) for i in range(5)] + [(400, text(7) + " more", None, "s1", 5)]
    rows += [(500, None, None, None, None), (501, "12 34", "en", "s0", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tmp_dir)
        out.write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert seen[0] == {r[0] for r in rows} - {500, 501}
    assert seen[1] == seen[0] - {300, 301, 302, 303, 304}
    assert seen[2] == set(range(200))
    assert seen[3] == seen[4] and seen[3] < seen[2]
    assert corpus_pipeline.run(spark, tmp_dir).count() == len(seen[4])


def test_no_documents_and_odd_columns(spark, tmp_dir):
    schema = "doc_id bigint, text string, lang string, source string, tokens string, group_id string"
    long = " ".join(f"w{k}" for k in range(60_000))
    for name, rows in (("none", []), ("odd", [(1, long, "en", None, "clash", "clash"), (2, long + " ", None, None, None, None)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        left = corpus_pipeline.run(spark, f"{tmp_dir}/{name}").collect()
        assert {r.doc_id for r in left} <= {1} and len(left) <= len(rows)
