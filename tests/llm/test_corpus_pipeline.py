"""The corpus pipeline: what each stage keeps and changes, on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, scratch):
    words = ["the cat sat on a mat and looked at", "der Hund lief durch den Wald und sah"]
    rows = [(i, f"{words[i % 2]} " + " ".join(f"w{i}x{j}" for j in range(30)), ["en", "de"][i % 2], "ab"[i % 2]) for i in range(20)]
    rows += [(20, rows[0][1], "en", "a"), (21, "12 34", "en", "b"), (22, None, None, None), (23, "mail ann@mail.example.com or else", None, "b")]
    rows += [rows[5], (None, "no id here", "en", "a")]
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == table.columns
        seen[name] = docs.collect()
    assert {r.doc_id for r in seen["language"]} == {None, *range(21), 23}
    assert all(r.lang for r in seen["language"])
    assert sorted(r.doc_id for r in seen["near copies"] if r.doc_id is not None) == [*range(20), 23]
    assert [(r.text, r.n_chars) for r in seen["personal data"] if r.doc_id == 23] == [("mail [email] or else", 20)]
    assert {r.doc_id for r in seen["source mixture"]} <= {r.doc_id for r in seen["personal data"]}
    result = corpus_pipeline.run(spark, scratch).collect()
    texts = {r.doc_id: r.text for r in seen["personal data"]}
    assert len(result) == len(seen["source mixture"])
    assert all(r.text == texts[r.doc_id] and r.n_tokens * 4 == len(r.ids) for r in result)


def test_columns_with_the_names_of_inner_ones(spark):
    names = ["_key", "_source", "_copies", "_cuts", "_predicted", "_last_key"]
    rows = [(i, f"some words of text {i}", "en", "ab"[i % 2], 18, *names) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").collect()
        assert kept and {tuple(r[n] for n in names) for r in kept} == {tuple(names)}, name


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
