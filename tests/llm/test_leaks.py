"""Benchmark leaks against every window of every item looked up in every text."""

from __future__ import annotations

import random
import re

from pipewright.llm import leaks


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, items: list[tuple]) -> tuple[int, int, set]:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        sought = words_of(item)
        size = min(10, len(sought))
        windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), found


def test_every_window(spark, make_docs, monkeypatch):
    monkeypatch.setattr(leaks, "FILE_SIZE", 2000)  # several files
    draw = random.Random(3)
    vocabulary = [*"abcdefgh", "Wörter", "漢字", "considerably", "considerable", "CONSIDERABLY"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([3, 12, 12, 30])))) for i in range(60)]
    items += [items[0], (61, items[1][1]), (None, items[2][1]), (62, None), (63, "..."), (64, "x-ray b")]
    texts = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(30)]
    for i in range(60):
        at = draw.randrange(5)
        cut = items[i % 40][1].split()[at:]
        texts.append(f"unseen, {'! '.join(cut).upper() if i % 2 else ' '.join(cut)} - {' '.join(draw.choices(vocabulary, k=3))} unseen {items[i][1]}")
    docs = make_docs([*texts, "X ray: b"])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(None if i is None else str(i), t) for i, t in items]
    by_text = {text: expected(text, named) for text in {r.text for r in docs.collect()}}
    found = leaks.find_leaks(docs.select(docs.text.alias("doc_id"), "text"), benchmark).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == by_text[row.doc_id]
        words = words_of(row.doc_id)
        for m in row.matches:
            run = words[m.start : m.start + m.size]
            assert any(words_of(t)[m.item_start : m.item_start + m.size] == run for i, t in named if i == m.item_id)
    clean = leaks.drop_leaks(docs, benchmark)
    assert clean.schema == docs.schema
    assert sorted(map(repr, clean.collect())) == sorted(repr(r) for r in docs.collect() if not by_text[r.text][1])


def test_one_long_match(make_docs, spark):
    passage = " ".join(f"w{i}" for i in range(50))
    found = leaks.find_leaks(make_docs([f"before {passage} after"]), spark.createDataFrame([(7, f"{passage} end")], "item_id int, text string"))
    assert [tuple(m) for m in found.where("doc_id = 0").first().matches] == [(1, 50, "7", 0)]


def test_empty_tables(make_docs, no_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.drop_leaks(make_docs(["a b c"]), none).count() == make_docs(["a b c"]).count()
    assert leaks.find_leaks(no_docs, spark.createDataFrame([(1, "a")], none.schema)).count() == 0
