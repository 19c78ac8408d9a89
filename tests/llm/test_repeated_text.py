"""Removal of repeated text against a table of all 100-byte strings."""

from __future__ import annotations

import random

from pipewright.llm import repeated_text


def by_table(texts: dict[int, bytes]) -> dict[int, tuple[int, int, bytes]]:
    seen, found = set(), {}
    for doc in sorted(texts):
        text, gone = texts[doc], bytearray(len(texts[doc]))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(text[i : i + 100])
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        found[doc] = (sum(gone), len([r for r in bytes(gone).split(b"\x00") if r]), kept)
    return found


def test_all_strings(spark, no_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET", 1 << 14)
    draw = random.Random(9)

    def prose(size: int) -> str:
        return "".join(draw.choices("abcdefghé ñ", k=size))

    passages = [prose(n) for n in (99, 100, 101, 130, 400)]
    texts = ["", None, "x" * 99, "x" * 100, "x" * 101, "y" * 700, "ab" * 300]
    for _ in range(150):
        parts = [prose(draw.randint(0, 90)) + draw.choice(passages) for _ in range(draw.randint(0, 3))]
        texts.append("".join(parts) + prose(draw.randint(0, 200)))
    texts += draw.choices(texts[7:], k=20)
    edited = list((prose(60) + passages[4]) * 3)
    edited[150] = "Z"
    texts.append("".join(edited))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[30]], "doc_id long, text string, doc string").repartition(6)
    expected = by_table({i: (t or "").encode() for i, t, _ in rows})
    got = repeated_text.remove_repeated_text(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
    assert repeated_text.remove_repeated_text(no_docs).count() == 0


def test_texts_without_an_id(spark):
    draw = random.Random(10)
    passage, *own = ("".join(draw.choices("abcdefgh ", k=n)) for n in (300, 50, 700, 200))
    texts = [own[0] + passage, own[1] + passage, passage + own[2], own[2][:90]]
    docs = spark.createDataFrame([((1 << 63) - 1, texts[0]), *((None, t) for t in [*texts[1:], texts[1]])], "doc_id long, text string")
    kept = sorted(bytes(r.kept).decode() for r in repeated_text.remove_repeated_text(docs).collect())
    assert kept == sorted([texts[0], own[1], own[2], own[2][:90], own[1]])
