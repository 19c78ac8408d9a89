"""What each filter of a cleaning run removes, and how much of it another one would have.

A table-driven transducer reads the UTF-8 bytes of every whole text once: its state says
whether the byte before belongs to a word, and a table gives for each state and byte what
to count. The words that it delimits go into an open-addressing hash table, where a word
counts as seen only if its bytes are those of the stored one.

Five filters judge each document (`FILTERS`). As a document's failures fit in five bits,
counts per part and set of failures, at most 32 each, hold all that is needed to apply
the filters in every order: the texts are read once, not once for each order.

Odd rows: a null text counts as empty, a null ``lang`` as the part with an empty name.
Every row counts, repeated ones too; a document without an id is never a copy of another.
A document labelled more than once has the larger value of each label. An empty table
has no parts and so no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import map_values
from pipewright.llm.word_bytes import Words, byte_set, join_texts
from pipewright.session import stored

#: Filters by letter and what fails them.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 distinct words in 100",
    "C": "more than 10 capitals in 100 characters",
    "D": "a symbol of program text",
    "E": "the text of a document with a smaller id",
}

WORD_START, WORD_END, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
IN_WORD = ~byte_set(b" \t\n\v\f\r")


def transducer() -> np.ndarray:
    """What to count at a byte: row 0 between words, row 1 within one."""
    counted = np.zeros((2, 256), dtype="uint8")
    counted[0, IN_WORD] |= WORD_START
    counted[1, ~IN_WORD] |= WORD_END
    counted[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= CHARACTER
    counted[:, byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] |= CAPITAL
    counted[:, byte_set(b"#$%&*|")] |= SYMBOL
    return counted


def first_uses(words: Words, text: np.ndarray) -> np.ndarray:
    """Numbers of the words that no other word of their text stands for: one for each distinct word."""
    bits = np.uint64(max(4, int(2 * len(text)).bit_length()))
    table = np.full(1 << int(bits), -1, dtype="int32")
    keys = (words.hashes() ^ text.astype("uint64")) * np.uint64(0xD6E8FEB86659FD93)
    slots = (keys >> (np.uint64(64) - bits)).astype("int64")
    waiting, kept = np.arange(len(text)), []
    while len(waiting):
        slot = slots[waiting]
        free = table[slot] < 0
        table[slot[free]] = waiting[free]
        holder = table[slot]
        kept.append(waiting[holder == waiting])
        seen = (text[holder] == text[waiting]) & words.same(waiting, words, holder)
        waiting = waiting[~seen]
        slots[waiting] = (slots[waiting] + 1) & (len(table) - 1)
    return np.concatenate(kept) if kept else waiting


def counter() -> Callable[[list[bytes]], tuple[np.ndarray, ...]]:
    counted = transducer()

    def count(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        padded, starts = join_texts(texts)
        data = padded[:-8]
        state = np.zeros(len(data), dtype="intp")
        state[1:] = IN_WORD[data[:-1]]
        out = counted[state, data]

        def total(what: int) -> np.ndarray:
            return np.add.reduceat((out & what) != 0, starts, dtype="int64")

        begins = np.flatnonzero(out & WORD_START)
        words = Words(padded, begins, np.flatnonzero(out & WORD_END) - begins)
        n_words = total(WORD_START)
        text = np.repeat(np.arange(len(texts)), n_words)
        distinct = np.bincount(text[first_uses(words, text)], minlength=len(texts))
        # The space after each text isn't one of its characters.
        return n_words, distinct, total(CHARACTER) - 1, total(CAPITAL), total(SYMBOL)

    return count


def text_counts(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """(``keep``, n_words, n_distinct, n_chars, n_capitals, n_symbols) of each whole text."""
    fields = "n_words bigint, n_distinct bigint, n_chars bigint, n_capitals bigint, n_symbols bigint"
    return map_values(docs.withColumn("text", F.col("text").cast("binary")), "text", fields, counter, empty=b"", keep=keep)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents by part and by the filters that they fail.

    Bit i of ``failed`` is set if a document fails the i-th filter. Copies are told by the
    SHA-256 of their text; the least id of each text is joined by text and id, so the
    copies of a very common text are spread over all tasks.
    """
    # The rows of documents take their own columns along in one, whose name clashes with no other.
    rows = docs.select(
        F.struct(
            "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        ).alias("row"),
        "text",
    )
    fails = [
        F.col("n_words") < 100,
        100 * F.col("n_distinct") < 80 * F.col("n_words"),
        100 * F.col("n_capitals") > 10 * F.col("n_chars"),
        F.col("n_symbols") > 0,
    ]
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    # Stored, as it is read twice and the texts should be read once.
    judged = stored(text_counts(rows, keep="row").select("row.*", bits(fails).alias("failed")))
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = judged.groupBy("digest", "doc_id", "part", "failed").agg(F.count("*").alias("n")).join(known, "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        judged.join(firsts, ["digest", "doc_id"], "left")
        .groupBy("part", (F.col("failed") + 16 * copy.cast("int")).alias("failed"))
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("n_good"),
            F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("n_toxic"),
        )
    )


def bits(flags: list[Column]) -> Column:
    """One number with bit i set where flag i is true."""
    return sum((flag.cast("int") * (1 << i) for i, flag in enumerate(flags)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (``lang``), order of the five filters and step of that order.

    The step's filter is the order's letter at that place. ``kept`` documents are left after
    it, ``removed`` ones go in it; ``redundant`` ones fail it too but went earlier,
    ``unique_fails`` fail this filter alone. ``good_lost`` and ``toxic_lost`` count the removed
    documents labelled as of good quality and as toxic. ``shapley`` sums the filter's removed
    documents over all orders.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(list(FILTERS)[i] for i in order)
        for step, own in enumerate(order, 1):
            steps.append(f"struct('{name}' AS filter_order, {step} AS step, {1 << own} AS own, {sum(1 << i for i in order[: step - 1])} AS before)")
    applied = judge(docs, labels).withColumn("at", F.explode(F.expr(f"array({', '.join(steps)})"))).select("*", "at.*")
    reached, fails = F.expr("failed & before = 0"), F.expr("failed & own <> 0")

    def count(condition: Column, column: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    counts = applied.groupBy("part", "filter_order", "step", "own").agg(
        count(reached & ~fails).alias("kept"),
        count(reached & fails).alias("removed"),
        count(~reached & fails).alias("redundant"),
        count(F.expr("failed = own")).alias("unique_fails"),
        count(reached & fails, "n_good").alias("good_lost"),
        count(reached & fails, "n_toxic").alias("toxic_lost"),
    )
    # 120 orders' rows for each part and filter.
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
