"""Byte-level BPE: encoding and decoding as set operations over token-position rows.

Each task opens an in-memory DuckDB connection. Words that the vocabulary lacks as a
whole become one row per byte; a recursive query joins neighbouring rows to the merge
table and contracts each word's leftmost pair of minimum rank until no pair is left.
Decoding joins ids to the vocabulary and concatenates their bytes in order.

Both directions work on whole texts without a shuffle. A null text counts as empty and
has no ids; repeated rows and null or repeated doc_ids give one result row each.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pipewright.llm.common import map_values, worker_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 800_000
#: Words in one recursive query, which keeps the rows of all its steps in memory.
WORDS_PER_QUERY = 20_000
#: Words of more bytes are contracted at many places in one step.
LONG_WORD = 100
#: Steps of one recursive query; words that need more go on in another one.
STEPS = 24
#: Ids decoded by one aggregation, at least one text's.
IDS_PER_QUERY = 300_000

#: The rank of a pair is the id of the token that it makes.
CONTRACT_SQL = """
WITH RECURSIVE token(step, word, pos, id, more) AS (
    SELECT 0, word, pos, id, true FROM start
  UNION ALL (
    WITH pair AS (
        SELECT step, word, pos, id,
               lead(id) OVER o AS next_id, lead(pos) OVER o AS next_pos, lead(word) OVER o AS next_word
        FROM token WHERE more AND step < $steps WINDOW o AS (ORDER BY pos)
    ), lowest AS (
        SELECT p.word, min(m.merged::bigint << 32 | p.pos) AS best,
               arg_min(p.next_pos, m.merged::bigint << 32 | p.pos) AS consumed
        FROM pair p JOIN merge m ON m.first = p.id AND m.second = p.next_id
        WHERE p.next_word = p.word GROUP BY p.word
    )
    SELECT step + 1, p.word, p.pos,
           CASE WHEN p.pos = l.best & 4294967295 THEN (l.best >> 32)::int ELSE p.id END, l.best IS NOT NULL
    FROM pair p LEFT JOIN lowest l ON l.word = p.word
    WHERE l.consumed IS NULL OR p.pos <> l.consumed
  )
)
SELECT NOT more AS done, word, list(id ORDER BY pos) AS ids
FROM token WHERE NOT more OR step = $steps GROUP BY ALL
"""

#: The same for long words. Unless `undercut` says that the new token can be part of a pair
#: of lower rank, the next contractions are those of the other pairs of this rank, so one
#: step makes them all, from the left and without overlap.
CONTRACT_LONG_SQL = """
WITH RECURSIVE token(step, done, word, pos, id) AS (
    SELECT 0, false, word, pos, id FROM start
  UNION ALL (
    WITH pair AS (
        SELECT step, word, pos, id, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next_id
        FROM token WHERE NOT done AND step < $steps
    ), ranked AS (
        SELECT p.*, m.merged, m.undercut, min(m.merged) OVER (PARTITION BY p.word) AS lowest
        FROM pair p LEFT JOIN merge m ON m.first = p.id AND m.second = p.next_id
    ), numbered AS (
        SELECT *, coalesce(merged = lowest, false) AS hit,
               row_number() OVER (PARTITION BY word ORDER BY pos) AS nth
        FROM ranked
    ), run AS (
        SELECT *, nth - max(CASE WHEN hit THEN 0 ELSE nth END) OVER (PARTITION BY word ORDER BY pos) AS in_run,
               sum(hit::int) OVER (PARTITION BY word ORDER BY pos) AS hits
        FROM numbered
    ), chosen AS (
        SELECT *, hit AND in_run % 2 = 1 AND (hits = 1 OR NOT undercut) AS contracts FROM run
    ), marked AS (
        SELECT *, lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY pos) AS consumed FROM chosen
    )
    SELECT step + 1, lowest IS NULL, word, pos, CASE WHEN contracts THEN merged ELSE id END
    FROM marked WHERE NOT consumed
  )
)
SELECT done, word, list(id ORDER BY pos) AS ids
FROM token WHERE done OR step = $steps GROUP BY done, word
"""

#: A token's bytes are held as text, one character from U+0000 to U+00FF for each byte.
DECODE_SQL = """
SELECT i.doc, string_agg(v.piece, '' ORDER BY i.pos) AS text
FROM ids i JOIN vocabulary v ON v.id = i.id GROUP BY i.doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_ranks(path: str) -> dict[bytes, int]:
    """`read_ranks`, once in each Python worker."""
    memory = worker_memory(__name__)
    if ("ranks", path) not in memory:
        memory["ranks", path] = read_ranks(path)
    return memory["ranks", path]


def connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


def merge_tables(path: str) -> duckdb.DuckDBPyConnection:
    """A connection with the merge table: every way to make a token out of two others."""
    memory, ranks = worker_memory(__name__), load_ranks(path)
    if ("merges", path) in memory:
        return memory["merges", path]
    made = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    first, second, merged = np.array(made or [(-1, -1, -1)], dtype="int32").T
    lowest_use = np.full(max(ranks.values()) + 1, np.iinfo("int32").max)
    np.minimum.at(lowest_use, first, merged)
    np.minimum.at(lowest_use, second, merged)
    merges = pa.table({"first": first, "second": second, "merged": merged, "undercut": lowest_use[merged] < merged})
    db = connect()
    db.register("merges", merges)
    db.execute("CREATE TABLE merge AS SELECT * FROM merges")
    memory["merges", path] = db
    return db


def contract(words: list[bytes], path: str, query: str) -> list[list[int]]:
    """The ids of each word, contracted from its bytes."""
    ranks, db = load_ranks(path), merge_tables(path)
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype="int32")
    sizes = [len(w) for w in words]
    word, ids = np.repeat(np.arange(len(words), dtype="int32"), sizes), byte_ids[np.frombuffer(b"".join(words), "uint8")]
    found: list[list[int]] = [[] for _ in words]
    while len(word):
        db.register("start", pa.table({"word": word, "pos": np.arange(len(word), dtype="int32"), "id": ids}))
        open_words, open_ids = [], []
        for done, w, tokens in db.execute(query, {"steps": STEPS}).fetchall():
            if done:
                found[w] = tokens
            else:
                open_words.append(np.full(len(tokens), w, dtype="int32"))
                open_ids.append(np.array(tokens, dtype="int32"))
        word, ids = (np.concatenate(x) if x else np.array([], dtype="int32") for x in (open_words, open_ids))
    return found


def encoder(path: str) -> Callable[[list[str]], tuple[list[bytes]]]:
    ranks, split = load_ranks(path), regex.compile(SPLIT_PATTERN).findall
    #: Ids of the words seen by this Python worker, as little-endian unsigned 32-bit integers.
    known: dict[str, bytes] = worker_memory(__name__).setdefault(("words", path), {})

    def learn(words: set[str]) -> None:
        short, long = [], []
        for w in words:
            raw = w.encode()
            if raw in ranks:
                known[w] = ranks[raw].to_bytes(4, "little")
            else:
                (short if len(raw) <= LONG_WORD else long).append(w)
        runs = [(short[i : i + WORDS_PER_QUERY], CONTRACT_SQL) for i in range(0, len(short), WORDS_PER_QUERY)]
        for run, query in runs + [([w], CONTRACT_LONG_SQL) for w in long]:
            for w, ids in zip(run, contract([w.encode() for w in run], path, query), strict=True):
                known[w] = np.array(ids, dtype="<u4").tobytes()

    def encode(texts: list[str]) -> tuple[list[bytes]]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = [split(text) for text in texts]
        learn(set().union(*words).difference(known))
        return ([b"".join(map(known.__getitem__, w)) for w in words],)

    return encode


def decoder(path: str) -> Callable[[list[bytes]], tuple[list[bytes]]]:
    db, ranks = connect(), load_ranks(path)
    vocabulary = pa.table({"id": list(ranks.values()), "piece": [token.decode("latin-1") for token in ranks]})
    db.register("pieces", vocabulary)
    db.execute("CREATE TABLE vocabulary AS SELECT id::int AS id, piece FROM pieces")

    def decode(encoded: list[bytes]) -> tuple[list[bytes]]:
        texts, start = [b""] * len(encoded), 0
        while start < len(encoded):
            end, total = start + 1, len(encoded[start]) // 4
            while end < len(encoded) and total + len(encoded[end]) // 4 <= IDS_PER_QUERY:
                total += len(encoded[end]) // 4
                end += 1
            ids = np.frombuffer(b"".join(encoded[start:end]), "<u4").astype("int32")
            doc = np.repeat(np.arange(start, end, dtype="int32"), [len(x) // 4 for x in encoded[start:end]])
            db.register("ids", pa.table({"doc": doc, "pos": np.arange(len(ids), dtype="int32"), "id": ids}))
            for i, text in db.execute(DECODE_SQL).fetchall():
                texts[i] = text.encode("latin-1")
            start = end
        return (texts,)

    return decode


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, as little-endian unsigned 32-bit integers."""
    return map_values(docs, "text", "ids binary", lambda: encoder(ranks_path))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, bytes): the UTF-8 bytes that each row's ``ids`` stand for; null ids stand for none."""

    def load() -> Callable[[list[bytes]], tuple[list[bytes], list[bytes]]]:
        decode = decoder(ranks_path)
        return lambda ids: (ids, *decode(ids))

    return map_values(encoded, "ids", "ids binary, bytes binary", load, empty=b"")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, bytes): `encode_texts` and `decode_ids` in one, each text by one Python worker."""

    def load() -> Callable[[list[str]], tuple[list[bytes], list[bytes]]]:
        encode, decode = encoder(ranks_path), decoder(ranks_path)

        def both(texts: list[str]) -> tuple[list[bytes], list[bytes]]:
            (ids,) = encode(texts)
            return (ids, *decode(ids))

        return both

    return map_values(docs, "text", "ids binary, bytes binary", load)
