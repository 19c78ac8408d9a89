"""Removal of text that repeats: every byte covered by a 100-byte string that also starts earlier.

Sorting all suffixes of a corpus would take many times its size. As only prefixes of 100
bytes count, a cover sample of the suffixes is enough: in every 100-byte string one position
is chosen by its content, the one whose 32 bytes have the least hash, so equal strings have
their samples at equal offsets, as with a difference cover. Neighbouring strings share a
sample and form a run; there is one for about 35 bytes.

Sampled suffixes are dealt to buckets by the hash of their 32 bytes and sorted one bucket
at a time. Ties are broken by a digest of the run's whole text instead of by comparing on:

* runs with the same text repeat from the second one on;
* runs that share only the sample, where a passage begins, ends or was edited, are open.
  Their 100-byte strings are sorted in the same way, one by one.

Each task first sorts what it has read and sends on one row for each text or sample, so a
passage that a third of all documents share puts no more rows in a bucket than there are
tasks' slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import slices
from pipewright.llm.near_copies import mixed
from pipewright.session import stored

LENGTH, SAMPLE = 100, 32
#: Samples that fit in a string.
CHOICES = LENGTH - SAMPLE + 1
#: Text for one bucket, in bytes.
BUCKET = 1 << 24
RUN = np.dtype([("sample", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("pos", "<u4"), ("n", "u1"), ("state", "u1"), ("unnamed", "u1")])
NEW, REPEATED, OPEN, WITNESS = range(4)
#: What a document is known and ordered by: those without an id come last, by a hash of their text.
KEY = ["unnamed", "doc"]


def hashes_at(data: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``length`` bytes from each position, or from ``starts``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count, found = len(data) - length + 1, np.uint64(length)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        word = words[at : at + count] if starts is None else words[starts + at]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed(found)


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive keys, from running minima within blocks from both sides."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(keys.dtype).max, keys.dtype)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(keys) - width + 1], ahead[width - 1 : len(keys)])


def runs_of(docs: list[tuple[int, int]], texts: list[bytes]) -> np.ndarray:
    """The runs of 100-byte strings that share a sample."""
    joined = b"".join(texts)
    if len(joined) < LENGTH:
        return np.zeros(0, RUN)
    data = np.frombuffer(joined, "uint8")
    samples = hashes_at(data, SAMPLE)
    keys = (samples & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(samples), dtype="uint64")
    chosen = (least_in_windows(keys, CHOICES) & np.uint64(0xFFFFFFFF)).astype("int64")
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(chosen)]
    inside = np.arange(len(chosen)) + LENGTH <= ends[doc]
    change = np.ones(len(chosen), dtype=bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    size = np.diff(np.append(first, len(chosen)))
    first, size = first[inside[first]], size[inside[first]]
    runs = np.zeros(len(first), RUN)
    digest = xxhash.xxh3_64_intdigest
    text = [digest(joined[a:b]) for a, b in zip(first.tolist(), (first + size + LENGTH - 1).tolist(), strict=True)]
    # The sample's offset is part of what two runs must share.
    runs["text"] = np.array(text, "uint64") + (chosen[first] - first).astype("uint64")
    runs["sample"], runs["n"] = samples[chosen[first]], size
    runs["unnamed"], runs["doc"] = np.array(docs, "int64")[doc[first]].T
    runs["pos"] = first - starts[doc[first]]
    return runs


def packed(runs: np.ndarray) -> bytes:
    """All first bytes of the runs, then all second ones and so on, which compresses far better in a shuffle."""
    return np.ascontiguousarray(runs).view("u1").reshape(-1, RUN.itemsize).T.tobytes()


def unpacked(planes: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(planes, "u1").reshape(RUN.itemsize, -1).T.tobytes(), RUN)


def resolved(runs: np.ndarray) -> np.ndarray:
    """The runs sorted, and marked as repeated or, where texts differ after one sample, open."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["pos"], runs["doc"], runs["unnamed"], runs["text"], runs["sample"]))]
    new_sample = np.append(True, runs["sample"][1:] != runs["sample"][:-1])
    new_text = new_sample | np.append(True, runs["text"][1:] != runs["text"][:-1])
    leader = np.flatnonzero(new_text)[np.cumsum(new_text) - 1]
    later = np.logical_or.reduce([runs[c] != runs[c][leader] for c in (*KEY, "pos")])
    group = np.cumsum(new_sample) - 1
    several = (np.bincount(group, new_text) > 1) | (np.bincount(group, runs["state"] == WITNESS) > 0)
    new = runs["state"] == NEW
    runs["state"][new & later] = REPEATED
    runs["state"][new & ~later & several[group]] = OPEN
    return runs


def dealt(runs: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Bucket and rows to send there: what is settled goes anywhere, the rest by its sample."""
    runs = resolved(runs)
    opened = runs[runs["state"] == OPEN]
    witnesses = opened[np.unique(opened["sample"], return_index=True)[1]].copy()
    witnesses["state"], witnesses["doc"], witnesses["text"] = WITNESS, -1, 0
    runs = np.concatenate([runs, witnesses])
    settled = (runs["state"] == REPEATED) | (runs["state"] == OPEN)
    bucket = np.where(settled, runs["doc"].view("uint64"), runs["sample"]) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(runs) else []
    for a, b in zip(cuts, [*cuts[1:], len(runs)], strict=False):
        yield int(bucket[a]), packed(runs[a:b])


def sorted_out(rows: DataFrame, make: Callable[[pa.RecordBatch], Iterator[np.ndarray]], buckets: int) -> DataFrame:
    """(unnamed, doc, pos, n, state): the repeated and open ones among the runs that ``make`` finds in ``rows``."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in make(batch):
                sent = list(dealt(runs, buckets))
                if sent:
                    columns = [pa.array([b for b, _ in sent], pa.int64()), pa.array([r for _, r in sent], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "runs"])

    def sort(group: pa.Table) -> pa.Table:
        runs = np.concatenate([unpacked(r.as_py()) for r in group["runs"]])
        settled = (runs["state"] == REPEATED) | (runs["state"] == OPEN)
        runs = np.concatenate([runs[settled], resolved(runs[~settled])])
        runs = runs[(runs["state"] == REPEATED) | (runs["state"] == OPEN)]
        return pa.table({c: runs[c].astype("int64") for c in (*KEY, "pos", "n", "state")})

    sent = rows.mapInArrow(deal, "bucket long, runs binary")
    return sent.groupBy("bucket").applyInArrow(sort, "unnamed long, doc long, pos long, n long, state long")


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[tuple[int, int]], list[bytes]]]:
    """Slices of a batch of (unnamed, doc, text): range, documents and UTF-8 texts."""
    docs = list(zip(*(batch[c].to_pylist() for c in KEY), strict=True))
    texts = [(t or "").encode() for t in batch["text"].to_pylist()]
    for a, b in slices(texts):
        yield a, b, docs[a:b], texts[a:b]


def positions(marks: list[dict] | None, state: int) -> tuple[np.ndarray, np.ndarray]:
    chosen = [(m["pos"], m["n"]) for m in marks or () if m["state"] == state]
    return tuple(np.array(chosen, dtype="int64").reshape(-1, 2).T)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without the strings that start earlier elsewhere.

    Earlier means in a document of smaller doc_id, or further ahead in the same one. Texts
    without a doc_id come last, in an order of their own; equal ones count as one document.
    Strings are judged on the input and never cross documents. ``kept`` holds the remaining
    UTF-8 bytes; a cut can fall within a character. Null texts count as empty. Rows that repeat a document give the same result each; a doc_id must not stand
    for different texts.
    """
    number = F.col("doc_id").cast("long")
    doc = F.coalesce(number, F.xxhash64("text")).alias("doc")
    texts = docs.select("doc_id", number.isNull().cast("long").alias("unnamed"), doc, "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET

    def runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, ids, encoded in texts_of(batch):
            yield runs_of(ids, encoded)

    found = stored(sorted_out(texts.select(*KEY, "text"), runs, buckets))

    def strings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        marks = batch["marks"].to_pylist()
        for a, b, ids, encoded in texts_of(batch):
            made = []
            for doc, text, own in zip(ids, encoded, marks[a:b], strict=True):
                starts, sizes = positions(own, OPEN)
                at = np.unique(np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum()))
                one = np.zeros(len(at), RUN)
                one["sample"], one["pos"], one["n"] = hashes_at(np.frombuffer(text, "uint8"), LENGTH, at), at, 1
                one["unnamed"], one["doc"] = doc
                made.append(one)
            yield np.concatenate(made)

    def marked(marks: DataFrame, how: str) -> DataFrame:
        by_doc = marks.groupBy(*KEY).agg(F.collect_list(F.struct("pos", "n", "state")).alias("marks"))
        return texts.join(by_doc, KEY, how)

    opened = marked(found.where(F.col("state") == OPEN), "inner").select(*KEY, "text", "marks")
    more = stored(sorted_out(opened, strings, buckets))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["marks"].to_pylist()
            for a, b, _, encoded in texts_of(batch):
                removed, spans, kept = [], [], []
                for text, own in zip(encoded, marks[a:b], strict=True):
                    starts, sizes = positions(own, REPEATED)
                    edges = np.zeros(len(text) + 1, dtype="int64")
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + sizes + LENGTH - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    removed.append(int(gone.sum()))
                    spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                    kept.append(np.frombuffer(text, "uint8")[~gone].tobytes() if len(starts) else text)
                sizes = pa.array([len(t) for t in encoded], pa.int64())
                columns = [batch["doc_id"].slice(a, b - a), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary())], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    repeated = found.unionByName(more).where(F.col("state") == REPEATED)
    return marked(repeated, "left").select("doc_id", *KEY, "text", "marks").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
