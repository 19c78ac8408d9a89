"""Benchmark passages in training documents, found through suffix arrays of the documents.

Each task takes its documents in slices and sorts the suffixes of a slice that can match,
those that begin with words of the benchmark only: one shard of the training text's
suffix array. Every suffix of every benchmark item is then looked up there by binary
search on its first `WINDOW` words; neighbouring finds join into the longest verbatim
matches, each with its place in the document and in the item.

The benchmark is stored in the session's shared folder in files of bounded size, and tasks
read it file by file, so its size bounds neither a task's memory nor the driver's.

Words are runs of letters, digits and non-ASCII characters; A-Z equal a-z. Odd rows: null
and wordless texts hold nothing and leak nothing. An item of fewer words than a window
counts as a whole. Repeated documents and items give one result each, repeated
item_ids count once, and matches with items without an id have a null one. An empty benchmark leaks nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import map_values
from pipewright.llm.word_bytes import Words, join_texts
from pipewright.session import work_dir

WINDOW = 10
#: Bytes of benchmark text in one file, about.
FILE_SIZE = 16_000_000

WORD_BYTE = np.array([b >= 0x80 or re.match(rb"[0-9a-z]", bytes([b])) is not None for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), "uint8")
FIELDS = "n_words bigint, n_hit bigint, matches array<struct<start:int,size:int,item_id:string,item_start:int>>"


def split_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The lower-cased words of all texts, and how many each text has."""
    data, starts = join_texts(texts)
    data = LOWER[data]
    edges = np.flatnonzero(np.diff(WORD_BYTE[data].astype("int8"), prepend=0)).reshape(-1, 2)
    return Words(data, edges[:, 0], edges[:, 1] - edges[:, 0]), np.diff(np.searchsorted(edges[:, 0], np.append(starts, len(data))))


def in_rows(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` with `WINDOW` zeros after each text's, and the new place of each code."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(codes)) + WINDOW * text
    row = np.zeros(len(codes) + WINDOW * len(sizes) + WINDOW, dtype="int64")
    row[place] = codes
    return row, place


def run_lengths(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many codes from each place on are other than zero."""
    stops = np.flatnonzero(row == 0)
    return stops[np.searchsorted(stops, places)] - places


def prefixes(row: np.ndarray, places: np.ndarray, size: np.ndarray | int, filler: int, bits: int) -> np.ndarray:
    """The first ``size`` codes from each place on, ``filler`` up to a window, packed into columns that sort like them."""
    each = 62 // bits
    columns = []
    for low in range(0, WINDOW, each):
        packed = np.zeros(len(places), dtype="int64")
        for nth in range(low, min(low + each, WINDOW)):
            packed = packed << bits | np.where(nth < size, row[places + nth], filler)
        columns.append(packed)
    return np.array(columns)


def find(ordered: np.ndarray, wanted: np.ndarray, after_equal: bool) -> np.ndarray:
    """Binary search of all ``wanted`` columns at once: how many of ``ordered`` sort before each, or before and equal."""
    low, high = np.zeros(wanted.shape[1], dtype="int64"), np.full(wanted.shape[1], ordered.shape[1])
    for _ in range(int(ordered.shape[1]).bit_length()):
        middle = (low + high) // 2
        seen = ordered[:, np.minimum(middle, ordered.shape[1] - 1)]
        before = np.full(len(middle), after_equal)
        for mine, theirs in zip(seen[::-1], wanted[::-1], strict=True):
            before = (mine < theirs) | ((mine == theirs) & before)
        going = low < high
        low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
    return low


def ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers start .. start + size - 1 of every range, and the range of each."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


class Items:
    """Windows of benchmark items, equal ones once."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes]) -> None:
        self.item_ids = item_ids
        words, sizes = split_words(texts)
        hashes = words.hashes()
        self.vocabulary, firsts, codes = np.unique(hashes, return_index=True, return_inverse=True)
        self.words = Words(words.data, words.start[firsts], words.size[firsts])
        self.bits = int(len(firsts) + 1).bit_length()
        row, place = in_rows(codes + 1, sizes)
        item = np.repeat(np.arange(len(sizes)), sizes)
        nth = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        size = np.minimum(sizes, WINDOW)[item]
        whole = nth + size <= sizes[item]
        keys = np.vstack([prefixes(row, place[whole], size[whole], 0, self.bits), size[whole]])
        _, chosen, window = np.unique(keys, axis=1, return_index=True, return_inverse=True)
        self.size = size[whole][chosen]
        self.lowest = prefixes(row, place[whole][chosen], self.size, 0, self.bits)
        self.highest = prefixes(row, place[whole][chosen], self.size, (1 << self.bits) - 1, self.bits)
        # Where each window stands: item and word number, window by window.
        order = np.argsort(window, kind="stable")
        self.uses = np.bincount(window, minlength=len(chosen))
        self.item, self.nth = item[whole][order], nth[whole][order]

    def codes(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words in the benchmark's vocabulary from 1 on, 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype="int64")
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        likely = np.flatnonzero(self.vocabulary[at] == hashes)
        found = np.zeros(len(hashes), dtype="int64")
        found[likely] = (at[likely] + 1) * words.same(likely, self.words, at[likely])
        return found

    def matches(self, words: Words, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Longest matches as columns: document, word number, words, item, word number in the item."""
        if not len(self.size):
            return np.zeros((5, 0), dtype="int64")
        row, place = in_rows(self.codes(words, hashes), sizes)
        able = np.flatnonzero(run_lengths(row, place) >= self.size.min())
        suffixes = prefixes(row, place[able], WINDOW, 0, self.bits)
        order = np.lexsort(suffixes[::-1])
        suffixes = suffixes[:, order]
        first = find(suffixes, self.lowest, after_equal=False)
        at, window = ranges(first, find(suffixes, self.highest, after_equal=True) - first)
        word = able[order][at]
        use, hit = ranges((np.cumsum(self.uses) - self.uses)[window], self.uses[window])
        document = np.repeat(np.arange(len(sizes)), sizes)[word]
        start = (word - (np.cumsum(sizes) - sizes)[document])[hit]
        document, size, item, nth = document[hit], self.size[window][hit], self.item[use], self.nth[use]
        if not len(start):
            return np.zeros((5, 0), dtype="int64")
        # Finds one word on in both texts belong to one match.
        order = np.lexsort((start, start - nth, item, document))
        document, start, size, item, nth = (x[order] for x in (document, start, size, item, nth))
        same = (np.diff(document) == 0) & (np.diff(item) == 0) & (np.diff(start) == 1) & (np.diff(nth) == 1)
        begins = np.flatnonzero(np.append(True, ~same))
        ends = np.append(begins[1:], len(start)) - 1
        return np.array([document[begins], start[begins], start[ends] - start[begins] + size[ends], item[begins], nth[begins]])


def covered(starts: np.ndarray, sizes: np.ndarray) -> int:
    """Number of places inside any of the spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    return int((ends - np.maximum(starts, np.append(0, ends[:-1]))).clip(0).sum())


def matcher(folder: str) -> Callable[[list[bytes]], tuple[list, list, list]]:
    """A function that matches texts with the items stored in ``folder``."""
    store, base = fs.FileSystem.from_uri(folder)
    files = sorted(f.path for f in store.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet"))

    @lru_cache(maxsize=1)
    def items(path: str) -> Items:
        table = pq.read_table(path, filesystem=store)
        return Items(table["item_id"].to_pylist(), table["text"].to_pylist())

    def match(texts: list[bytes]) -> tuple[list, list, list]:
        words, sizes = split_words(texts)
        hashes = words.hashes()
        found: list[list[dict]] = [[] for _ in texts]
        for path in files:
            block = items(path)
            for document, start, size, item, nth in block.matches(words, hashes, sizes).T.tolist():
                found[document].append({"start": start, "size": size, "item_id": block.item_ids[item], "item_start": nth})
        n_hit = [covered(np.array([m["start"] for m in f]), np.array([m["size"] for m in f])) if f else 0 for f in found]
        return sizes.tolist(), n_hit, found

    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: str = "doc_id") -> DataFrame:
    """(``keep``, n_words, n_hit, matches): words of each whole text, words within matches, and the matches.

    A match is the longest common run of words of the text and an item around a window of
    `WINDOW` words, or a whole shorter item.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = work_dir(docs.sparkSession, "benchmark")
    items.repartition(1 + size // FILE_SIZE).write.parquet(folder)
    return map_values(docs.withColumn("text", F.col("text").cast("binary")), "text", FIELDS, lambda: matcher(folder), empty=b"", keep=keep)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return find_leaks(rows, benchmark, keep="row").where("n_hit = 0").select("row.*")
