"""Token-id files: fixed-width bit packing with block offsets.

A file holds the ids of consecutive documents, each id in the fewest bits that the
vocabulary needs:

    blocks    BLOCK ids each (the last one fewer), packed bit by bit, padded to whole bytes
    offsets   byte offset of each block, unsigned 64-bit
    starts    number of ids in the file before each document, unsigned 64-bit
    doc_ids   signed 64-bit, the least value for null
    trailer   magic, bits per id, ids per block, numbers of ids, documents and blocks

So any range of ids can be read by seeking to its blocks and unpacking them with numpy.
All integers are little-endian.

Documents are range-partitioned and sorted by doc_id, so the files in order of their
names hold them in ascending order. Each task writes its file under a name of its own and
then moves it into place, so a task that runs again after a lost executor replaces the
same file with the same content.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pipewright.llm.common import slices, worker_memory

MAGIC = b"TOKBITS1"
TRAILER = struct.Struct("<8sIIQQQ")
BLOCK = 1 << 16
NO_ID = -(1 << 63)
#: Pieces of text that a Python worker remembers; beyond it the memory is emptied and filled anew.
REMEMBERED = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (unsigned 32-bit) in ``bits`` bits each, lowest bit first."""
    planes = np.unpackbits(np.ascontiguousarray(ids, "<u4").view("uint8"), bitorder="little").reshape(-1, 32)
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    planes = np.zeros((count, 32), dtype="uint8")
    planes[:, :bits] = np.unpackbits(np.frombuffer(packed, "uint8"), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(planes, bitorder="little").view("<u4")


def write_file(out, documents: Iterable[tuple[int | None, bytes]], bits: int) -> tuple[int, int]:
    """Write (doc_id, ids as little-endian unsigned 32-bit integers) in turn; the numbers of documents and ids."""
    offsets, starts, doc_ids, total = [], [], [], 0
    waiting: list[bytes] = []
    held = 0

    def flush(last: bool) -> None:
        nonlocal waiting, held
        ids = np.frombuffer(b"".join(waiting), "<u4")
        whole = held if last else held - held % BLOCK
        for i in range(0, whole, BLOCK):
            offsets.append(out.tell())
            out.write(pack(ids[i : min(i + BLOCK, whole)], bits))
        waiting, held = [ids[whole:].tobytes()], held - whole

    for doc_id, ids in documents:
        starts.append(total)
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        waiting.append(ids)
        held += len(ids) // 4
        total += len(ids) // 4
        if held >= BLOCK:
            flush(last=False)
    flush(last=True)
    for table, kind in ((offsets, "<u8"), (starts, "<u8"), (doc_ids, "<i8")):
        out.write(np.array(table, kind).tobytes())
    out.write(TRAILER.pack(MAGIC, bits, BLOCK, total, len(starts), len(offsets)))
    return len(starts), total


class TokenFile:
    """Random access to one file of packed ids."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        magic, self.bits, self.block, self.n_ids, n_docs, n_blocks = TRAILER.unpack(
            source.read_at(TRAILER.size, size - TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        tables = source.read_at(8 * (n_blocks + 2 * n_docs), size - TRAILER.size - 8 * (n_blocks + 2 * n_docs))
        self.offsets = np.frombuffer(tables, "<u8", n_blocks).astype("int64")
        starts = np.frombuffer(tables, "<u8", n_docs, 8 * n_blocks).astype("int64")
        self.starts = np.append(starts, self.n_ids)
        self.doc_ids = np.frombuffer(tables, "<i8", n_docs, 8 * (n_blocks + n_docs))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from number ``start`` to ``end``, exclusive."""
        parts = []
        for block in range(start // self.block, -(-end // self.block)):
            count = min(self.block, self.n_ids - block * self.block)
            packed = self.source.read_at(-(-count * self.bits // 8), int(self.offsets[block]))
            first = block * self.block
            parts.append(unpack(packed, self.bits, count)[max(0, start - first) : end - first])
        return np.concatenate(parts) if parts else np.array([], "<u4")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file; the names of special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


#: Characters that composing leaves alone and that lower-case one by one, and the spaces between chunks.
PLAIN = re.compile(r"[ \n\t\r!-~\u00A1-\u024F]*")


def word_pattern() -> re.Pattern[str]:
    """The words of lower-cased plain text: contractions, letters, single digits and other marks, as the tokenizer's file splits them."""
    lowered = sorted(set("".join(map(chr, range(0x21, 0x250))).lower()))
    letters, digits = ("".join(c for c in lowered if unicodedata.category(c)[0] == kind) for kind in "LN")
    return re.compile(rf"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{digits}]|[^\s{letters}{digits}]+")


WORDS = word_pattern()
#: The ending of a word's last token in the vocabulary, and of no other token.
WORD_END = "</w>"


def pieces(text: str) -> list[str]:
    """Parts of a text whose ids follow one another: lower-cased words, and whole chunks that begin with a line end.

    No word contains a space, tab or line end. Chunks with other than plain characters are left as they are.
    """
    if PLAIN.fullmatch(text):
        return WORDS.findall(text.lower())
    found = []
    for chunk in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "):
        found += WORDS.findall(chunk.lower()) if PLAIN.fullmatch(chunk) else ["\n" + chunk]
    return found


def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Ids of texts under a tokenizer that lower-cases them and splits them into `WORDS`, each distinct piece encoded once."""
    memory = worker_memory(__name__)
    if path not in memory:
        tokenizer = load_tokenizer(path)
        ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        ends[[number for token, number in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        memory[path] = tokenizer, ends, {}
    #: Ids of pieces, as little-endian unsigned 32-bit integers.
    tokenizer, ends, known = memory[path]

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(new: list[str]) -> None:
        chunks = [piece for piece in new if piece[0] == "\n"]
        known.update(zip(chunks, (ids.tobytes() for ids in ids_of([c[1:] for c in chunks])), strict=True))
        words = [piece for piece in new if piece[0] != "\n"]
        runs = [words[i : i + 500] for i in range(0, len(words), 500)]
        for run, ids in zip(runs, ids_of(list(map(" ".join, runs))), strict=True):
            cuts = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
            raw = ids.tobytes()
            known.update(zip(run, (raw[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)), strict=True))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        found = list(map(pieces, texts))
        learn(list(set().union(*found).difference(known)))
        return [b"".join(map(known.__getitem__, f)) for f in found]

    return encode


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> list[tuple[str, int, int]]:
    """Encode every whole text, append ``end_id`` to each document and write the ids to new files in ``folder``.

    Returns path, documents and ids of each file, in ascending order of doc_id (nulls
    first). A null text counts as empty: its document holds the end id alone. Repeated
    rows are all written. ``folder`` must be one that all executors reach.
    """
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        bits = max(end_id, load_tokenizer(tokenizer_path).get_vocab_size() - 1).bit_length()
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{task.partitionId():06d}.ids"
        own = f"{base}/.part-{task.partitionId():06d}-{task.taskAttemptId()}"

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for a, b in slices(texts):
                    yield from zip(doc_ids[a:b], (ids + end for ids in encode(texts[a:b])), strict=True)

        store.create_dir(base, recursive=True)
        with store.open_output_stream(own) as out:
            n_docs, n_ids = write_file(out, encoded(), bits)
        store.move(own, path)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    written = ordered.mapInArrow(write, "path string, n_docs bigint, n_ids bigint").collect()
    return sorted((r.path, r.n_docs, r.n_ids) for r in written if r.n_docs)


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int, int]]) -> DataFrame:
    """(doc_id, start, ids): each document of the files, with the number of ids in all documents before it."""
    before = np.cumsum([0, *(n_ids for _, _, n_ids in files)]).tolist()
    rows = [(path, start) for (path, _, _), start in zip(files, before, strict=False)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, first in (row.values() for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(path) as source:
                file = TokenFile(source)
                doc = 0
                while doc < len(file.doc_ids):
                    end = max(doc + 1, int(np.searchsorted(file.starts, file.starts[doc] + 16 * BLOCK, "right")) - 1)
                    low, ids = file.starts[doc], file.ids(int(file.starts[doc]), int(file.starts[end])).tobytes()
                    cuts = (4 * (file.starts[doc : end + 1] - low)).tolist()
                    names = file.doc_ids[doc:end]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names, mask=names == NO_ID),
                            pa.array(file.starts[doc:end] + first),
                            pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )
                    doc = end

    listed = spark.createDataFrame(rows, "path string, start bigint").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
