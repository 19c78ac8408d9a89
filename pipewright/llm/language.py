"""Language identification by unigram pieces, summed over all segmentations.

A language gives each piece of a fixed public vocabulary a probability. A word's
probability is the sum, over all ways to cut it into pieces, of the product of its pieces'
probabilities; the forward algorithm adds them up from left to right. A text's is the
product over its words, and the language with the largest one is predicted.

Piece probabilities are fitted by expectation maximisation over the words of a bounded
sample of labelled documents. Words are lower-cased runs of letters and non-ASCII
characters, as UTF-8 bytes; runs of over 40 bytes count as several words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.byte_bpe import read_ranks
from pipewright.llm.common import map_values, slices, unused_name, worker_memory

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
TO_WORDS = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
LONGEST_WORD = 40
#: Word scores that a Python worker remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 300_000
#: Added to each piece's expected count, so that no word is impossible in a language.
SMOOTHING = 0.1


class Pieces(NamedTuple):
    """The vocabulary as a tree of bytes: next state by state and byte, and the piece that ends in a state or -1."""

    step: np.ndarray
    piece: np.ndarray
    count: int


class Model(NamedTuple):
    """Languages and, for each piece (with a last row of zeros) and language, a probability."""

    languages: list[str]
    probability: np.ndarray


def load_pieces(path: str) -> Pieces:
    """`read_pieces`, once in each Python worker."""
    memory = worker_memory(__name__)
    if path not in memory:
        memory[path] = read_pieces(path)
    return memory[path]


def read_pieces(path: str) -> Pieces:
    """Every single byte, and the tokens of a rank file that can stand in a word."""
    tokens = {bytes([b]) for b in range(1, 256)}
    for token in read_ranks(path):
        if len(token) <= LONGEST_WORD and token.lower().translate(TO_WORDS) == token and b" " not in token:
            tokens.add(token)
    tree: dict[bytes, int] = {b"": 0}
    for token in sorted(tokens):
        for end in range(1, len(token) + 1):
            tree.setdefault(token[:end], len(tree))
    dead = len(tree)
    kind = "uint16" if dead < 1 << 16 else "int32"
    step, piece = np.full((dead + 1, 256), dead, dtype=kind), np.full(dead + 1, -1, dtype="int32")
    for prefix, state in tree.items():
        if prefix:
            step[tree[prefix[:-1]], prefix[-1]] = state
    for number, token in enumerate(sorted(tokens)):
        piece[tree[token]] = number
    return Pieces(step, piece, len(tokens))


def words_of(text: str) -> list[bytes]:
    words = text.lower().encode().translate(TO_WORDS).split()
    if len(text) > LONGEST_WORD and max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of one length: their positions and a matrix of their bytes."""
    sizes = np.fromiter(map(len, words), "int64", len(words))
    for size in np.unique(sizes).tolist():
        for part in np.array_split(chosen := np.flatnonzero(sizes == size), 1 + len(chosen) // 20_000):
            yield part, np.frombuffer(b"".join(words[i] for i in part.tolist()), "uint8").reshape(len(part), size)


def pieces_at(letters: np.ndarray, pieces: Pieces) -> list[list[np.ndarray]]:
    """For each start and length, the piece that stands there in each word."""
    size, found = letters.shape[1], []
    dead = len(pieces.piece) - 1
    for start in range(size):
        state, ends = np.zeros(len(letters), dtype="int32"), []
        for end in range(start, size):
            state = pieces.step[state, letters[:, end]]
            if (state == dead).all():
                break
            ends.append(pieces.piece[state])
        found.append(ends)
    return found


def forward(found: list[list[np.ndarray]], probability: np.ndarray) -> list[np.ndarray]:
    """Probability of each word's first n bytes, for n from 0 on, by language."""
    sums = [np.zeros((len(found[0][0]), probability.shape[1])) for _ in range(len(found) + 1)]
    sums[0] += 1
    for start, ends in enumerate(found):
        for length, piece in enumerate(ends, 1):
            sums[start + length] += sums[start] * probability[piece]
    return sums


def word_scores(words: list[bytes], pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    scores = np.zeros((len(words), probability.shape[1]))
    for part, letters in by_length(words):
        scores[part] = np.log(forward(pieces_at(letters, pieces), probability)[-1])
    return scores


def expected_counts(words: list[bytes], counts: np.ndarray, pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the segmentations of counted words of one language."""
    expected = np.zeros(pieces.count + 1)
    for part, letters in by_length(words):
        found = pieces_at(letters, pieces)
        before = [s[:, 0] for s in forward(found, probability[:, None])]
        after = [np.zeros(len(part)) for _ in before]
        after[-1] += counts[part] / before[-1]
        for start in reversed(range(len(found))):
            for length, piece in enumerate(found[start], 1):
                through = probability[piece] * after[start + length]
                after[start] += through
                np.add.at(expected, piece, through * before[start])
    return expected[:-1]


def fit_languages(labelled: DataFrame, ranks_path: str, docs_per_language: int = 1500, rounds: int = 3) -> Model:
    """A model of the languages in ``labelled`` (doc_id, text, lang); null texts and labels are left out.

    At most about ``docs_per_language`` documents of each language are used, chosen by a
    hash of doc_id. Words are counted and pieces re-estimated by Spark; the driver keeps
    one number for each piece and language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((1, 0)))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = Counter(w for text in texts for w in words_of(text))
                yield pd.DataFrame({"lang": lang, "word": list(found.keys()), "n": list(found.values())})

    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, word binary, n long")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    n_pieces = load_pieces(ranks_path).count
    probability = np.vstack([np.full((n_pieces, len(languages)), 1 / n_pieces), np.zeros(len(languages))])
    for _ in range(rounds):

        def estimate(batches: Iterable[pd.DataFrame], now: np.ndarray = probability) -> Iterator[pd.DataFrame]:
            pieces, totals = load_pieces(ranks_path), np.zeros((n_pieces, len(languages)))
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    column = languages.index(lang)
                    counts = rows["n"].to_numpy("float64")
                    totals[:, column] += expected_counts(rows["word"].tolist(), counts, pieces, now[:, column])
            piece, column = np.nonzero(totals)
            yield pd.DataFrame({"piece": piece, "language": column, "n": totals[piece, column]})

        summed = counted.mapInPandas(estimate, "piece long, language long, n double")
        summed = summed.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        totals = np.full((n_pieces, len(languages)), SMOOTHING)
        totals[summed["piece"], summed["language"]] += summed["n"]
        probability = np.vstack([totals / totals.sum(axis=0), np.zeros(len(languages))])
    counted.unpersist()
    return Model(languages, probability)


def predictor(model: Model, ranks_path: str) -> Callable[[list[str]], tuple[list[str], list[float]]]:
    pieces = load_pieces(ranks_path)
    known: dict[bytes, int] = {}
    scores = np.zeros((0, len(model.languages)))

    def predict(texts: list[str]) -> tuple[list[str], list[float]]:
        nonlocal scores
        if not model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            scores = scores[:0]
        words = [words_of(text) for text in texts]
        new = list(set().union(*words).difference(known))
        scores = np.vstack([scores, word_scores(new, pieces, model.probability)])
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        predicted, shares = [], []
        for text, found in zip(texts, words, strict=True):
            if not LETTER.search(text):
                predicted.append(UNKNOWN)
                shares.append(0.0)
                continue
            total = scores[np.fromiter(map(known.__getitem__, found), "int64", len(found))].sum(axis=0)
            best = int(total.argmax())
            predicted.append(model.languages[best])
            shares.append(float(1 / np.exp(total - total[best]).sum()))
        return predicted, shares

    return predict


def identify_languages(docs: DataFrame, model: Model, ranks_path: str) -> DataFrame:
    """(doc_id, lang_pred, score) for each whole text; the score is the language's share of the probability.

    A text that is null or has no letter gets `und` and 0. On equal scores the language
    that comes first by name is taken.
    """
    return map_values(docs, "text", "lang_pred string, score double", lambda: predictor(model, ranks_path))


def keep_identified(docs: DataFrame, model: Model, ranks_path: str) -> DataFrame:
    """``docs`` without texts in no language (null, or without a letter); a missing ``lang`` becomes the predicted one.

    It stays null if the model knows no language.
    """

    @F.pandas_udf("lettered boolean, lang string")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = predictor(model, ranks_path)
        for texts in batches:
            values = texts.fillna("").tolist()
            langs = [lang for a, b in slices(values) for lang in predict(values[a:b])[0]]
            lettered = [LETTER.search(text) is not None for text in values]
            yield pd.DataFrame({"lettered": lettered, "lang": langs if model.languages else [None] * len(langs)})

    # Spark evaluates a deterministic function once for the filter and again for the column.
    name = unused_name(docs, "_predicted")
    found = docs.withColumn(name, predicted.asNondeterministic()("text")).where(F.col(name)["lettered"])
    return found.withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).select(*docs.columns)
