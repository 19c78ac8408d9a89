"""Words of UTF-8 texts as spans of bytes, hashed and compared for many words at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The lowest n bytes of a 64-bit number, for n from 0 to 8.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype="uint64")
ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def byte_set(members: bytes) -> np.ndarray:
    """True at each byte of ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, "uint8")] = True
    return table


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts, each followed by a space, and where each one starts; eight more bytes follow the last one."""
    sizes = np.fromiter(map(len, texts), "int64", len(texts)) + 1
    return np.frombuffer(b" ".join(texts) + b" " * 9, "uint8"), np.cumsum(sizes) - sizes


@dataclass(frozen=True)
class Words:
    """Spans of ``data``, which goes on for at least seven bytes after the last one."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def eighth(self, nth: int, chosen: np.ndarray | slice) -> np.ndarray:
        """Bytes 8 nth to 8 nth + 7 of the chosen words as one number, zero beyond a word's end."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return eights[self.start[chosen] + 8 * nth] & LOW_BYTES[np.minimum(self.size[chosen] - 8 * nth, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        found = self.size.astype("uint64") * ODD
        rest: np.ndarray | slice = slice(None)
        for nth in range(-(-int(self.size.max(initial=0)) // 8)):
            if nth:
                longer = np.flatnonzero(self.size[rest] > 8 * nth)
                rest = longer if nth == 1 else rest[longer]
            mixed = (found[rest] ^ self.eighth(nth, rest)) * ODD
            found[rest] = mixed ^ (mixed >> HALF)
        return found

    def same(self, mine: np.ndarray, other: Words, theirs: np.ndarray) -> np.ndarray:
        """Whether each of my words has the bytes of the other's word beside it."""
        equal = self.size[mine] == other.size[theirs]
        open_pairs, nth = np.flatnonzero(equal), 0
        while len(open_pairs):
            a, b = mine[open_pairs], theirs[open_pairs]
            agree = self.eighth(nth, a) == other.eighth(nth, b)
            equal[open_pairs[~agree]] = False
            nth += 1
            open_pairs = open_pairs[agree & (self.size[a] > 8 * nth)]
        return equal
