"""License notices in texts, also misspelt ones.

A notice with at most k edits keeps at least one of its k + 1 pieces unchanged. So plain
searches for the pieces locate all candidates, and the `regex` library's bounded-error
matching then verifies each candidate, counts its edits and finds its boundaries.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased;
notices are compared over words joined by single spaces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from pipewright.llm.common import map_values

#: Bytes that separate words, all turned into spaces; A-Z are lower-cased beside them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


class Notice(NamedTuple):
    label: str
    phrase: str
    #: Most insertions, deletions and replacements, of one byte each.
    edits: int = 0
    #: Words that tell this license from others: they must be there unchanged.
    fixed: tuple[str, ...] = ()


#: Notices by license. Words too short to tell from others once misspelt allow no edits.
NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 4),
    Notice("gpl", "gnu general public license", 2, ("general",)),
    Notice("gpl-2", "gnu general public license version 2", 2, ("general", "2")),
    Notice("gpl-3", "gnu general public license version 3", 2, ("general", "3")),
    Notice("lgpl", "gnu lesser general public license", 2, ("lesser",)),
    Notice("agpl", "gnu affero general public license", 2, ("affero",)),
    Notice("mpl-2", "mozilla public license version 2", 2, ("2",)),
    Notice("epl", "eclipse public license", 2, ("eclipse",)),
    Notice("boost-1", "boost software license version 1", 2, ("boost", "1")),
    Notice("unlicense", "free and unencumbered software released into the public domain", 4),
    Notice("cc0-1", "cc0 1 0 universal"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    # Standard identifiers in file headers, as their words.
    Notice("mit", "spdx license identifier mit"),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("isc", "spdx license identifier isc"),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("gpl-2", "spdx license identifier gpl 2 0"),
    Notice("gpl-3", "spdx license identifier gpl 3 0"),
    Notice("lgpl", "spdx license identifier lgpl"),
    Notice("agpl", "spdx license identifier agpl"),
    Notice("mpl-2", "spdx license identifier mpl 2 0"),
)


class Place(NamedTuple):
    """Where a notice stands: words from 0, ends exclusive."""

    label: str
    phrase: str
    start: int
    end: int
    edits: int


def normalized(text: str) -> bytes:
    """The words of ``text``, each between single spaces."""
    return b" " + b" ".join(text.encode().lower().translate(TO_WORDS).split()) + b" "


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """Offsets and bytes of the k + 1 pieces of a notice, spaces around it included."""
    phrase, n = f" {notice.phrase} ".encode(), notice.edits + 1
    cuts = [len(phrase) * i // n for i in range(n + 1)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def places(words: bytes, notice: Notice, verify: regex.Pattern) -> list[tuple[int, int, int]]:
    """(start, end, edits) of a notice in normalized text, in bytes; the spaces around it count."""
    phrase = f" {notice.phrase} ".encode()
    fixed = [f" {word} ".encode() for word in notice.fixed]
    found: dict[int, tuple[int, int, int]] = {}
    inexact = []
    for offset, piece in pieces(notice):
        at = words.find(piece)
        while at >= 0:
            start = at - offset
            if start >= 0 and words.startswith(phrase, start):
                found[start] = (start, start + len(phrase), 0)
            elif notice.edits:
                inexact.append((max(0, start - notice.edits), start + len(phrase) + notice.edits))
            at = words.find(piece, at + 1)
    starts = sorted(found)
    for low, high in inexact:
        window = words[low:high]
        if all(word in window for word in fixed) and (match := verify.search(window)):
            start, end = low + match.start(), low + match.end()
            # No place is longer than this, so only those that start near by can overlap.
            near = starts[bisect_left(starts, start - len(phrase) - notice.edits) : bisect_right(starts, end)]
            apart = all(end <= a + 1 or start >= found[a][1] - 1 for a in near)
            if apart and all(word in match[0] for word in fixed):
                insort(starts, start)
                found[start] = (start, end, sum(match.fuzzy_counts))
    return sorted(found.values())


def scanner(notices: tuple[Notice, ...]) -> Callable[[list[str]], tuple[list[int], list[list[Place]]]]:
    patterns = [
        regex.compile(b"(?b) (?:%b){e<=%d} " % (regex.escape(n.phrase.encode(), literal_spaces=True), n.edits)) for n in notices
    ]

    def scan(text: str) -> tuple[int, list[Place]]:
        words = normalized(text)
        found = []
        for notice, pattern in zip(notices, patterns, strict=True):
            word = read = 0
            for start, end, edits in places(words, notice, pattern):
                word, read = word + words.count(b" ", read, start), start
                found.append(Place(notice.label, notice.phrase, word, word + words.count(b" ", start, end) - 1, edits))
        return len(words.split()), sorted(found, key=lambda p: (p.start, p.end, p.phrase))

    def scan_all(texts: list[str]) -> tuple[list[int], list[list[Place]]]:
        counts, found = zip(*map(scan, texts), strict=True)
        return list(counts), list(found)

    return scan_all


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places): every notice in each whole text, with its words' span and its edits.

    A null or empty text has no words and no places; every input row gives one result row.
    """
    place = "struct<label: string, phrase: string, start: bigint, end: bigint, edits: int>"
    return map_values(docs, "text", f"n_words bigint, places array<{place}>", lambda: scanner(notices))
