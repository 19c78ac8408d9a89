"""Personal data in texts, found from anchors.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs and digits,
URL schemes, and words that announce an identifier ("iban", "password"). From each anchor
a small parser expands to the boundaries of the value and validates it. Text without
anchors costs nothing more.

Kinds: `email`, `ip`, `card` (12 to 19 digits, Luhn), `phone` (9 to 15 digits after a
plus), `address` (a URL that names a user), `account` (an IBAN, social security or bank
account number after its cue) and `secret` (a value assigned to a password, key or token).
Spans of one kind don't overlap. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import map_values

KINDS = ("email", "ip", "card", "phone", "address", "account", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_URL = re.compile(r"//(?:[^\s/@\"'<>]+@[^\s\"'<>]+|[^\s/@\"'<>]+/(?:~|users?/|u/|in/|profile/)[^\s\"'<>]+)")
IBAN = re.compile(r"[\s:=#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SOCIAL_SECURITY = re.compile(r"[\s:=#]{0,4}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")
ACCOUNT = re.compile(r"(?: (?:no\.?|number))?[\s:=#]{1,4}([0-9]{6,17})(?![0-9])")
SECRET = re.compile(r"\"?\s{0,3}[:=]\s{0,3}[\"']?((?=[^\s\"']*[0-9])[^\s\"',;<>]{8,})")
SCHEMES = ("http:", "https:", "ftp:", "ssh:", "sftp:")
CUES = {
    "iban": IBAN, "ssn": SOCIAL_SECURITY, "social security number": SOCIAL_SECURITY, "account": ACCOUNT, "acct": ACCOUNT,
    "password": SECRET, "passwd": SECRET, "token": SECRET, "secret": SECRET, "api_key": SECRET, "apikey": SECRET,
}

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-1][::2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[::-1][1::2])
    return total % 10 == 0


def iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each carries its first letters' role and its length."""
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for written in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(written, (cue, len(cue)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """(start, kind number, end) of everything found in ``text``, in that order."""
    spans: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)  # where the search for the next one of a kind may start
    after_at = 0

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        ends[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (role, length) in automaton.iter(text):
        if role == "digit":
            if last >= ends["card"]:
                if run := CARD.match(text, last):
                    digits = re.sub("[ -]", "", run[0])
                    add("card", last, run.end(), 12 <= len(digits) <= 19 and luhn(digits))
                else:
                    ends["card"] = last + 1
            if last >= ends["ip"]:
                if ip := IP.match(text, last):
                    parts = [p.lstrip("0") for p in ip[0].split(".")]
                    add("ip", last, ip.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts))
                else:
                    ends["ip"] = DIGITS.match(text, last).end()
        elif role == "@":
            floor = max(ends["email"], after_at)
            start = floor + len(text[floor:last].rstrip(LOCAL_PART))
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                add("email", start, domain.end())
            after_at = last + 1
        elif role == "+":
            if phone := PHONE.match(text, last):
                add("phone", last, phone.end(), 9 <= sum(map(str.isdigit, phone[0])) <= 15)
        elif role == "scheme":
            start = last + 1 - length
            if start >= ends["address"] and (url := USER_URL.match(text, last + 1)):
                add("address", start, url.end())
        else:
            kind = "secret" if CUES[role] is SECRET else "account"
            value = CUES[role].match(text, last + 1)
            if value and value.start(1) >= ends[kind] and (CUES[role] is not IBAN or iban(value[1])):
                add(kind, value.start(1), value.end(1))
    return sorted(spans)


def finder() -> Callable[[list[str]], tuple[list[list[Span]]]]:
    automaton = anchors()
    return lambda texts: ([find_spans(text, automaton) for text in texts],)


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): all personal data of each whole text, ordered by start, then kind.

    A null or empty text has no spans; every input row gives one result row.
    """
    found = map_values(docs, "text", "found array<struct<start: int, kind: int, end: int>>", finder)
    names = F.array(*map(F.lit, KINDS))
    return found.select(
        "doc_id",
        F.transform(
            "found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        ).alias("spans"),
    )


def masked(text: str, automaton: ahocorasick.Automaton) -> str:
    """``text`` with the name of its kind in place of each value; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in find_spans(text, automaton):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; null texts stay null."""

    @F.pandas_udf("string")
    def mask(texts):
        automaton = anchors()
        return texts.map(lambda text: masked(text, automaton), na_action="ignore")

    return docs.withColumn("text", mask("text"))
