"""Personal data in text, found from anchors.

One Aho-Corasick pass marks the characters and cue words that every kind of
personal data must contain. Small parsers then walk from the anchor to the
boundaries of the value and validate it. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "account", "address", "profile"]

# Words that announce an identifier, and those that end a street name.
ACCOUNT_CUES = ["account", "iban", "passport", "social security", "tax id", "license number"]
STREET_CUES = ["street", "avenue", "boulevard", "road", "lane"]
SCHEMES = ["http://", "https://", "ftp://"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?: (?:no\.?|number|id))?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
HOUSE = re.compile(r"[0-9]{1,5}[A-Za-z]?$")
CAPITALISED = re.compile(r"[A-Z][a-z]+")
PROFILE = re.compile(r"(?:[^\s/@]+:[^\s/@]+@)?[A-Za-z0-9.-]+/(?:~|u/|user/|users/|in/|profile/)[A-Za-z0-9._-]+")

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for c in "@+0123456789":
        automaton.add_word(c, (c if c in "@+" else "digit", 1))
    for kind, cues in (("account", ACCOUNT_CUES), ("street", STREET_CUES), ("scheme", SCHEMES)):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.title(), cue.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def house_number(text: str, first: int, end: int) -> int:
    """Start of the house number before the one to three capitalised words that end in a space at ``end``; -1 if there is none.

    Words may have any length. Nothing before ``first`` is read.
    """
    for words in range(4):
        if end <= first or text[end - 1] != " ":
            return -1
        start = text.rfind(" ", first, end - 1) + 1 or first
        # A house number takes at most six characters.
        if words and (m := HOUSE.search(text, max(start, end - 7), end - 1)):
            return m.start()
        if not CAPITALISED.fullmatch(text, start, end - 1):
            return -1
        end = start
    return -1


def find(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), ordered by kind and start.

    Spans of one kind do not overlap. A candidate that fails validation is
    passed over as a whole.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start

    def add(kind, start, end):
        found[kind].append((start, end))
        free[kind] = end

    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    free["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        add("ip", *m.span())
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                if m := CARD.match(text, at):
                    free["card"] = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        add("card", *m.span())
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif anchor == "+":
            if m := PHONE.match(text, at):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    add("phone", *m.span())
        elif anchor == "account":
            if (m := ACCOUNT.match(text, last + 1)) and m.start(1) >= free["account"]:
                add("account", *m.span(1))
        elif anchor == "street":
            start = house_number(text, free["address"], at)
            if start >= 0 and not text[last + 1:last + 2].isalnum():
                add("address", start, last + 1)
        elif at >= free["profile"] and (m := PROFILE.match(text, last + 1)):
            add("profile", at, m.end())
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


@F.arrow_udf(SPANS)
def personal_data(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of personal data in a text column, ordered by kind and start.

    Offsets count code points, ends are exclusive. Kinds: email, ip, card and
    phone; account (an identifier after a cue word), address (house number and
    street) and profile (a web address that names a person). Null and empty
    texts have no spans; very long texts are read whole.
    """
    anchors = _anchors()
    for batch in texts:
        yield pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find(t.as_py() or "", anchors)] for t in batch], _SPANS)


@F.arrow_udf(T.StringType())
def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Replace each span by its kind in angle brackets; of overlapping spans the first one counts."""
    out = []
    for text, own in zip(texts, spans):
        text, done, parts = text.as_py(), 0, []
        for s in sorted(own.as_py() or [], key=lambda s: (s["start"], -s["end"])) if text else []:
            if s["start"] >= done:
                parts += [text[done:s["start"]], f"<{s['kind']}>"]
                done = s["end"]
        out.append(None if text is None else "".join([*parts, text[done:]]))
    return pa.array(out, pa.string())


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
