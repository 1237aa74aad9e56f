"""Personal data in texts: cheap anchors first, then a parser for each place they mark.

An Aho-Corasick automaton passes once over a text and stops at at-signs, digits, plus
signs, URL schemes and words such as "password". At each stop a small parser widens the
match to its full extent and validates it, so ordinary prose costs one pass only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# In the order in which spans are listed. "login" is a URL that carries a user name or
# password, "account" a value that follows one of the cues below.
KINDS = ("email", "ip", "card", "phone", "login", "account")
ACCOUNT_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api key", "iban", "account number",
                "account no", "passport", "social security number", "ssn")

SPANS_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                       T.StructField("end", T.IntegerType())]))

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+")
_BEFORE_VALUE = r"(?:\s*[:=]\s*|\s+is\s+|\s+)[\"']?"
# A secret goes on to the closing quote or the next space, without the punctuation of its sentence.
_SECRET = re.compile(r"(?:(\s*[:=]\s*)|\s+is\s+|\s+)(?:\"([^\"\n]{6,}?)\"|'([^'\n]{6,}?)'|([^\s\"'<>]{5,}[^\s\"'<>.,;:!?)]))")
# Numbers may stand in groups and begin with letters, as those of passports do.
_NUMBER = re.compile(_BEFORE_VALUE + r"([A-Za-z]{0,3}[0-9]+(?:[ -][0-9]{2,})*[A-Za-z]?)(?![A-Za-z0-9])")
_UNGROUPED = re.compile(_BEFORE_VALUE + r"([A-Za-z0-9]{6,})")
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[ ./-](?:[0-9]{1,2}(?:[ ./-][0-9]{1,2})?|(?:19|20)[0-9]{2}))?|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)[0-9]{2}")
_PASSWORDS, _SECRETS = ("password", "passwd", "secret"), ("token", "api_key", "apikey", "api key")
# Bank account numbers are printed in groups of four, of which the last may be shorter.
_IBAN = re.compile(_BEFORE_VALUE + r"([A-Za-z]{2}[0-9]{2}(?:[ \u00a0]?[A-Za-z0-9]{4}){2,7}(?:[ \u00a0]?[A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", ("://", 3))
    for cue in ACCOUNT_CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def iban(value: str) -> bool:
    """The length and check digits of international bank account numbers."""
    value = "".join(value.split())
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _iban_span(text: str, start: int) -> tuple[int, int] | None:
    """The account number that follows a cue, without the words after it that look like more groups."""
    if m := _IBAN.match(text, start):
        ends = [m.end(1), *(m.start(1) + gap.start() for gap in reversed(list(re.finditer(r"\s", m[1]))))]
        return next(((m.start(1), end) for end in ends if iban(text[m.start(1):end])), None)
    return None


def _account_span(text: str, cue: str, start: int) -> tuple[int, int] | None:
    """The value that follows a cue: a bank account, a secret or a number. Dates and years are none.

    Without a digit only a password counts, and only behind a colon or an equals sign.
    """
    if span := _iban_span(text, start):
        return span
    if cue not in _PASSWORDS + _SECRETS:
        m = (_UNGROUPED if cue == "iban" else _NUMBER).match(text, start)
        return m.span(1) if m and len(_only_digits(m[1])) >= 6 and not _DATE.fullmatch(m[1]) else None
    if m := _SECRET.match(text, start):
        group = next(g for g in (2, 3, 4) if m[g] is not None)
        if not _DATE.fullmatch(m[group]) and (_only_digits(m[group]) or (m[1] is not None and cue in _PASSWORDS)):
            return m.span(group)
    return None


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_private(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by kind as in ``KINDS``, then by start."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    email_from = ip_from = card_from = login_from = account_from = 0
    # Cues count in any case. Of all letters only this one becomes longer in lower case.
    for last, (cue, size) in _anchors().iter(text.replace("\u0130", "I").lower()):
        if cue == "0":
            if last >= card_from:
                m = _CARD.match(text, last)
                card_from = m.end() if m else last + 1
                if m and 13 <= len(digits := _only_digits(m[0])) <= 19 and luhn(digits):
                    found["card"].append(("card", last, m.end()))
            if last >= ip_from:
                m = _IP.match(text, last)
                ip_from = m.end() if m else _DIGITS.match(text, last).end()
                if m and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
                    found["ip"].append(("ip", last, m.end()))
        elif cue == "@":
            start = last
            while start > email_from and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                found["email"].append(("email", start, m.end()))
                email_from = m.end()
        elif cue == "+":
            if (m := _PHONE.match(text, last)) and 9 <= len(_only_digits(m[0])) <= 15:
                found["phone"].append(("phone", last, m.end()))
        elif cue == "://":
            start = last - 2
            while start > login_from and text[start - 1] in _SCHEME:
                start -= 1
            if m := _LOGIN.match(text, last + 1):
                if start < last - 2:
                    found["login"].append(("login", start, m.end()))
                login_from = m.end()
        elif last >= account_from:
            start = last - size + 1
            if start > 0 and text[start - 1].isalnum():
                continue
            if span := _account_span(text, text[start:last + 1].lower(), last + 1):
                found["account"].append(("account", *span))
                account_from = span[1]
    return [span for kind in KINDS for span in found[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _spans_array(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    flat = [span for row in spans for span in row]
    columns = [pa.array([s[0] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.int32()),
               pa.array([s[2] for s in flat], pa.int32())]
    offsets = np.r_[0, np.cumsum([len(row) for row in spans])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))


def _mapper(names: list[str], text: str, masked: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            spans = [find_private(t) for t in texts]
            columns = {name: batch.column(name) for name in names}
            if masked:
                columns[text] = pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_pydict({**columns, "spans": _spans_array(spans)})

    return find


def find_private_data(docs: DataFrame, text: str = "text", masked: bool = False) -> DataFrame:
    """Adds ``spans``, an array of ``(kind, start, end)``, to every document.

    Emails, IPv4 addresses, card numbers that pass their check sum and international phone
    numbers are found as leftmost matches of their patterns; a match that fails validation
    is dropped and its text is not tried again for that kind. With ``masked`` each span is
    replaced in the text by its kind. A null text has no spans, and becomes empty when
    masked; a column of ``docs`` named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    schema = T.StructType([*docs.schema.fields, T.StructField("spans", SPANS_TYPE)])
    return docs.mapInArrow(_mapper(docs.columns, text, masked), schema)
