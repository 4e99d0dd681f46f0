"""Personal data: anchors found in one pass, then expanded and validated by local parsers.

An Aho-Corasick automaton finds what every kind of personal data must contain:
an at-sign, a plus before a digit, the first digits of a number, a URL scheme
or the name of an identifier. Each anchor is expanded to the boundaries of its
address, number or account, and checked (ranges, digit counts, check digits).

Kinds: ``email``, ``ip``, ``card``, ``phone``, and what the anchors add:
``url`` (addresses that carry a user name), ``secret`` (the value after a cue
such as ``token`` or ``password``) and ``iban`` (check digits valid).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from caleta.llm.batches import slices, texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "secret", "iban")
# Words that name a secret, in any case and with any separator; the value follows after "=" or ":".
PASSWORD_CUES = ("password", "passwd")
TOKEN_CUES = ("token", "secret", *(f"{word}{mark}key" for word in ("api", "access") for mark in ("", "_", "-", " ", ".")))
IBAN_CUE = "iban"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_URL = re.compile(r"[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[^\s\"'<>]+")
_TOKEN_VALUE = re.compile(r"[\"']?\s*[=:]\s*[\"']?([A-Za-z0-9+/_.~-]{16,})")
# Passwords are short and hold other signs; a sentence's full stop or a closing bracket is not part of one.
_PASSWORD_VALUE = re.compile(r"[\"']?\s*[=:]\s*[\"']?([^\s\"'<>,;&]{5,}[^\s\"'<>,;&.)\]}])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_NOT_DIGITS = re.compile(r"[^0-9]")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    anchors.add_word("@", "email")
    anchors.add_word("+", "phone")
    anchors.add_word("://", "url")
    for digit in "0123456789":
        anchors.add_word(digit, "number")
    for kind, cues in (("password", PASSWORD_CUES), ("token", TOKEN_CUES), ("iban", (IBAN_CUE,))):
        for cue in cues:
            anchors.add_word(cue, kind)
    anchors.make_automaton()
    return anchors


ANCHORS = _automaton()


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether the check digits of an account number are right."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class _Spans:
    """The spans of one text; of each kind, none begins before the last candidate's end."""

    def __init__(self, text: str):
        self.text = text
        self.found: list[tuple[int, int, int]] = []
        self.ends = dict.fromkeys(KINDS, 0)

    def take(self, kind: str, start: int, end: int, valid: bool) -> None:
        self.ends[kind] = end
        if valid:
            self.found.append((start, KINDS.index(kind), end))

    def email(self, at: int) -> None:
        start, least = at, self.ends["email"]
        while start > least and self.text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(self.text, at + 1) if start < at else None
        if domain:
            self.take("email", start, domain.end(), True)

    def number(self, at: int) -> None:
        if at >= self.ends["ip"]:
            if dotted := _DOTTED.match(self.text, at):
                self.take("ip", at, dotted.end(), all(
                    len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in dotted.group().split(".")))
            else:  # no later digit of this run can begin an address either
                self.ends["ip"] = _DIGITS.match(self.text, at).end()
        if at >= self.ends["card"] and (grouped := _GROUPED.match(self.text, at)):
            digits = _NOT_DIGITS.sub("", grouped.group()) if grouped.end() - at <= 2 * 19 else ""
            self.take("card", at, grouped.end(), 12 <= len(digits) <= 19 and luhn_valid(digits))

    def phone(self, at: int) -> None:
        if at >= self.ends["phone"] and (number := _PHONE.match(self.text, at)):
            digits = _NOT_DIGITS.sub("", number.group())
            self.take("phone", at, number.end(), 9 <= len(digits) <= 15)

    def url(self, at: int) -> None:
        start = at - 2
        while start > self.ends["url"] and self.text[start - 1].isalnum():
            start -= 1
        address = _USER_URL.match(self.text, at + 1)
        if address and start < at - 2:
            self.take("url", start, address.end(), True)

    def password(self, at: int) -> None:
        self.secret(_PASSWORD_VALUE.match(self.text, at + 1))

    def token(self, at: int) -> None:
        self.secret(_TOKEN_VALUE.match(self.text, at + 1))

    def secret(self, value: re.Match | None) -> None:
        if value and value.start(1) >= self.ends["secret"]:
            self.take("secret", value.start(1), value.end(1), any(c.isdigit() for c in value[1]))

    def iban(self, at: int) -> None:
        account = _IBAN.search(self.text, at + 1, at + 60)
        if account and account.start() >= self.ends["iban"]:
            text = account.group()
            while len(text) > 15 and not iban_valid(text):
                text = text[:-1].rstrip()
            self.take("iban", account.start(), account.start() + len(text), iban_valid(text))


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every piece of personal data, by start; places count code points, the end is exclusive."""
    spans = _Spans(text)
    parsers: dict[str, Callable[[int], None]] = {
        "email": spans.email, "number": spans.number, "phone": spans.phone, "url": spans.url,
        "password": spans.password, "token": spans.token, "iban": spans.iban}
    small = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: places stay
    for at, anchor in ANCHORS.iter(small):
        parsers[anchor](at)
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans.found)]


def listed(spans: list[tuple[int, str, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and places of personal data in every whole text, one row per input row.

    Returns ``id_column``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256`` (digest of
    the list of spans of those four kinds) and ``spans`` (the list of all spans). A null text counts as empty.
    """
    def find(batches):
        for batch in slices(batches):
            found = [find_spans(text) for text in texts(batch, 1)]
            columns = [batch.column(0)]
            for kind in BASE_KINDS:
                columns.append(pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()))
            columns.append(pa.array([hashlib.sha256(listed([s for s in spans if s[1] in BASE_KINDS]).encode())
                                     .hexdigest() for spans in found], pa.string()))
            columns.append(pa.array([listed(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    counts = [f"n_{kind}" for kind in BASE_KINDS]
    names = [id_column, *counts, "base_sha256", "spans"]
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, " + ", ".join(f"{c} bigint" for c in counts) + ", base_sha256 string, spans string"
    return documents.select(id_column, text_column).mapInArrow(find, schema)
