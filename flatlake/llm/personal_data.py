"""Personal data: e-mail and network addresses, cards, phones, accounts and secrets in texts.

One Aho-Corasick pass finds anchors: at-signs, plus-signs, digits, schemes and words
that introduce an identifier. From each anchor, a small parser finds where the item
around it begins and ends and checks it. Text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.llm.words import map_texts

Span = tuple[int, int] | None

# Kinds found by their form alone, then those that need a scheme or an introducing word.
FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "foreign_email", "login_url", "iban", "account", "social_security", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOREIGN_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# After "://": user, password and host.
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")

# What may stand between an introducing word and the item.
GAP = r"""(?:[ ](?:no|nr|number|id))?(?:[ ]is)?[.]?["']?\s{0,3}[:=#]?\s{0,3}["']?"""
AFTER_CUE = {
    "iban": re.compile(GAP + r"([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))(?![A-Za-z0-9])"),
    "account": re.compile(GAP + r"([0-9](?:[ -]?[0-9]){5,16})(?![0-9A-Za-z])"),
    "social_security": re.compile(GAP + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])"),
    "secret": re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.~-]{16,}=*)"""),
}
CUES = {
    "iban": "iban",
    "account": "account", "acct": "account", "konto": "account", "kontonummer": "account",
    "ssn": "social_security", "social security": "social_security",
    "token": "secret", "secret": "secret", "password": "secret", "api_key": "secret", "apikey": "secret",
    "access_key": "secret", "api key": "secret",
}


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_iban(number: str) -> bool:
    """Whether the check digits of an international account number are right."""
    moved = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each gives its length and the parser to call."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, (1, "number"))
    for text, parser in {"@": "email", "+": "phone", "://": "login_url", **CUES}.items():
        automaton.add_word(text, (len(text), parser))
    automaton.make_automaton()
    return automaton


def _email(text: str, at: int, after: int) -> tuple[str, Span]:
    """The address around the at-sign at ``at`` that begins at ``after`` or later."""
    start = at
    while start > after and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at) if start < at else None
    if domain:
        return "email", (start, domain.end())
    start = at
    while start > after and (text[start - 1] in LOCAL_PART or text[start - 1].isalnum()):
        start -= 1
    domain = FOREIGN_DOMAIN.match(text, at) if start < at else None
    return "foreign_email", (start, domain.end()) if domain else None


def _after_cue(kind: str, text: str, end: int) -> Span:
    """The item of ``kind`` that the word ending at ``end`` introduces."""
    found = AFTER_CUE[kind].match(text, end)
    if not found:
        return None
    start, end = found.span(1)
    if kind == "iban":
        # Words in capitals may follow the number: leave off groups until it passes.
        while end > start and not passes_iban(text[start:end].replace(" ", "")):
            end = text.rfind(" ", start, end)
        return (start, end) if end > start else None
    if kind == "secret" and not DIGITS.search(found[1]):
        return None
    return start, end


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all personal data, by kind and start.

    Items of one kind do not overlap, and the leftmost comes first; a candidate that
    fails its check is passed over whole.
    """
    found = {kind: [] for kind in KINDS}
    # Where the next item of each kind may begin.
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, span: Span, valid: bool = True) -> None:
        if span:
            free[kind] = span[1]
            if valid:
                found[kind].append(span)

    # Bytes lower-case A-Z alone, which keeps all positions.
    for last, (length, parser) in automaton.iter(text.encode().lower().decode()):
        at = last + 1 - length
        if parser == "number":
            if at >= free["ip"]:
                match = IP.match(text, at)
                if match:
                    take("ip", match.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                match = CARD.match(text, at)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    take("card", match.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif parser == "email":
            kind, span = _email(text, at, free["email"])
            if kind == "email" or span and span[0] >= free[kind]:
                take(kind, span)
        elif parser == "phone":
            match = PHONE.match(text, at)
            if match:
                take("phone", match.span(), 9 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif parser == "login_url":
            match = LOGIN.match(text, at)
            start = at
            while match and start > free[parser] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            take(parser, (start, match.end()) if match and start < at else None)
        elif at >= free[parser] and not (at and text[at - 1].isalnum()):
            take(parser, _after_cue(parser, text, last + 1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _map_spans(docs: DataFrame, schema: str, columns: Callable[[list[str], list[list[tuple]]], dict]) -> DataFrame:
    """``doc_id`` and the ``columns`` made of each piece's texts and their spans."""
    automaton: list[ahocorasick.Automaton] = []

    def find(part: pa.RecordBatch) -> dict:
        if not automaton:
            automaton.append(anchors())
        texts = [text or "" for text in part.column("text").to_pylist()]
        return {"doc_id": part.column("doc_id"), **columns(texts, [find_spans(t, automaton[0]) for t in texts])}

    return map_texts(docs.select("doc_id", "text"), schema, find)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data: ``kind``, ``start`` and ``end`` in code points.

    Spans are ordered by ``KINDS``, then by start. Null and empty texts have none.
    Repeated rows and null ids give a row each, an empty table none; other columns of
    ``docs`` are not read.
    """

    def columns(texts: list[str], spans: list[list[tuple]]) -> dict:
        rows = [[{"kind": kind, "start": start, "end": end} for kind, start, end in found] for found in spans]
        return {"spans": pa.array(rows, SPANS_TYPE)}

    return _map_spans(docs, f"doc_id long, spans {SPANS}", columns)


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, -end, kind) for kind, start, end in spans):
        # Of overlapping items, the one that begins first names the placeholder.
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a placeholder such as ``[email]`` for each item; a null text becomes empty."""
    return _map_spans(docs, "doc_id long, text string",
                      lambda texts, spans: {"text": [_masked(t, s) for t, s in zip(texts, spans)]})
