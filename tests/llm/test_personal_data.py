"""Personal data against plain patterns. All names, numbers and secrets here are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flatlake.llm.personal_data import FORMS, anchors, find_personal_data, find_spans, mask_personal_data

AUTOMATON = anchors()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_pattern(text: str) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(kind, m[0])]


def by_form(text: str) -> list[tuple]:
    return [span for span in find_spans(text, AUTOMATON) if span[0] in FORMS]


PIECES = st.sampled_from([
    "a", "é", "İ", "@", "@", ".", ".", "-", "+", "+1", " ", "(", ")", "\n", "0", "1", "25", "255", "256", "0001", "1.1.1.1",
    "4111 1111 1111 1111", "4111111111111112", "x@y.z", "://", "IBAN ", "token=", "_%",
])


@settings(max_examples=2000, deadline=None)
@given(st.lists(PIECES, max_size=25).map("".join))
def test_forms_are_found_as_by_patterns(text):
    assert by_form(text) == by_pattern(text)


def items(text: str) -> list[tuple]:
    return [(kind, text[start:end]) for kind, start, end in find_spans(text, AUTOMATON) if kind not in FORMS]


def test_introduced_items():
    assert items("IBAN: GB82 WEST 1234 5698 7654 32 AND MORE") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert items("Iban GB83 WEST 1234 5698 7654 32") == []
    assert items("my account number is 12-345 678, thanks") == [("account", "12-345 678")]
    assert items("Kontonummer: 0012345678") == [("account", "0012345678")]
    assert items("on that account 12 people left; accountant 1234567") == []
    assert items("SSN 123-45-6789, ssn 000-45-6789") == [("social_security", "123-45-6789")]
    assert items("see ftp://jo:pa55@host.example:21/x or http://host.example/x") == [("login_url", "ftp://jo:pa55@host.example:21")]
    assert items("josé@exämple.com") == [("foreign_email", "josé@exämple.com")]
    assert items('{"api_key": "0123456789abcdef01"} a token of thanks, the secret: understanding-others') == [
        ("secret", "0123456789abcdef01")]


def test_long_texts_take_linear_time():
    for piece in ("1", "1.", "a", "@", "+1 ", "a@", "1 ", "token"):
        text = piece * 200_000
        assert isinstance(find_spans(text, AUTOMATON), list)


def test_documents(spark):
    schema = "doc_id long, text string, spans string, kind int, start string"
    rows = [(1, "Mail é: jo@mail.example, +1 (555) 555-0100.", "s", 1, "s"), (2, None, None, None, None), (None, "", "s", 1, "s")]
    docs = spark.createDataFrame([*rows, rows[0]], schema)
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()]
    first = (1, [("email", 8, 23), ("phone", 25, 42)])
    assert sorted(found, key=str) == sorted([first, first, (2, []), (None, [])], key=str)
    texts = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert texts == {1: "Mail é: [email], [phone].", 2: "", None: ""}
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
