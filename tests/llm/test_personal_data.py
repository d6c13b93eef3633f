"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from cohortline.llm.personal_data import find_personal_data
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    make_documents,
    add_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts) -> list[list]:
    spans_df = find_personal_data(
        add_conflicting_columns(
            make_documents(spark, enumerate(texts)), "spans", "kind"
        )
    )
    assert_no_python_or_cross_join(get_physical_plan(spans_df))
    return [row.spans for row in spans_df.orderBy("doc_id").select("spans").collect()]


def test_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1.2",
        "255",
        "0256",
        "7",
        "\U0001f600",
    ]
    fragments += [
        "é",
        "\n",
        "4111 1111 1111 1111",
        "+1 (614) 555-0101",
        "10.0.0.1",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_PATTERNS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0, 19, 0.7)],
        "4111-1111-1111-1112": [],
        "my VISA: 4111111111111111": [("card", 9, 25, 1.0)],
        "4111111111111111 is the order": [("card", 0, 16, 0.5)],
        "visa" + " " * 40 + "4111111111111111": [("card", 44, 60, 0.7)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "IBAN NL91ABNA0417164300.": [("iban", 5, 23, 1.0)],
        "BE68 5390 0754 7034 BIC": [("iban", 0, 19, 0.8)],
        "ES9121000418450200051332 2500 EUR": [("iban", 0, 24, 0.8)],
        "ES9221000418450200051332 2500 EUR": [],
        "SSN 219-09-9999": [("ssn", 4, 15, 0.6)],
        "219-09-9999": [],
        "SSN 666-09-9999": [],
    }
    assert collect_spans(spark, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("texts", "counts"),
    [
        (EDGE_CASE_TEXTS, [0] * len(EDGE_CASE_TEXTS)),
        (
            ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "a@" + "b." * 100_000],
            [0, 0, 0, 1],
        ),
        (["a@b.c 1.2.3.4; " * 20_000], [40_000]),
        ([], []),
    ],
    ids=["odd", "long runs", "many spans", "no rows"],
)
def test_handles_edge_cases_and_very_long_texts(spark, texts, counts):
    assert list(map(len, collect_spans(spark, texts))) == counts
