"""Tests for PII detection and redaction. All addresses, accounts and numbers in this module are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import queries
from sunledger.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.corpora import assert_rows_preserved, make_corpus, random_text, sha256


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + position % 2))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


def test_sample_corpus_spans_match_reference_patterns(
    spark, sample_corpus, sample_texts
):
    rows = queries.personal_data(spark, sample_corpus).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        expected = find_reference_spans(sample_texts[row.doc_id])
        assert row.base_sha256 == sha256(",".join(expected)) and row.spans.startswith(
            ",".join(expected)
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            str(expected).count(kind) for kind in REFERENCE_RULES
        ]


FRAGMENTS = [
    *"@.-_+ \n(é😀07",
    "a",
    "a@b.c",
    "1.2.3",
    "256",
    "0000",
    "4111111111111111",
    "+49 30 1234567",
    "order ",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        f"{s.kind}:{s.start}:{s.end}"
        for s in find_spans(text)
        if s.kind in REFERENCE_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("to DE88 3704 0044 0532 0130 00 now", []),
        ("serial GB82WEST12345698765432", []),
        (
            "+1 (314) 555-6532 4111111111111111",
            [("issued_card", "4111111111111111"), ("area_phone", "+1 (314) 555-6532")],
        ),
        ("4111111111111112", []),
        ("Phone: 314-555-6532", [("local_phone", "314-555-6532")]),
        ("scores 314-555-6532", []),
        ("SSN 123-45-6789, not 000-45-6789", [("ssn", "123-45-6789")]),
        ("from 2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370")]),
    ],
)
def test_extended_pii_types_are_validated_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_span():
    assert [
        find_spans(f"{word} 10.2.0.1")[0].score for word in ("version", "at", "server")
    ] == [0.55, 0.85, 1.0]


@pytest.mark.parametrize("run", ["a", "1", "1 ", "0.", "a@", "+1(", "a:"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_spans(run * 200_000 + "@1")
    assert time.process_time() - start_time < 20


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.c"),
        (3, "1.2.3.4@x.org!"),
        (3, "1.2.3.4@x.org!"),
        (4, f"{long_text} 1.2.3.4"),
    ]
    result_rows = find_personal_data(make_corpus(spark, rows)).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in result_rows]
    assert len(actual) == len(rows) and dict(actual) == {
        1: [],
        2: [],
        None: [("email", 2, 7)],
        3: [("email", 0, 13), ("ip", 0, 7)],
        4: [("ip", len(long_text) + 1, len(long_text) + 8)],
    }
    expected_redacted = [
        *rows[:2],
        (None, "😀 <EMAIL>"),
        (3, "<EMAIL>!"),
        (3, "<EMAIL>!"),
        (4, f"{long_text} <IP>"),
    ]
    assert_rows_preserved(
        redact_personal_data(make_corpus(spark, rows)), expected_redacted
    )
    assert find_personal_data(make_corpus(spark, [])).collect() == []


# Synthetic IBANs with valid check digits.
@pytest.mark.parametrize(
    "account",
    ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201"],
)
@pytest.mark.parametrize("after", ["", " EUR", " BIC X", " 2024", " 50 euros"])
def test_iban_span_excludes_trailing_word_resembling_an_iban_group(account, after):
    text = f"pay {account}{after}"
    assert [
        text[span.start : span.end] for span in find_spans(text) if span.kind == "iban"
    ] == [account]
