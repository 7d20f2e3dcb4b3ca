"""PII detection and redaction using regex matching, validators and context-word scoring.

Each text is processed within its input partition, so there is no shuffle. Runtime is linear in the text length.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sunledger.llm.batches import make_arrow_udf
from sunledger.llm.corpus import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SPAN_ARRAY_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)

# Prefilter: every built-in pattern matches within a single line and requires a digit or "@".
_CANDIDATE_LINE_PATTERN = regex.compile(r"[0-9@][^\n]*")
_CONTEXT_WORD_PATTERN = regex.compile(r"\b\p{L}+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. The pattern is applied to each line containing a digit or an ``@``."""

    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    supporting_words: frozenset[str]
    doubting_words: frozenset[str] = frozenset()
    # A fallback recognizer skips matches that are already fully covered by earlier recognizers.
    is_fallback: bool = False


def passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod-97 checksum."""
    compact = account.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    )


def _count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))


def _is_card(text: str) -> bool:
    return 13 <= _count_digits(text) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 9 <= _count_digits(text) <= 15


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_ssn(text: str) -> bool:
    """Return whether a US Social Security number has a valid area, group and serial number."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context words that raise or lower the score of a nearby match, in English, German, French and Spanish.
_EMAIL_WORDS = frozenset({"contact", "correo", "courriel", "email", "kontakt", "mail"})
_IP_WORDS = frozenset(
    {"address", "adresse", "client", "dirección", "host", "ip", "login", "server"}
)
_CARD_WORDS = frozenset(
    {
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    }
)
_PHONE_WORDS = frozenset(
    {"call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"}
)
_BANK_WORDS = frozenset(
    {"account", "bank", "compte", "cuenta", "iban", "konto", "transfer"}
)
_SSN_WORDS = frozenset({"security", "social", "ssn", "taxpayer"})
_VERSION_WORDS = frozenset({"build", "firmware", "release", "section", "version"})
_PRODUCT_ID_WORDS = frozenset(
    {"invoice", "isbn", "order", "part", "serial", "sku", "tracking"}
)

# Countries whose IBANs end with a full four-character group, keyed by the number of groups after the first.
# The length is the only way to separate such an IBAN from a trailing word, as in "... 7034 EUR".
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}

# The lookbehinds paired with \G do not affect the matches. They avoid retrying at every character of a long run.
_EMAIL_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_IPV4_PATTERN = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])+"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN_FORMATS = (
    *(
        rf"(?:{countries})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{groups}}}"
        for groups, countries in _FULL_IBAN_GROUPS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
)
_IBAN_PATTERN = rf"\b(?:{'|'.join(_IBAN_FORMATS)})\b"
_ISSUED_CARD_PATTERN = r"(?<![0-9])(?:[2456][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])"
_AREA_CODE_PHONE_PATTERN = (
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
)
_LOCAL_PHONE_PATTERN = r"(?<![0-9.-])(?:[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[0-9]{1,4}(?:[ /-][0-9]{2,8}){1,4})(?![0-9])"
_IPV6_PATTERN = r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
_SSN_PATTERN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# The first four recognizers reach MIN_SCORE in any context; those with a base score of 0.3 need a supporting word.
# A card or phone number next to other digits forms one long match that fails validation; stricter fallbacks catch it.
RECOGNIZERS = (
    Recognizer("email", regex.compile(_EMAIL_PATTERN), bool, 0.9, _EMAIL_WORDS),
    Recognizer(
        "ip", regex.compile(_IPV4_PATTERN), _is_ipv4, 0.85, _IP_WORDS, _VERSION_WORDS
    ),
    Recognizer(
        "card",
        regex.compile(_CARD_PATTERN),
        _is_card,
        0.85,
        _CARD_WORDS,
        _PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(_PHONE_PATTERN),
        _is_phone,
        0.85,
        _PHONE_WORDS,
        _PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "iban",
        regex.compile(_IBAN_PATTERN),
        passes_mod_97,
        0.75,
        _BANK_WORDS,
        _PRODUCT_ID_WORDS,
        True,
    ),
    Recognizer(
        "issued_card",
        regex.compile(_ISSUED_CARD_PATTERN),
        _is_card,
        0.6,
        _CARD_WORDS,
        _PRODUCT_ID_WORDS,
        True,
    ),
    Recognizer(
        "area_phone",
        regex.compile(_AREA_CODE_PHONE_PATTERN),
        _is_phone,
        0.6,
        _PHONE_WORDS,
        _PRODUCT_ID_WORDS,
        True,
    ),
    Recognizer(
        "local_phone",
        regex.compile(_LOCAL_PHONE_PATTERN),
        _is_phone,
        0.3,
        _PHONE_WORDS,
        _PRODUCT_ID_WORDS,
        True,
    ),
    Recognizer(
        "ipv6",
        regex.compile(_IPV6_PATTERN),
        _is_ipv6,
        0.6,
        _IP_WORDS,
        _VERSION_WORDS,
        True,
    ),
    Recognizer(
        "ssn",
        regex.compile(_SSN_PATTERN),
        _is_ssn,
        0.3,
        _SSN_WORDS,
        _PRODUCT_ID_WORDS,
        True,
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``, ``score``) for every row.

    Spans are ordered by recognizer, then by start offset. Spans of the same kind are leftmost, non-overlapping
    matches; a match that fails validation is not retried. Null or empty text yields no spans. Null ids and duplicate
    rows pass through, other columns are ignored, and an empty corpus returns no rows.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, min_score, recognizers) for text in texts.to_pylist()],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    spans_udf = make_arrow_udf(
        documents.sparkSession, find_batch_spans, _SPAN_ARRAY_TYPE
    )
    return documents.select("doc_id", spans_udf(text_or_empty()).alias("spans"))


def redact_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first span. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _redact_spans(text, find_spans(text, min_score, recognizers))
            for text in texts.to_pylist()
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", make_arrow_udf(documents.sparkSession, redact_batch, "string")("text")
    )


def find_spans(
    text: str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in a single text."""
    line_ranges = [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in _CANDIDATE_LINE_PATTERN.finditer(text)
    ]
    if not line_ranges:
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in _find_valid_matches(recognizer, text, line_ranges):
            score = _score_match(recognizer, text, start, end)
            if score >= min_score and not (
                recognizer.is_fallback and all(covered[start:end])
            ):
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _find_valid_matches(
    recognizer: Recognizer, text: str, line_ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    for line_start, line_end in line_ranges:
        for match in recognizer.pattern.finditer(text, line_start, line_end):
            if recognizer.confirms(match.group()):
                yield match.span()


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
    bonus = CONTEXT_BONUS if context_words & recognizer.supporting_words else 0
    penalty = CONTEXT_PENALTY if context_words & recognizer.doubting_words else 0
    return round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 6)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
