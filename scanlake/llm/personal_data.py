"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks them, and context keywords raise or
lower their confidence scores. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from scanlake.llm import checksums
from scanlake.llm.texts import apply_text_udf

CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.35, 0.25

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)

_DIGIT_PATTERN = re.compile("[0-9]")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)\b"
)
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)"
)


class Span(NamedTuple):
    """A PII match with zero-based code point offsets ``start`` and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """The matcher, validator and scoring rules for one PII type."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: frozenset[str]
    doubting: frozenset[str] = frozenset()
    needs_digit: bool = True

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                prefix = text[max(0, start - CONTEXT_CHARACTERS) : start]
                context_words = _WORD_PATTERN.findall(
                    f"{prefix} {text[end : end + CONTEXT_CHARACTERS]}".lower()
                )
                score = self.score
                score += 0 if self.supporting.isdisjoint(context_words) else SUPPORT
                score -= 0 if self.doubting.isdisjoint(context_words) else DOUBT
                yield Span(self.kind, start, end, round(min(1.0, max(0.0, score)), 2))


def make_regex_matcher(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Return a matcher that yields the offsets of the leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching the domain first to avoid a quadratic local-part scan."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN offsets, trimming trailing groups since uppercase text can match as a group."""
    for match in _IBAN_PATTERN.finditer(text):
        candidate = match[0]
        while " " in candidate and not checksums.is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def _find_ipv6_candidates(text: str) -> Iterable[tuple[int, int]]:
    return (
        (match.span() for match in _IPV6_PATTERN.finditer(text)) if ":" in text else ()
    )


def _keyword_set(keywords: str) -> frozenset[str]:
    return frozenset(keywords.split())


# Context keywords in English, German, French and Spanish.
_EMAIL_KEYWORDS = _keyword_set("email mail contact write kontakt courriel correo")
_NETWORK_KEYWORDS = _keyword_set(
    "ip address host server client login adresse dirección"
)
_PAYMENT_KEYWORDS = _keyword_set(
    "card credit debit visa mastercard amex kreditkarte karte carte tarjeta"
)
_PHONE_KEYWORDS = _keyword_set(
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)
_BANKING_KEYWORDS = _keyword_set("iban bank account transfer konto compte cuenta")
_CREDENTIAL_KEYWORDS = _keyword_set(
    "token secret key apikey password passwd credentials auth authorization bearer "
    "passwort schlüssel jeton clé contraseña clave"
)
_DIGEST_KEYWORDS = _keyword_set("commit checksum digest hash sha md uuid")
_PRODUCT_KEYWORDS = _keyword_set(
    "version release build isbn sku order invoice serial tracking"
)

# PII types identifiable by format alone: context never lowers them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email", _find_email_candidates, bool, 0.85, _EMAIL_KEYWORDS, needs_digit=False
    ),
    Recognizer(
        "ip",
        make_regex_matcher(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        checksums.is_ipv4,
        0.75,
        _NETWORK_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "card",
        make_regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        checksums.is_card,
        0.8,
        _PAYMENT_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "phone",
        make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        checksums.is_phone,
        0.75,
        _PHONE_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
)

# Additional PII types. Those with a base score below the default threshold need a context keyword.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _find_iban_candidates,
        checksums.is_iban,
        0.7,
        _BANKING_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "ipv6",
        _find_ipv6_candidates,
        checksums.is_ipv6,
        0.6,
        _NETWORK_KEYWORDS,
        needs_digit=False,
    ),
    # The greedy core patterns miss card and phone numbers that are adjacent to other numbers.
    Recognizer(
        "grouped_card",
        make_regex_matcher(
            r"[0-9](?<![\w.].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
        ),
        checksums.passes_luhn,
        0.6,
        _PAYMENT_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "grouped_phone",
        make_regex_matcher(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{4}\b"
        ),
        checksums.is_phone,
        0.6,
        _PHONE_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        checksums.is_social_security_number,
        0.35,
        _keyword_set("ssn social security"),
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "routing",
        make_regex_matcher(r"[0-9](?<!\w.)[0-9]{8}\b"),
        checksums.is_routing_number,
        0.25,
        _keyword_set("routing aba"),
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        make_regex_matcher(
            r"[(0-9](?<![\w+(.-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])"
        ),
        checksums.is_phone,
        0.3,
        _PHONE_KEYWORDS,
        _PRODUCT_KEYWORDS,
    ),
    Recognizer(
        "secret",
        make_regex_matcher(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        checksums.looks_random,
        0.35,
        _CREDENTIAL_KEYWORDS,
        _DIGEST_KEYWORDS,
    ),
)


def find_spans(
    text: str,
    min_score: float = 0.5,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
) -> list[Span]:
    """Return the spans scoring at least ``min_score``, sorted by start, then recognizer order.

    Spans of different PII types may overlap, but spans from the ``further`` recognizers are
    dropped if core spans fully cover them.
    """
    has_digit = _DIGIT_PATTERN.search(text) is not None

    def run_recognizers(recognizers: Sequence[Recognizer]) -> list[Span]:
        active = (
            recognizer
            for recognizer in recognizers
            if has_digit or not recognizer.needs_digit
        )
        return [
            span
            for recognizer in active
            for span in recognizer.spans(text)
            if span.score >= min_score
        ]

    core_spans, extended_spans = run_recognizers(CORE_RECOGNIZERS), run_recognizers(
        further
    )
    if core_spans and extended_spans:
        covered = bytearray(len(text))
        for span in core_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        extended_spans = [
            span for span in extended_spans if 0 in covered[span.start : span.end]
        ]
    return sorted(core_spans + extended_spans, key=lambda span: span.start)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its text.

    ``spans`` is an array of (``kind``, ``start``, ``end``, ``score``), empty for null or empty
    text. Long texts are not truncated. Ids are passed through, so they may be null or duplicated.
    Empty input gives an empty result. No shuffle is required.
    """
    detect_spans = partial(find_spans, min_score=min_score, further=further)
    return docs.select(
        "doc_id",
        apply_text_udf("text", SPANS_TYPE, lambda: detect_spans).alias("spans"),
    )


def redact(
    docs: DataFrame,
    min_score: float = 0.5,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``<EMAIL>``.

    Overlapping spans are merged and use the type of the first span. The ``n_chars`` column is
    updated if present. Rows without a span, including those with null text, are unchanged.
    """

    def redact_text(text: str) -> str | None:
        parts, offset = [], 0
        for span in find_spans(text, min_score, further):
            if span.start >= offset:
                parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]]) if parts else None

    redacted_text = apply_text_udf("text", pa.string(), lambda: redact_text)
    column_updates = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(column_updates)
