"""Rule-based PII matching, high-recall candidate generation and candidate feature extraction."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigwatch.llm import spans
from sigwatch.llm.spans import let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn")
CONTEXT_CHARACTERS = 28

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long character runs.
_LOCAL_PART_CHAR = spans.char_class(ascii_letters + digits + "._%+-")
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_OBFUSCATED_AT = r" ?[\[(]at[\])] ?"
_OBFUSCATED_DOT = r" ?[\[(]dot[\])] ?| dot "
_CANDIDATE_GENERATORS = (
    (
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?: ?@ ?|{_OBFUSCATED_AT}| at ){_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    (
        "ip",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z])",
    ),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9A-Za-z])\+?\(?[0-9](?:(?:\) ?| ?\(|[ .-])?[0-9]){6,14}+(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    ("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
)

# Context keywords that typically precede each PII kind, and those that precede non-PII numbers.
_PII_KEYWORDS = {
    "email": "e-?mail|mailto|contact|write|reach|from|to|cc",
    "ip": "ip|ipv[46]|address|host|server|client|login|connect[a-z]*|from",
    "card": "card|visa|mastercard|amex|credit|debit|pay[a-z]*|paid|charged?",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|dial|text|whatsapp|contact|reach",
    "ssn": "ssn|social|security|taxpayer",
}
_NON_PII_KEYWORDS = (
    "version|release|build|firmware|install|section|order|invoice|serial|tracking|isbn|sku|part|item|ticket|"
    "ref|reference|timestamp|total|population|mac|commit"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether a string has 13 to 19 digits and passes the Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(number: Column) -> Column:
        reversed_digits = F.split(F.reverse(number), "")
        luhn_sum = spans.array_sum(F.transform(reversed_digits, weight_digit))
        return F.when(F.length(number).between(13, 19), luhn_sum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _if_contains_digits(text: Column, matches: Column) -> Column:
    return F.when(text.rlike("[0-9]"), matches).otherwise(F.array())


def base_spans(text: Column) -> Column:
    """Find well-formed emails and IPs, Luhn-valid cards and international phone numbers, sorted by kind, then start."""
    numeric_spans = F.concat(
        spans.find_spans(text, "ip", _IP_PATTERN, _has_valid_octets),
        spans.find_spans(text, "card", _CARD_PATTERN, passes_luhn),
        spans.find_spans(
            text,
            "phone",
            _PHONE_PATTERN,
            lambda value: F.length(_extract_digits(value)).between(9, 15),
        ),
    )
    return F.concat(
        spans.if_contains_any(
            text, ["@"], spans.find_spans(text, "email", _EMAIL_PATTERN)
        ),
        _if_contains_digits(text, numeric_spans),
    )


def find_candidates(text: Column) -> Column:
    """Find candidate PII spans. Spans from different patterns may overlap."""
    email_spans, *numeric_spans = (
        spans.find_spans(text, kind, pattern) for kind, pattern in _CANDIDATE_GENERATORS
    )
    email_spans = spans.if_contains_any(text, ["@", "t]", "t)", " dot "], email_spans)
    return F.concat(email_spans, _if_contains_digits(text, F.concat(*numeric_spans)))


def _build_features(
    kind: Column, value: Column, left_context: Column, right_context: Column
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(rf"(?i)\b(?:{keywords})\b[^0-9\n]*\z")

    return {
        **{f"is_{name}": kind == name for name in KINDS},
        "digits": count_matches("[0-9]"),
        "digit_groups": count_matches("[0-9]+"),
        "dots": count_matches(r"\.|\bdot\b"),
        "colons": count_matches(":"),
        "luhn": passes_luhn(value),
        "byte_parts": _has_valid_octets(value),
        "small_parts": ~value.rlike("[0-9A-Fa-f]{3}"),
        "dial_marks": value.rlike(r"^(?:\+|\([0-9]{2,4}\)|0[0-9]{1,4}[ -][0-9]{3})"),
        "phone_groups": value.rlike(r"[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}\z"),
        "ssn_groups": value.rlike(r"^[0-9]{3}\W[0-9]{2}\W[0-9]{4}\z"),
        "date_like": value.rlike(r"^\(?(?:19|20)[0-9]{2}\W|\W(?:19|20)[0-9]{2}\z"),
        "word_ending": value.rlike(r"\W[A-Za-z]{2,6}\z"),
        "file_ending": value.rlike(r"(?i)\.(?:png|jpe?g|gif|svg|webp|js|css|html?)\z"),
        "plain_words": value.contains(" at ") & ~value.rlike(r"\bdot\b"),
        "own_cue": F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _PII_KEYWORDS.items()
            )
        ),
        "other_cue": is_preceded_by(_NON_PII_KEYWORDS),
        "joined_before": left_context.rlike(r"(?:[0-9][ .,:/-]?|[A-Za-z#$€£/_])\z"),
        "joined_after": right_context.rlike(r"^(?:[ .,:/-]?[0-9]|[A-Za-z@_])"),
        "unit_after": right_context.rlike(
            r"(?i)^ ?(?:%|€|(?:usd|eur|km|kg|ms|bytes|people|units)\b)"
        ),
    }


def featurize_candidates(text: Column, candidates: Column) -> Column:
    """Return each candidate as a ``span`` with numeric ``features`` describing its format and surrounding context."""

    def featurize_spans(
        candidate_spans: Column, get_excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        def extract_context(span: Column) -> Column:
            start, end = span["start"], span["end"]
            left_context = get_excerpt(
                F.greatest(start - CONTEXT_CHARACTERS, F.lit(0)), start
            ).alias("before")
            right_context = get_excerpt(end, end + CONTEXT_CHARACTERS).alias("after")
            return F.struct(
                span.alias("span"),
                get_excerpt(start, end).alias("value"),
                left_context,
                right_context,
            )

        def extract_features(context: Column) -> Column:
            features = _build_features(
                context["span"]["kind"],
                context["value"],
                context["before"],
                context["after"],
            ).values()
            feature_array = F.array(*(feature.cast("double") for feature in features))
            return F.struct(
                context["span"].alias("span"), feature_array.alias("features")
            )

        return F.transform(
            F.transform(candidate_spans, extract_context), extract_features
        )

    def featurize_if_nonempty(candidate_spans: Column) -> Column:
        featurized = spans.with_excerpts(
            text, lambda get_excerpt: featurize_spans(candidate_spans, get_excerpt)
        )
        return F.when(F.size(candidate_spans) > 0, featurized).otherwise(F.array())

    return let(candidates, featurize_if_nonempty)
