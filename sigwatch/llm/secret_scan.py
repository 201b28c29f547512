"""Finding secrets by their known shapes and by their randomness, with built-in functions only.

Every long token is put through a battery of randomness tests for its inferred encoding. It counts as a secret unless
the battery shows it to be regular. What "shows" means is set by the Benjamini-Hochberg procedure over the whole corpus,
separately for each encoding and band of lengths, because the tests have far more power on long tokens. So, of the
tokens cleared in any such stratum, at most a chosen share is expected to be truly random.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm import randomness, spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
REDACTION_PLACEHOLDER = "[SECRET]"
FALSE_DISCOVERY_RATE = 0.01

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
# A run of encoded symbols is tested whole, and so are its long parts, since a key often follows a prefix or a path.
_TOKEN_PATTERN = spans.char_class(ascii_letters + digits + "+/_-") + "{20,}"
_TOKEN_PART_PATTERN = r"[A-Za-z0-9]{20,}"
# P-values are counted on a logarithmic grid with this many steps to a power of ten.
_STEPS = 16
_MAX_STEP = 16 * _STEPS


def _looks_encoded(token: Column) -> Column:
    """Plain words and plain numbers are no encodings: letters must mix with digits, or change case inside."""
    return (token.rlike("[0-9]") & token.rlike("[A-Za-z]")) | token.rlike("[a-z][A-Z]")


def _score_token(token: Column) -> Column:
    """A token's ``stratum``, and the last ``step`` of the grid that is not below its p-value."""

    def test(encoding: Column) -> Column:
        band = F.floor(2 * F.log2(F.length(token))).cast("string")
        step = F.least(
            F.floor(-_STEPS * F.log10(randomness.combined_p_value(token, encoding))),
            F.lit(_MAX_STEP),
        )
        return F.struct(
            F.concat(encoding, F.lit("/"), band).alias("stratum"), step.alias("step")
        )

    return spans.let(
        F.when(_looks_encoded(token), randomness.infer_encoding(token)), test
    )


def fit_cutoffs(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, text: str = "text"
) -> dict[str, int]:
    """For each stratum in which any token is cleared, the step of the grid from which on tokens are cleared.

    All tokens of all texts are counted. Only a histogram is shuffled, and there are a few hundred strata at most.
    """
    whole = docs.select(
        F.explode_outer(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)).alias(
            "whole"
        )
    )
    parts = F.filter(
        F.regexp_extract_all("whole", F.lit(_TOKEN_PART_PATTERN), 0),
        lambda part: part != F.col("whole"),
    )
    tested = F.transform(
        F.array_append(parts, F.col("whole")), lambda token: _score_token(token)
    )
    histogram = (
        whole.select(F.inline_outer(tested))
        .where("stratum IS NOT NULL")
        .groupBy("stratum", "step")
        .count()
    )
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("step"))) / F.sum("count").over(
        stratum
    )
    p_value = F.pow(10.0, -F.col("step") / _STEPS)
    significant = histogram.withColumn("share", share).where(
        p_value <= rate * F.col("share")
    )
    return dict(significant.groupBy("stratum").agg(F.min("step")).collect())


def _find_assignment_spans(text: Column) -> Column:
    """The spans of whole assignments of a value of six or more characters to a telling name."""
    found = spans.find_spans(
        text,
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    )
    return spans.if_contains_any(text, [":", "="], found)


def _find_long_token_spans(text: Column, cutoffs: Mapping[str, int]) -> Column:
    """The spans of access key ids, hex runs and whatever the battery does not clear, from one scan of the text."""
    limits = F.map_from_arrays(F.lit(["", *cutoffs]), F.lit([0, *cutoffs.values()]))

    def is_random(token: Column) -> Column:
        def uncleared(test: Column) -> Column:
            limit = F.coalesce(
                F.try_element_at(limits, test["stratum"]), F.lit(_MAX_STEP + 1)
            )
            return test["stratum"].isNotNull() & (test["step"] < limit)

        return spans.let(_score_token(token), uncleared)

    def within(token: Column) -> Column:
        def moved(part: Column) -> Column:
            return spans.span(
                part["kind"],
                token["start"] + part["start"],
                token["start"] + part["end"],
            )

        value = token["value"]
        whole = F.array(spans.span(F.lit("random"), F.lit(0), F.length(value)))
        parts = spans.if_contains_any(
            value,
            "+/_-",
            spans.find_spans(value, "random", _TOKEN_PART_PATTERN, is_random),
        )
        random = F.when(is_random(value), whole).otherwise(parts)
        shaped = spans.find_spans(
            value, "access", _ACCESS_KEY_PATTERN
        ), spans.find_spans(value, "hex", _HEX_PATTERN)
        return F.transform(F.concat(*shaped, random), moved)

    return F.flatten(F.transform(spans.find_matches(text, _TOKEN_PATTERN), within))


def scan(
    docs: DataFrame, cutoffs: Mapping[str, int] | None = None, text: str = "text"
) -> DataFrame:
    """Add ``spans``: the secrets in each whole text by start, then by kind in the order of ``KINDS``.

    The cutoffs are fitted to ``docs`` unless given. Null and empty texts have no spans. Repeated rows each get their
    result and each count towards the cutoffs. Spans of different kinds may overlap. An empty table stays empty, and a
    column named ``spans`` is replaced.
    """
    found = _find_secret_spans(docs, cutoffs, text)
    place = F.lit(list(KINDS))
    ordered = spans.sort_by(
        found, lambda one: F.array(one["start"], F.array_position(place, one["kind"]))
    )
    return docs.withColumn("spans", ordered)


def redact(
    docs: DataFrame, cutoffs: Mapping[str, int] | None = None, text: str = "text"
) -> DataFrame:
    """Replace every secret by ``MARK``. All rows stay, and texts without secrets, null ones too, are unchanged."""
    return docs.withColumn(
        text,
        spans.redact(
            F.col(text), _find_secret_spans(docs, cutoffs, text), REDACTION_PLACEHOLDER
        ),
    )


def _find_secret_spans(
    docs: DataFrame, cutoffs: Mapping[str, int] | None, text: str
) -> Column:
    cutoffs = fit_cutoffs(docs, text=text) if cutoffs is None else cutoffs
    return F.concat(
        _find_assignment_spans(F.col(text)),
        _find_long_token_spans(F.col(text), cutoffs),
    )
