"""SQL expressions for labels, predictions and confusion matrix metrics."""

from __future__ import annotations

from sigwatch.functions.numbers import ratio_or_zero

# The decision threshold used for submissions, regardless of the tuned threshold.
FIXED_THRESHOLD = 0.18
# Probabilities are clipped to this lower bound before taking the logarithm.
MIN_PROBABILITY = 1e-15

# Only a label of 1 means spoofed; any other value, including null, is authentic.
LABEL = "if(spoofed = 1, 1, 0)"
IS_VALID_PROBABILITY = "(p BETWEEN 0 AND 1)"
ROW_LOG_LOSS = f"(0 - ln(greatest(if(spoofed = 1, p, 1 - p), {MIN_PROBABILITY})))"

OUTCOMES = ("tn", "fp", "fn", "tp")


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def is_flagged(threshold: float = FIXED_THRESHOLD) -> str:
    """Check whether the score ``p`` is at or above the threshold."""
    return f"(p >= {float(threshold)!r}d)"


def confusion_counts(
    prediction: str, weight: str = "1L", suffix: str = ""
) -> dict[str, str]:
    """Build ``tn``, ``fp``, ``fn`` and ``tp`` aggregates for a boolean prediction against the 0/1 label ``spoofed``."""
    conditions = {
        "tn": f"spoofed = 0 AND NOT ({prediction})",
        "fp": f"spoofed = 0 AND ({prediction})",
        "fn": f"spoofed = 1 AND NOT ({prediction})",
        "tp": f"spoofed = 1 AND ({prediction})",
    }
    return {
        name + suffix: f"sum(if({condition}, {weight}, 0L))"
        for name, condition in conditions.items()
    }


def weighted_f1(suffix: str = "") -> str:
    """Compute the support-weighted F1 score of both classes from the four confusion counts.

    The terms share a common denominator and are divided once, so different counts with the same score produce
    identical doubles and tie-breaking rules apply to them.
    """
    tn, fp, fn, tp = (f"double({name}{suffix})" for name in OUTCOMES)
    spoofed_denominator = f"greatest(2 * {tp} + {fp} + {fn}, 1)"
    authentic_denominator = f"greatest(2 * {tn} + {fp} + {fn}, 1)"
    return ratio_or_zero(
        f"2 * (({tp} + {fn}) * {tp} * {authentic_denominator} + ({tn} + {fp}) * {tn} * {spoofed_denominator})",
        f"{spoofed_denominator} * {authentic_denominator} * ({tn} + {fp} + {fn} + {tp})",
    )
