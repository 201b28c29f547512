"""A battery of tests, in built-in functions, of whether a token could be random data in some text encoding."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigwatch.llm.spans import let, array_sum

# The alphabets of common encodings, smallest first. All have an even number of symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "_-",
}
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")


def infer_encoding(token: Column) -> Column:
    """The encoding with the smallest alphabet that holds every symbol of the token, or null."""
    return F.coalesce(
        *(
            F.when(~token.rlike(f"[^{alphabet}]"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def normal_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, within 0.3% of itself (Borjesson and Sundberg, 1979)."""

    def tail(x: Column) -> Column:
        beyond = (
            F.exp(x * x / -2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.abs((x < 0).cast("double") - beyond)

    return let(z, tail)


def chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The upper tail of the chi-squared distribution, by the cube-root transformation of Wilson and Hilferty."""
    return normal_tail(
        let(
            freedom,
            lambda df: (F.cbrt(statistic / df) - 1 + 2 / (9 * df))
            / F.sqrt(2 / (9 * df)),
        )
    )


def _chi_squared_test(
    token: Column, alphabet: Column, observed: Column, widths: Column
) -> Column:
    """A chi-squared test of the token's counts in cells that cover ``widths`` symbols of the alphabet each."""

    def statistic(per_symbol: Column) -> Column:
        def term(count: Column, width: Column) -> Column:
            return F.when(
                width > 0, F.pow(count - per_symbol * width, 2) / (per_symbol * width)
            ).otherwise(0.0)

        return array_sum(F.zip_with(observed, widths, term))

    freedom = F.size(F.array_remove(widths, 0)) - 1
    return chi_squared_tail(
        let(F.length(token) / F.length(alphabet), statistic), freedom
    )


def symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """The p-value of every symbol being equally likely."""
    size = F.octet_length(token)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: size - F.octet_length(F.replace(token, symbol)),
    )
    return _chi_squared_test(
        token, alphabet, counts, F.array_repeat(F.lit(1), F.length(alphabet))
    )


def class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """The same test on digits, capitals, small letters and marks, which has power where a token is short."""

    def counts(text: Column) -> Column:
        return F.array(
            *(F.regexp_count(text, F.lit(members)) for members in _SYMBOL_CLASSES)
        )

    return _chi_squared_test(token, alphabet, counts(token), counts(alphabet))


def lag1_products(token: Column, alphabet: Column) -> Column:
    """For each two neighbouring symbols, the product of their standard scores by place in the alphabet."""
    size = F.octet_length(alphabet)
    middle = (size + 1) / 2
    spread = F.sqrt((size * size - 1) / 12)
    scores = F.transform(
        F.split(token, ""), lambda symbol: (F.instr(alphabet, symbol) - middle) / spread
    )
    return let(
        scores,
        lambda own: F.transform(
            F.slice(own, 2, F.size(own)), lambda score, at: score * own[at]
        ),
    )


def runs_p_value(products: Column) -> Column:
    """The p-value of the number of runs in the lower and upper half of the alphabet. A negative product ends a run."""
    return 2 * normal_tail(
        F.abs(array_sum(F.transform(products, lambda one: F.signum(one))))
        / F.sqrt(F.size(products))
    )


def serial_correlation_p_value(products: Column) -> Column:
    """The p-value of neighbouring symbols being uncorrelated."""
    return 2 * normal_tail(F.abs(array_sum(products)) / F.sqrt(F.size(products)))


def combined_p_value(token: Column, encoding: Column) -> Column:
    """The chance that random data of this length and encoding looks as regular as the token, by Fisher's method.

    The runs and the correlation test see much the same, so they enter as one, with Bonferroni's correction.
    """

    def surprise(alphabet: Column) -> Column:
        order = let(
            lag1_products(token, alphabet),
            lambda own: 2 * F.least(runs_p_value(own), serial_correlation_p_value(own)),
        )
        product = (
            symbol_uniformity_p_value(token, alphabet)
            * class_uniformity_p_value(token, alphabet)
            * F.least(order, F.lit(1.0))
        )
        return -F.log(F.greatest(product, F.lit(1e-300)))

    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    combined = let(
        let(alphabets[encoding], surprise), lambda x: F.exp(-x) * (1 + x + x * x / 2)
    )
    return F.when(encoding.isNotNull(), combined)
