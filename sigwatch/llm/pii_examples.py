"""Synthetic training data for the PII model, for users who have no annotated corpus.

Real PII should not be stored in a training set. Each text contains one synthetic value, either PII or a hard negative,
in a random context. Custom annotated texts can supplement or replace these examples.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.llm import spans
from sigwatch.llm.pii_candidates import passes_luhn

# Template placeholders and the alphabets they sample from. In addition, B is a byte value and L is a Luhn check digit.
_TEMPLATE_ALPHABETS = {
    "D": digits,
    "N": digits[2:],
    "S": digits[:3],
    "H": digits + "abcdef",
    "X": ascii_lowercase,
}

_EMAIL_PREFIXES = ("Email: ", "contact ", "write to ", "From: ")
_IP_PREFIXES = ("IP ", "login from ", "client address: ", "connected to server ")
_CARD_PREFIXES = ("card number ", "Visa ", "paid with ", "Credit card: ")
_PHONE_PREFIXES = (
    "call ",
    "Tel: ",
    "phone number is ",
    "Fax ",
    "mobile: ",
    "reach me on ",
)
_SSN_PREFIXES = ("SSN: ", "social security number ", "taxpayer id ")
_VERSION_PREFIXES = ("version ", "release ", "build ", "firmware ", "v", "see section ")
_ORDER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "serial number ",
    "tracking: ",
    "ticket #",
    "SKU ",
    "part ",
    "ref ",
)
_EMPTY_PREFIXES = ("",) * 4

# Each entry holds the PII kind (empty for a hard negative), its templates, and the prefixes that may precede the value.
_TEMPLATE_GROUPS = (
    (
        "email",
        ("XXXXX.XXXX@XXXXXX.com", "XXXDD@XXXXD.XXXXX.org", "XXXXXX @ XXXXX.de"),
        _EMAIL_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "email",
        ("XXXX [at] XXXXX [dot] com", "XXXXXD(at)XXXX.net", "XXXXX at XXXXXX dot edu"),
        _EMAIL_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "",
        (
            "XXXX@Nx.png",
            "XXXXX@N.D.DD",
            "XXXXXX at XXXXXX.com",
            "XXXX at XXX.DD",
            "XXX @ ND.DD",
        ),
        _EMAIL_PREFIXES + _EMPTY_PREFIXES,
    ),
    ("ip", ("B.B.B.B", "1DD.B.B.B", "B[.]B[.]B[.]B"), _IP_PREFIXES + _EMPTY_PREFIXES),
    (
        "ip",
        (
            "2HHH:HHH::HHHH:H",
            "2HHH:HHHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
            "fe80::HHH:HHHH:HHHH:HHHH",
        ),
        _IP_PREFIXES + _EMPTY_PREFIXES,
    ),
    ("", ("N.D.D.D", "ND.D.B.DD", "N.DD.NDD.NDD"), _VERSION_PREFIXES),
    (
        "",
        ("SD:SD:SD", "HH:HH:HH:HH:HH:HH", "N:D:D", "N.4DD.DDD.DDD"),
        _IP_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "card",
        (
            "NDDDDDDDDDDDDDDL",
            "NDDD DDDD DDDD DDDL",
            "NDDD.DDDD.DDDD.DDDL",
            "3DDD-DDDDDD-DDDDL",
        ),
        _CARD_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "card",
        ("NDDDDDDDDDDDDDDD", "NDDD DDDD DDDD DDDD", "NDDD-DDDD-DDDD-DDDD"),
        _CARD_PREFIXES,
    ),
    (
        "",
        (
            "DDDDDDDDDDDDDDDD",
            "DDDD-DDDD-DDDD-DDDD",
            "DDDD DDDD DDDD DDDD",
            "DDDDDDDDDDDDDD",
        ),
        _ORDER_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "phone",
        (
            "(NDD) NDD-DDDD",
            "NDD-NDD-DDDD",
            "NDD.NDD.DDDD",
            "1-NDD-NDD-DDDD",
            "NDD NDD DDDD",
        ),
        _PHONE_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "phone",
        (
            "+1 (DDD) NDD-DDDD",
            "+ND DD DDDD DDDD",
            "+NDDDDDDDDDD",
            "0ND DDDD DDDD",
            "0NDD DDDDDDD",
        ),
        _PHONE_PREFIXES + _EMPTY_PREFIXES,
    ),
    (
        "phone",
        ("NDDDDDDDDD", "NDD-DDDD", "0N DD DD DD DD", "NDD DDD DDD"),
        _PHONE_PREFIXES,
    ),
    (
        "",
        ("NDDDDDDDDD", "NDD-DDDD", "NDDDDDDDD", "NDDDDDD", "97N-D-DDD-DDDDD-D"),
        _ORDER_PREFIXES + _EMPTY_PREFIXES,
    ),
    ("", ("NDD-NDD-DDDD", "NDD-DD-DDDD", "NDD DDD DDDD"), _ORDER_PREFIXES),
    (
        "",
        (
            "20SD-0N-SD",
            "SD.0N.19DD",
            "(19DD-20SD)",
            "ND DDD DDD",
            "N.DDDDDDDD",
            "ND DD DD DD",
        ),
        ("from ", *_EMPTY_PREFIXES),
    ),
    ("ssn", ("NDD-DD-DDDD", "SDD-DD-DDDD"), _SSN_PREFIXES + _EMPTY_PREFIXES),
    ("ssn", ("NDDDDDDDD", "NDD DD DDDD"), _SSN_PREFIXES),
)
_LEADING_CONTEXTS = (
    "",
    "Thanks.\n",
    "As noted, ",
    "und dann ",
    "it was sent to the ",
    "In 2019 we had ",
    "Note: ",
    "| ",
)
_TRAILING_CONTEXTS = (
    "",
    ".",
    ", and so on",
    " was listed.",
    "\nRegards",
    " | next",
    " et puis",
    "; 12 more",
)
# Formats that are recognisable even between other numbers, as in a table row or a log line.
_NUMERIC_CONTEXT_TEMPLATES = (
    (
        "phone",
        ("+1 (DDD) NDD-DDDD", "(NDD) NDD-DDDD", "NDD-NDD-DDDD"),
        ("", "", "4711 "),
    ),
    ("card", ("NDDDDDDDDDDDDDDL", "NDDD-DDDD-DDDD-DDDL"), ("", "", "17 ")),
)
_NUMERIC_TRAILING_CONTEXTS = (
    "",
    " 20260301120000",
    " 123456789012345678",
    " 2026030112",
)


def generate_examples(
    spark: SparkSession, num_rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` with ground-truth ``spans``."""

    def random_int(upper_bound: Column | int, *salts: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "id", *map(F.lit, salts)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(options: tuple[str, ...], salt: str) -> Column:
        return F.lit(list(options))[random_int(len(options), salt)]

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        substitutions = [
            F.when(
                symbol == placeholder,
                F.substring(
                    F.lit(alphabet), 1 + random_int(len(alphabet), position), 1
                ),
            )
            for placeholder, alphabet in _TEMPLATE_ALPHABETS.items()
        ]
        return F.coalesce(
            *substitutions,
            F.when(symbol == "B", random_int(256, position).cast("string")),
            symbol,
        )

    def with_check_digit(value: Column) -> Column:
        candidates = F.transform(
            F.lit(list(digits)), lambda digit: F.replace(value, F.lit("L"), digit)
        )
        return F.when(
            value.contains("L"),
            F.filter(candidates, lambda candidate: passes_luhn(candidate))[0],
        ).otherwise(value)

    def sample_group(kind: str, *options: tuple[str, ...]) -> Column:
        fields = (
            random_choice(choices, name).alias(name)
            for name, choices in zip(("format", "cue", "after"), options)
        )
        return F.struct(F.lit(kind).alias("kind"), *fields)

    samples = [
        sample_group(*group, _TRAILING_CONTEXTS) for group in _TEMPLATE_GROUPS
    ] + [
        sample_group(*group, _NUMERIC_TRAILING_CONTEXTS)
        for group in _NUMERIC_CONTEXT_TEMPLATES
    ]
    sampled_df = spark.range(num_rows, numPartitions=4).withColumn(
        "of", F.array(*samples)[random_int(len(samples), "family")]
    )
    parts_df = sampled_df.select(
        "of.kind",
        F.concat(random_choice(_LEADING_CONTEXTS, "opening"), "of.cue").alias("before"),
        spans.let(
            F.array_join(F.transform(F.split("of.format", ""), fill_placeholder), ""),
            with_check_digit,
        ).alias("value"),
        "of.after",
    )
    true_spans = F.array(
        spans.span(
            F.col("kind"), F.length("before"), F.length("before") + F.length("value")
        )
    )
    text = F.concat("before", "value", "after")
    return parts_df.select(
        text.alias("text"),
        F.filter(true_spans, lambda span: span["kind"] != "").alias("spans"),
    )
