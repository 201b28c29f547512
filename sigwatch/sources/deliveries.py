"""Parse deliveries: CSV files with varying headers, loaded as rows of ``file_id``, ``line_no`` and ``line_text``.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. This module parses each file
with its own header and quarantines malformed lines instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.functions.expressions import (
    add_pushdown_barrier,
    derive,
    to_aliased_columns,
)
from sigwatch.functions.numbers import zero_if_missing, parse_number
from sigwatch.functions.signal import IS_VALID
from sigwatch.operators.lookup import join_lookup
from sigwatch.schema import MEASUREMENTS, REQUIRED_HEADERS
from sigwatch.sources.csv_files import split_fields, unquote, with_file_position
from sigwatch.sources.scratch import checkpoint

HEADERS = ("channel", *REQUIRED_HEADERS, "lock_state", "spoofed")
COLUMNS = tuple(header.lower() for header in HEADERS)

# Headers of the time columns, which are never model inputs.
CLOCK_HEADERS = ("time", "RX_time", "TOW")
# Missing-value tokens written by spreadsheets, databases and C runtimes.
MISSING_VALUE_TOKENS = (
    *(
        "",
        "N/A",
        "n/a",
        "NA",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "NULL",
        "null",
        "None",
    ),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
_IS_MALFORMED = "(fields IS NULL OR size(fields) > n_names)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as numbered lines. ``file_id`` is a hash of ``file_name``; large files are read in parallel."""
    raw_df = derive(
        spark.read.text(path, lineSep="\n"), file_name="_metadata.file_path"
    )
    numbered_df = with_file_position(raw_df, "place", per=["file_name"])
    return numbered_df.selectExpr(
        "xxhash64(file_name) AS file_id",
        "place + 1 AS line_no",
        "value AS line_text",
        "file_name",
    )


@dataclass(frozen=True)
class Delivery:
    """A parsed delivery of CSV files.

    ``files`` has each file's validation result: ``accepted``, ``missing_columns`` and ``has_label``.
    ``lines`` has the deduplicated, non-empty data lines, with ``accepted``, ``is_bad`` and the typed ``COLUMNS``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(
        cls, raw_df: DataFrame, extra_numeric_columns: Mapping[str, str] | None = None
    ) -> Delivery:
        """Parse each file, using the line with the lowest ``line_no`` as its header.

        ``extra_numeric_columns`` maps additional headers to output column names; they are parsed like measurements.
        """
        extra_numeric_columns = extra_numeric_columns or {}
        headers_df, lines_df = _parse_lines(raw_df, [*HEADERS, *extra_numeric_columns])
        file_status_df = headers_df.select(
            "file_id", "accepted", "missing_columns", "has_label"
        )
        return cls(
            file_status_df, _cast_fields(lines_df, list(extra_numeric_columns.values()))
        )

    def observations(self) -> DataFrame:
        """Return the well-formed rows of accepted files, including those without a valid signal."""
        return self.lines.where("accepted AND NOT is_bad").drop(
            "line_text", "accepted", "is_bad"
        )

    def quarantine(self) -> DataFrame:
        """Return the lines of accepted files that have invalid quoting or more fields than the header."""
        return self.lines.where("accepted AND is_bad").select(
            "file_id", "line_no", "line_text"
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected files and the required columns each is missing."""
        return self.files.where("NOT accepted").select("file_id", "missing_columns")

    def report(self) -> DataFrame:
        """Return each file's status and line count, plus malformed, no-signal and valid counts if it is accepted."""
        conditions = {
            "n_bad": "is_bad",
            "n_dead": f"NOT is_bad AND NOT {IS_VALID}",
            "n_valid": f"NOT is_bad AND {IS_VALID}",
        }
        count_exprs = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
        counts_df = self.lines.groupBy("file_id").agg(
            *to_aliased_columns(n_lines="count(*)", **count_exprs)
        )
        return derive(
            self.files.join(counts_df, "file_id", "left"),
            n_lines="coalesce(n_lines, 0)",
            **{name: f"if(accepted, coalesce({name}, 0), NULL)" for name in conditions},
        )


def infer_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each column of every well-formed header: value counts, inferred type and role in training.

    Inference uses all well-formed data lines, including those in rejected files. Missing values never count as text.
    """
    headers_df, lines_df = _parse_lines(raw_df, HEADERS)
    padded_expr = "concat(fields, array_repeat('', n_names - size(fields)))"
    cells_df = lines_df.where(f"NOT {_IS_MALFORMED}").selectExpr(
        "file_id", f"posexplode({padded_expr}) AS (column_pos, field)"
    )
    type_expr = f"if({parse_number('value')} IS NULL, 'text', 'number')"
    cells_df = derive(cells_df, value=unquote("field"))
    cells_df = derive(
        cells_df, kind=f"if(value IN {MISSING_VALUE_TOKENS}, 'missing', {type_expr})"
    )
    count_exprs = {
        f"n_{kind}": f"count_if(kind = '{kind}')"
        for kind in ("missing", "number", "text")
    }
    counts_df = cells_df.groupBy("file_id", "column_pos").agg(
        *to_aliased_columns(**count_exprs)
    )

    columns_df = headers_df.selectExpr(
        "file_id", "posexplode(names) AS (column_pos, column_name)"
    )
    measurement_headers = tuple(
        header for header in REQUIRED_HEADERS if header.lower() in MEASUREMENTS
    )
    return derive(
        columns_df.join(counts_df, ["file_id", "column_pos"], "left").fillna(
            0, list(count_exprs)
        ),
        inferred_type="CASE WHEN n_text > 0 THEN 'text' WHEN n_number > 0 THEN 'number' ELSE 'empty' END",
        model_role=f"""CASE WHEN column_name = 'spoofed' THEN 'label'
            WHEN column_name IN {CLOCK_HEADERS} THEN 'excluded'
            WHEN column_name IN {measurement_headers} OR n_text = 0 THEN 'numeric' ELSE 'category' END""",
    )


def _parse_lines(
    raw_df: DataFrame, selected_headers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return per-file header metadata, and the distinct non-empty data lines with that metadata and ``fields``."""
    strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    raw_df = raw_df.selectExpr("file_id", "line_no", f"{strip_cr_expr} AS line_text")
    headers_df = checkpoint(_parse_headers(raw_df, selected_headers))
    non_empty_df = raw_df.where("line_text <> ''").distinct()
    lines_df = join_lookup(
        non_empty_df, headers_df.drop("names"), ["file_id"], "inner", "line_no"
    ).where("line_no > header_no")
    return headers_df, add_pushdown_barrier(
        derive(lines_df, fields=split_fields("line_text")), "fields"
    )


def _parse_headers(raw_df: DataFrame, selected_headers: Sequence[str]) -> DataFrame:
    """Validate each file's header, ignoring any byte-order mark, and find the index of each selected column."""
    headers_df = raw_df.groupBy("file_id").agg(
        *to_aliased_columns(
            header_no="min(line_no)",
            header=r"regexp_replace(min_by(line_text, line_no), r'\A\x{FEFF}', '')",
        )
    )
    names_expr = f"transform(coalesce({split_fields('header')}, array()), name -> {unquote('name')})"
    missing_expr = f"array_except(array{REQUIRED_HEADERS}, names)"
    headers_df = derive(headers_df, names=names_expr).withColumn(
        "wanted", F.lit(list(selected_headers))
    )
    return headers_df.selectExpr(
        "file_id",
        "header_no",
        "names",
        "size(names) AS n_names",
        "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        f"size({missing_expr}) = 0 AS accepted",
        f"array_join({missing_expr}, ',') AS missing_columns",
        "array_contains(names, 'spoofed') AS has_label",
    )


def _cast_fields(
    lines_df: DataFrame, extra_numeric_columns: Sequence[str]
) -> DataFrame:
    def parse_unsigned_int(name: str, data_type: str) -> str:
        return rf"if({name} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({name} AS {data_type}), NULL)"

    columns = [*COLUMNS, *extra_numeric_columns]
    extracted_df = derive(
        lines_df,
        **{name: f"get(fields, places[{index}])" for index, name in enumerate(columns)},
    )
    return derive(
        derive(extracted_df, **{name: unquote(name) for name in columns}),
        is_bad=_IS_MALFORMED,
        channel="nullif(channel, '')",
        lock_state="nullif(lock_state, '')",
        prn=parse_unsigned_int("prn", "bigint"),
        spoofed=parse_unsigned_int("spoofed", "int"),
        **{
            name: zero_if_missing(parse_number(name))
            for name in (*MEASUREMENTS, *extra_numeric_columns)
        },
    ).selectExpr(
        "file_id",
        "line_no",
        "if(is_bad, line_text, NULL) AS line_text",
        "accepted",
        "is_bad",
        *columns,
    )
