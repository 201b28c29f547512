"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "twice the same",
    "twice the same",
    "ends in spaces  ",
    "  it's   they'RE\n\n\tdone... 12345 x\u00a0\u00a0 \u2003y \u3000 \x1c z\x85",
    "ÉTÉ été e\u0301te\u0301 \u0301 İstanbul ΟΔΟΣ straße µ ÿ",
    "漢字かな交じり文 😀👩‍👩‍👧 \ufeff\x00 ends <|endoftext|> here",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "re", "ing", "st", "ly"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **columns})).repartition(3)


def embeddings(
    spark: SparkSession, rows: Sequence[tuple[int | None, Sequence | None]]
) -> DataFrame:
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("mine")))


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
