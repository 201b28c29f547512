"""Encode a feature table as numeric model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import quoted
from sigwatch.functions.numbers import zero_if_missing, parse_number
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.series import Series
from sigwatch.schema import NON_INPUTS
from sigwatch.sources.scratch import checkpoint

CATEGORY_SCHEMA = "column_name string, category string, code int"
# Category values can be kilobytes long, so they use fewer range boundaries than numeric columns.
MAX_CATEGORY_BLOCKS = 1024


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names in schema order, excluding identifier, time and label columns."""
    return [name for name in df.columns if name not in NON_INPUTS]


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string-typed feature columns."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in NON_INPUTS
    ]


def category_counts(df: DataFrame) -> DataFrame:
    """Count rows per ``column_name`` and ``category`` across all categorical features."""
    columns = get_categorical_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, category string, n_rows bigint"
        )
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "category"
    )
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def build_category_maps(df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical feature's distinct values, in code point order."""
    counts_df = checkpoint(category_counts(df))
    categories = Series.of(
        counts_df, ["column_name"], ["category"], max_blocks=MAX_CATEGORY_BLOCKS
    )
    ranked_df = categories.with_running_sums(rank="1").rows
    return checkpoint(
        ranked_df.selectExpr("column_name", "category", "int(rank - 1) AS code")
    )


def apply_category_maps(
    df: DataFrame, maps_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace category values with their codes. Unseen categories map to 0, and missing columns are skipped."""
    encoded_df = df
    for name in columns:
        if name in df.columns:
            codes_df = maps_df.where(F.col("column_name") == name).selectExpr(
                "category AS _category", "code AS _code"
            )
            keyed_df = encoded_df.withColumn(
                "_category", F.col(quoted(name)).cast("string")
            )
            encoded_df = join_lookup(keyed_df, codes_df, ["_category"]).withColumn(
                name, F.expr("coalesce(_code, 0)")
            )
            encoded_df = encoded_df.drop("_category", "_code")
    return encoded_df


def build_input_exprs(
    feature_names: Sequence[str | None], dtypes: Mapping[str, str]
) -> list[str]:
    """Build one 32-bit float SQL expression per feature, in the given order, using 0 for missing features.

    ``dtypes`` maps each available column to its type. Strings are parsed like measurements; invalid values become 0.
    Downcast only after computing the features: a 32-bit float has a resolution of 2 m at a range of 2e7 m.
    """
    numeric_exprs = {
        name: (
            zero_if_missing(parse_number(quoted(name)))
            if dtype == "string"
            else quoted(name)
        )
        for name, dtype in dtypes.items()
    }
    return [f"float({numeric_exprs.get(name, 0)})" for name in feature_names]


def build_input_matrix(
    df: DataFrame, maps_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Select ``row_id``, every feature as a 32-bit float, and any extra SQL expressions."""
    names = get_feature_columns(df)
    encoded_df = apply_category_maps(df, maps_df, get_categorical_columns(df))
    exprs = [
        f"{sql} AS {quoted(name)}"
        for name, sql in zip(names, build_input_exprs(names, dict(encoded_df.dtypes)))
    ]
    return encoded_df.selectExpr("row_id", *exprs, *extra_exprs)


def build_inputs_per_model(
    df: DataFrame,
    manifests: Mapping[int, Sequence[str | None]],
    maps_df: DataFrame,
    passthrough_cols: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Encode every row with each model's feature list and category codes (``maps_df`` has a ``model_id`` column).

    Each category lookup is shared by all models, so the rows are not scanned and joined again per model.
    ``passthrough_cols`` are preserved in the output, and the last of them should uniquely identify a row.
    """
    if not manifests:
        return df.selectExpr(
            "0L AS model_id", *passthrough_cols, "array(0f) AS inputs"
        ).limit(0)
    categorical_cols = get_categorical_columns(df)
    dtypes = dict(df.dtypes)
    codes_df = checkpoint(
        maps_df.where(F.col("model_id").isin(list(manifests)))
        .groupBy("column_name", "category")
        .agg(
            *(
                F.expr(f"max(if(model_id = {model_id}, code, NULL))").alias(
                    str(model_id)
                )
                for model_id in manifests
            )
        )
    )
    for i, name in enumerate(categorical_cols):
        aliases = [
            F.col(quoted(str(model_id))).alias(f"_code_{i}_{model_id}")
            for model_id in manifests
        ]
        lookup_df = codes_df.where(F.col("column_name") == name).select(
            F.col("category").alias("_category"), *aliases
        )
        keyed_df = df.withColumn("_category", F.col(quoted(name)))
        df = join_lookup(
            keyed_df, lookup_df, ["_category"], spread_by=passthrough_cols[-1]
        ).drop("_category")

    def build_struct(model_id: int) -> str:
        code_exprs = {
            name: f"float(coalesce(`_code_{i}_{model_id}`, 0))"
            for i, name in enumerate(categorical_cols)
        }
        numeric_exprs = build_input_exprs(manifests[model_id], dtypes)
        values = ", ".join(
            code_exprs.get(name, sql)
            for name, sql in zip(manifests[model_id], numeric_exprs)
        )
        return f"struct({model_id}L AS model_id, CAST(array({values}) AS array<float>) AS inputs)"

    per_model_df = df.selectExpr(
        *passthrough_cols, f"inline(array({', '.join(map(build_struct, manifests))}))"
    )
    return per_model_df.select("model_id", *passthrough_cols, "inputs")
