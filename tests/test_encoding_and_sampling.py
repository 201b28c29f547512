from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sigwatch.operators.encoding import (
    build_input_exprs,
    apply_category_maps,
    build_category_maps,
    get_feature_columns,
)
from sigwatch.operators.sampling import (
    fold_quotas,
    build_fold_expr,
    split_quotas,
    build_split_expr,
)
from sigwatch.plans.inputs import (
    fit_category_maps,
    stratified_folds,
    stratified_split,
    training_matrix,
)
from tests.outputs import read_json

class_sizes = st.dictionaries(
    st.sampled_from([0, 1]), st.integers(1, 10**13), min_size=1
)


def test_categories_are_encoded_in_code_point_order_and_unseen_values_map_to_zero(
    spark,
):
    categories = ["ch2", "ch10", "0", "Ch1", "🛰", "ｚ", "ch2"]
    train_df = spark.createDataFrame(
        list(enumerate(categories)), "row_id bigint, channel string"
    )
    maps = build_category_maps(train_df)
    assert [row.category for row in maps.orderBy("code").collect()] == [
        "0",
        "Ch1",
        "ch10",
        "ch2",
        "ｚ",
        "🛰",
    ]

    test_df = spark.createDataFrame(
        [(0, "ch2"), (1, "ch2 "), (2, "🛰")], train_df.schema
    )
    assert sorted(
        apply_category_maps(test_df, maps, ["channel", "absent"]).collect()
    ) == [(0, 3), (1, 0), (2, 5)]


def test_category_maps_are_empty_without_string_columns(spark):
    assert build_category_maps(spark.range(3)).isEmpty()


def test_inputs_are_cast_to_float32_in_feature_order(spark):
    df = spark.createDataFrame(
        [(3, 9, 21000000.7, 5.0)], "c int, x int, a double, tow double"
    )
    assert get_feature_columns(df) == ["c", "x", "a"]
    input_exprs = build_input_exprs(["a", "b", "C", "c"], dict(df.dtypes))
    assert df.selectExpr(*input_exprs).first() == (21000000.0, 0.0, 0.0, 3.0)


def test_feature_names_are_saved_in_matrix_column_order(spark, tiny_dir, tmp_path):
    matrix = training_matrix(spark, tiny_dir, str(tmp_path))
    assert read_json(spark, tmp_path, "feature_names.json") == matrix.columns[1:-1]
    assert len(matrix.columns) == 33


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ({0: 60, 1: 10}, [12, 2]),
        ({0: 8085, 1: 1304}, [1617, 261]),
        ({0: 2, 1: 2}, [1, 0]),
        ({0: 1, 1: 2}, [0, 1]),
    ],
)
def test_validation_quotas_use_largest_remainder_method(sizes, held_out):
    assert [split_quotas(sizes)[label][0] for label in (0, 1)] == held_out


@given(class_sizes)
def test_validation_size_is_20_percent_rounded_up(sizes):
    quotas = split_quotas(sizes)
    assert sum(held_out for held_out, _ in quotas.values()) == -(
        -sum(sizes.values()) // 5
    )
    assert all(
        min(quotas[label]) >= 0 and sum(quotas[label]) == size
        for label, size in sizes.items()
    )


@given(class_sizes, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one_per_class_and_overall(sizes, n_folds):
    quotas = fold_quotas(sizes, n_folds)
    assert {label: sum(quota) for label, quota in quotas.items()} == sizes
    for counts in (*quotas.values(), [sum(fold) for fold in zip(*quotas.values())]):
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("n_rows", [0, 1, 9, 3000])
def test_fold_assignment_meets_quotas_regardless_of_partitioning(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id * id - 40 AS row_id", "int(id % 7 = 0) AS spoofed"
    )
    fold_expr = build_fold_expr(df)
    assert fold_expr == build_fold_expr(
        df.repartition(7, "spoofed").sortWithinPartitions("row_id", ascending=False)
    )
    fold_counts = Counter(df.selectExpr("spoofed", fold_expr).collect())
    quotas = fold_quotas(Counter(label for label, _ in fold_counts.elements()))
    assert {
        label: [fold_counts[label, fold] for fold in range(5)] for label in quotas
    } == quotas


def test_split_is_uniform_over_row_ids_and_depends_on_seed(spark):
    df = spark.range(20_000).selectExpr("id AS row_id", "int(id % 7 = 0) AS spoofed")
    validation_dfs = (
        df.where(f"{build_split_expr(df, seed=seed)} = 'validation'")
        for seed in (42, 43)
    )
    first_ids, second_ids = (
        {row.row_id for row in subset.collect()} for subset in validation_dfs
    )
    tolerance = 4 * math.sqrt(2000 * 0.2 * 0.8)
    for bucket_fn in (lambda row_id: row_id // 2000, lambda row_id: row_id % 10):
        assert all(
            abs(count - 400) < tolerance
            for count in Counter(map(bucket_fn, first_ids)).values()
        )
    assert len(first_ids & second_ids) == pytest.approx(800, rel=0.15)
