"""End-to-end tests for the batch jobs, run through the CLI where possible."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
import pytest

from sigwatch.cli import main
from sigwatch.schema import REQUIRED_COLUMNS, REQUIRED_HEADERS
from sigwatch.sources.tables import read_table
from tests import made_up
from tests.outputs import read_csv_records, write_csv_records

HEADERS = {
    "row_id": "row_id",
    "time_index": "time",
    "channel": "channel",
    **dict(zip(REQUIRED_COLUMNS, REQUIRED_HEADERS)),
    "lock_state": "lock_state",
    "spoofed": "spoofed",
}
FAST_TRAINING_FLAGS = "--trials 2 --trial-trees 2 --final-trees 2 --bins 16".split()


def export_log_csv(data_dir, split, output_dir, exclude=()):
    records = (
        pq.read_table(f"{data_dir}/{split}_observations.parquet")
        .sort_by("row_id")
        .to_pylist()
    )
    headers = {
        name: header
        for name, header in HEADERS.items()
        if name in records[0] and name not in exclude
    }
    return write_csv_records(output_dir / f"{split}.csv", records, headers)


def run(*args):
    main([str(arg) for arg in args])


def test_missing_prn_preserves_numeric_order_of_other_satellites(spark, tmp_path):
    def write_split(split, labeled_prns):
        rows = [
            made_up.make_observation(n, prn=prn, ec=9 * label, spoofed=label)
            for n, (prn, label) in enumerate(labeled_prns)
        ]
        return write_csv_records(tmp_path / f"{split}.csv", rows, HEADERS)

    train_path = write_split("train", [(n % 3, n % 2) for n in range(60)])
    test_path = write_split("test", [("N/A", 1), (10, 0), (2, 1), (1, 0)])
    run(
        "submit",
        "--train",
        train_path,
        "--test",
        test_path,
        "--out",
        tmp_path,
        "--threshold",
        "tuned",
        *FAST_TRAINING_FLAGS,
    )
    assert [
        record["prn"] for record in read_csv_records(spark, tmp_path / "features/test")
    ] == ["1", "2", "10", "0"]
    assert [
        record["spoofed"] for record in read_csv_records(spark, tmp_path / "submission")
    ] == list("0101")


def test_rerun_replaces_features_and_file_order_breaks_ties(spark, tmp_path):
    headers = {name: header for name, header in HEADERS.items() if name != "row_id"}
    for pseudoranges in ([9, 8, 7, 6], [5, 1, 3]):
        rows = [
            made_up.make_observation(0, pseudorange_m=value) for value in pseudoranges
        ]
        run(
            "features",
            "--test",
            write_csv_records(tmp_path / "log.csv", rows, headers),
            "--out",
            tmp_path / "out",
        )
    records = read_csv_records(spark, tmp_path / "out/test")
    assert [record["pseudo_delta"] for record in records] == ["0.0", "-4.0", "2.0"]


def test_string_prns_are_categorical_and_sort_lexicographically(spark, tmp_path):
    def write_split(split, labeled_prns):
        rows = [
            made_up.make_observation(n, prn=prn, ec=9 * label, spoofed=label)
            for n, (prn, label) in enumerate(labeled_prns)
        ]
        return write_csv_records(tmp_path / f"{split}.csv", rows, HEADERS)

    train_path = write_split("train", [(f"G{n % 3}", n % 2) for n in range(60)])
    test_path = write_split(
        "test", [("R1", 1), (None, 0), ("G2", 0), ("G10", 1), ("G1", 0)]
    )
    run(
        "submit",
        "--train",
        train_path,
        "--test",
        test_path,
        "--out",
        tmp_path,
        "--format",
        "parquet",
        *FAST_TRAINING_FLAGS,
    )
    assert [
        record["spoofed"] for record in read_csv_records(spark, tmp_path / "submission")
    ] == list("01010")
