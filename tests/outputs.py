"""Helpers for reading job outputs without Spark's readers."""

from __future__ import annotations

import csv
import json
from pathlib import Path

from pyspark.sql import SparkSession

from sigwatch.sources.versions import latest_version


def current_folder(spark: SparkSession, root: Path | str) -> Path:
    return Path(latest_version(spark, str(root)).path)


def read_json(spark: SparkSession, root: Path | str, name: str) -> object:
    return json.loads((current_folder(spark, root) / name).read_text())


def read_csv_records(spark: SparkSession, root: Path | str) -> list[dict[str, str]]:
    """Read records from the latest output version's CSV part files, in filename order."""
    records = []
    for part_file in sorted(current_folder(spark, root).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def write_csv_records(path: Path, records: list[dict], headers: dict[str, str]) -> str:
    """Write records to CSV, using `headers` to select columns and map them to header names."""
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator="\n").writerows(
            [
                headers.values(),
                *([record[name] for name in headers] for record in records),
            ]
        )
    return str(path)
