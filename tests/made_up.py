"""Test data generators for receiver logs and detector records. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from sigwatch.schema import (
    MEASUREMENTS,
    REQUIRED_HEADERS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "N/A",
    "1d",
    "0x1p3",
    "1_000",
    "4,5",
    "５",
    "7\n",
    "0",
    "-0",
    "\t5. ",
    "+.5E1",
]
INFINITIES = ["inf", "-Infinity", "+INF"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "0",
    " ch1",
    "Ch1",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "a\r\nb",
    "back\\",
    "#",
    "ｚ",
    "🛰",
    " ",
]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    -1.0,
    1.5,
    math.inf,
    0.0,
    1.0,
    0.18,
    0.29,
    0.57,
    0.6,
]


def make_observation(row_id: int, **overrides: object) -> dict:
    """Build a valid, non-spoofed log row with optional overrides. Measurements are converted to strings, as in raw logs."""
    row = dict(
        row_id=row_id,
        time_index=row_id,
        channel="ch0",
        prn=1,
        rx_time=100 + row_id,
        tow=99.75 + row_id,
    )
    row |= dict(
        carrier_doppler_hz=-100,
        pseudorange_m=2e7,
        carrier_phase=1,
        ec=6,
        lc=4,
        pc=10,
        pip=3,
        pqp=4,
        cn0=44,
    )
    row |= dict(lock_state="locked", spoofed=0) | overrides
    return row | {
        name: str(row[name]) for name in MEASUREMENTS if row[name] is not None
    }


def make_adversarial_log(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate a skewed log: about 50% of rows share a satellite and 20% a timestamp; exact 2 s and 5 s gaps are common."""
    rows, current_time = [], 7170.0
    for index in range(n_rows):
        current_time += rng.choices([0, 0.25, 2, 5, 70], [60, 36, 3, 1, 0.3])[0]
        prn = rng.choices(
            [7, 1, 2, 3, 0, None, 100 + index], [50, 15, 15, 10, 4, 5, 1]
        )[0]
        is_spoofed = index // 25 % 3 == 0
        time = rng.choices(
            [current_time, 7171.0, current_time - 3, -5, 604800], [74, 20, 4, 1, 1]
        )[0]
        row = make_observation(
            3 * index - 50,
            time_index=rng.choice([index, None]),
            channel=(
                rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else f"ch{index % 3}"
            ),
            prn=prn,
            rx_time=rng.choice([time, f"{time:.8e}"]),
            tow=time - 0.07 + rng.gauss(0, 3e-7),
            carrier_doppler_hz=round(rng.gauss(-5, 4), 2),
            pseudorange_m=20985472 + round(rng.gauss(0, 1), 3),
            carrier_phase=round(5 * time + rng.gauss(0, 0.4), 2),
            **{
                name: round(rng.gauss(50 + 9 * is_spoofed, 9), 1)
                for name in ("ec", "pc", "pip", "pqp")
            },
            lc=rng.choices([round(rng.gauss(50, 9), 1), "-0.000001"], [49, 1])[0],
            cn0=(
                41.1
                if prn == 2
                else round(42 + 3 * is_spoofed + rng.paretovariate(2), 1)
            ),
            lock_state=rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else "locked",
            spoofed=rng.choices([int(is_spoofed), None, 2, -1], [94, 3, 2, 1])[0],
        )
        for name in MEASUREMENTS:
            if rng.random() < 0.03:
                row[name] = rng.choice(INFINITIES if prn == 3 else EDGE_CASE_NUMBERS)
        if index // 10 % 12 == 5:
            row["cn0"] = "0"
        if index % 40 in (17, 18):
            row = rows[-1] | {"row_id": row["row_id"], "spoofed": row["spoofed"]}
        rows.append(row)
    rng.shuffle(rows)
    return rows


def make_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables, including duplicate rows in those that allow them."""
    rng = random.Random(seed)
    train = make_adversarial_log(rng, 700)
    ids = [row["row_id"] for row in train] + [10**12, 10**12 + 1]

    def sample_score() -> float | None:
        return (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.3
            else round(rng.random(), rng.choice([1, 4]))
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    updates = [
        row
        | dict(
            update_id=update_id,
            row_id=rng.choice(ids[-40:]),
            withdrawn=rng.choice([True, False, None]),
        )
        for update_id, row in enumerate(make_adversarial_log(rng, 80))
    ]
    times = [
        None,
        0.0,
        math.nan,
        604800.0,
        *(3590 + 0.5 * step for step in range(0, 120, 4)),
        3653.0,
        3656.5,
        3661.0,
    ]
    monitor_scores = [
        dict(
            row_id=row_id,
            model_id=model,
            prn=rng.choice([1, 2, 7, None]),
            rx_time=rng.choice(times),
            p=sample_score(),
        )
        for model, count in ((1, 600), (2, 300), (-3, 40), (9, 1))
        for row_id in rng.sample(ids, count)
    ]
    trial_scores = [
        dict(
            trial_id=trial,
            row_id=row_id,
            spoofed=rng.choice([0, 0, 1, None, 2]),
            p=sample_score(),
        )
        for trial, count in ((1, 200), (2, 9), (3, 30), (99, 5))
        for row_id in range(count)
    ]
    trial_scores += [
        dict(trial_id=4, row_id=0, spoofed=0, p=0.9),
        dict(trial_id=5, row_id=0, spoofed=1, p=math.nan),
    ]
    trial_scores += [
        dict(trial_id=trial, row_id=0, spoofed=1, p=0.4) for trial in (6, 7)
    ]
    return {
        "train_observations": train,
        "test_observations": make_adversarial_log(rng, 400)
        + [make_observation(5000, channel="new", lock_state="x" * 6000)],
        "observation_updates": add_duplicates(updates),
        "csv_lines": add_duplicates(_make_adversarial_lines(rng)),
        "monitor_scores": add_duplicates(monitor_scores),
        "trial_scores": add_duplicates(trial_scores),
        "tuning_trials": [
            dict(trial_id=trial, study_id=trial // 3, trial_no=-trial // 2)
            for trial in range(1, 12)
        ],
        "saved_models": [
            dict(
                model_id=1,
                threshold=0.29,
                feature_names=[
                    "lock_state",
                    "CN0",
                    None,
                    "row_id",
                    "channel",
                    "channel",
                ],
            ),
            dict(model_id=2, threshold=math.nan, feature_names=[]),
            dict(
                model_id=-3,
                threshold=None,
                feature_names=["correlator_ratio", "pseudorange_m", "spoofed", "prn"],
            ),
            dict(model_id=4, threshold=0.5, feature_names=["channel", "cn0_zscore"]),
        ],
        "saved_categories": [
            dict(
                model_id=model, column_name=column, category=category, code=code + model
            )
            for model, column in (
                (1, "channel"),
                (1, "lock_state"),
                (4, "channel"),
                (8, "channel"),
                (4, "prn"),
            )
            for code, category in enumerate(["0", "ch1", " ch1", "locked", "🛰", "7"])
        ],
        "saved_trees": _make_adversarial_trees(rng),
    }


def _make_adversarial_trees(rng: random.Random) -> list[dict]:
    """Generate trees with missing nodes, incomplete splits, unlisted features and thresholds equal to common values."""
    splits = {
        "lock_state": [1.0, 4.0],
        "channel": [1.0, 2.0],
        "CN0": [44.0, 46.5],
        "row_id": [400.0],
        "other": [0.0],
    }
    splits |= {
        "correlator_ratio": [1.0, math.inf],
        "pseudorange_m": [20985472.0],
        "prn": [2.0, 7.0, math.nan, None],
    }
    names = list(splits)
    nodes = []
    for model, split_features in (
        (1, names[:5]),
        (2, names),
        (-3, names[4:]),
        (8, names),
    ):
        for tree_no in range(6):
            for node_no in rng.sample(range(1, 16), 14) if tree_no else [1]:
                feature = (
                    rng.choice(split_features) if tree_no and node_no < 8 else None
                )
                split_value = rng.choice(splits.get(feature, [None, 1.0]))
                node_value = rng.randint(-70, 40) / 64
                node = dict(model_id=model, tree_no=tree_no, node_no=node_no)
                nodes.append(
                    node
                    | dict(
                        feature=feature, split_value=split_value, node_value=node_value
                    )
                )
    return nodes


def _make_adversarial_lines(rng: random.Random) -> list[dict]:
    def format_field(text: object) -> str:
        text = "" if text is None else str(text).replace("\n", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    default_headers = ["channel", *REQUIRED_HEADERS, "lock_state", "spoofed"]
    layouts = [
        default_headers,
        default_headers[::-1],
        [*REQUIRED_HEADERS, "CN0", "extra"],
        default_headers[:5],
        [name.lower() for name in default_headers],
    ]
    files = {}
    for file_id, headers in enumerate(layouts):
        lines = [
            "\N{BYTE ORDER MARK}" * (file_id % 2) + ",".join(map(format_field, headers))
        ]
        for row in make_adversarial_log(rng, 150 if file_id == 0 else 30):
            line = ",".join(
                format_field(row.get(name.lower(), "x")) for name in headers
            )
            variants = [
                line,
                line[: rng.randrange(len(line))],
                f"{line},",
                f'x"{line}',
                "",
                f"{line}\r",
            ]
            lines.append(rng.choices(variants, [80, 8, 3, 3, 3, 3])[0])
        files[file_id] = [line + "\r" * (file_id % 2) for line in lines]
    files |= {
        10: [",".join(default_headers)],
        11: [",".join(default_headers) + '"', "1,2"],
        12: ["", ",".join(default_headers)],
    }
    return [
        dict(file_id=file_id, line_no=2 * index - 3, line_text=line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]
