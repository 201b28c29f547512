"""Column names and schemas for receiver logs, feature tables and score logs."""

from __future__ import annotations

from collections.abc import Iterable

# Required columns of a receiver's CSV export, as they appear in its header.
REQUIRED_HEADERS = (
    "PRN",
    "RX_time",
    "TOW",
    "Carrier_Doppler_hz",
    "Pseudorange_m",
    "Carrier_phase",
    "EC",
    "LC",
    "PC",
    "PIP",
    "PQP",
    "CN0",
)
REQUIRED_COLUMNS = tuple(header.lower() for header in REQUIRED_HEADERS)
MEASUREMENTS = tuple(name for name in REQUIRED_COLUMNS if name != "prn")

# Measurements whose mean and standard deviation form a satellite's long-term baseline.
BASELINE_MEASUREMENTS = ("cn0", "carrier_doppler_hz", "pseudorange_m")
SATELLITE_STATISTICS = tuple(
    f"{name}_prn_{stat}" for name in BASELINE_MEASUREMENTS for stat in ("mean", "std")
)

# Derived columns, in feature table order.
DERIVED_FEATURES = (
    "correlator_diff",
    "correlator_ratio",
    "prompt_balance",
    "pc_magnitude",
    "pseudo_delta",
    "time_delta",
    "pseudo_rate",
    "doppler_velocity",
    "residual_pd",
    "doppler_delta",
    "phase_jump",
    "cn0_zscore",
    "clock_error",
    *SATELLITE_STATISTICS,
)

# Exclude IDs, time columns and the label to avoid leakage: a model would learn attack timing, not attack signatures.
NON_INPUTS = ("row_id", "time_index", "rx_time", "tow", "spoofed")
SIGNAL_INPUTS = (
    *(name for name in MEASUREMENTS if name not in NON_INPUTS),
    *DERIVED_FEATURES,
)

OBSERVATION_SCHEMA = ", ".join(
    [
        "row_id bigint, time_index bigint, channel string, prn bigint",
        *(f"{name} string" for name in MEASUREMENTS),
        "lock_state string",
    ]
)
LABELLED_OBSERVATION_SCHEMA = f"{OBSERVATION_SCHEMA}, spoofed int"
SCORE_SCHEMA = "row_id bigint, model_id bigint, prn bigint, rx_time double, p double"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def require_columns(
    columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS
) -> None:
    """Fail fast with a ``MissingColumnsError`` listing all missing required columns, if there are any."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)
