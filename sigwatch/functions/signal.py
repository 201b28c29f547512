"""GNSS signal validity checks and features based on physical relationships that spoofing tends to violate."""

from __future__ import annotations

from sigwatch.functions.numbers import ieee_divide

# GPS L1 carrier wavelength, and the speed of light.
L1_WAVELENGTH_M = 0.190293672798
SPEED_OF_LIGHT_M_S = 299_792_458
# Added to denominators that are often zero.
EPSILON = 1e-6
SECONDS_PER_WEEK = 604_800
# Maximum time gap between consecutive rows of the same tracking segment.
MAX_GAP_S = 2

HAS_SIGNAL = "(cn0 > 0)"
HAS_RANGE = "(pseudorange_m <> 0)"
IS_VALID = f"({HAS_SIGNAL} AND {HAS_RANGE})"
HAS_VALID_TIME = f"(rx_time > 0 AND rx_time < {SECONDS_PER_WEEK})"
IS_IN_TIMELINE = f"(prn IS NOT NULL AND {HAS_VALID_TIME})"

_DOPPLER_VELOCITY = f"{L1_WAVELENGTH_M}d * carrier_doppler_hz"

# Single-row features. An authentic correlation peak is symmetric, so the early and late correlators match.
ROW_FEATURES = {
    "correlator_diff": "ec - lc",
    "correlator_ratio": ieee_divide("ec", f"lc + {EPSILON}"),
    "prompt_balance": ieee_divide("pc", f"ec + lc + {EPSILON}"),
    "pc_magnitude": "sqrt(pip * pip + pqp * pqp)",
    "doppler_velocity": _DOPPLER_VELOCITY,
    "clock_error": "rx_time - tow",
}

STEP_MEASUREMENTS = ("rx_time", "pseudorange_m", "carrier_doppler_hz", "carrier_phase")


def step(measurement: str) -> str:
    """Return the delta from the row in the ``previous`` struct column, or null if there is no previous row."""
    return f"({measurement} - previous.{measurement})"


# A duplicate timestamp gives rate 0, so the residual equals the Doppler term. Both are null for the first row.
_PSEUDO_RATE = f"if({step('rx_time')} = 0, 0d, try_divide({step('pseudorange_m')}, {step('rx_time')}))"

# Lag features over consecutive rows. Range rate and Doppler velocity have opposite signs and should sum to zero.
STEP_FEATURES = {
    "pseudo_delta": step("pseudorange_m"),
    "time_delta": step("rx_time"),
    "pseudo_rate": _PSEUDO_RATE,
    "residual_pd": f"{_PSEUDO_RATE} + {_DOPPLER_VELOCITY}",
    "doppler_delta": step("carrier_doppler_hz"),
    "phase_jump": f"abs{step('carrier_phase')}",
}

IS_WITHIN_MAX_GAP = f"coalesce({step('rx_time')} <= {MAX_GAP_S}, false)"


def zscore(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, adding ``EPSILON`` to the standard deviation to avoid division by zero."""
    return f"({value} - {mean}) / ({stddev} + {EPSILON})"
