"""SQL fragments and helpers shared by the ``*_sql`` modules.

Those modules are DuckDB reference implementations of the Spark queries. They use simple windows, joins and recursion
and are not designed to scale. They share no code with the Spark jobs, and the tests compare the results of the two.
"""

from __future__ import annotations

MEASURED = "rx_time tow carrier_doppler_hz pseudorange_m carrier_phase ec lc pc pip pqp cn0".split()
BASELINES = "cn0 carrier_doppler_hz pseudorange_m".split()
DERIVED = [
    *"correlator_diff correlator_ratio prompt_balance pc_magnitude pseudo_delta time_delta pseudo_rate".split(),
    *"doppler_velocity residual_pd doppler_delta phase_jump cn0_zscore clock_error".split(),
    *(f"{name}_prn_{stat}" for name in BASELINES for stat in ("mean", "std")),
]

VALID = "(cn0 > 0 AND pseudorange_m <> 0)"
TIMED = "(rx_time > 0 AND rx_time < 604800)"
# Check NaN explicitly: Parquet statistics exclude it, and DuckDB would evaluate the range from statistics alone.
USABLE = "(p BETWEEN 0 AND 1 AND NOT isnan(p))"
CLASS_LABEL = "CASE WHEN spoofed = 1 THEN 1 ELSE 0 END"
WEIGHTED_F1 = """(coalesce((tp + fn) * 2e0 * tp / nullif(2 * tp + fp + fn, 0), 0)
    + coalesce((tn + fp) * 2e0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (tp + fp + fn + tn)"""


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a double, or yields null if it is not numeric."""
    trimmed = f"trim({expr}, ' ' || chr(9))"
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS DOUBLE) END"


def zero_if_missing(expr: str) -> str:
    """Return SQL that replaces null and NaN with 0."""
    return f"coalesce(nullif({expr}, 'nan'::DOUBLE), 0)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def sample_stddev(expr: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, which is null if any value is non-finite."""
    return f"CASE WHEN bool_and(isfinite({expr})) {over} THEN stddev_samp({finite_or_null(expr)}) {over} END"


def confusion_counts(prediction: str) -> str:
    """Return SQL for the four confusion matrix counts of a boolean prediction."""
    return f"""count(*) FILTER (spoofed = 0 AND NOT {prediction}) AS tn, count(*) FILTER (spoofed = 0 AND {prediction}) AS fp,
        count(*) FILTER (spoofed = 1 AND NOT {prediction}) AS fn, count(*) FILTER (spoofed = 1 AND {prediction}) AS tp"""


def cast_measurements(relation: str) -> str:
    """Return a subquery that casts a log's measurement columns to doubles, defaulting to 0."""
    return f"(SELECT * REPLACE ({expand_template('coalesce(' + parse_double('@') + ', 0) AS @', MEASURED)}) FROM {relation})"


def clean_log(relation: str) -> str:
    """Return a subquery that casts a log's measurements and keeps only valid rows."""
    return f"(SELECT * FROM {cast_measurements(relation)} WHERE {VALID})"


def with_features(
    relation: str, partition_keys: str = "prn", tiebreaker: str = "row_id"
) -> str:
    """Return a subquery that appends the derived features to cleaned rows, leaving input columns unchanged."""

    def delta_expr(name: str) -> str:
        return f"CASE WHEN prn IS NOT NULL THEN {name} - lag({name}) OVER ordered END"

    stats_template = (
        "CASE WHEN prn IS NOT NULL THEN avg(@) OVER satellite END AS @_prn_mean, "
        f"CASE WHEN prn IS NOT NULL THEN {sample_stddev('@', 'OVER satellite')} END AS @_prn_std"
    )
    return f"""(
    WITH stepped AS (
        SELECT *, ec - lc AS correlator_diff, ec / (lc + 1e-6) AS correlator_ratio,
            pc / (ec + lc + 1e-6) AS prompt_balance, sqrt(pip * pip + pqp * pqp) AS pc_magnitude,
            0.190293672798e0 * carrier_doppler_hz AS doppler_velocity, rx_time - tow AS clock_error,
            {delta_expr("pseudorange_m")} AS pseudo_delta, {delta_expr("rx_time")} AS time_delta,
            {delta_expr("carrier_doppler_hz")} AS doppler_delta, abs({delta_expr("carrier_phase")}) AS phase_jump,
            {expand_template(stats_template, BASELINES)}
        FROM {relation}
        WINDOW satellite AS (PARTITION BY {partition_keys}), ordered AS (PARTITION BY {partition_keys} ORDER BY rx_time, {tiebreaker})),
    rated AS (
        SELECT *, CASE WHEN time_delta = 0 THEN 0 ELSE pseudo_delta / time_delta END AS pseudo_rate,
            pseudo_rate + doppler_velocity AS residual_pd, (cn0 - cn0_prn_mean) / (cn0_prn_std + 1e-6) AS cn0_zscore
        FROM stepped)
    SELECT * EXCLUDE ({expand_template("@", DERIVED)}), {expand_template(zero_if_missing("@") + " AS @", DERIVED)} FROM rated)"""


def fill_nulls(relation: str, labelled: bool = True) -> str:
    """Return a subquery that fills null integers with 0 and null or empty strings with '0'."""
    int_exprs = expand_template(
        "coalesce(@, 0) AS @", ["time_index", "prn", "spoofed"][: 2 + labelled]
    )
    string_exprs = expand_template(
        "coalesce(nullif(@, ''), '0') AS @", ["channel", "lock_state"]
    )
    return f"(SELECT * REPLACE ({int_exprs}, {string_exprs}) FROM {relation})"


TRAIN = clean_log("train_observations")
TEST = clean_log("test_observations")
TRAIN_SERIES = f"(SELECT * FROM {TRAIN} WHERE prn IS NOT NULL AND {TIMED})"
TRAIN_FEATURES = with_features(TRAIN)
TEST_FEATURES = with_features(TEST)
