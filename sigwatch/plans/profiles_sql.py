"""Reference SQL for the exact profiling queries."""

from sigwatch.plans.shared_sql import (
    CLASS_LABEL,
    DERIVED,
    MEASURED,
    TEST,
    TEST_FEATURES,
    TRAIN_FEATURES,
    expand_template,
)

_INPUTS = [*MEASURED[2:], *DERIVED]
_DERIVED_NAMES = f"(SELECT unnest({DERIVED}) AS feature)"


def unpivot_finite_values(
    relation: str, value_columns: list[str], *id_columns: str
) -> str:
    """Build a subquery that unpivots ``value_columns`` into (``feature``, ``x``) rows, keeping only finite values."""
    select_list = ", ".join(
        [
            *id_columns,
            f"unnest({value_columns}) AS feature",
            f"unnest([{expand_template('@', value_columns)}]) AS x",
        ]
    )
    return f"(SELECT * FROM (SELECT {select_list} FROM {relation}) WHERE isfinite(x))"


def _mid_rank(expr: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY feature, {expr})"
    return f"rank() OVER (PARTITION BY feature ORDER BY {expr}) + ({tie_count} - 1) / 2"


FEATURE_SEPARATION = f"""
WITH ranked AS (
    SELECT *, {_mid_rank("x")} AS r, {_mid_rank("abs(x)")} AS r_abs
    FROM {unpivot_finite_values(TRAIN_FEATURES, DERIVED, f"{CLASS_LABEL} AS y")})
SELECT feature, count(*) FILTER (y = 0) AS n_authentic, count(*) FILTER (y = 1) AS n_spoofed,
    avg(x) FILTER (y = 0) AS mean_authentic, stddev_samp(x) FILTER (y = 0) AS std_authentic,
    avg(x) FILTER (y = 1) AS mean_spoofed, stddev_samp(x) FILTER (y = 1) AS std_spoofed,
    (avg(r) FILTER (y = 1) - (n_spoofed + 1) / 2) / nullif(n_authentic, 0) AS auc,
    (avg(r_abs) FILTER (y = 1) - (n_spoofed + 1) / 2) / nullif(n_authentic, 0) AS auc_abs
FROM {_DERIVED_NAMES} LEFT JOIN ranked USING (feature) GROUP BY feature"""

_FINITE_ROWS = f"(SELECT * FROM {TRAIN_FEATURES} WHERE {expand_template('isfinite(@)', _INPUTS, ' AND ')})"

FEATURE_CORRELATION = f"""
WITH cells AS {unpivot_finite_values(_FINITE_ROWS, _INPUTS, "row_id")},
names AS (SELECT unnest({_INPUTS}) AS feature),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY 1, 2)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n_rows, correlation
FROM names a JOIN names b ON a.feature < b.feature
LEFT JOIN measured ON feature_a = a.feature AND feature_b = b.feature"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT *, 0 AS is_test FROM {unpivot_finite_values(TRAIN_FEATURES, DERIVED)}
    UNION ALL SELECT *, 1 FROM {unpivot_finite_values(TEST_FEATURES, DERIVED)}),
shares AS (
    SELECT *, sum(is_test) OVER rising / sum(is_test) OVER everything AS test_share,
        sum(1 - is_test) OVER rising / sum(1 - is_test) OVER everything AS train_share,
        min(x) FILTER (is_test = 0) OVER everything AS lowest, max(x) FILTER (is_test = 0) OVER everything AS highest
    FROM cells WINDOW everything AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(*) FILTER (is_test = 0) AS n_train, count(*) FILTER (is_test = 1) AS n_test,
    CASE WHEN n_train > 0 AND n_test > 0 THEN max(abs(test_share - train_share)) END AS ks_distance,
    CASE WHEN n_train > 0 AND n_test > 0 THEN count(*) FILTER (x < lowest OR x > highest) END AS n_outside
FROM {_DERIVED_NAMES} LEFT JOIN shares USING (feature) GROUP BY feature"""

CLIPPED_SATELLITE_BASELINES = f"""
WITH RECURSIVE passes AS (
    SELECT prn, count(*) AS n_rows, 0 AS n_rounds, list(cn0) AS kept
    FROM {TEST} WHERE prn IS NOT NULL AND isfinite(cn0) GROUP BY prn
    UNION ALL
    SELECT prn, n_rows, n_rounds + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * std] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept))
SELECT prn, n_rows, len(kept) AS n_kept, n_rounds, list_avg(kept) AS cn0_mean,
    coalesce(list_stddev_samp(kept), 0) AS cn0_std
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY prn)"""
