"""Reference SQL for the feature queries."""

from sigwatch.plans.shared_sql import (
    BASELINES,
    TEST_FEATURES,
    TRAIN,
    TRAIN_FEATURES,
    TRAIN_SERIES,
    sample_stddev,
    expand_template,
    zero_if_missing,
    finite_or_null,
    fill_nulls,
)

CLEAN_OBSERVATIONS = f"SELECT * FROM {TRAIN}"

ENGINEER_FEATURES = f"SELECT * FROM {fill_nulls(TRAIN_FEATURES)}"

EPOCH_FEATURES = f"""
WITH valid AS {TRAIN},
epochs AS (
    SELECT rx_time, count(DISTINCT prn) AS n, avg(cn0) AS mean, {sample_stddev("cn0")} AS std
    FROM valid WHERE rx_time <> 0 GROUP BY rx_time)
SELECT row_id, rx_time, coalesce(n, 0) AS n_satellites, {zero_if_missing("mean")} AS cn0_epoch_mean,
    {zero_if_missing("std")} AS cn0_epoch_std, {zero_if_missing("cn0 - mean")} AS cn0_epoch_dev
FROM valid LEFT JOIN epochs USING (rx_time)"""

CAUSAL_FEATURES = f"""
WITH valid AS {TRAIN},
histories AS (
    SELECT row_id, {expand_template(f"avg(@) OVER past AS @_mean, {sample_stddev('@', 'OVER past')} AS @_std", BASELINES)}
    FROM valid WHERE prn IS NOT NULL
    WINDOW past AS (PARTITION BY prn ORDER BY rx_time, row_id))
SELECT row_id, {expand_template(f"{zero_if_missing('@_mean')} AS @_run_mean, {zero_if_missing('@_std')} AS @_run_std", BASELINES)},
    {zero_if_missing("(cn0 - cn0_mean) / (cn0_std + 1e-6)")} AS cn0_run_zscore
FROM valid LEFT JOIN histories USING (row_id)"""

ROLLING_SIGNAL_QUALITY = f"""
WITH series AS (SELECT row_id, prn, rx_time, {finite_or_null("ec - lc")} AS diff, {finite_or_null("cn0")} AS cn0 FROM {TRAIN_SERIES})
SELECT own.row_id, own.prn, count(*) AS n_window, avg(other.diff) AS diff_mean, stddev_samp(other.diff) AS diff_std,
    avg(other.cn0) AS cn0_mean, stddev_samp(other.cn0) AS cn0_std
FROM series own JOIN series other
    ON own.prn = other.prn AND other.rx_time BETWEEN own.rx_time - 5 AND own.rx_time
WHERE other.rx_time < own.rx_time OR other.row_id <= own.row_id
GROUP BY ALL"""

RESIDUAL_DRIFT_SUMS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT row_id, prn, time_delta, least(greatest(residual_pd, -5), 5) AS r,
        row_number() OVER (PARTITION BY prn ORDER BY rx_time, row_id) AS place,
        place = 1 OR time_delta > 2 OR isinf(residual_pd) AS restarts
    FROM {TEST_FEATURES} WHERE prn IS NOT NULL),
drifts AS (
    SELECT row_id, prn, place, 0e0 AS drift_up, 0e0 AS drift_down FROM steps WHERE restarts
    UNION ALL
    SELECT steps.row_id, steps.prn, steps.place, greatest(0, drift_up + (r - 1) * time_delta),
        greatest(0, drift_down + (-r - 1) * time_delta)
    FROM drifts JOIN steps ON steps.prn = drifts.prn AND steps.place = drifts.place + 1 AND NOT restarts)
SELECT row_id, prn, drift_up, drift_down FROM drifts"""
