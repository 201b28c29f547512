"""Reference SQL for the tracking queries."""

from sigwatch.plans.shared_sql import (
    CLASS_LABEL,
    TEST_FEATURES,
    TIMED,
    TRAIN_FEATURES,
    TRAIN_SERIES,
    VALID,
    finite_or_null,
    cast_measurements,
)

_TIME_ORDER_WINDOW = "WINDOW in_time AS (PARTITION BY prn ORDER BY rx_time, row_id)"

RESIDUAL_BY_SATELLITE = f"""
SELECT coalesce(prn, 0) AS prn, {CLASS_LABEL} AS spoofed, count(*) AS n_rows, avg(abs(residual_pd)) AS mean_abs_residual,
    median(abs(residual_pd)) AS median_abs_residual, max(abs(residual_pd)) AS max_abs_residual
FROM {TRAIN_FEATURES} WHERE isfinite(residual_pd) GROUP BY 1, 2"""

LARGEST_RESIDUALS = f"""
SELECT prn, row_number() OVER (PARTITION BY prn ORDER BY abs(residual_pd) DESC, row_id)::INT AS rank_no,
    row_id, rx_time, residual_pd
FROM {TEST_FEATURES} WHERE prn IS NOT NULL AND isfinite(residual_pd) AND time_delta > 0 AND time_delta <= 2
QUALIFY rank_no <= 20"""

TRACKING_ARCS = f"""
WITH gaps AS (SELECT *, rx_time - lag(rx_time) OVER in_time AS gap FROM {TRAIN_SERIES} {_TIME_ORDER_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 2) OVER in_time AS arc_no FROM gaps {_TIME_ORDER_WINDOW})
SELECT prn, arc_no, min(rx_time) AS start_time, max(rx_time) AS end_time,
    min(rx_time) - lag(max(rx_time)) OVER (PARTITION BY prn ORDER BY arc_no) AS gap_before_s,
    count(*) AS n_rows, count(*) FILTER (spoofed = 1) AS n_spoofed, avg(cn0) AS cn0_mean
FROM numbered GROUP BY prn, arc_no"""

EPISODE_ROWS = f"""(
WITH steps AS (
    SELECT *, coalesce(rx_time - lag(rx_time) OVER in_time <= 2, false) AS is_near,
        lag({CLASS_LABEL}) OVER in_time AS class_before, cn0 - lag(cn0) OVER in_time AS cn0_change,
        carrier_doppler_hz - lag(carrier_doppler_hz) OVER in_time AS doppler_change
    FROM {TRAIN_SERIES} {_TIME_ORDER_WINDOW}),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_near OR class_before = 0) OVER in_time AS episode
    FROM steps WHERE spoofed = 1 {_TIME_ORDER_WINDOW})
SELECT *, first_value(row_id) OVER in_episode AS first_row_id, first_value(rx_time) OVER in_episode AS start_time
FROM numbered WINDOW in_episode AS (PARTITION BY prn, episode ORDER BY rx_time, row_id))"""

SPOOFING_EPISODES = f"""
SELECT first_row_id, prn, start_time, max(rx_time) AS end_time, count(*) AS n_rows,
    any_value({finite_or_null("cn0_change")}) FILTER (row_id = first_row_id AND is_near) AS cn0_step,
    any_value({finite_or_null("doppler_change")}) FILTER (row_id = first_row_id AND is_near) AS doppler_step
FROM {EPISODE_ROWS} GROUP BY first_row_id, prn, start_time"""

CHANNEL_OUTAGES = f"""
WITH steps AS (
    SELECT *, NOT {VALID} AS dead, lead(rx_time) OVER in_time AS next_time,
        coalesce(lag(NOT {VALID}) OVER in_time AND rx_time - lag(rx_time) OVER in_time <= 2, false) AS continues
    FROM {cast_measurements("train_observations")} WHERE channel <> '' AND {TIMED}
    WINDOW in_time AS (PARTITION BY channel ORDER BY rx_time, row_id)),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY channel ORDER BY rx_time, row_id) AS outage
    FROM steps WHERE dead)
SELECT first(row_id ORDER BY rx_time, row_id) AS first_row_id, channel, min(rx_time) AS start_time,
    max(rx_time) AS end_time, count(*) AS n_rows,
    last(CASE WHEN next_time - rx_time <= 2 THEN next_time END ORDER BY rx_time, row_id) AS recovered_time
FROM numbered GROUP BY channel, outage"""

CYCLE_SLIPS = f"""
SELECT row_id, prn, rx_time, rx_time - lag(rx_time) OVER in_time AS time_delta,
    carrier_phase - lag(carrier_phase) OVER in_time AS phase_delta,
    phase_delta + time_delta * (carrier_doppler_hz + lag(carrier_doppler_hz) OVER in_time) / 2 AS slip_cycles
FROM {TRAIN_SERIES} {_TIME_ORDER_WINDOW}
QUALIFY time_delta > 0 AND time_delta <= 2 AND isfinite(slip_cycles) AND abs(slip_cycles) > 5e-1
    AND carrier_phase <> 0 AND lag(carrier_phase) OVER in_time <> 0
    AND carrier_doppler_hz <> 0 AND lag(carrier_doppler_hz) OVER in_time <> 0"""

CLOCK_CONSISTENCY = f"""
SELECT prn, floor(rx_time / 60)::BIGINT AS minute_no, count(*) AS n_rows, count(*) FILTER (mismatch > 100) AS n_over,
    avg(rx_time - tow) AS mean_clock_error, avg(mismatch) AS mean_mismatch_m, max(mismatch) AS max_mismatch_m
FROM (SELECT *, abs((rx_time - tow) * 299792458 - pseudorange_m) AS mismatch FROM {TRAIN_SERIES})
WHERE tow <> 0 AND isfinite(mismatch) GROUP BY 1, 2"""

SATELLITE_PAIR_CORRELATION = f"""
WITH readings AS (
    SELECT prn, rx_time, arg_min(cn0, row_id) AS cn0 FROM {TRAIN_SERIES} WHERE isfinite(cn0) GROUP BY prn, rx_time)
SELECT floor(a.rx_time / 60)::BIGINT AS minute_no, a.prn AS prn_a, b.prn AS prn_b, count(*) AS n_epochs,
    CASE WHEN min(a.cn0) < max(a.cn0) AND min(b.cn0) < max(b.cn0) THEN corr(a.cn0, b.cn0) END AS cn0_correlation
FROM readings a JOIN readings b ON a.rx_time = b.rx_time AND a.prn < b.prn
GROUP BY 1, 2, 3 HAVING count(*) >= 10"""
