"""Reference SQL for the data quality queries."""

from sigwatch.plans.shared_sql import (
    CLASS_LABEL,
    MEASURED,
    TIMED,
    TRAIN,
    VALID,
    parse_double,
    cast_measurements,
)

VALIDITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{split}' AS split_name, count(*) AS n_rows, count(*) FILTER ({VALID}) AS n_kept,
        count(*) FILTER (NOT {VALID}) AS n_dropped, count(*) FILTER (cn0 <= 0) AS n_no_signal,
        count(*) FILTER (cn0 > 0 AND pseudorange_m = 0) AS n_no_range,
        1e2 * n_dropped / nullif(n_rows, 0) AS dropped_pct
    FROM {cast_measurements(f"{split}_observations")}""" for split in ("train", "test"))

COERCION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split_name, '{name}' AS column_name, count(*) FILTER (blank) AS n_missing,
        count(*) FILTER (x IS NULL AND NOT blank) AS n_junk, count(*) FILTER (x = 0) AS n_zero,
        count(*) FILTER (isinf(x)) AS n_infinite, count(*) FILTER (x <> 0 AND isfinite(x)) AS n_ordinary
    FROM (SELECT {parse_double(name)} AS x, coalesce(trim({name}, ' ' || chr(9)), '') = '' AS blank
          FROM {split}_observations)"""
    for split in ("train", "test")
    for name in MEASURED
)

CLASS_BALANCE = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({CLASS_LABEL} = 0) AS n_authentic, count(*) FILTER (spoofed = 1) AS n_spoofed,
    count(*) FILTER (spoofed IS NULL) AS n_unlabelled, n_authentic / nullif(n_spoofed, 0) AS authentic_per_spoofed,
    31 AS n_features, 2 AS n_text_features
FROM {TRAIN}"""

SERIES_ORDER_AUDIT = f"""
WITH arrivals AS (
    SELECT prn, CASE WHEN {TIMED} THEN rx_time END AS t,
        max(t) OVER (PARTITION BY prn ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM {TRAIN} WHERE prn IS NOT NULL)
SELECT prn, count(*) AS n_rows, count(*) FILTER (t IS NULL) AS n_untimed, count(*) FILTER (t < latest) AS n_late,
    coalesce(max(latest - t) FILTER (t < latest), 0) AS max_lateness_s, count(t) - count(DISTINCT t) AS n_repeated_time
FROM arrivals GROUP BY prn"""

REPEATED_OBSERVATIONS = f"""
SELECT min(row_id) AS first_row_id, prn, rx_time, count(*) AS n_copies, count(*) FILTER (spoofed = 1) AS n_spoofed
FROM {TRAIN} GROUP BY time_index, channel, prn, {", ".join(MEASURED)}, lock_state HAVING n_copies > 1"""
