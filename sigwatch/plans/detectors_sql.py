"""Reference SQL for the detector monitoring queries."""

from sigwatch.plans.shared_sql import (
    CLASS_LABEL,
    TIMED,
    USABLE,
    WEIGHTED_F1,
    confusion_counts,
)
from sigwatch.plans.tracking_sql import EPISODE_ROWS

USABLE_SCORES = f"(SELECT DISTINCT * FROM monitor_scores WHERE {USABLE})"
_LABELLED_SCORES = f"""(
SELECT model_id, row_id, p, coalesce(log.prn, 0) AS prn, {CLASS_LABEL} AS spoofed
FROM {USABLE_SCORES} JOIN train_observations log USING (row_id))"""
_MODELS = "(SELECT model_id, if(isnan(threshold), NULL, threshold) AS threshold FROM saved_models)"

SCORE_SUMMARY = f"""
WITH scores AS (SELECT DISTINCT model_id, row_id, CASE WHEN {USABLE} THEN p END AS p FROM monitor_scores)
SELECT model_id, count(p) AS n_scored, count(row_id) FILTER (p IS NULL) AS n_unusable, min(p) AS p_min,
    avg(p) AS p_mean, max(p) AS p_max, count(*) FILTER (p >= 18e-2) AS n_flagged,
    CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (p >= threshold) END AS n_flagged_own
FROM scores FULL JOIN {_MODELS} USING (model_id) GROUP BY model_id, threshold"""

RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY p) + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2 AS r,
        avg(spoofed) OVER (PARTITION BY model_id ORDER BY p DESC) AS spoofed_share
    FROM {_LABELLED_SCORES})
SELECT model_id, count(*) AS n_rows, count(*) FILTER (spoofed = 1) AS n_spoofed,
    (avg(r) FILTER (spoofed = 1) - (n_spoofed + 1) / 2) / nullif(n_rows - n_spoofed, 0) AS roc_auc,
    avg(spoofed_share) FILTER (spoofed = 1) AS average_precision
FROM ranked GROUP BY model_id"""

ERRORS_BY_SATELLITE = f"""
SELECT model_id, prn, {confusion_counts("p >= 18e-2")}, fn / nullif(tp + fn, 0) AS miss_rate,
    fp / nullif(fp + tn, 0) AS false_alarm_rate, {WEIGHTED_F1} AS weighted_f1
FROM {_LABELLED_SCORES} GROUP BY model_id, prn"""

COMPARE_DETECTORS = f"""
WITH decisions AS (
    SELECT *, p >= coalesce(threshold, 18e-2) AS flagged, flagged = (spoofed = 1) AS is_right
    FROM {_LABELLED_SCORES} LEFT JOIN {_MODELS} USING (model_id)),
shared AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.spoofed, a.flagged AS a_flagged, b.flagged AS b_flagged,
        a.is_right AS a_right, b.is_right AS b_right
    FROM decisions a JOIN decisions b ON a.row_id = b.row_id AND a.model_id < b.model_id),
of_a AS (SELECT model_a, model_b, {confusion_counts("a_flagged")}, {WEIGHTED_F1} AS f1_a FROM shared GROUP BY 1, 2),
of_b AS (SELECT model_a, model_b, {confusion_counts("b_flagged")}, {WEIGHTED_F1} AS f1_b FROM shared GROUP BY 1, 2)
SELECT model_a, model_b, count(*) AS n_shared, count(*) FILTER (a_right AND b_right) AS n_both_right,
    count(*) FILTER (a_right AND NOT b_right) AS n_only_a_right,
    count(*) FILTER (NOT a_right AND b_right) AS n_only_b_right,
    count(*) FILTER (NOT a_right AND NOT b_right) AS n_both_wrong, f1_a, f1_b
FROM shared JOIN of_a USING (model_a, model_b) JOIN of_b USING (model_a, model_b) GROUP BY ALL"""

DETECTION_DELAY = f"""
SELECT model_id, first_row_id, attacked.prn, start_time, count(*) AS n_scored,
    count(*) FILTER (p >= 18e-2) AS n_flagged, min(attacked.rx_time - start_time) FILTER (p >= 18e-2) AS delay_s
FROM {EPISODE_ROWS} attacked JOIN {USABLE_SCORES} USING (row_id) GROUP BY ALL"""

EPOCH_VERDICTS = f"""
SELECT model_id, rx_time, count(DISTINCT prn) AS n_satellites, count(DISTINCT prn) FILTER (p >= 18e-2) AS n_flagged,
    max(p) AS p_max, n_flagged > n_satellites / 2 AS under_attack
FROM {USABLE_SCORES} WHERE prn IS NOT NULL AND {TIMED} GROUP BY model_id, rx_time"""

# Isotonic regression: the fitted rates are the slopes of the lower convex hull of the cumulative counts, built vertex by vertex.
CALIBRATE_SCORES = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT model_id, p, count(*) AS n_rows, count(*) FILTER (spoofed = 1) AS n_spoofed,
        sum(n_rows) OVER rising::BIGINT AS x, sum(n_spoofed) OVER rising::BIGINT AS y
    FROM {_LABELLED_SCORES} GROUP BY model_id, p WINDOW rising AS (PARTITION BY model_id ORDER BY p)),
corners AS (
    SELECT DISTINCT model_id, 0::BIGINT AS x, 0::BIGINT AS y, 0e0 AS slope FROM points
    UNION ALL
    SELECT points.model_id, points.x, points.y, (points.y - corners.y) / (points.x - corners.x) AS next_slope
    FROM corners JOIN points ON points.model_id = corners.model_id AND points.x > corners.x
    QUALIFY row_number() OVER (PARTITION BY points.model_id ORDER BY next_slope, points.x DESC) = 1)
SELECT points.model_id, p, n_rows, n_spoofed, slope AS calibrated_p
FROM points ASOF JOIN corners ON points.model_id = corners.model_id AND points.x <= corners.x"""

FALSE_ALARM_THRESHOLDS = f"""
WITH rates AS (
    SELECT model_id, p, unnest([1e-3, 1e-2, 5e-2]) AS budget,
        sum(1 - spoofed) OVER falling / nullif(sum(1 - spoofed) OVER model, 0) AS false_alarms,
        sum(spoofed) OVER falling / nullif(sum(spoofed) OVER model, 0) AS detections
    FROM {_LABELLED_SCORES} WINDOW model AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p DESC))
SELECT model_id, budget, min(p) FILTER (fits) AS threshold, max(false_alarms * fits::INT) AS false_alarm_rate,
    max(detections * fits::INT) AS detection_rate
FROM (SELECT *, coalesce(false_alarms, 0) <= budget AS fits FROM rates) GROUP BY model_id, budget"""

DISPUTED_LABELS = f"""
SELECT row_id, prn, spoofed, count(*) AS n_models, min(abs(spoofed - p)) AS least_doubt
FROM {_LABELLED_SCORES} GROUP BY ALL HAVING n_models >= 2 AND least_doubt >= 8e-1"""
