"""Reference SQL for the trial queries."""

from sigwatch.plans.shared_sql import CLASS_LABEL, USABLE, WEIGHTED_F1, confusion_counts

_SCORES = (
    f"(SELECT DISTINCT trial_id, row_id, {CLASS_LABEL} AS spoofed, p FROM trial_scores)"
)

THRESHOLD_SWEEP = f"""
SELECT trial_id, k::INT AS k, k / 1e2 AS threshold, {confusion_counts("p >= k / 1e2")}, {WEIGHTED_F1} AS weighted_f1
FROM (SELECT *, unnest(range(1, 61)) AS k FROM {_SCORES} WHERE {USABLE}) GROUP BY trial_id, k"""

_BEST_CANDIDATES = f"""(
SELECT *, max(weighted_f1) FILTER (k = 18) OVER (PARTITION BY trial_id) AS fixed_f1 FROM ({THRESHOLD_SWEEP})
QUALIFY 1 = row_number() OVER (
    PARTITION BY trial_id ORDER BY round(weighted_f1, 13) DESC, (weighted_f1 = 0 AND k = 50) DESC, k))"""

BEST_THRESHOLD = (
    f"SELECT trial_id, threshold, weighted_f1, fixed_f1 FROM {_BEST_CANDIDATES}"
)

CONFUSION_MATRIX = f"""
WITH chosen AS {_BEST_CANDIDATES},
classes AS (
    SELECT trial_id, 0 AS true_class, threshold, tn AS n_predicted_0, fp AS n_predicted_1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS class_precision, coalesce(tn / nullif(tn + fp, 0), 0) AS class_recall
    FROM chosen
    UNION ALL
    SELECT trial_id, 1, threshold, fn, tp, coalesce(tp / nullif(tp + fp, 0), 0), coalesce(tp / nullif(tp + fn, 0), 0)
    FROM chosen)
SELECT *, coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
FROM classes"""

VALIDATION_LOG_LOSS = f"""
SELECT trial_id, count(q) AS n_rows, count(q) FILTER (spoofed = 1) AS n_spoofed,
    avg(-ln(greatest(q, 1e-15))) FILTER (q IS NOT NULL) AS log_loss
FROM (SELECT *, CASE WHEN {USABLE} THEN if(spoofed = 1, p, 1 - p) END AS q FROM {_SCORES})
GROUP BY trial_id"""

BEST_TRIAL = f"""
SELECT study_id, count(*) OVER (PARTITION BY study_id) AS n_trials, trial_id, trial_no, learning_rate, max_depth,
    subsample, colsample_bytree, scale_pos_weight, threshold, weighted_f1
FROM tuning_trials JOIN {_BEST_CANDIDATES} USING (trial_id)
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY round(weighted_f1, 13) DESC, trial_no, trial_id) = 1"""
