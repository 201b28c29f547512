"""Reference SQL for the model input queries."""

from sigwatch.plans.shared_sql import (
    CLASS_LABEL,
    DERIVED,
    MEASURED,
    TEST,
    TEST_FEATURES,
    TRAIN,
    TRAIN_FEATURES,
    expand_template,
    fill_nulls,
)

_CATEGORICAL_COLUMNS = ["channel", "lock_state"]


def _unpivot_categories(relation: str) -> str:
    select_template = f"SELECT '@' AS column_name, coalesce(nullif(@, ''), '0') AS category FROM {relation}"
    return expand_template(select_template, _CATEGORICAL_COLUMNS, " UNION ALL ")


FIT_CATEGORY_MAPS = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
FROM (SELECT DISTINCT * FROM ({_unpivot_categories(TRAIN)}))"""

TRAINING_MATRIX = f"""
WITH maps AS ({FIT_CATEGORY_MAPS})
SELECT row_id, channels.code::FLOAT AS channel, {expand_template("@::FLOAT AS @", ["prn", *MEASURED[2:]])},
    states.code::FLOAT AS lock_state, {expand_template("@::FLOAT AS @", DERIVED)}, {CLASS_LABEL} AS spoofed
FROM {fill_nulls(TRAIN_FEATURES)}
JOIN maps channels ON channels.column_name = 'channel' AND channels.category = channel
JOIN maps states ON states.column_name = 'lock_state' AND states.category = lock_state"""

_SAVED_CODES_JOIN = """LEFT JOIN saved_categories @_codes
    ON @_codes.model_id = models.model_id AND @_codes.column_name = '@' AND @_codes.category = @"""

SCORING_MATRIX = f"""
SELECT models.model_id, row_id,
    [CASE name {expand_template("WHEN '@' THEN coalesce(@_codes.code, 0)::FLOAT", _CATEGORICAL_COLUMNS, " ")}
        {expand_template("WHEN '@' THEN @::FLOAT", ["row_id", "time_index", "prn", *MEASURED, *DERIVED], " ")} ELSE 0::FLOAT END
     FOR name IN feature_names] AS inputs
FROM (SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
      FROM {fill_nulls(TEST_FEATURES, labelled=False)})
JOIN saved_models models USING (model_id) {expand_template(_SAVED_CODES_JOIN, _CATEGORICAL_COLUMNS, " ")}"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM {TEST}) AS row_share
FROM ({_unpivot_categories(TEST)}) ANTI JOIN ({_unpivot_categories(TRAIN)}) USING (column_name, category) GROUP BY column_name, category"""

ASSIGN_SUBMISSION_IDS = f"""
SELECT row_id, row_number() OVER (ORDER BY prn NULLS LAST, rx_time, row_id) - 1 AS id, prn, rx_time FROM {TEST}"""
