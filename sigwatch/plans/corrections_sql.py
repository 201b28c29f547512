"""Reference SQL for the correction queries."""

from sigwatch.plans.shared_sql import (
    DERIVED,
    clean_log,
    expand_template,
    with_features,
    fill_nulls,
)

MERGE_OBSERVATION_UPDATES = """
SELECT * EXCLUDE (withdrawn) FROM (SELECT * FROM train_observations UNION ALL BY NAME SELECT * FROM observation_updates)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC NULLS LAST) = 1 AND withdrawn IS NOT TRUE"""

REFRESH_FEATURES = f"""
SELECT row_id, prn, rx_time, spoofed, {expand_template("@", DERIVED)}
FROM {fill_nulls(with_features(clean_log(f"({MERGE_OBSERVATION_UPDATES})")))}"""
