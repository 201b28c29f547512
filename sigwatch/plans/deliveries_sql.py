"""Reference SQL for the delivery queries."""

from sigwatch.plans.shared_sql import (
    DERIVED,
    MEASURED,
    VALID,
    expand_template,
    parse_double,
    with_features,
)

_REQUIRED = "PRN RX_time TOW Carrier_Doppler_hz Pseudorange_m Carrier_phase EC LC PC PIP PQP CN0".split()
_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""


def _field(column_name: str) -> str:
    return f"fields[list_position(names, '{column_name}')]"


def _digits(column_name: str) -> str:
    return f"CASE WHEN regexp_full_match({_field(column_name)}, '[0-9]{{1,9}}') THEN {_field(column_name)} END"


_MEASUREMENTS = ", ".join(
    f"coalesce({parse_double(_field(name))}, 0) AS {name.lower()}"
    for name in _REQUIRED[1:]
)

_PARSED = f"""
WITH marked AS (
    SELECT DISTINCT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_replace(line_text, chr(13) || '$', '') AS text
    FROM csv_lines),
split AS (
    SELECT file_id, line_no, is_header,
        CASE WHEN is_header THEN regexp_replace(text, '^' || chr(65279), '') ELSE text END AS line,
        CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
            [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] END AS fields
    FROM marked),
files AS (
    SELECT file_id, coalesce(fields, []) AS names,
        [name FOR name IN {_REQUIRED} IF NOT list_contains(coalesce(fields, []), name)] AS missing,
        len(missing) = 0 AS accepted
    FROM split WHERE is_header),
lines AS (
    SELECT file_id, line_no, accepted AS in_accepted, fields IS NULL OR len(fields) > len(names) AS is_bad,
        nullif({_field("channel")}, '') AS channel, ({_digits("PRN")})::BIGINT AS prn, {_MEASUREMENTS},
        nullif({_field("lock_state")}, '') AS lock_state, ({_digits("spoofed")})::INT AS spoofed
    FROM split JOIN files USING (file_id) WHERE NOT is_header AND line <> '')"""

INGEST_CSV_FILES = f"{_PARSED} SELECT * EXCLUDE (in_accepted, is_bad) FROM lines WHERE in_accepted AND NOT is_bad"

VALIDATE_CSV_FILES = f"""{_PARSED}
SELECT file_id, accepted, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    list_contains(names, 'spoofed') AS has_label, count(line_no) AS n_lines,
    CASE WHEN accepted THEN count(*) FILTER (is_bad) END AS n_bad,
    CASE WHEN accepted THEN count(*) FILTER (NOT is_bad AND NOT {VALID}) END AS n_dead,
    CASE WHEN accepted THEN count(*) FILTER (NOT is_bad AND {VALID}) END AS n_valid
FROM files LEFT JOIN lines USING (file_id) GROUP BY file_id, accepted, missing, names"""

ENGINEER_EACH_FILE = f"""
SELECT file_id, line_no, coalesce(prn, 0) AS prn, rx_time, {expand_template("@", DERIVED)}
FROM {with_features(f"(SELECT * FROM ({INGEST_CSV_FILES}) WHERE {VALID})", "file_id, prn", "line_no")}"""

_MISSING_VALUE_TOKENS = "|N/A|n/a|NA|<NA>|#NA|#N/A|#N/A N/A|NaN|nan|-NaN|-nan|NULL|null|None|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"

INFER_CSV_SCHEMA = f"""{_PARSED},
header_fields AS (
    SELECT file_id, unnest(range(len(names)))::INT AS column_pos, unnest(names) AS column_name FROM files),
cells AS (
    SELECT header_fields.*, CASE WHEN line_no IS NOT NULL THEN coalesce(fields[column_pos + 1], '') END AS cell
    FROM header_fields
    LEFT JOIN (SELECT * FROM lines JOIN split USING (file_id, line_no) WHERE NOT is_bad) USING (file_id)),
counts AS (
    SELECT file_id, column_pos, column_name, count(*) FILTER (cell IN {tuple(_MISSING_VALUE_TOKENS.split("|"))}) AS n_missing,
        count({parse_double("cell")}) AS n_number, count(cell) - n_missing - n_number AS n_text
    FROM cells GROUP BY file_id, column_pos, column_name)
SELECT *, CASE WHEN n_text > 0 THEN 'text' WHEN n_number > 0 THEN 'number' ELSE 'empty' END AS inferred_type,
    CASE WHEN column_name = 'spoofed' THEN 'label' WHEN column_name IN ('time', 'RX_time', 'TOW') THEN 'excluded'
        WHEN n_text > 0 AND column_name NOT IN {tuple(_REQUIRED[3:])} THEN 'category' ELSE 'numeric' END AS model_role
FROM counts"""

_CATEGORY_CODE_TEMPLATE = """WHEN '@' THEN (SELECT code FROM saved_categories codes WHERE codes.model_id = listed.model_id
        AND column_name = '@' AND category = coalesce(@, '0'))::FLOAT"""
_VALID_LINES = f"(SELECT * FROM lines WHERE in_accepted AND NOT is_bad AND {VALID})"
_NUMERIC = ["file_id", "line_no", "prn", "spoofed", *MEASURED, *DERIVED]

LABEL_DELIVERED_FILES = f"""{_PARSED.replace("WITH", "WITH RECURSIVE", 1)},
engineered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY prn NULLS LAST, rx_time, line_no) - 1 AS id
    FROM {with_features(_VALID_LINES, "file_id, prn", "line_no")}),
inputs AS (
    SELECT model_id, file_id, line_no, feature,
        CASE feature {expand_template(_CATEGORY_CODE_TEMPLATE, ["channel", "lock_state"], " ")} {expand_template("WHEN '@' THEN @::FLOAT", _NUMERIC, " ")}
            ELSE ({parse_double("fields[list_position(names, feature)]")})::FLOAT END AS input
    FROM engineered JOIN split USING (file_id, line_no) JOIN files USING (file_id),
        (SELECT model_id, unnest(list_distinct(feature_names)) AS feature FROM saved_models) listed),
walked AS (
    SELECT file_id, line_no, id, roots.*
    FROM engineered, (SELECT * FROM saved_trees SEMI JOIN saved_models USING (model_id) WHERE node_no = 1) roots
    UNION ALL
    SELECT file_id, line_no, id, child.*
    FROM (SELECT *, 2 * node_no + (isnan(split_value) OR coalesce(input, 0) >= split_value)::INT AS next_no
          FROM walked LEFT JOIN inputs USING (model_id, file_id, line_no, feature) WHERE feature IS NOT NULL) parent
    JOIN saved_trees child
        ON child.model_id = parent.model_id AND child.tree_no = parent.tree_no AND child.node_no = next_no)
SELECT model_id, file_id, line_no, id, 1 / (1 + exp(-sum(reached))) AS p, (p >= 0.18e0)::INT AS spoofed
FROM (SELECT model_id, file_id, line_no, id, tree_no, arg_max(node_value, node_no) AS reached FROM walked GROUP BY ALL)
GROUP BY model_id, file_id, line_no, id"""
