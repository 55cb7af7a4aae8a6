"""DuckDB SQL equivalents of the jobs in `gaintree.plans.text`."""

from gaintree.plans.inputs_sql import (
    CONFUSION_COUNTS,
    PARSED_LINES,
    grow_tree_ctes,
    score_with_stored_tree,
    score_with_grown_tree,
    usable,
    with_precision_recall,
)

_TRAINING_LINES = f"(SELECT features, target, weight FROM {usable(PARSED_LINES)})"

TYPED_LINES = f"SELECT target, features, weight FROM {PARSED_LINES} WHERE parses"

REJECTED_LINES = f"""
    SELECT file_name, line_no, len(fields)::INT AS n_fields, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN target IS NULL THEN 'bad_target'
        WHEN NOT parses THEN 'bad_feature'
        WHEN target NOT IN (0, 1) THEN 'other_class'
        WHEN len(features) <> 12 THEN 'wrong_width'
        WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'not_finite' END AS reason
    FROM {PARSED_LINES} WHERE reason IS NOT NULL"""

TEXT_TRAINING_REPORT = f"WITH {grow_tree_ctes(_TRAINING_LINES)}" + with_precision_recall(
    f"SELECT count(*) AS n_rows, {CONFUSION_COUNTS} FROM {score_with_grown_tree(_TRAINING_LINES)}"
)

TEXT_TREE_BY_PATH = f"""
    WITH {grow_tree_ctes(_TRAINING_LINES)}
    SELECT translate(bin(node_no)[2:], '01', 'LR') AS path, feature_index, threshold AS feature_threshold, leaf_value
    FROM grown"""

_ROW_NUMBER_IN_FILE = "row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k"

RESULT_FILE_REPORTS = with_precision_recall(f"""
    SELECT file_name, count(labels.k) AS n_labels, count(results.k) AS n_results, {CONFUSION_COUNTS}
    FROM (SELECT file_name, target, {_ROW_NUMBER_IN_FILE} FROM {PARSED_LINES} WHERE parses) labels
    FULL JOIN (SELECT file_name, prediction, {_ROW_NUMBER_IN_FILE} FROM result_lines) results USING (file_name, k)
    GROUP BY file_name""")

_VALID_LINES = f"(SELECT file_name, line_no, target, features, {_ROW_NUMBER_IN_FILE} FROM {PARSED_LINES} WHERE parses)"

LINE_PREDICTIONS = f"""
    SELECT file_name, line_no, k AS result_no, target, prediction
    FROM (SELECT file_name, line_no AS given_no, {_ROW_NUMBER_IN_FILE} FROM tsv_lines) lines(file_name, given_no, line_no)
    LEFT JOIN (SELECT * RENAME (line_no AS given_no) FROM {score_with_stored_tree(_VALID_LINES, "champion")})
        USING (file_name, given_no)"""

RESULT_MISMATCHES = f"""
    SELECT file_name, k AS pair_no, line_no, target, prediction, CASE
        WHEN labels.k IS NULL THEN 'no_label'
        WHEN results.k IS NULL THEN 'no_result'
        WHEN NOT coalesce(target IN (0, 1) AND prediction IN (0, 1), false) THEN 'ignored'
        WHEN target = 0 AND prediction = 1 THEN 'false_positive'
        WHEN target = 1 AND prediction = 0 THEN 'false_negative' END AS finding
    FROM (SELECT file_name, line_no, result_no AS k, target FROM ({LINE_PREDICTIONS}) WHERE k IS NOT NULL) labels
    FULL JOIN (SELECT file_name, prediction, {_ROW_NUMBER_IN_FILE} FROM result_lines) results USING (file_name, k)
    WHERE finding IS NOT NULL"""
