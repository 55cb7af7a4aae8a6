"""DuckDB SQL equivalents of the final outputs of `gaintree.plans.streams`, where expressible in SQL."""

from gaintree.plans.inputs_sql import (
    CONFUSION_COUNTS,
    LABELS,
    PARSED_LINES,
    REQUESTS,
    WEIGHTED_LABELS,
    WIDE_POINTS,
    best_thresholds,
    group_entropies,
    zero_small_gain,
    score_with_stored_tree,
    utc_date_trunc,
    with_precision_recall,
)

LINE_COUNTS_BY_FILE = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (parses) AS n_parsed,
        count(*) FILTER (NOT parses) AS n_rejected, count(*) FILTER (parses AND target = 1) AS n_positive
    FROM {PARSED_LINES} GROUP BY file_name"""

CURRENT_LABELS = (
    f"SELECT request_id, target, labeled_at FROM {LABELS} WHERE target IS NOT NULL"
)

REQUEST_PREDICTIONS = f"SELECT request_id, requested_at, node_no, prediction FROM {score_with_stored_tree(REQUESTS, 'champion')}"

LEAF_TRAFFIC = f"""
    SELECT window_start, node_no, prediction, count(*) AS n_requests
    FROM (
        SELECT *, to_timestamp((floor(epoch(requested_at) / 21600) - unnest(range(4))) * 21600) AS window_start
        FROM ({REQUEST_PREDICTIONS}))
    GROUP BY ALL"""

QUALITY_BY_DAY = with_precision_recall(f"""
    SELECT {utc_date_trunc("day", "requested_at")} AS request_date, {CONFUSION_COUNTS}
    FROM (
        FROM ({REQUEST_PREDICTIONS}) JOIN outcomes USING (request_id)
        WHERE labeled_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labeled_at DESC, target DESC NULLS LAST) = 1)
    WHERE target IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL""")

_LABELS_WITH_DATE = f"(SELECT *, {utc_date_trunc('day', 'observed_at')} AS observed_date FROM {WEIGHTED_LABELS})"

DAILY_ENTROPY = f"""
    SELECT observed_date, n_rows, n_positive, total_weight, entropy
    FROM {group_entropies(_LABELS_WITH_DATE, "observed_date")} WHERE observed_date IS NOT NULL"""

_CLASS_0_VS_REST_POINTS = (
    f"(SELECT features, (target = 0)::INT AS target, weight FROM {WIDE_POINTS})"
)

WIDE_BEST_THRESHOLDS = f"""
    SELECT feature_index, threshold, {zero_small_gain()} AS gain
    FROM {best_thresholds(_CLASS_0_VS_REST_POINTS)} WHERE node_weight > 0"""
