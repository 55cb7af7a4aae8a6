"""DuckDB reference queries for `gaintree.plans.evaluation`."""

from gaintree.plans.inputs_sql import (
    CONFUSION_COUNTS,
    LABELS,
    REQUESTS,
    VALID_WEIGHT,
    EXTERNAL_PREDICTIONS,
    score_with_stored_tree,
    utc_date_trunc,
    traverse_tree,
    with_precision_recall,
)

_IS_BINARY_PAIR = "coalesce(target IN (0, 1) AND prediction IN (0, 1), false)"

LABEL_PREDICTION_PAIRS = f"""
    SELECT request_id, scorer, target, prediction FROM {EXTERNAL_PREDICTIONS} JOIN {LABELS} USING (request_id)"""

SCORER_REPORTS = with_precision_recall(
    f"""
    SELECT scorer, count(*) FILTER (labeled_at IS NOT NULL AND NOT {_IS_BINARY_PAIR}) AS n_ignored, {CONFUSION_COUNTS}
    FROM {EXTERNAL_PREDICTIONS} LEFT JOIN {LABELS} USING (request_id) GROUP BY scorer"""
)

_TRAILING_WEEK_SUMS = ", ".join(
    f"sum({name}) OVER recent::BIGINT AS {name}"
    for name in ("true_positive", "false_positive", "true_negative", "false_negative")
)

TRAILING_WEEK_REPORTS = with_precision_recall(
    f"""
    SELECT scorer, request_date, n_pairs, {_TRAILING_WEEK_SUMS}
    FROM (
        SELECT scorer, {utc_date_trunc("day", "requested_at")} AS request_date, count(*) AS n_pairs, {CONFUSION_COUNTS}
        FROM ({LABEL_PREDICTION_PAIRS}) JOIN {REQUESTS} USING (request_id) WHERE {_IS_BINARY_PAIR} GROUP BY ALL)
    WINDOW recent AS (PARTITION BY scorer ORDER BY request_date RANGE INTERVAL 6 DAYS PRECEDING)"""
)

CONFUSION_MATRIX = f"""
    SELECT target, prediction, count(*) AS n_rows, coalesce(sum(weight) FILTER ({VALID_WEIGHT}), 0) AS total_weight
    FROM {score_with_stored_tree("labeled_points", "challenger")} GROUP BY ALL"""

TREE_REPORTS = with_precision_recall(f"""
    SELECT tree AS tree_name, count(*) FILTER (NOT {_IS_BINARY_PAIR}) AS n_ignored, {CONFUSION_COUNTS}
    FROM {traverse_tree("labeled_points", "unnest((SELECT list(DISTINCT tree_name) FROM tree_nodes))")}
    WHERE is_leaf GROUP BY tree""")

SEGMENT_REPORTS = with_precision_recall(f"""
    SELECT grouping(segment_id) = 1 AS is_total, segment_id, {CONFUSION_COUNTS}
    FROM {score_with_stored_tree(REQUESTS, "champion")} JOIN {LABELS} USING (request_id)
    WHERE {_IS_BINARY_PAIR} GROUP BY ROLLUP (segment_id)""")

TREE_COMPARISON = f"""
    SELECT count(*) AS n_requests, count(*) FILTER (disagree) AS n_disagree,
        count(*) FILTER (labeled AND champion_right AND challenger_right) AS both_right,
        count(*) FILTER (labeled AND champion_right AND NOT challenger_right) AS only_champion_right,
        count(*) FILTER (labeled AND NOT champion_right AND challenger_right) AS only_challenger_right,
        count(*) FILTER (labeled AND NOT champion_right AND NOT challenger_right) AS both_wrong
    FROM (
        SELECT champion.prediction IS DISTINCT FROM challenger.prediction AS disagree, target IN (0, 1) AS labeled,
            coalesce(champion.prediction = target, false) AS champion_right,
            coalesce(challenger.prediction = target, false) AS challenger_right
        FROM {score_with_stored_tree(REQUESTS, "champion")} champion
        JOIN {score_with_stored_tree(REQUESTS, "challenger")} challenger USING (request_id)
        LEFT JOIN {LABELS} USING (request_id))"""
