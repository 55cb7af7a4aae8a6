"""DuckDB reference queries for the `gaintree.plans.inspection` jobs that can be expressed in SQL."""

from gaintree.plans.inputs_sql import (
    REQUESTS,
    ROW_COUNTS,
    TRAINING_POINTS,
    binary_entropy,
    score_with_stored_tree,
    leaf_path_conditions,
    utc_date_trunc,
    traverse_tree,
    with_precision_recall,
)

NODE_PROFILES = f"""
    SELECT node_no, (length(bin(node_no)) - 1)::INT AS depth, is_leaf, feature_index, threshold, leaf_value,
        coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive, {binary_entropy("w0", "w1")} AS entropy
    FROM tree_nodes LEFT JOIN (
        SELECT node_no, {ROW_COUNTS}, sum(weight * (1 - target)) AS w0, sum(weight * target) AS w1
        FROM {traverse_tree(TRAINING_POINTS, "'champion'")} GROUP BY node_no) USING (node_no)
    WHERE tree_name = 'champion'"""

LEAF_RULES = f"""
    SELECT node_no, feature_index, max(threshold) FILTER (goes_right) AS lower_bound,
        min(threshold) FILTER (NOT goes_right) AS upper_bound, leaf_value,
        coalesce(n_rows, 0) AS n_rows, coalesce(n_correct, 0) AS n_correct
    FROM {leaf_path_conditions("deep")} LEFT JOIN (
        SELECT node_no, count(*) AS n_rows, count(*) FILTER (target = prediction) AS n_correct
        FROM {score_with_stored_tree("labeled_points", "deep")} GROUP BY node_no) USING (node_no)
    GROUP BY ALL"""

PRECISION_RECALL_CURVE = with_precision_recall(f"""
    SELECT row_number() OVER called::INT AS cutoff_rank, cutoff,
        sum(n_positive) OVER called::BIGINT AS true_positive,
        sum(n_rows - n_positive) OVER called::BIGINT AS false_positive,
        sum(n_rows - n_positive) OVER ()::BIGINT - false_positive AS true_negative,
        sum(n_positive) OVER ()::BIGINT - true_positive AS false_negative
    FROM (
        SELECT cutoff, {ROW_COUNTS}
        FROM (
            SELECT target, sum(target) OVER leaf::BIGINT / count(*) OVER leaf AS cutoff
            FROM {score_with_stored_tree("labeled_points", "deep")} WHERE target IN (0, 1) WINDOW leaf AS (PARTITION BY node_no))
        GROUP BY cutoff)
    WINDOW called AS (ORDER BY cutoff DESC)""")

WEEKLY_LEAF_DRIFT = f"""
    WITH traffic AS (
        SELECT {utc_date_trunc("week", "requested_at")} AS week_start, node_no, count(*) AS n
        FROM {score_with_stored_tree(REQUESTS, "champion")} GROUP BY ALL),
    shares AS (
        SELECT week_start, node_no, coalesce(n, 0) AS n_requests,
            n_requests / sum(n) OVER (PARTITION BY week_start) AS request_share,
            coalesce(n_trained, 0) / (SELECT count(*) FROM labeled_points) AS training_share
        FROM (
            SELECT week_start,
                unnest((SELECT list(node_no) FROM tree_nodes WHERE tree_name = 'champion' AND is_leaf)) AS node_no
            FROM (SELECT DISTINCT week_start FROM traffic))
        LEFT JOIN traffic USING (week_start, node_no)
        LEFT JOIN (
            SELECT node_no, count(*) AS n_trained FROM {score_with_stored_tree("labeled_points", "champion")} GROUP BY node_no
        ) USING (node_no))
    SELECT *, sum(abs(request_share - training_share)) OVER (PARTITION BY week_start) / 2 AS week_distance
    FROM shares"""

# Enumerate all subsets of known features once per distinct pattern of left/right split decisions among the requests.
SHAPLEY_VALUES = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT *, coalesce(n_reaching, 0) AS n_rows
        FROM tree_nodes LEFT JOIN (
            SELECT node_no, count(*) AS n_reaching FROM {traverse_tree("labeled_points", "'champion'")} GROUP BY node_no
        ) USING (node_no)
        WHERE tree_name = 'champion'),
    players AS MATERIALIZED (
        SELECT feature_index, 1 << (row_number() OVER (ORDER BY feature_index) - 1)::INT AS flag, count(*) OVER () AS n
        FROM (SELECT DISTINCT feature_index FROM nodes WHERE NOT is_leaf AND feature_index IS NOT NULL)),
    patterns AS MATERIALIZED (
        SELECT request_id, coalesce(list(node_no ORDER BY node_no) FILTER (
            features[feature_index + 1] > threshold AND NOT isnan(features[feature_index + 1])), []) AS rights
        FROM {REQUESTS}, nodes GROUP BY request_id),
    walk AS (
        SELECT rights, unnest(range((SELECT 2 * max(flag) FROM players))) AS known, 1::BIGINT AS node_no,
            1::DOUBLE AS share
        FROM (SELECT DISTINCT rights FROM patterns)
        UNION ALL
        SELECT rights, known, child.node_no, share * CASE
            WHEN known & flag > 0 THEN (list_contains(rights, split.node_no)::INT = child.node_no % 2)::INT
            WHEN split.n_rows > 0 THEN child.n_rows / split.n_rows
            ELSE 1 - child.node_no % 2 END
        FROM walk JOIN nodes split ON split.node_no = walk.node_no JOIN nodes child ON child.node_no // 2 = walk.node_no
        LEFT JOIN players ON players.feature_index = split.feature_index
        WHERE share > 0),
    worths AS (
        SELECT rights, known, coalesce(sum(share) FILTER (is_leaf AND leaf_value = 1), 0) AS worth
        FROM walk JOIN nodes USING (node_no) GROUP BY ALL),
    shapley AS (
        SELECT rights, feature_index, max(worth) FILTER (known = 0) AS base_value,
            sum(worth * sign * gamma(n_others + 1) * gamma(n - n_others) / gamma(n + 1)) AS value
        FROM (
            SELECT *, CASE WHEN known & flag > 0 THEN 1 ELSE -1 END AS sign, bit_count(known & ~flag) AS n_others
            FROM worths, players)
        GROUP BY ALL)
    SELECT request_id, feature_index, CASE WHEN abs(value) < 1e-8 THEN 0 ELSE value END AS contribution, base_value
    FROM patterns JOIN shapley USING (rights)"""
