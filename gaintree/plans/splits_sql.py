"""DuckDB reference queries for the `gaintree.plans.splits` jobs that produce exact results."""

from gaintree.plans.inputs_sql import (
    GAIN_ORDER,
    ONE_VS_REST_POINTS,
    TRAINING_POINTS,
    best_thresholds,
    candidates,
    grow_tree_ctes,
    zero_small_gain,
    score_with_stored_tree,
    leaf_path_conditions,
    utc_date_trunc,
)

_CANDIDATES = candidates(TRAINING_POINTS)
_SPLIT_COLUMNS = f"feature_index, threshold, {zero_small_gain()} AS gain"

SPLIT_CANDIDATES = f"SELECT feature_index, threshold, left_w0, left_w1, right_w0, right_w1 FROM {_CANDIDATES}"

SPLIT_ENTROPY = f"SELECT feature_index, threshold, split_entropy FROM {_CANDIDATES} WHERE feature_index <> 1"

INFORMATION_GAIN = f"SELECT {_SPLIT_COLUMNS} FROM {_CANDIDATES}"

BEST_THRESHOLDS = f"""
    SELECT {_SPLIT_COLUMNS}, {zero_small_gain("1 - split_entropy")} AS supplied_gain
    FROM {best_thresholds(TRAINING_POINTS)} WHERE node_weight > 0"""

BEST_SPLIT = f"""
    SELECT {_SPLIT_COLUMNS}, left_n_rows::BIGINT AS n_left, right_n_rows::BIGINT AS n_right
    FROM (
        FROM {_CANDIDATES} WHERE feature_index <> 1 AND right_n_rows > 0 AND node_weight > 0
        ORDER BY {GAIN_ORDER} LIMIT 1)"""

BEST_SPLIT_BY_SEGMENT = f"""
    WITH {grow_tree_ctes(TRAINING_POINTS, tree="segment_id", levels=1)}
    SELECT tree AS segment_id, n_rows, {_SPLIT_COLUMNS} FROM grown WHERE node_no = 1"""

FEATURE_RANKING_BY_CLASS = f"""
    SELECT target_class, gain_rank, {_SPLIT_COLUMNS}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY target_class ORDER BY {GAIN_ORDER})::INT AS gain_rank
        FROM {best_thresholds(ONE_VS_REST_POINTS, "target_class,")})
    WHERE gain_rank <= 10"""

_POINTS_WITH_LEAF = f"(SELECT node_no, features, target, weight FROM {score_with_stored_tree(TRAINING_POINTS, 'champion')})"

LEAF_BEST_SPLITS = f"""
    SELECT node_no, (left_n_rows + right_n_rows)::BIGINT AS n_rows, {_SPLIT_COLUMNS}
    FROM (
        FROM {candidates(_POINTS_WITH_LEAF, "node_no,")} ANTI JOIN {leaf_path_conditions("champion")} USING (node_no, feature_index)
        WHERE is_mixed AND node_weight > 0 AND right_n_rows > 0
        QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY {GAIN_ORDER}) = 1)"""

_POINTS_WITH_MONTH = f"(SELECT *, {utc_date_trunc('month', 'observed_at')} AS month_start FROM {TRAINING_POINTS})"

MONTHLY_THRESHOLDS = f"""
    WITH best AS (
        SELECT month_start, {_SPLIT_COLUMNS} FROM {best_thresholds(_POINTS_WITH_MONTH, "month_start,")}
        WHERE node_weight > 0 AND month_start IS NOT NULL)
    SELECT best.*, earlier.threshold AS previous_threshold
    FROM best LEFT JOIN best earlier
        ON earlier.feature_index = best.feature_index AND earlier.month_start + INTERVAL 1 MONTH = best.month_start"""
