"""DuckDB SQL equivalents of the jobs in `gaintree.plans.training`, where expressible in SQL."""

from gaintree.plans.inputs_sql import (
    GAIN_ORDER,
    CONFUSION_COUNTS,
    ONE_VS_REST_POINTS,
    REQUESTS,
    ROW_COUNTS,
    TRAINING_POINTS,
    TREE_COLUMNS,
    candidates,
    grow_tree_ctes,
    zero_small_gain,
    score_with_stored_tree,
    score_with_grown_tree,
    usable,
    traverse_tree,
    with_precision_recall,
)
from gaintree.plans.preparation_sql import LABELED_REQUESTS

_DEFAULT_TREE_CTES = grow_tree_ctes(TRAINING_POINTS)

DEFAULT_TREE = f"WITH {_DEFAULT_TREE_CTES} SELECT {TREE_COLUMNS} FROM grown"

FULL_DEPTH_TREE = f"WITH {grow_tree_ctes(TRAINING_POINTS, max_depth='12', levels=12)} SELECT {TREE_COLUMNS} FROM grown"

_POINTS_BY_SETTING = f"""(
    SELECT *, unnest((
        SELECT list(setting) FROM fit_settings setting
        WHERE coalesce(len(list_filter(excluded_features, lambda i: i NOT BETWEEN 0 AND 11)), 0) = 0)) AS setting
    FROM {TRAINING_POINTS})"""
_SETTING_TREE_CTES = grow_tree_ctes(
    _POINTS_BY_SETTING,
    tree="setting.setting_name",
    max_depth="coalesce(setting.max_depth, 4)",
    excluded="list_distinct(coalesce(setting.excluded_features, []))",
    levels=12,
)

TREES_BY_SETTING = (
    f"WITH {_SETTING_TREE_CTES} SELECT tree AS setting_name, {TREE_COLUMNS} FROM grown"
)

TREES_BY_SEGMENT = f"""
    WITH {grow_tree_ctes(TRAINING_POINTS, tree="segment_id")} SELECT tree AS segment_id, {TREE_COLUMNS} FROM grown"""

TREES_BY_CLASS = f"""
    WITH {grow_tree_ctes(ONE_VS_REST_POINTS, tree="target_class")}
    SELECT tree AS target_class, {TREE_COLUMNS} FROM grown"""

_BALANCED_POINTS = f"""(
    SELECT * REPLACE (coalesce(weight / nullif(sum(weight) OVER (PARTITION BY target), 0), 0) AS weight)
    FROM {TRAINING_POINTS})"""

CLASS_BALANCED_TREE = (
    f"WITH {grow_tree_ctes(_BALANCED_POINTS)} SELECT {TREE_COLUMNS} FROM grown"
)

_OLD_AND_NEW_POINTS = usable(
    f"(FROM labeled_points UNION ALL BY NAME {LABELED_REQUESTS})"
)

RETRAINED_TREE = (
    f"WITH {grow_tree_ctes(_OLD_AND_NEW_POINTS)} SELECT {TREE_COLUMNS} FROM grown"
)

DEFAULT_TREE_PREDICTIONS = f"WITH {_DEFAULT_TREE_CTES} SELECT request_id, prediction FROM {score_with_grown_tree(REQUESTS)}"

_LINE_ITEMS = """(
    SELECT [l_quantity, l_extendedprice, l_discount, l_tax, l_linenumber]::DOUBLE[] AS features,
        (features[2] * (1 - features[3]) > 2000 * features[1])::INT AS target, 1::DOUBLE AS weight
    FROM lineitem)"""

LINE_ITEM_REPORT = f"WITH {grow_tree_ctes(usable(_LINE_ITEMS, 5))}" + with_precision_recall(
    f"SELECT count(*) AS n_rows, {CONFUSION_COUNTS} FROM {score_with_grown_tree(usable(_LINE_ITEMS, 5))}"
)

_ORDERS = """(
    SELECT o_orderkey, CASE o_orderstatus WHEN 'F' THEN 1 WHEN 'O' THEN 0 END AS target, 1::DOUBLE AS weight,
        [o_totalprice, epoch_us(o_orderdate),
            CASE WHEN o_orderpriority IS NOT NULL THEN rank() OVER (ORDER BY o_orderpriority) END]::DOUBLE[] AS features
    FROM orders)"""

ORDER_PREDICTIONS = f"""
    WITH {grow_tree_ctes(usable(_ORDERS, 3))} SELECT o_orderkey, node_no, prediction FROM {score_with_grown_tree(_ORDERS)}"""

TRAINING_TRACE = f"""
    WITH {_DEFAULT_TREE_CTES}
    SELECT node_no, best.feature_index, best.threshold, {zero_small_gain("best.gain")} AS gain, node_entropy,
        best.feature_index = grown.feature_index AS chosen
    FROM (FROM allowed QUALIFY row_number() OVER (PARTITION BY node_no, feature_index ORDER BY {GAIN_ORDER}) = 1) best
    JOIN grown USING (node_no)"""

FEATURE_IMPORTANCE = f"""
    WITH {_DEFAULT_TREE_CTES}
    SELECT feature_index, n_splits, {zero_small_gain("removed")} AS importance
    FROM (
        SELECT feature_index, count(node_no)::INT AS n_splits,
            coalesce(sum(gain * node_weight) / (SELECT sum(weight) FROM at_0), 0) AS removed
        FROM (SELECT range::INT AS feature_index FROM range(12)) LEFT JOIN grown USING (feature_index)
        GROUP BY feature_index)"""

REFITTED_LEAVES = f"""
    SELECT node_no, coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive, leaf_value AS old_value,
        coalesce((2 * n_positive > n_rows)::INT, leaf_value) AS new_value
    FROM tree_nodes
    LEFT JOIN (SELECT node_no, {ROW_COUNTS} FROM {score_with_stored_tree(TRAINING_POINTS, "deep")} GROUP BY ALL) USING (node_no)
    WHERE tree_name = 'deep' AND is_leaf"""


def _boosting_step_ctes(no: int) -> str:
    return f"""
        stump_{no} AS MATERIALIZED (
            SELECT {no} AS round_no, feature_index, threshold, (left_w1 > left_w0)::INT AS left_value,
                (right_w1 > right_w0)::INT AS right_value, error, ln((1 - error) / error) / 2 AS alpha
            FROM (
                SELECT *, (least(left_w0, left_w1) + least(right_w0, right_w1)) / node_weight AS error
                FROM {candidates(f"weighted_{no - 1}")} WHERE right_n_rows > 0 AND node_weight > 0
                ORDER BY {GAIN_ORDER} LIMIT 1)
            WHERE error > 0 AND error < 0.5),
        weighted_{no} AS MATERIALIZED (
            SELECT features, target, weight * exp(if(
                if(features[s.feature_index + 1] > s.threshold, s.right_value, s.left_value) = target,
                -s.alpha, s.alpha)) AS weight
            FROM (SELECT *, (SELECT s FROM stump_{no} s) AS s FROM weighted_{no - 1}) WHERE s IS NOT NULL)"""


BOOSTED_STUMPS = f"""
    WITH weighted_0 AS {TRAINING_POINTS}, {", ".join(map(_boosting_step_ctes, range(1, 11)))}
    {" UNION ALL ".join(f"FROM stump_{no}" for no in range(1, 11))}"""

PRUNED_TREE = f"""
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT node_no, length(bin(node_no)) - 1 AS depth, n.is_leaf, n.feature_index, n.threshold, leaf_value,
            count(target) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
            n_rows - count(*) FILTER (target = leaf_value) AS as_stored,
            least(n_positive, n_rows - n_positive) AS as_majority
        FROM (FROM tree_nodes WHERE tree_name = 'deep') n
        LEFT JOIN {traverse_tree("(FROM labeled_points WHERE target IN (0, 1))", "'deep'")} USING (node_no)
        GROUP BY node_no, n.is_leaf, n.feature_index, n.threshold, leaf_value),
    climb AS (
        SELECT 62 AS level, node_no, depth, as_stored AS n_errors FROM counted WHERE is_leaf
        UNION ALL
        SELECT level - 1, c.node_no, c.depth,
            if(c.is_leaf, c.as_stored, least(c.as_majority, sum(n_errors)))::BIGINT
        FROM climb b JOIN counted c ON c.node_no = if(b.depth = level, b.node_no // 2, b.node_no)
        GROUP BY level, c.node_no, c.depth, c.is_leaf, c.as_stored, c.as_majority),
    decided AS (
        SELECT *, NOT is_leaf AND n_errors = as_majority AS is_cut
        FROM counted JOIN (SELECT node_no, n_errors FROM climb WHERE level = depth) USING (node_no)),
    kept AS (
        FROM decided WHERE node_no = 1
        UNION ALL
        SELECT child.* FROM kept JOIN decided child ON child.node_no // 2 = kept.node_no WHERE NOT kept.is_cut)
    SELECT node_no, if(is_cut, NULL, feature_index) AS feature_index, if(is_cut, NULL, threshold) AS threshold,
        if(is_cut, (2 * n_positive > n_rows)::INT, leaf_value) AS leaf_value, n_rows, n_errors
    FROM kept"""
