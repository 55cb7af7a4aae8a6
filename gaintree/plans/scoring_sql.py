"""DuckDB reference queries for `gaintree.plans.scoring`."""

from gaintree.plans.inputs_sql import REQUESTS, score_with_stored_tree, traverse_tree

DEPLOYED_PREDICTIONS = f"""
    SELECT request_id, max(prediction) FILTER (is_leaf) AS prediction,
        bool_or(NOT is_leaf AND coalesce(isnan(feature_value), true)) AS missing_input
    FROM {traverse_tree(REQUESTS, "'champion'")} GROUP BY request_id"""

PREDICTIONS_AFTER_ROLLOUT = f"""
    WITH earlier AS (FROM {score_with_stored_tree(REQUESTS, "champion")} WHERE requested_at < TIMESTAMPTZ '2025-08-01 00:00:00+00'),
    later AS (FROM {score_with_stored_tree(REQUESTS, "challenger")} WHERE requested_at >= TIMESTAMPTZ '2025-07-25 00:00:00+00')
    SELECT request_id, later.tree AS tree_name, later.prediction, earlier.prediction AS previous_prediction
    FROM later LEFT JOIN earlier USING (request_id)
    UNION ALL
    SELECT request_id, tree, prediction, NULL FROM earlier ANTI JOIN later USING (request_id)"""

DEEP_TREE_PREDICTIONS = f"SELECT point_id, target, node_no, prediction FROM {score_with_stored_tree('labeled_points', 'deep')}"

DECISION_PATHS = f"""
    SELECT request_id, row_number() OVER path::INT AS step_no, node_no, feature_index, threshold, feature_value,
        CASE WHEN lead(node_no) OVER path % 2 = 1 THEN 'right' ELSE 'left' END AS side,
        max(prediction) FILTER (is_leaf) OVER (PARTITION BY request_id) AS prediction
    FROM {traverse_tree(REQUESTS, "'challenger'")}
    WINDOW path AS (PARTITION BY request_id ORDER BY node_no)
    QUALIFY NOT is_leaf"""

_ENSEMBLE_TREE_NAMES = "unnest((SELECT list(DISTINCT tree_name) FROM tree_nodes WHERE starts_with(tree_name, 'panel_')))"

ENSEMBLE_VOTES = f"""
    SELECT *, (2 * n_votes > n_trees)::INT AS prediction
    FROM (
        SELECT request_id, count(*)::INT AS n_trees, (count(*) FILTER (prediction = 1))::INT AS n_votes
        FROM {traverse_tree(REQUESTS, _ENSEMBLE_TREE_NAMES)} WHERE is_leaf GROUP BY request_id)"""


def _json_int_sql(key: str) -> str:
    return f"CASE WHEN json_type(node, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(node ->> '{key}' AS INT) END"


DOCUMENT_NODES = f"""
    WITH RECURSIVE parts AS (
        SELECT tree_id, 1::BIGINT AS node_no, 0 AS depth, TRY_CAST(tree_json AS JSON) AS node FROM tree_documents
        UNION ALL
        SELECT tree_id, unnest([2 * node_no, 2 * node_no + 1]), depth + 1,
            unnest([json_extract(node, '$.left_child'), json_extract(node, '$.right_child')])
        FROM parts WHERE node IS NOT NULL AND depth < 62 AND {_json_int_sql("value")} IS NULL),
    nodes AS (
        SELECT tree_id, node_no, depth, {_json_int_sql("value")} IS NOT NULL AS is_leaf,
            CASE WHEN NOT is_leaf THEN {_json_int_sql("feature_index")} END AS feature_index,
            CASE WHEN NOT is_leaf AND json_type(node, '$.feature_threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (node ->> 'feature_threshold')::DOUBLE END AS threshold,
            {_json_int_sql("value")} AS leaf_value
        FROM parts)
    FROM nodes
    QUALIFY bool_and(is_leaf OR coalesce(feature_index >= 0 AND threshold IS NOT NULL AND depth < 62, false))
        OVER (PARTITION BY tree_id)"""

_REQUESTS_WITH_CURRENT_TREE = f"""(
    SELECT request_id, features, tree_id
    FROM {REQUESTS} JOIN tree_documents USING (segment_id)
    WHERE saved_at <= requested_at AND tree_id IN (SELECT tree FROM versions)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, tree_id DESC) = 1)"""

SEGMENT_TREE_PREDICTIONS = f"""
    WITH versions AS MATERIALIZED (SELECT * RENAME (tree_id AS tree) FROM ({DOCUMENT_NODES}))
    SELECT request_id, tree_id, prediction
    FROM {REQUESTS} LEFT JOIN (FROM {traverse_tree(_REQUESTS_WITH_CURRENT_TREE, "tree_id", "versions")} WHERE is_leaf)
        USING (request_id)"""
