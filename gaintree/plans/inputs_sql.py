"""Shared SQL fragments and builders for the jobs' DuckDB reference queries.

The queries favor clarity and share no logic with the Spark code: they score every candidate split at every node.
"""


def _finite_features_sql(num_features: int) -> str:
    return f"len(features) = {num_features} AND len(list_filter(features, lambda x: isfinite(x))) = {num_features}"


VALID_WEIGHT = "isfinite(weight) AND weight >= 0"


def usable(points: str, num_features: int = 12) -> str:
    """Build a subquery that filters to rows with valid features, a binary target and a valid weight."""
    return f"(FROM {points} WHERE {_finite_features_sql(num_features)} AND target IN (0, 1) AND {VALID_WEIGHT})"


TRAINING_POINTS = usable("labeled_points")
HOLDOUT_TRAIN_POINTS = (
    f"(FROM {TRAINING_POINTS} WHERE observed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00')"
)
HOLDOUT_TEST_POINTS = f"(FROM {TRAINING_POINTS} WHERE observed_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00')"
WEIGHTED_LABELS = f"(FROM labeled_points WHERE target IS NOT NULL AND {VALID_WEIGHT})"
WIDE_POINTS = f"(FROM wide_points WHERE {_finite_features_sql(100)} AND target IS NOT NULL AND {VALID_WEIGHT})"

ONE_VS_REST_POINTS = f"""(
    SELECT target_class, features, (target = target_class)::INT AS target, weight
    FROM (SELECT *, unnest((SELECT list(DISTINCT target) FROM {WIDE_POINTS})) AS target_class FROM {WIDE_POINTS})
)"""

REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM score_requests)"

LABELS = """(
    FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labeled_at DESC, target DESC NULLS LAST) = 1
)"""

EXTERNAL_PREDICTIONS = """(
    FROM outside_predictions
    QUALIFY row_number() OVER (
        PARTITION BY request_id, scorer ORDER BY predicted_at DESC, prediction DESC NULLS LAST) = 1
)"""

PARSED_LINES = r"""(
    SELECT *, target IS NOT NULL AND list_count(features) = len(features) AS parses, 1::DOUBLE AS weight
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INT) END AS target,
            list_transform(fields[2:], lambda field: CASE
                WHEN regexp_full_match(field, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)')
                THEN TRY_CAST(field AS DOUBLE) END) AS features
        FROM (
            SELECT *, list_transform(string_split(line_text, chr(9)), lambda field: trim(field, ' ')) AS fields
            FROM tsv_lines))
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (target = 1 AND prediction = 1) AS true_positive,
    count(*) FILTER (target = 0 AND prediction = 1) AS false_positive,
    count(*) FILTER (target = 0 AND prediction = 0) AS true_negative,
    count(*) FILTER (target = 1 AND prediction = 0) AS false_negative"""

ROW_COUNTS = "count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive"
TREE_COLUMNS = "node_no, feature_index, threshold, leaf_value, n_rows, n_positive"
GAIN_ORDER = "round(gain, 12) DESC, feature_index, threshold"


def with_precision_recall(counts_query: str) -> str:
    """Add precision and recall columns to a query of confusion matrix counts."""
    return f"""
        SELECT *, true_positive / nullif(true_positive + false_positive, 0) AS precision,
            true_positive / nullif(true_positive + false_negative, 0) AS recall
        FROM ({counts_query})"""


def zero_small_gain(gain: str = "gain") -> str:
    """Build an expression that replaces gains below 1e-8 with 0."""
    return f"CASE WHEN {gain} < 1e-8 THEN 0 ELSE {gain} END"


def utc_date_trunc(unit: str, timestamp: str) -> str:
    """Build an expression that truncates a timestamp to the start date of its UTC day, week or month."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def entropy_term(weight: str, total: str) -> str:
    """Build the entropy term -p * log2(p) for one class."""
    return f"CASE WHEN {weight} > 0 THEN -({weight}) / ({total}) * log2(({weight}) / ({total})) ELSE 0 END"


def binary_entropy(w0: str, w1: str) -> str:
    """Build a binary entropy expression from two class weights."""
    return f"({entropy_term(w0, f'{w0} + {w1}')} + {entropy_term(w1, f'{w0} + {w1}')})"


def group_entropies(points: str, keys: str) -> str:
    """Build a subquery of the class count, row count, positive count, total weight and entropy per group."""
    return f"""(
        SELECT {keys}, count(*) AS n_classes, sum(n_rows)::BIGINT AS n_rows, sum(n_positive)::BIGINT AS n_positive,
            sum(w) AS total_weight, sum({entropy_term("w", "total")}) AS entropy
        FROM (
            SELECT {keys}, {ROW_COUNTS}, sum(weight) AS w, sum(sum(weight)) OVER (PARTITION BY {keys}) AS total
            FROM {points} GROUP BY {keys}, target)
        GROUP BY {keys})"""


def candidates(points: str, keys: str = "") -> str:
    """Build a subquery that scores every candidate split per group. Non-empty `keys` must end with a comma."""
    window_spec = f"PARTITION BY {keys} feature_index ORDER BY threshold"
    left_right_sums = ", ".join(
        f"sum({column}) OVER below AS left_{column}, coalesce(sum({column}) OVER above, 0) AS right_{column}"
        for column in ("w0", "w1", "n_rows", "n_positive")
    )
    return f"""(
        SELECT *, left_w0 + left_w1 + right_w0 + right_w1 AS node_weight,
            left_n_positive + right_n_positive BETWEEN 1 AND left_n_rows + right_n_rows - 1 AS is_mixed,
            {binary_entropy("left_w0 + right_w0", "left_w1 + right_w1")} AS node_entropy,
            coalesce(((left_w0 + left_w1) * {binary_entropy("left_w0", "left_w1")}
                + (right_w0 + right_w1) * {binary_entropy("right_w0", "right_w1")})
                / nullif(node_weight, 0), 0) AS split_entropy,
            node_entropy - split_entropy AS gain
        FROM (
            SELECT {keys} feature_index, threshold, {left_right_sums}
            FROM (
                SELECT {keys} feature_index, threshold, {ROW_COUNTS},
                    sum(weight * (1 - target)) AS w0, sum(weight * target) AS w1
                FROM (
                    SELECT {keys} target, weight, unnest(features) + 0 AS threshold,
                        (generate_subscripts(features, 1) - 1)::INT AS feature_index
                    FROM {points})
                GROUP BY ALL)
            WINDOW below AS ({window_spec}), above AS ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)))"""


def best_thresholds(points: str, keys: str = "") -> str:
    """Build a subquery that selects each feature's highest-gain threshold per group."""
    is_top_ranked = f"row_number() OVER (PARTITION BY {keys} feature_index ORDER BY {GAIN_ORDER}) = 1"
    return f"(FROM {candidates(points, keys)} QUALIFY {is_top_ranked})"


def grow_tree_ctes(
    points: str,
    tree: str = "0",
    max_depth: str = "4",
    excluded: str = "[]",
    levels: int = 4,
) -> str:
    """Build CTEs that train trees: `grown` holds the nodes and `allowed` holds the eligible candidate splits."""
    ctes = [f"""at_0 AS MATERIALIZED (
            SELECT {tree} AS tree, 1::BIGINT AS node_no, {excluded}::INT[] AS barred, {max_depth} AS max_depth,
                features, target, weight
            FROM {points})"""]
    for level in range(levels):
        ctes.append(
            f"""
            allowed_{level} AS MATERIALIZED (
                FROM {candidates(f"(FROM at_{level} WHERE {level} < max_depth)", "tree, node_no, barred,")}
                WHERE is_mixed AND node_weight > 0 AND right_n_rows > 0 AND NOT list_contains(barred, feature_index)),
            taken_{level} AS MATERIALIZED (
                FROM allowed_{level} QUALIFY row_number() OVER (PARTITION BY tree, node_no ORDER BY {GAIN_ORDER}) = 1),
            at_{level + 1} AS MATERIALIZED (
                SELECT p.* REPLACE (
                    2 * p.node_no + (features[feature_index + 1] > threshold)::INT AS node_no,
                    list_append(p.barred, feature_index) AS barred)
                FROM at_{level} p
                JOIN taken_{level} s ON p.tree IS NOT DISTINCT FROM s.tree AND p.node_no = s.node_no)"""
        )

    def union_levels(cte_prefix: str, num_levels: int) -> str:
        return " UNION ALL ".join(
            f"FROM {cte_prefix}_{level}" for level in range(num_levels)
        )

    ctes.append(
        f"""
        allowed AS ({union_levels("allowed", levels)}),
        grown AS MATERIALIZED (
            SELECT n.*, s.node_no IS NULL AS is_leaf, feature_index, threshold, gain, node_weight,
                length(bin(n.node_no)) - 1 AS depth, (2 * n_positive > n_rows)::INT AS vote,
                CASE WHEN is_leaf THEN vote END AS leaf_value
            FROM (SELECT tree, node_no, {ROW_COUNTS} FROM ({union_levels("at", levels + 1)}) GROUP BY ALL) n
            LEFT JOIN ({union_levels("taken", levels)}) s ON n.tree IS NOT DISTINCT FROM s.tree AND n.node_no = s.node_no)"""
    )
    return ", ".join(ctes)


def traverse_tree(
    relation: str,
    tree: str,
    nodes: str = "(SELECT *, tree_name AS tree FROM tree_nodes)",
) -> str:
    """Build a subquery with one row per input row and visited node. The SQL expression `tree` selects the tree."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT *, {tree} AS tree, 1::BIGINT AS node_no FROM {relation}
            UNION ALL
            SELECT w.* REPLACE (2 * w.node_no + coalesce(
                features[feature_index + 1] > threshold AND NOT isnan(features[feature_index + 1]), false
            )::INT AS node_no)
            FROM walk w JOIN {nodes} n ON w.tree = n.tree AND w.node_no = n.node_no AND NOT n.is_leaf)
        SELECT w.*, is_leaf, feature_index, threshold, features[feature_index + 1] AS feature_value,
            leaf_value AS prediction
        FROM walk w JOIN {nodes} n ON w.tree = n.tree AND w.node_no = n.node_no)"""


def score_with_stored_tree(relation: str, tree_name: str) -> str:
    """Build a subquery that adds each row's leaf and prediction from a stored tree."""
    return f"(FROM {traverse_tree(relation, repr(tree_name))} WHERE is_leaf)"


def score_with_grown_tree(relation: str, tree: str = "0") -> str:
    """Build a subquery that adds each row's leaf and prediction from a tree in the `grown` CTE."""
    return f"(FROM {traverse_tree(relation, tree, 'grown')} WHERE is_leaf)"


def leaf_path_conditions(tree_name: str) -> str:
    """Build a subquery of the split conditions on each root-to-leaf path of a stored tree."""
    return f"""(
        SELECT leaf.node_no, leaf.leaf_value, above.feature_index, above.threshold,
            (leaf.node_no >> (up - 1)) % 2 = 1 AS goes_right
        FROM (SELECT *, unnest(range(1, 63)) AS up FROM tree_nodes WHERE is_leaf) leaf
        JOIN tree_nodes above ON above.tree_name = leaf.tree_name AND above.node_no = leaf.node_no >> up
        WHERE leaf.tree_name = '{tree_name}')"""
