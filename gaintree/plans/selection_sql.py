"""DuckDB reference queries for `gaintree.plans.selection`."""

from gaintree.plans.inputs_sql import (
    CONFUSION_COUNTS,
    HOLDOUT_TRAIN_POINTS,
    HOLDOUT_TEST_POINTS,
    TRAINING_POINTS,
    grow_tree_ctes,
    score_with_grown_tree,
    utc_date_trunc,
    traverse_tree,
    with_precision_recall,
)

_TRAIN_AND_TEST_POINTS = f"(SELECT *, 'train' AS data_set FROM {HOLDOUT_TRAIN_POINTS} UNION ALL SELECT *, 'test' FROM {HOLDOUT_TEST_POINTS})"

HOLDOUT_REPORT = f"WITH {grow_tree_ctes(HOLDOUT_TRAIN_POINTS)}" + with_precision_recall(
    f"SELECT data_set, {CONFUSION_COUNTS} FROM {score_with_grown_tree(_TRAIN_AND_TEST_POINTS)} GROUP BY data_set"
)

_SEGMENT_MODEL_NAME = "'segment ' || coalesce(segment_id::VARCHAR, 'null')"
_SELECT_PER_MODEL = f"SELECT *, unnest(['shared', {_SEGMENT_MODEL_NAME}]) AS model FROM"

SEGMENT_HOLDOUT_REPORT = f"""
    WITH {grow_tree_ctes(f"({_SELECT_PER_MODEL} {HOLDOUT_TRAIN_POINTS})", tree="model")}
    SELECT segment_id, count(*) FILTER (model = 'shared') AS n_test,
        count(*) FILTER (model = 'shared' AND prediction = target) AS n_correct_shared,
        (sum((prediction = target)::INT) FILTER (model <> 'shared'))::BIGINT AS n_correct_own
    FROM {score_with_grown_tree(f"({_SELECT_PER_MODEL} {HOLDOUT_TEST_POINTS})", "model")} GROUP BY segment_id"""

_POINTS_WITH_FOLD = (
    f"(SELECT *, ((point_id % 5 + 5) % 5)::INT AS fold FROM {TRAINING_POINTS})"
)
_CV_TRAIN_POINTS = f"(FROM (SELECT *, unnest(range(5)) AS left_out FROM {_POINTS_WITH_FOLD}) WHERE fold <> left_out)"

FOLD_REPORTS = f"WITH {grow_tree_ctes(_CV_TRAIN_POINTS, tree='left_out')}" + with_precision_recall(
    f"SELECT fold, {CONFUSION_COUNTS} FROM {score_with_grown_tree(_POINTS_WITH_FOLD, 'fold')} GROUP BY fold"
)

_IS_LEAF_AT_MAX_DEPTH = "(depth = max_depth OR is_leaf AND depth < max_depth)"

ACCURACY_BY_DEPTH = f"""
    WITH {grow_tree_ctes(HOLDOUT_TRAIN_POINTS, max_depth="8", levels=8)}
    SELECT *, row_number() OVER (ORDER BY test_accuracy DESC, max_depth) = 1 AS is_best
    FROM (
        SELECT max_depth, count(DISTINCT node_no)::INT AS n_leaves,
            avg((vote = target)::INT) FILTER (data_set = 'train') AS train_accuracy,
            avg((vote = target)::INT) FILTER (data_set = 'test') AS test_accuracy
        FROM (FROM (SELECT *, unnest(range(9))::INT AS max_depth FROM grown) WHERE {_IS_LEAF_AT_MAX_DEPTH})
        JOIN {traverse_tree(_TRAIN_AND_TEST_POINTS, "0", "grown")} USING (node_no)
        GROUP BY max_depth)"""

_POINTS_WITH_MONTH = f"(SELECT *, {utc_date_trunc('month', 'observed_at')} AS month_start FROM {TRAINING_POINTS})"
_BACKTEST_TRAIN_POINTS = f"""(
    FROM (SELECT *, unnest((SELECT list(DISTINCT month_start) FROM {_POINTS_WITH_MONTH})) AS scored_month FROM {_POINTS_WITH_MONTH})
    WHERE month_start < scored_month)"""

MONTHLY_BACKTEST = (
    f"WITH {grow_tree_ctes(_BACKTEST_TRAIN_POINTS, tree='scored_month')}"
    + with_precision_recall(
        f"""
    SELECT month_start, (SELECT n_rows FROM grown WHERE tree = month_start AND node_no = 1) AS n_train, {CONFUSION_COUNTS}
    FROM {score_with_grown_tree(_POINTS_WITH_MONTH, "month_start")} GROUP BY month_start"""
    )
)


def _explode_by_excluded_feature(points: str) -> str:
    """Build a subquery that replicates each row per excluded feature, plus a baseline (-1) with no exclusions."""
    return f"(SELECT *, unnest(range(-1, 12))::INT AS excluded_feature FROM {points})"


FEATURE_ABLATION = f"""
    WITH {grow_tree_ctes(_explode_by_excluded_feature(HOLDOUT_TRAIN_POINTS), tree="excluded_feature", excluded="[excluded_feature]")},
    tested AS (
        SELECT root.tree AS excluded_feature, root.feature_index AS root_feature,
            count(*) FILTER (prediction = target) AS n_correct
        FROM (FROM grown WHERE node_no = 1) root
        LEFT JOIN {score_with_grown_tree(_explode_by_excluded_feature(HOLDOUT_TEST_POINTS), "excluded_feature")} USING (tree)
        GROUP BY ALL)
    SELECT *, (SELECT n_correct FROM tested WHERE excluded_feature = -1) - n_correct AS n_lost
    FROM tested WHERE excluded_feature >= 0"""


def _selection_step_cte(no: int) -> str:
    remaining_features = f"(SELECT list(range) FROM range(12) WHERE range NOT IN (SELECT feature_index FROM chosen_{no - 1}))"
    select_per_candidate = f"SELECT *, unnest(unchosen) AS trial FROM (SELECT *, {remaining_features} AS unchosen FROM"
    excluded_features = "list_filter(unchosen, lambda i: i <> trial)"
    return f"""
        chosen_{no} AS MATERIALIZED (
            FROM chosen_{no - 1} UNION ALL (
                WITH {grow_tree_ctes(f"({select_per_candidate} {HOLDOUT_TRAIN_POINTS}))", tree="trial", excluded=excluded_features, levels=no)}
                SELECT {no}, trial::INT, count(*) FILTER (prediction = target) AS n_correct
                FROM {score_with_grown_tree(f"({select_per_candidate} {HOLDOUT_TEST_POINTS}))", "trial")}
                GROUP BY trial ORDER BY n_correct DESC, trial LIMIT 1))"""


SELECTED_FEATURES = f"""
    WITH chosen_0 AS (SELECT 0 AS round_no, 0 AS feature_index, 0::BIGINT AS n_correct WHERE false),
    {", ".join(map(_selection_step_cte, range(1, 5)))}
    FROM chosen_4"""
