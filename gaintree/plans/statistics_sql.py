"""DuckDB SQL equivalents of the jobs in `gaintree.plans.statistics`."""

from gaintree.plans.inputs_sql import (
    ROW_COUNTS,
    VALID_WEIGHT,
    WEIGHTED_LABELS,
    WIDE_POINTS,
    group_entropies,
    zero_small_gain,
)

SEGMENT_SUMMARY = f"""
    SELECT segment_id, {ROW_COUNTS}, max(len(features))::INT AS n_features, n_positive IN (0, n_rows) AS is_pure
    FROM labeled_points GROUP BY segment_id"""

SEGMENT_MAJORITY = f"SELECT segment_id, (2 * n_positive > n_rows)::INT AS label FROM ({SEGMENT_SUMMARY})"

SEGMENT_CLASS_WEIGHTS = f"""
    SELECT segment_id, target, sum(weight) AS class_weight,
        class_weight / nullif(sum(sum(weight)) OVER (PARTITION BY segment_id), 0) AS share
    FROM {WEIGHTED_LABELS} GROUP BY segment_id, target"""


def _overall_entropy_sql(points: str) -> str:
    return f"""
        SELECT coalesce(max(n_classes), 0) AS n_classes, coalesce(max(total_weight), 0) AS total_weight,
            coalesce(max(entropy), 0) AS entropy
        FROM {group_entropies(f"(SELECT *, 0 AS everything FROM {points})", "everything")}"""


WIDE_ENTROPY = _overall_entropy_sql(
    f"(FROM wide_points WHERE target IS NOT NULL AND {VALID_WEIGHT})"
)

SEGMENT_ENTROPIES = f"""
    SELECT segment_id, total_weight AS group_weight, entropy,
        coalesce(entropy * total_weight / nullif(sum(total_weight) OVER (), 0), 0) AS weighted_entropy
    FROM {group_entropies(WEIGHTED_LABELS, "segment_id")}"""

_WIDE_VALUES = f"""(
    SELECT (generate_subscripts(features, 1) - 1)::INT AS feature_index, unnest(features) + 0 AS category,
        target, weight
    FROM {WIDE_POINTS})"""

CATEGORICAL_GAIN = f"""
    SELECT * REPLACE ({zero_small_gain()} AS gain)
    FROM (
        SELECT feature_index, count(*) AS n_values,
            coalesce(sum(entropy * total_weight) / nullif(sum(total_weight), 0), 0) AS conditional_entropy,
            (SELECT entropy FROM ({_overall_entropy_sql(WIDE_POINTS)})) - conditional_entropy AS gain
        FROM {group_entropies(_WIDE_VALUES, "feature_index, category")} GROUP BY feature_index)"""
