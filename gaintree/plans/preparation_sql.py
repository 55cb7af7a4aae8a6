"""DuckDB reference queries for `gaintree.plans.preparation`."""

from gaintree.plans.inputs_sql import (
    LABELS,
    REQUESTS,
    ROW_COUNTS,
    TRAINING_POINTS,
    VALID_WEIGHT,
    binary_entropy,
)

STATUS_COUNTS = f"""
    SELECT status, count(point_id) AS n_rows, count(DISTINCT point_id) AS n_points
    FROM (
        SELECT unnest(['no_features', 'wrong_width', 'null_feature', 'not_finite', 'no_target', 'other_class',
            'bad_weight', 'usable']) AS status)
    LEFT JOIN (
        SELECT point_id, CASE
            WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 12 THEN 'wrong_width'
            WHEN list_count(features) < 12 THEN 'null_feature'
            WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'not_finite'
            WHEN target IS NULL THEN 'no_target'
            WHEN target NOT IN (0, 1) THEN 'other_class'
            WHEN {VALID_WEIGHT} THEN 'usable'
            ELSE 'bad_weight' END AS status
        FROM labeled_points) USING (status)
    GROUP BY status"""

LABELED_REQUESTS = f"""
    SELECT request_id, segment_id, features, target, 1::DOUBLE AS weight
    FROM {REQUESTS} JOIN {LABELS} USING (request_id) WHERE target IS NOT NULL"""

FEATURE_VALUES = """
    FROM (
        SELECT sample_id, (generate_subscripts(features, 1) - 1)::INT AS feature_index,
            unnest(features) AS feature_value, target, weight
        FROM wide_points)
    WHERE feature_index >= 2"""

SIDE_COUNTS = f"""
    SELECT CASE WHEN features[3] > 27 AND NOT isnan(features[3]) THEN 'right' ELSE 'left' END AS side, {ROW_COUNTS}
    FROM labeled_points GROUP BY side"""

# Each recursive step updates `upper_bound` for the values in every interval that is split.
ENTROPY_BINS = f"""
    WITH RECURSIVE placed AS (
        SELECT feature_index, value, {ROW_COUNTS}, sum(weight * (1 - target)) AS w0, sum(weight * target) AS w1,
            'inf'::DOUBLE AS upper_bound
        FROM (
            SELECT target, weight, unnest(features) + 0 AS value, generate_subscripts(features, 1) - 1 AS feature_index
            FROM {TRAINING_POINTS})
        GROUP BY ALL
        UNION ALL
        SELECT feature_index, value, n_rows, n_positive, w0, w1,
            CASE WHEN value <= first(value) OVER best THEN first(value) OVER best ELSE upper_bound END
        FROM (
            SELECT *, {binary_entropy("l0 + r0", "l1 + r1")} AS h,
                {binary_entropy("l0", "l1")} AS hl, {binary_entropy("r0", "r1")} AS hr,
                h - coalesce(((l0 + l1) * hl + (r0 + r1) * hr) / nullif(l0 + l1 + r0 + r1, 0), 0) AS gain
            FROM (
                SELECT *, sum(n_rows) OVER (PARTITION BY feature_index, upper_bound) AS n,
                    sum(w0) OVER below AS l0, coalesce(sum(w0) OVER above, 0) AS r0,
                    sum(w1) OVER below AS l1, coalesce(sum(w1) OVER above, 0) AS r1
                FROM placed
                WINDOW below AS (PARTITION BY feature_index, upper_bound ORDER BY value),
                    above AS (below ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)))
        WHERE n > 1
        WINDOW best AS (PARTITION BY feature_index, upper_bound ORDER BY round(gain, 12) DESC, value)
        QUALIFY first(gain > (log2(7 * (n - 1)) - 2 * (h - hl - hr)) / n) OVER best)
    SELECT feature_index::INT AS feature_index,
        row_number() OVER (PARTITION BY feature_index ORDER BY bound)::INT AS bin_no,
        nullif(bound, 'inf'::DOUBLE) AS upper_bound,
        sum(n_rows)::BIGINT AS n_rows, sum(n_positive)::BIGINT AS n_positive
    FROM (SELECT feature_index, value, n_rows, n_positive, min(upper_bound) AS bound FROM placed GROUP BY ALL)
    GROUP BY feature_index, bound"""
