"""Brute-force Python reference implementations of training and scoring, plus random test data generators.

A point is `(features, target, weight)`.
"""

import math
import random
from collections import Counter

from gaintree.model import Tree


def random_points(n, seed, weights=(1.0, 1.0, 2.0, 0.5, 0.0)):
    """Generate noisy points with edge-case features: continuous, tied, constant, sparse, signed zeros, heavy-tailed."""
    rng = random.Random(seed)
    points = []
    for _ in range(n):
        score = rng.gauss(0, 1)
        age = float(rng.randint(18, 30))
        flag = float(rng.random() < 0.4)
        amount = rng.choice([0.0, -0.0, 0.0, round(rng.lognormvariate(3, 4), 2)])
        target = int(score + flag - (age - 24) / 6 + rng.gauss(0, 0.8) > 0.5)
        points.append(
            ([amount, score, age, flag, 7.0, age * 12], target, rng.choice(weights))
        )
    return points + points[: n // 20]


def random_tree(depth, seed, n_features=6):
    """Generate an unbalanced tree with repeated features, out-of-range feature indices and leaf values of -1."""
    rng = random.Random(seed)

    def build_subtree(remaining_depth):
        if remaining_depth == 0 or (
            remaining_depth < depth - 2 and rng.random() < 0.15
        ):
            return Tree.leaf(rng.choice([0, 0, 1, 1, -1]))
        index = rng.randrange(n_features + 1)
        threshold = {2: rng.randint(18, 30), 5: rng.randint(216, 360)}.get(
            index, rng.choice([0, rng.gauss(0, 1)])
        )
        return Tree.split(
            index,
            threshold,
            build_subtree(remaining_depth - 1),
            build_subtree(remaining_depth - 1),
        )

    return build_subtree(depth)


def weight_of(points):
    return math.fsum(weight for _, _, weight in points)


def entropy(points):
    class_weights = [
        weight_of([p for p in points if p[1] == label])
        for label in {p[1] for p in points}
    ]
    return -sum(
        w / sum(class_weights) * math.log2(w / sum(class_weights))
        for w in class_weights
        if w > 0
    )


def sides(points, index, threshold):
    return [p for p in points if p[0][index] <= threshold], [
        p for p in points if p[0][index] > threshold
    ]


def gain(points, index, threshold):
    if not weight_of(points):
        return 0.0
    weighted_child_entropy = sum(
        weight_of(side) * entropy(side) for side in sides(points, index, threshold)
    )
    return entropy(points) - weighted_child_entropy / weight_of(points)


def distinct_feature_values(points, index):
    return sorted({features[index] for features, _, _ in points})


def best_split(points, features):
    """Return the best `(feature, threshold, gain)`, or None if no feature can split the points."""
    candidates = [
        (i, value, gain(points, i, value))
        for i in sorted(features)
        for value in distinct_feature_values(points, i)[:-1]
    ]
    return max(candidates, key=lambda candidate: round(candidate[2], 12), default=None)


def grow(points, depth=4, excluded=()):
    """Grow a tree and return it as nested dicts."""
    class_counts = Counter(target for _, target, _ in points)
    split = None
    if depth > 0 and len(class_counts) == 2 and weight_of(points) > 0:
        split = best_split(points, set(range(len(points[0][0]))) - set(excluded))
    if split is None:
        return {"value": int(class_counts[1] > class_counts[0])}
    index, threshold, _ = split
    left, right = (
        grow(side, depth - 1, [*excluded, index])
        for side in sides(points, index, threshold)
    )
    return {
        "feature_index": index,
        "feature_threshold": threshold,
        "left_child": left,
        "right_child": right,
    }


def route(tree, features, node_no=1):
    """Traverse a tree of nested dicts and return `(leaf number, prediction)`."""
    if "value" in tree:
        return node_no, tree["value"]
    value = dict(enumerate(features or [])).get(tree["feature_index"])
    go_right = (
        value is not None
        and tree["feature_threshold"] is not None
        and value > tree["feature_threshold"]
    )
    return route(
        tree["right_child" if go_right else "left_child"],
        features,
        2 * node_no + go_right,
    )


def count_correct(tree, points):
    return sum(route(tree, features)[1] == target for features, target, _ in points)


def boost(points, n_stumps):
    """Run AdaBoost and return `(feature, threshold, left value, right value, error, alpha)` for each stump."""
    stumps = []
    while (
        len(stumps) < n_stumps
        and weight_of(points)
        and (split := best_split(points, range(len(points[0][0]))))
    ):
        index, threshold, _ = split
        leaf_values = [
            int(
                weight_of([p for p in side if p[1] == 1])
                > weight_of([p for p in side if p[1] == 0])
            )
            for side in sides(points, index, threshold)
        ]
        misclassified = [
            leaf_values[features[index] > threshold] != target
            for features, target, _ in points
        ]
        error = weight_of(
            [p for p, is_error in zip(points, misclassified) if is_error]
        ) / weight_of(points)
        if not 0 < error < 0.5:
            break
        alpha = math.log((1 - error) / error) / 2
        stumps.append((index, threshold, *leaf_values, error, alpha))
        points = [
            (f, t, w * math.exp(alpha if is_error else -alpha))
            for (f, t, w), is_error in zip(points, misclassified)
        ]
    return stumps


def prune(tree, points):
    """Apply reduced-error pruning to a tree of nested dicts."""
    if "value" in tree:
        return tree
    stump = tree | {
        "left_child": {"value": "left_child"},
        "right_child": {"value": "right_child"},
    }
    pruned = tree | {
        child: prune(tree[child], [p for p in points if route(stump, p[0])[1] == child])
        for child in ("left_child", "right_child")
    }
    leaf = grow(points, depth=0)
    return (
        leaf if count_correct(leaf, points) >= count_correct(pruned, points) else pruned
    )
