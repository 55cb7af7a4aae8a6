"""Sharding by balanced label propagation, which co-locates linked documents while keeping shard sizes even.

Linked documents start in random shards. In each round, a join looks up the shards of each document's neighbours, the
document proposes the shard that holds most of them, and each shard admits proposals in priority order up to its
quota. Small unlinked documents and rejected documents then fill the remaining capacity.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from gaintree.errors import InvalidDataError
from gaintree.functions.arrays import count_below, array_literal
from gaintree.llm.columns import pack_rows, unpack_rows
from gaintree.operators.joins import ROWS_PER_SLICE, lookup_join
from gaintree.operators.running import add_running_totals
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

MAX_ROUNDS = 10

# Bounded because per-shard statistics are collected to the driver and broadcast.
MAX_SHARDS = 100_000

# Proposals of equal priority are hashed into this many buckets, each admitted or rejected as a whole.
_N_RANDOM_BUCKETS = 256

# Documents above this fraction of the quota are too large to fill shards evenly, so they go through label
# propagation even without links.
_FILLER_SHARE = 0.1


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_rounds: int = MAX_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its zero-based position in a random ordering of that shard.

    `docs` has a `doc_id` and an integer `size`. `links` holds undirected edges between `doc_id` and `other_id`. No
    shard deviates from the mean shard size by more than the size of the largest document, so a group of linked
    documents that does not fit in one shard is split.

    Null and negative sizes count as 0. Rows with the same id, including null, go to the same shard and get distinct
    slots. Duplicate links, self-loops and links to null or unknown ids are ignored. Existing `shard` and `slot`
    columns are overwritten. The result is deterministic for the same rows and `seed`.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InvalidDataError(f"n_shards must lie between 1 and {MAX_SHARDS:,}")
    packed = pack_rows(
        docs,
        doc_id=col("doc_id").cast("long"),
        size=greatest(col("size").cast("long"), lit(0)),
    )
    with scratch_tables(docs.sparkSession, "sharding") as persist:
        edges = persist(_symmetrize_links(links))
        nodes = persist(_nodes(packed, edges))
        n_nodes, total_size = nodes.agg(
            F.count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        quota = total_size / n_shards
        is_filler = (col("degree") == 0) & (col("size") <= quota * _FILLER_SHARE)
        propagated = _propagate_labels(
            nodes.filter(~is_filler), edges, n_shards, quota, max_rounds, seed, persist
        )
        assignments = propagated.unionByName(
            nodes.filter(is_filler), allowMissingColumns=True
        )
        shards = materialize(
            _place_unassigned(assignments, n_nodes, n_shards, quota, seed), "shards"
        )

    sharded = lookup_join(packed, shards, "doc_id", n_nodes).withColumns(
        {"turn": _seeded_hash(seed, "slot"), "one": lit(1)}
    )
    numbered = add_running_totals(
        sharded, ["shard"], "turn, size", ["one"], _priority_bucket(n_nodes // n_shards)
    )
    return unpack_rows(numbered, shard=col("shard"), slot=col("left_one") - 1)


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each row to the smallest id with the same `group_col` value, giving one link per row, not per pair."""
    members = docs.select("doc_id", col(group_col).alias("group"))
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n_rows")
    )
    min_ids = materialize(groups.filter("n_rows > 1").drop("n_rows"), "groups")
    return (
        lookup_join(members, min_ids, "group", min_ids.count())
        .filter("doc_id != other_id")
        .drop("group")
    )


def _seeded_hash(seed: int, salt: str) -> Column:
    return xxhash64("doc_id", lit(seed), lit(salt))


def _priority_bucket(n_rows: int) -> Column:
    """Range-partition the random sort key `turn` into buckets small enough for one task."""
    return shiftright("turn", 64 - max(8, (n_rows // ROWS_PER_SLICE).bit_length()))


def _symmetrize_links(links: DataFrame) -> DataFrame:
    endpoints = col("doc_id").cast("long"), col("other_id").cast("long")
    directions = (
        struct(src.alias("doc_id"), dst.alias("other_id"))
        for src, dst in (endpoints, endpoints[::-1])
    )
    return (
        links.filter("doc_id != other_id").select(inline(array(*directions))).distinct()
    )


def _nodes(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `doc_id` with its total `size` and its `degree`."""
    combined = docs.select("doc_id", "size").unionByName(
        edges, allowMissingColumns=True
    )
    nodes = combined.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.count("other_id").alias("degree")
    )
    return nodes.filter(isnotnull("size"))


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    quota: float,
    max_rounds: int,
    seed: int,
    persist: PersistFn,
) -> DataFrame:
    """Assign each node a `shard` without exceeding the quota. Nodes that do not fit get a null shard."""
    n_nodes = nodes.count()
    assignments = nodes.withColumn(
        "shard", pmod(_seeded_hash(seed, "start"), lit(n_shards)).cast("int")
    )
    for _ in range(max(1, max_rounds)):
        proposals = persist(_propose_shards(assignments, edges, n_nodes, seed))
        decisions = _admit_within_quota(proposals, quota, persist)
        assignments = decisions.select(*nodes.columns, col("admitted").alias("shard"))
        if not decisions.agg(
            count_if(~col("admitted").eqNullSafe(col("shard")))
        ).first()[0]:
            break
    return assignments


def _propose_shards(
    assignments: DataFrame, edges: DataFrame, n_nodes: int, seed: int
) -> DataFrame:
    """Add each node's proposed shard (`claimed`) and its admission priority (`turn`).

    A node only leaves its shard for one that holds a higher-ranked neighbour, by degree and then by id. Otherwise
    two neighbours would swap shards indefinitely.
    """
    rank = struct("degree", bitwise_not("doc_id").alias("seniority"))
    neighbours = assignments.select(
        col("doc_id").alias("other_id"),
        col("shard").alias("option"),
        rank.alias("leader"),
    )
    neighbour_shards = lookup_join(edges, neighbours, "other_id", n_nodes).filter(
        isnotnull("option")
    )
    vote_counts = neighbour_shards.groupBy("doc_id", "option").agg(
        F.count("*").alias("votes"), F.max("leader").alias("leader")
    )
    # The collected list has at most one candidate per shard, regardless of the node's degree.
    candidates = vote_counts.groupBy("doc_id").agg(
        collect_list(struct("option", "votes", "leader")).alias("options")
    )

    def score_candidate(candidate: Column) -> Column:
        is_current_shard = candidate["option"].eqNullSafe(col("shard"))
        votes, leader, option = (
            candidate[name].alias(name) for name in ("votes", "leader", "option")
        )
        can_move = isnull("shard") | (candidate["leader"] > rank)
        return when(
            is_current_shard | can_move, struct(votes, is_current_shard, leader, option)
        )

    scored = assignments.join(candidates, "doc_id", "left").withColumn(
        "best", array_max(transform("options", score_candidate))
    )
    # Prefer proposals that co-locate more links, then small groups, which a nearly full shard can fit without splitting.
    priority = struct(
        -_log2_bucket(coalesce("best.votes", least("degree", lit(1)))),
        _log2_bucket(greatest("best.leader.degree", "degree")),
        pmod(_seeded_hash(seed, "lot"), lit(_N_RANDOM_BUCKETS)),
    )
    return scored.select(
        *assignments.columns,
        coalesce("best.option", "shard").alias("claimed"),
        priority.alias("turn"),
    )


def _log2_bucket(count: Column) -> Column:
    return ceil(log2(count + 1))


def _admit_within_quota(
    proposals: DataFrame, quota: float, persist: PersistFn
) -> DataFrame:
    """Add `admitted`: the proposed shard if its cumulative load in priority order is within the quota, else null."""
    buckets = (
        proposals.filter(isnotnull("claimed"))
        .groupBy("claimed", "turn")
        .agg(F.sum("size").alias("size"))
    )
    running_loads = buckets.withColumn(
        "load", F.sum("size").over(Window.partitionBy("claimed").orderBy("turn"))
    )
    cutoffs = (
        running_loads.filter(col("load") <= quota)
        .groupBy("claimed")
        .agg(F.max("turn").alias("last_turn"))
    )
    with_cutoff = proposals.join(broadcast(persist(cutoffs)), "claimed", "left")
    return with_cutoff.withColumn(
        "admitted", when(col("turn") <= col("last_turn"), col("claimed"))
    )


def _place_unassigned(
    nodes: DataFrame, n_nodes: int, n_shards: int, quota: float, seed: int
) -> DataFrame:
    """Return `doc_id` and `shard` for all nodes, splitting unassigned ones over the spare capacity by running size."""
    assigned = nodes.filter(isnotnull("shard"))
    loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    boundaries = list(
        accumulate(quota - loads.get(shard, 0) for shard in range(n_shards - 1))
    )

    unassigned = nodes.filter(isnull("shard")).select(
        "doc_id", "size", _seeded_hash(seed, "fill").alias("turn")
    )
    with_totals = add_running_totals(
        unassigned, [], "turn", ["size"], _priority_bucket(n_nodes)
    )
    midpoint = col("left_size") - col("size") / 2
    shard = count_below(array_literal(boundaries, "array<double>"), midpoint, n_shards)
    return assigned.select("doc_id", "shard").unionByName(
        with_totals.select("doc_id", shard.cast("int").alias("shard"))
    )
