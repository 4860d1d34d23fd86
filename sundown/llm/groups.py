"""Pairwise comparison within groups of any size, using bounded tiles instead of materializing a row per pair."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import map_tiles

TILE = ("group", "low_block", "high_block")
MEMBERS_PER_PIVOT = 32
FLOOD_FILL_BATCH_SIZE = 8

# Takes two arrays of row indices into a tile and returns a boolean matrix of the linked pairs.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]


def filter_multi_member_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Keep the rows of groups with more than one member, adding ``size`` and ``blocks`` and dropping ``weight``.

    ``members`` needs ``group``, ``id`` and ``weight``. ``blocks`` is the number of blocks of about ``block_weight``
    that the group splits into. Groups with identical members are deduplicated, keeping the smallest group id.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.bit_xor(F.xxhash64("id")).alias("roster"),
    )
    distinct_groups = (
        group_stats.where("size > 1")
        .groupBy("size", "blocks", "roster")
        .agg(F.min("group").alias("group"))
    )
    return members.drop("weight").join(
        materialize(distinct_groups.drop("roster")).hint("shuffle_hash"), "group"
    )


def assign_block(num_blocks: Column | str = "blocks") -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "id"), num_blocks)


def find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups with unresolved (``loose``) members, with block counts for their unresolved and resolved members."""
    unresolved_fractions = members.groupBy("group", "blocks").agg(
        F.avg(F.col("loose").cast("int")).alias("share")
    )
    block_count_exprs = (
        "ceil(blocks * share) AS loose_blocks",
        "ceil(blocks * (1 - share)) AS settled_blocks",
    )
    return materialize(
        unresolved_fractions.where("share > 0").selectExpr("group", *block_count_exprs)
    )


def into_tiles(members: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Replicate members into two-block tiles, pairing each unresolved ``block`` once with every block in its group."""
    loose_blocks = F.col("loose_blocks")
    block = F.when(F.col("loose"), assign_block(loose_blocks)).otherwise(
        loose_blocks + assign_block("settled_blocks")
    )
    other_block = F.expr(
        "explode(sequence(0, loose_blocks + IF(loose, settled_blocks, 0) - 1))"
    )
    replicated = (
        members.join(unsettled, "group")
        .withColumn("block", block)
        .withColumn("other", other_block)
    )
    tile_keys = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_keys).drop(
        "other", "blocks", "loose", "loose_blocks", "settled_blocks"
    )


def find_spanning_edges(
    members: DataFrame, comparer: LinkPredicateFactory
) -> DataFrame:
    """Return sparse edges (``id``, ``root``) with the same connected components as an all-pairs comparison per group.

    ``members`` has ``group``, ``id``, ``blocks`` and a binary ``payload``. The first pass compares each block
    internally and against a few pivots replicated to every block in the group. Members connected to the largest pivot
    cluster are already in one component and need not be compared with each other, so a group of near-duplicates
    resolves in linear time. The second pass compares the unresolved (``loose``) members with every block in the group.
    """
    is_pivot = (F.col("blocks") > 1) & (
        F.pmod(F.xxhash64("group", "id"), F.col("blocks") * MEMBERS_PER_PIVOT) == 0
    )
    members = members.select(
        "group",
        "id",
        "blocks",
        "payload",
        is_pivot.alias("pivot"),
        assign_block().alias("home"),
    )
    block_members = members.withColumn(
        "block", F.expr("explode(IF(pivot, sequence(0, blocks - 1), array(home)))")
    )
    schema = (
        "group long, id long, blocks long, root long, loose boolean, payload binary"
    )
    block_results = materialize(
        map_tiles(
            block_members,
            ["group", "block"],
            partial(_link_within_block, comparer),
            schema,
        )
    )
    edges = block_results.select("id", "root")

    multi_block_members = block_results.where(F.isnotnull("payload"))
    unresolved_groups = find_unresolved_groups(multi_block_members)
    if not unresolved_groups.count():
        return edges
    tiles = into_tiles(multi_block_members, unresolved_groups)
    return edges.unionByName(
        map_tiles(
            tiles, TILE, partial(_link_across_blocks, comparer), "id long, root long"
        )
    )


def flood_fill(is_linked: LinkPredicate, indices: np.ndarray) -> np.ndarray:
    """Map each index to the first index in its connected component, skipping pairs that are already connected."""
    roots = np.arange(len(indices))
    unvisited = np.arange(len(indices))
    while len(unvisited) > 1:
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            matched = is_linked(
                indices[frontier[:FLOOD_FILL_BATCH_SIZE]], indices[unvisited]
            ).any(axis=0)
            roots[unvisited[matched]] = seed
            frontier = np.concatenate(
                [frontier[FLOOD_FILL_BATCH_SIZE:], unvisited[matched]]
            )
            unvisited = unvisited[~matched]
    return indices[roots]


def _link_within_block(
    comparer: LinkPredicateFactory, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Link the members of one block. In multi-block groups, keep one copy of each payload for the cross-block pass."""
    is_linked = comparer(tile["payload"])
    indices = np.arange(len(tile))
    roots = flood_fill(is_linked, indices)
    pivots = np.flatnonzero(tile["pivot"])
    # Pick the largest cluster using only the pivots, so that every block picks the same one.
    main_root = (
        roots[np.bincount(flood_fill(is_linked, pivots)).argmax()]
        if len(pivots)
        else -1
    )
    keep_payload = (tile["blocks"].to_numpy() > 1) & (
        tile["home"].to_numpy() == tile["block"].to_numpy()
    )
    result = {
        **{name: tile[name] for name in ("group", "id", "blocks")},
        "root": tile["id"].to_numpy()[roots],
        "loose": roots != main_root,
        "payload": pc.if_else(keep_payload, tile["payload"], None),
    }
    return pa.record_batch(result).filter(keep_payload | (roots != indices))


def _link_across_blocks(
    comparer: LinkPredicateFactory, tile: pa.RecordBatch
) -> pa.RecordBatch:
    roots = tile["root"].to_numpy()
    merged_roots = roots[flood_fill(comparer(tile["payload"]), np.arange(len(tile)))]
    edges = np.unique(
        np.column_stack([roots, merged_roots])[roots != merged_roots], axis=0
    )
    return pa.record_batch({"id": edges[:, 0], "root": edges[:, 1]})
