"""Find connected components within document groups without enumerating all candidate pairs.

Each task takes a tile (one or two blocks of documents) and expands each component from one member,
comparing only against unvisited documents. A group of n similar documents therefore costs n
comparisons and yields n edges.

A group too large for one tile is split into blocks, each of which includes the group's first
document as a shared anchor. Duplicates may be connected only through a document other than the
anchor, so documents outside the group's largest component are next compared with a bounded subset
of it. Any that remain outside are then compared with every other block. As a result, every pair is
either compared or already connected, and no single task has to process a whole large group.

The last step is quadratic for crowded groups, which have many blocks outside their largest
component. A caller with a finer grouping strategy can have those documents returned instead.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from policylens.operators.components import connected_components
from policylens.operators.joins import join_summary
from policylens.sources.scratch import MaterializeFn

# Takes the indices of a document and its candidates within a tile; returns the matching indices.
Test = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "low", "high"]
_ROW_BATCH_SIZE = 512
_LINK_BATCH_SIZE = 2**16

# Up to this many blocks, comparing against a subset first is no faster than pairing all blocks.
_SMALL_GROUP_BLOCKS = 4


class ComponentResult(NamedTuple):
    """Each linked `node` with its smallest connected `root`, and the `doc_id`s of crowded groups."""

    components: DataFrame
    crowded: DataFrame


def find_connected_components(
    members_df: DataFrame,
    details_df: DataFrame,
    matcher_factory: Callable[..., Test],
    block_weight: int,
    materialize_fn: MaterializeFn,
    finish_crowds: bool,
) -> ComponentResult:
    """Find the connected components within each group.

    Edges within crowded groups may be missing unless `finish_crowds` is set.

    `members_df` has `group`, `doc_id` and `weight`; the total weight of a block is about
    `block_weight`. `details_df` has one row per `doc_id`, and its other columns are passed to
    `matcher_factory` for each tile.
    """
    grouped_df = materialize_fn(_deduplicate_groups(members_df, block_weight))
    is_anchor = col("doc_id") == col("anchor")
    block_ids = when(is_anchor, _index_sequence(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    blocks_df = grouped_df.select("group", "doc_id", explode(block_ids).alias("low"))
    blocks_df = blocks_df.withColumns({"high": col("low"), "label": col("doc_id")})
    components_df = connected_components(
        _link_tiles(blocks_df, details_df, matcher_factory)
    )
    crowded_df = grouped_df.filter(lit(False))

    for block_threshold, exhaustive in ((_SMALL_GROUP_BLOCKS, False), (1, True)):
        multi_block_df = grouped_df.filter(col("blocks") > block_threshold)
        if multi_block_df.isEmpty():
            continue
        labelled_df = multi_block_df.join(
            components_df, col("doc_id") == col("node"), "left"
        ).select("group", "doc_id", "weight", coalesce("root", "doc_id").alias("label"))
        unresolved_df = _find_unresolved_groups(
            materialize_fn(labelled_df), block_weight
        )
        if exhaustive and not finish_crowds:
            is_crowded = col("outside") > _SMALL_GROUP_BLOCKS
            crowded_df = unresolved_df.filter(is_crowded)
            unresolved_df = unresolved_df.filter(~is_crowded)
        tiles_df = materialize_fn(_build_remaining_tiles(unresolved_df, exhaustive))
        if not tiles_df.isEmpty():
            edges_df = _link_tiles(tiles_df, details_df, matcher_factory)
            components_df = connected_components(components_df.unionByName(edges_df))
    return ComponentResult(components_df, crowded_df.select("doc_id"))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _deduplicate_groups(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of groups of two or more, deduplicating groups with identical members."""
    group_stats_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("anchor"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    by_membership = group_stats_df.filter(col("size") > 1).groupBy(
        "size", "anchor", "membership", "blocks"
    )
    distinct_groups_df = by_membership.agg(F.min("group").alias("group")).select(
        "group", "anchor", "blocks"
    )
    return members_df.join(distinct_groups_df, "group")


def _find_unresolved_groups(labelled_df: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component groups with block counts `inside` and `outside` the `largest` one."""
    component_weights_df = labelled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats_df = component_weights_df.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        ceil(F.max("weight") / block_weight).alias("inside"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
    )
    return join_summary(labelled_df, group_stats_df.filter(col("outside") > 0), "group")


def _build_remaining_tiles(unresolved_df: DataFrame, exhaustive: bool) -> DataFrame:
    """Build comparison tiles for the documents outside each group's largest component.

    If `exhaustive`, they are paired with all other documents in the group. Otherwise they are
    paired with two blocks of the largest component, which cover all of it if it came from a single
    tile. Blocks are renumbered, outside blocks first, and a tile is the block pair `low`, `high`.
    """
    is_inside = col("label") == col("largest")
    outside_blocks = col("outside")
    block_id = when(is_inside, outside_blocks + _assign_block("inside")).otherwise(
        _assign_block("outside")
    )
    block_limit = outside_blocks + (
        col("inside") if exhaustive else least("inside", lit(2))
    )
    partners_if_outside = (
        _index_sequence(block_limit)
        if exhaustive
        else sequence(outside_blocks, block_limit - 1)
    )
    partner_blocks = when(is_inside, _index_sequence(outside_blocks)).otherwise(
        partners_if_outside
    )
    return (
        unresolved_df.filter(block_id < block_limit)
        .select("*", block_id.alias("block"), explode(partner_blocks).alias("partner"))
        .filter(col("block") != col("partner"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "doc_id", "label")
    )


def _link_tiles(
    tiles_df: DataFrame, details_df: DataFrame, matcher_factory: Callable[..., Test]
) -> DataFrame:
    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                yield from zip(
                    *batch.slice(offset, _ROW_BATCH_SIZE).to_pydict().values()
                )

    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch({"node": nodes, "root": roots})

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, tile_rows in groupby(
            iter_rows(batches), lambda row: row[: len(_TILE_KEYS)]
        ):
            labels, *columns = list(zip(*tile_rows))[len(_TILE_KEYS) :]
            edges += _find_spanning_links(labels, matcher_factory(*columns))
            if len(edges) >= _LINK_BATCH_SIZE:
                yield to_record_batch(edges)
                edges = []
        yield to_record_batch(edges)

    joined_df = tiles_df.join(details_df, "doc_id").select(
        *_TILE_KEYS, "label", *details_df.drop("doc_id").columns
    )
    partitioned_df = joined_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "label"
    )
    return partitioned_df.mapInArrow(link_partition, "node long, root long")


def _find_spanning_links(
    labels: tuple[int, ...], matcher: Test
) -> Iterator[tuple[int, int]]:
    """Yield edges between the labels that `matcher` connects. Equal labels are already connected."""
    indices_by_label = defaultdict(list)
    for index, label in enumerate(labels):
        indices_by_label[label].append(index)
    unvisited = np.ones(len(labels), bool)

    def visit(label: int) -> list[int]:
        unvisited[indices_by_label[label]] = False
        return indices_by_label.pop(label)

    for root in labels:
        frontier = visit(root) if root in indices_by_label else []
        while frontier and indices_by_label:
            matches = matcher(frontier.pop(), np.flatnonzero(unvisited))
            for label in {labels[index] for index in matches.tolist()}:
                frontier += visit(label)
                yield label, root
