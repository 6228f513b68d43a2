"""Prune and verify candidate pairs in MinHash buckets without materializing a row per pair.

Each bucket is split into blocks of bounded size. A pair of blocks forms a *tile*, whose candidate pairs
are stored as bitmaps in its members' rows. A pair is assigned only to its first matching band, so it is
evaluated once, and a bucket of any size can be distributed across tasks. Members of the same cluster
(the ``circle`` column) are already known to belong together and are not compared. Each document starts
in its own cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from chartwork.llm.arrays import (
    to_binary_array,
    parent_indices,
    flatten_with_offsets,
    run_offsets,
)
from chartwork.llm.minhash import SimilarityConfig, compute_shingles
from chartwork.llm.tasks import BatchFunction, map_groups
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize

_BUCKET_KEYS = ["bucket", "band"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_SHINGLES_PER_BLOCK = 1 << 19
_BLOCK_MEMBERS = 256
_SKEW_THRESHOLD_BLOCKS = 4
_VALUES_PER_ROUND = 32
_BANDS_PER_ROUND = 4


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets with their ``load``, ``block`` and block count (``blocks``)."""
    load = greatest("n_shingles", lit(_SHINGLES_PER_BLOCK // _BLOCK_MEMBERS)).alias(
        "load"
    )
    return _assign_blocks(
        sketches.select("doc_id", load, posexplode("buckets").alias("band", "bucket"))
    )


def is_skewed() -> Column:
    """Return whether a member's bucket has so many blocks that all-pairs comparison is best avoided."""
    return col("blocks") > _SKEW_THRESHOLD_BLOCKS


def split_by_family(members: DataFrame, families: DataFrame) -> DataFrame:
    """Split each bucket by ``family``. Members without a family have no links there and are dropped."""
    joined = members.join(families.select("doc_id", "family"), "doc_id")
    family_bucket = xxhash64("bucket", "family").alias("bucket")
    return _assign_blocks(joined.select("doc_id", "load", "band", family_bucket))


def assign_clusters(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Set each member's ``circle`` from ``clusters``, which maps documents to cluster representatives."""
    joined = members.drop("circle").join(
        clusters.toDF("doc_id", "circle"), "doc_id", "left"
    )
    return joined.withColumn("circle", coalesce("circle", "doc_id"))


def all_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member for every ``other_block`` that its block must be compared with."""
    return _pair_with_block(members, explode(sequence(lit(0), col("blocks") - 1)))


def diagonal_tiles(members: DataFrame) -> DataFrame:
    """Return the subset of :func:`all_tiles` that compares each block with itself."""
    return _pair_with_block(members, col("block"))


def tiles_outside_largest_cluster(members: DataFrame) -> DataFrame:
    """Build tiles like :func:`all_tiles`, skipping comparisons within each bucket's largest cluster.

    That cluster is assigned the last blocks, which are not paired with each other.
    """
    cluster_loads = members.groupBy(*_BUCKET_KEYS, "circle").agg(
        F.sum("load").alias("load")
    )
    buckets = cluster_loads.groupBy(_BUCKET_KEYS).agg(
        max_by("circle", struct("load", "circle")).alias("main_circle"),
        _num_blocks(F.max("load")).alias("main_blocks"),
        _num_blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    in_largest = col("circle") == col("main_circle")
    n_outer = col("outer_blocks")
    block_cols = {
        "block": when(in_largest, n_outer + _hash_to_block("main_blocks")).otherwise(
            _hash_to_block("outer_blocks")
        ),
        "blocks": when(in_largest, n_outer).otherwise(n_outer + col("main_blocks")),
    }
    return all_tiles(
        lookup_join(
            members, buckets.filter(n_outer > 0), _BUCKET_KEYS, "inner"
        ).withColumns(block_cols)
    )


def pruned(
    tiles: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune each tile's pairs and return the remaining members with their ``slot`` and ``partners`` bitmap."""
    tiles = tiles.join(sketches, "doc_id").select(
        *_BUCKET_KEYS,
        least("block", "other_block").alias("low_block"),
        greatest("block", "other_block").alias("high_block"),
        "doc_id",
        "copies",
        "block",
        "circle",
        F.slice("buckets", 1, col("band")).alias("earlier_buckets"),
        "minima",
    )
    n_hashes = similarity.bands * similarity.band_values
    prefix_lengths = [*range(_VALUES_PER_ROUND, n_hashes, _VALUES_PER_ROUND), n_hashes]
    prune = partial(
        _prune_tile,
        looks={length: similarity.least_matches(length) for length in prefix_lengths},
    )
    schema = f"{tiles.select(*_TILE_KEYS, 'doc_id', 'copies').schema.toDDL()}, slot bigint, partners binary"
    return materialize(
        map_groups(tiles.repartition(*_TILE_KEYS), _TILE_KEYS, prune, schema)
    )


def verified_links(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each :func:`pruned` tile, return every linked ``doc_id`` with its ``n_links`` and component ``root``."""
    summarize = partial(_summarize_tile, threshold=similarity.threshold)
    return _verify_tiles(
        candidates,
        texts,
        similarity,
        summarize,
        "doc_id bigint, root bigint, n_links bigint",
    )


def verified_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified pairs in :func:`pruned` tiles as ``doc_a`` < ``doc_b`` with their ``jaccard``."""
    list_pairs = partial(_list_tile_pairs, threshold=similarity.threshold)
    return _verify_tiles(
        candidates,
        texts,
        similarity,
        list_pairs,
        "doc_a bigint, doc_b bigint, jaccard double",
    )


def _assign_blocks(entries: DataFrame) -> DataFrame:
    sizes = entries.groupBy(_BUCKET_KEYS).agg(
        count("*").alias("size"), _num_blocks(F.sum("load")).alias("blocks")
    )
    members = lookup_join(
        entries, sizes.filter("size > 1").drop("size"), _BUCKET_KEYS, "inner"
    )
    return members.withColumns(
        {"block": _hash_to_block("blocks"), "circle": col("doc_id")}
    )


def _pair_with_block(members: DataFrame, other_block: Column) -> DataFrame:
    return members.select(
        *_BUCKET_KEYS, "doc_id", "circle", "block", other_block.alias("other_block")
    )


def _num_blocks(load: Column) -> Column:
    return ceil(load / _SHINGLES_PER_BLOCK)


def _hash_to_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id", "band"), blocks)


def _verify_tiles(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    func: BatchFunction,
    schema: str,
) -> DataFrame:
    """Join the candidates with their ``shingles`` and apply ``func`` to each tile."""
    members = candidates.join(compute_shingles(texts, candidates, similarity), "doc_id")
    return map_groups(members.repartition(*_TILE_KEYS), _TILE_KEYS, func, schema)


def _prune_tile(
    tile: pa.RecordBatch, looks: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Drop pairs that matched in an earlier band, then those with too few matching MinHash values.

    ``looks`` maps each signature prefix length to the minimum number of matches required within it.
    """
    n_members = len(tile)
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    sides = np.arange(n_members) if is_diagonal else tile["block"].to_numpy()
    cluster_ids = tile["circle"].to_numpy()
    left, right = np.nonzero(
        (sides[:, None] < sides) & (cluster_ids[:, None] != cluster_ids)
    )

    earlier_buckets = (
        tile["earlier_buckets"].flatten().to_numpy().reshape(n_members, -1)
    )
    for band in range(0, earlier_buckets.shape[1], _BANDS_PER_ROUND):
        buckets = earlier_buckets[:, band : band + _BANDS_PER_ROUND]
        is_new_pair = (buckets[left] != buckets[right]).all(axis=1)
        left = left[is_new_pair]
        right = right[is_new_pair]
        if not len(left):
            return

    signatures = flatten_with_offsets(tile["minima"])[0].reshape(n_members, -1)
    matches = np.zeros(len(left), np.int64)
    for start, stop in pairwise([0, *looks]):
        matches += (signatures[left, start:stop] == signatures[right, start:stop]).sum(
            axis=1
        )
        is_candidate = matches >= looks[stop]
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        if not len(left):
            return

    adjacency = np.zeros((n_members, n_members), bool)
    adjacency[left, right] = True
    member_idx = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    members = tile.select([*_TILE_KEYS, "doc_id", "copies"]).take(member_idx)
    bitmaps = to_binary_array(np.packbits(adjacency[member_idx], axis=1))
    yield members.append_column("slot", pa.array(member_idx)).append_column(
        "partners", bitmaps
    )


def _find_linked_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard similarity of a tile's pairs that meet ``threshold``."""
    adjacency = np.unpackbits(
        flatten_with_offsets(tile["partners"])[0].reshape(len(tile), -1), axis=1
    )
    left, right = np.nonzero(adjacency[:, tile["slot"].to_numpy()])
    shingles, offsets = flatten_with_offsets(tile["shingles"])

    # Encode each shingle set as a bitset over the shingles shared by at least two members.
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    word_idx, bit_idx = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], 64
    )
    bitsets = np.zeros((len(tile), word_idx.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitsets,
        (parent_indices(offsets)[is_shared], word_idx),
        np.uint64(1) << bit_idx.astype(np.uint64),
    )

    intersection = np.zeros(len(left), np.int64)
    for start, stop in pairwise(run_offsets(left).tolist()):
        intersection[start:stop] = np.bitwise_count(
            bitsets[left[start]] & bitsets[right[start:stop]]
        ).sum(axis=1)
    sizes = np.diff(offsets)
    jaccard = intersection / (sizes[left] + sizes[right] - intersection)
    is_linked = jaccard >= threshold
    return left[is_linked], right[is_linked], jaccard[is_linked]


def _summarize_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's links to one row per linked member, with its link count and component ``root``."""
    left, right, _ = _find_linked_pairs(tile, threshold)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    doc_ids = tile["doc_id"].to_numpy()
    roots = doc_ids.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    yield pa.record_batch(
        {"doc_id": doc_ids, "root": roots, "n_links": n_links}
    ).filter(n_links > 0)


def _list_tile_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    left, right, jaccard = _find_linked_pairs(tile, threshold)
    doc_a, doc_b = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
    yield pa.record_batch({"doc_a": doc_a, "doc_b": doc_b, "jaccard": jaccard})
