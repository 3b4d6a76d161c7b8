"""Near-duplicate text detection using MinHash LSH, sequential Bayesian pruning and exact verification.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Texts that share an LSH bucket are
candidates. Their signatures are compared batch by batch, and a pair is pruned as soon as it is almost
certainly below the threshold. Only the remaining candidates' texts are fetched and compared in full.

A bucket's full set of pairs is never materialized. The first pass compares each member with one pivot,
which connects a cluster of duplicates at linear cost. The second pass compares only members that are
still in different components. Both passes split the work into *tiles* of bounded size, with columns
tile, side, band, id and component. Within a tile, each row is compared with the rows on other sides.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import (
    Batches,
    flatten_bytes,
    to_list_array,
    slices_by_weight,
    concat_ranges,
    run_bounds,
    text_sizes,
    rebatch_by_group,
)
from starmill.llm.components import connected_components, spanning_edges
from starmill.llm.minhash import (
    NUM_HASHES,
    SHINGLE_SCHEMA,
    SKETCH_SCHEMA,
    TEXT_BYTES_PER_BATCH,
    ShingleSets,
    SimilarityConfig,
    first_shared_band,
    list_shingles,
    filter_candidate_pairs,
    sketch_texts,
)
from starmill.llm.tables import broadcast_if_small, sparse_join, use_small_batches
from starmill.sources.scratch import materialize

# TILE_SIDE is the approximate number of texts per side of a tile. A bucket whose unconnected members fill more
# than CROWD_BLOCKS blocks of that size is oversized and gets prefiltered. Neither setting affects the result.
TILE_SIDE = 256
CROWD_BLOCKS = 8

PAIRS_PER_BATCH = 2**15

# Sentinel band for a tile whose pairs appear in no other tile.
_ANY_BAND = -1

_COMPONENT_SCHEMA = "id long, component long"


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents (doc_id, text), returning doc_id, n_shingles, component_id and kept for each.

    `component_id` is the smallest id in a connected component of similar texts, and that document is
    marked `kept`. Identical shingle sets are deduplicated first, so exact copies cost only one sketch each.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing, and are
    kept with a null component. Duplicate rows are all returned with the same result. If an id has several
    texts, any of them can link it to other documents. Texts are never truncated. Other columns are ignored.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(
        texts.mapInArrow(
            partial(sketch_texts, shingle_words=similarity.shingle_words), SKETCH_SCHEMA
        )
    )
    sets = materialize(
        sketches.filter("size > 0 AND id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"), first("signature").alias("signature"))
    )
    members = _bucket_members(sets, similarity)
    labels = connected_components(
        _links(_build_pivot_tiles(members), sets, texts, similarity)
    )
    merged_buckets = _merge_buckets(
        *_find_unresolved_buckets(members, labels, texts, similarity)
    )
    extra_edges = _links(
        _build_remaining_tiles(merged_buckets, _bucket_stats(merged_buckets)),
        sets,
        texts,
        similarity,
    )
    if not extra_edges.isEmpty():
        labels = connected_components(extra_edges.union(labels))

    groups = _with_component(sets, labels).select("digest", "component")
    component = when(col("id").isNotNull(), coalesce("component", "id"))
    return sketches.join(groups, "digest", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one full row per group from `near_duplicate_groups`.

    If several rows share a kept id, one whose text sorts first is kept. All rows with a null id are kept.
    """
    id_flags = (
        near_duplicate_groups(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_flags = id_flags.agg(expr("any(kept) AS kept"), expr("count(*) > 1 AS repeated"))
    duplicate_ids = materialize(id_flags.filter("repeated OR NOT kept"))
    unique_docs = sparse_join(documents, duplicate_ids, "doc_id", "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), struct(isnull("text"), "text")).alias("row")
    deduplicated = (
        sparse_join(documents, repeated_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _bucket_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (bucket, id, pivot, bucket_size) for each non-pivot member. A bucket key's low bits hold its band index."""
    band_width = similarity.band_width
    bucket_expr = f"xxhash64(substring(signature, band * {band_width} + 1, {band_width})) & {-NUM_HASHES} | band AS bucket"
    banded = sets.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(bucket_expr, "id")
    pivot = min_by("id", xxhash64("id")).alias("pivot")
    buckets = banded.groupBy("bucket").agg(pivot, count("*").alias("bucket_size"))
    candidate_buckets = broadcast_if_small(
        materialize(buckets.filter("bucket_size > 1"))
    )
    return materialize(banded.join(candidate_buckets, "bucket").filter("id != pivot"))


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(labels), "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with a pivot on one side and a subset of its buckets' members on the other.

    The number of splits per bucket is rounded up to a power of four. Most buckets with the same pivot then
    map to the same tiles, so a pair that shares many buckets is still compared roughly once.
    """
    num_splits_expr = f"bigint(pow(4, ceil(log(4, ceil(bucket_size / {TILE_SIDE})))))"
    sides_expr = (
        "inline(array(struct(0L AS side, pivot AS id), struct(1L AS side, id)))"
    )
    tiles = members.selectExpr(
        f"xxhash64(pivot, pmod(xxhash64(id), {num_splits_expr}), {num_splits_expr}) AS tile",
        sides_expr,
    ).distinct()
    return tiles.selectExpr(
        "tile", "side", f"{_ANY_BAND}L AS band", "id", "id AS component"
    )


def _find_unresolved_buckets(
    members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the members labelled by component, and `_bucket_stats` for buckets with multiple components.

    Texts that only share a passage can form an oversized bucket whose tile count grows quadratically.
    Members of such buckets that cannot match any text in another component are filtered out first.
    """
    labelled = materialize(_with_component(members.select("bucket", "id"), labels))
    stats = _bucket_stats(labelled)
    oversized = stats.filter(col("outside") > CROWD_BLOCKS)
    if oversized.isEmpty():
        return labelled, stats
    oversized_members = labelled.join(oversized, "bucket", "semi")
    candidate_ids = _filter_by_shared_shingles(
        materialize(oversized_members.select("id", "component").distinct()),
        texts,
        similarity,
    )
    labelled = materialize(
        labelled.join(oversized, "bucket", "anti").unionByName(
            oversized_members.join(candidate_ids, "id", "semi")
        )
    )
    return labelled, _bucket_stats(labelled)


def _bucket_stats(labelled: DataFrame) -> DataFrame:
    """Return each unresolved bucket's `largest` component and the number of member blocks `inside` and `outside` it."""
    component_sizes = labelled.groupBy("bucket", "component").count()
    stats = component_sizes.groupBy("bucket").agg(
        expr("max_by(component, count) AS largest"),
        expr(f"ceil(max(count) / {TILE_SIDE}) AS inside"),
        expr(f"ceil((sum(count) - max(count)) / {TILE_SIDE}) AS outside"),
    )
    return broadcast_if_small(materialize(stats.filter("outside > 0")))


def _filter_by_shared_shingles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids that share enough shingles with candidates in other components to possibly meet the threshold.

    The shared count is an upper bound on any pairwise intersection, so dropping the other ids loses no edges.
    """
    to_shingles = partial(list_shingles, shingle_words=similarity.shingle_words)
    shingles = sparse_join(texts, candidates, "id", "inner").mapInArrow(
        to_shingles, f"{_COMPONENT_SCHEMA}, {SHINGLE_SCHEMA}"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS shared"))
        .filter("shared")
    )
    counts = (
        shingles.join(materialize(shared_shingles), "shingle", "semi")
        .groupBy("id", "size")
        .count()
    )
    return materialize(
        counts.filter(similarity.reached_by(col("count"), col("size"))).select("id")
    )


def _merge_buckets(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """Merge unresolved buckets with the same largest component, returning (bucket, band, id, component) per member.

    A duplicate cluster and its near misses fill a bucket in every band. After merging, their signatures and
    texts are fetched once instead of once per band. Buckets are merged only if that reduces the pair count.
    """
    members = labelled.join(stats, "bucket")
    pair_count = expr("count_if(component != largest) * double(count(*)) AS pairs")
    unmerged_counts = (
        members.groupBy("largest", "bucket").agg(pair_count).drop("bucket")
    )
    merged_counts = (
        members.select("largest", "id", "component")
        .distinct()
        .groupBy("largest")
        .agg(pair_count)
    )
    savings = (
        unmerged_counts.union(merged_counts.selectExpr("largest", "-pairs"))
        .groupBy("largest")
        .agg(F.sum("pairs").alias("saved"))
    )
    merged_buckets = members.join(
        broadcast_if_small(materialize(savings)), "largest"
    ).selectExpr(
        "if(saved > 0, xxhash64(largest), bucket) AS bucket",
        f"if(saved > 0, {_ANY_BAND}, bucket & {NUM_HASHES - 1}) AS band",
        "id",
        "component",
    )
    return materialize(merged_buckets.distinct())


def _build_remaining_tiles(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """Build tiles covering the pairs in each bucket that are not yet connected.

    Members outside the bucket's largest component go in the first blocks, and members inside it in the rest.
    Each outside block is paired with every block, so pairs within the largest component are never compared.
    """
    block_expr = "if(component = largest, outside + pmod(xxhash64(id), inside), pmod(xxhash64(id), outside)) AS block"
    paired_block_expr = (
        "explode(sequence(0, outside + if(component = largest, 0, inside) - 1)) AS met"
    )
    return (
        labelled.join(stats, "bucket")
        .selectExpr("*", block_expr, paired_block_expr)
        .selectExpr(
            "xxhash64(bucket, least(block, met), greatest(block, met)) AS tile",
            "if(block = met, component, block) AS side",
            "band",
            "id",
            "component",
        )
    )


def _links(
    tiles: DataFrame, sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges between components to connect all similar pairs in the tiles."""
    candidates = materialize(
        tiles.join(sets.drop("digest"), "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            partial(_prune_candidates, similarity=similarity),
            f"tile long, {_COMPONENT_SCHEMA}, partners array<long>",
        )
    )
    return materialize(
        sparse_join(texts, candidates.select("id"), "id", "semi")
        .join(candidates, "id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidates, similarity=similarity), "one long, other long"
        )
    )


def _prune_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the tile rows of pairs that pass pruning. One row of each pair lists the other's id in `partners`.

    A pair that shares several buckets is handled only in the bucket of its first matching band.
    """
    matches_needed = similarity.matches_needed()
    band_width = similarity.band_width
    for batch in rebatch_by_group(batches, "tile"):
        band, ids, component, size = (
            batch[name].to_numpy() for name in ("band", "id", "component", "size")
        )
        signatures = flatten_bytes(batch["signature"])[0].reshape(-1, NUM_HASHES)
        candidates = []
        for pairs in _iter_tile_pairs(
            batch["tile"].to_numpy(), batch["side"].to_numpy()
        ):
            passes_size_filter = similarity.reached_by(
                size[pairs].min(axis=0), size[pairs].max(axis=0)
            )
            pairs = pairs[
                :, passes_size_filter & (component[pairs[0]] != component[pairs[1]])
            ]
            pairs = filter_candidate_pairs(signatures, pairs, matches_needed)
            tile_band = band[pairs[0]]
            candidates.append(
                pairs[
                    :,
                    (tile_band == _ANY_BAND)
                    | (tile_band == first_shared_band(signatures, pairs, band_width)),
                ]
            )
        pairs = np.hstack(candidates)
        partners = to_list_array(
            ids[pairs[1]], np.bincount(pairs[0], minlength=len(batch))
        )
        yield batch.select(["tile", "id", "component"]).append_column(
            "partners", partners
        ).take(np.unique(pairs))


def _iter_tile_pairs(tile: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs, pairing each row with the rows on later sides of its tile."""
    side_bounds = run_bounds(tile, side)
    tile_bounds = run_bounds(tile)
    partner_starts = np.repeat(side_bounds[1:], np.diff(side_bounds))
    counts = np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - partner_starts
    for chunk in slices_by_weight(counts, PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk]),
                concat_ranges(partner_starts[chunk], counts[chunk]),
            ]
        )


def _verify_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        bounds = run_bounds(batch["tile"].to_numpy())
        for tile_slice in slices_by_weight(
            np.add.reduceat(text_sizes(batch["text"]), bounds[:-1]),
            TEXT_BYTES_PER_BATCH,
        ):
            rows = batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            endpoints = rows["component"].to_numpy()[
                _find_similar_pairs(rows, similarity)
            ]
            yield pa.record_batch(list(spanning_edges(*endpoints)), ["one", "other"])


def _find_similar_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the candidate pairs whose exact Jaccard index meets the threshold, as a (2, n) array of row indices."""
    sets = ShingleSets(batch["text"], similarity.shingle_words)
    tiles = batch["tile"].to_pylist()
    ids = batch["id"].to_pylist()
    rows_by_key = defaultdict(list)
    for row in np.flatnonzero(sets.sizes).tolist():
        rows_by_key[tiles[row], ids[row]].append(row)
    comparisons = [np.empty((3, 0), np.int64)]
    for row, partners in enumerate(batch["partners"].to_pylist()):
        if partners and sets.sizes[row]:
            partner_rows = np.array(
                [
                    partner_row
                    for partner in partners
                    for partner_row in rows_by_key[tiles[row], partner]
                ]
            )
            comparisons.append(
                np.stack(
                    [
                        np.full(len(partner_rows), row),
                        partner_rows,
                        sets.shared(row, partner_rows),
                    ]
                )
            )
    left, right, intersection = np.hstack(comparisons)
    return np.stack([left, right])[
        :,
        similarity.reached_by(
            intersection, sets.sizes[left] + sets.sizes[right] - intersection
        ),
    ]
