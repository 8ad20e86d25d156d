"""Near-duplicate detection for embeddings using random-projection LSH and sorted-neighbourhood search.

Each pass centres the vectors on their label's mean and builds a sort key from the signs of 64 random
projections. Similar vectors tend to share a key prefix, so they sort close together. Each vector is
compared with a sliding window of the vectors after it, and the verified pairs from all passes are
unioned. Exact duplicates are collapsed into a single point beforehand.

The number of passes required depends on the data distribution, so recall is measured by comparing
sampled probes with every point in their label. For labels with low recall, the number of passes is
doubled until the target is met, falling back to an all-pairs comparison once that is no more expensive.

Windows are prefiltered using separate 256-bit sketches, so a pass shuffles a few dozen bytes per point
regardless of the embedding dimension. Only candidates (points with a similar sketch in their window)
are joined to their embeddings and compared exactly. On large tables the passes run sequentially.

A window cannot hold all neighbours of a point in or near a dense cluster (the `crowd` column): a
component that is densely linked or outgrows a window. The passes only locate these clusters. Their
members and nearby points are then compared with every point that the triangle inequality cannot prune.
These links are counted exactly and merged into the components without being stored as pairs. Core
points, within half the threshold angle of the centroid, are all linked to each other, so only the
remaining pairs are compared, tile by tile.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.binding import let
from quotelake.llm.buffers import concat_text_bytes, merge_sets
from quotelake.llm.groups import with_component_representative
from quotelake.llm.ranking import integer_divide, with_position
from quotelake.operators.components import connected_components, relabel_by_component
from quotelake.operators.frames import create_local_dataframe
from quotelake.operators.joins import join_lookup
from quotelake.storage import (
    materialize,
    materialize_counted,
    materialize_result,
    release_materialized,
)

# Maximum number of values in the replicated sketches or vectors of one batch of concurrent passes.
NUMBERS_AT_ONCE = 1 << 30
# Target recall for every label, measured on the links of its probes.
RECALL = 0.99

# Size of the block of points that a task processes at a time, in multiples of the window size.
_WINDOWS_PER_BLOCK = 8
# A point is in a dense cluster if it links to at least 1/N of the points in a window.
_CROWD_SHARE = 8
# Sketch length in bits, and the sketch filter's false-negative rate for a pair exactly at the threshold.
_SKETCH_BITS, _SKETCH_MISS = 256, 1e-6
# Approximate size of a point's sort key and sketch, measured in vector elements.
_SKETCH_NUMBERS = 16
# Sample one in N points as a probe, or more often if needed to reach the minimum probe count per label.
_PROBE_EVERY, _LEAST_PROBES = 100, 1024
# Tolerance that exceeds the floating-point error in an angle or cosine.
_SLACK = 1e-6
# Blocking key: only points that match on these columns can be linked.
_LABEL = ["label", "size"]
_PAIRS = "point bigint, other bigint, in_crowd boolean"
_ZONES = "crowd bigint, point bigint, angle double, is_home boolean"


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    passes: int | None = None,
    seed: int = 0,
    numbers_at_once: int = NUMBERS_AT_ONCE,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every input row of (vec_id, embedding, label).

    Two vectors with the same label and dimension are linked if the search finds them and their cosine
    similarity is at least `threshold` in double precision; there are no false positives. `n_links` is
    the number of other rows linked directly, `component_id` is the smallest id in the connected
    component, and `kept` marks the row with that id. By default, `passes` starts at the value of
    `estimate_required_passes` for the largest label and grows until every label's measured recall
    reaches `RECALL`. An explicit value runs exactly that many passes without measuring recall.
    `numbers_at_once` limits the disk usage of concurrent passes and does not affect the result.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains a
    null or non-finite value. Every row counts as a vector, so duplicate rows link to each other and
    are kept or dropped together. A null id is never the `component_id` of a component with a non-null
    id. Empty input returns no rows, and extra columns are ignored.
    """
    if not 0 < threshold <= 1 or window < 1 or (passes is not None and passes < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the window and the passes at least 1"
        )
    rows = vectors.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("digest")
    )
    distinct = (
        rows.dropna(subset="digest")
        .groupBy("digest", "label", "embedding")
        .agg(F.count("*").alias("copies"))
    )
    points = materialize(
        distinct.withColumns(
            {"size": F.size("embedding"), "point": F.monotonically_increasing_id()}
        )
    )
    found, components, zones = _search_similar_pairs(
        points, threshold, window, passes, seed, numbers_at_once
    )
    link_counts, components = _compute_link_counts_and_components(
        points, found, components, zones, threshold, window
    )

    members = materialize(
        join_lookup(rows.select("vec_id", "digest"), link_counts, ["digest"]).drop(
            "digest"
        )
    )
    grouped = with_component_representative(members, "point", "vec_id", components)
    component = F.when(F.isnull("point"), F.col("vec_id")).otherwise(
        F.col("first_member")
    )
    return grouped.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_required_passes(
    points: int, threshold: float, window: int, recall: float = 0.999
) -> int:
    """Estimate the passes needed to find a pair at the threshold among `points` points with probability `recall`.

    A pass finds the pair if its common key prefix is long enough to match only half a window of points.
    This assumes uniformly distributed directions; embeddings in a narrow cone need more passes.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    if points <= window + 1 or bit_match_prob == 1:
        return 1
    return math.ceil(
        math.log(1 - recall)
        / math.log1p(-(bit_match_prob ** math.log2(2 * points / window)))
    )


def max_sketch_distance(threshold: float) -> int:
    """Return the sketch Hamming distance that at most one in a million linked pairs is expected to exceed."""
    flip_prob = math.acos(threshold) / math.pi
    bits = _SKETCH_BITS
    probabilities = (
        math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
        for k in range(bits)
    )
    return sum(
        cumulative < 1 - _SKETCH_MISS for cumulative in accumulate(probabilities)
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash that identifies exact duplicates, or null for a vector that cannot be linked."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    can_link = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(half), "label", vector).alias(half) for half in ("high", "low")
    )
    return F.when(can_link, F.struct(*hashes))


def _search_similar_pairs(
    points: DataFrame,
    threshold: float,
    window: int,
    passes: int | None,
    seed: int,
    numbers_at_once: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the required passes and return the pairs, their components and the zones for exact link counting."""
    max_label_size = points.groupBy(_LABEL).count().agg(F.max("count")).first()[0] or 1
    pass_ids = range(
        passes or estimate_required_passes(max_label_size, threshold, window)
    )
    found = create_local_dataframe(points.sparkSession, [], _PAIRS)
    search_points = points
    while True:
        found = _run_passes(
            found, search_points, pass_ids, threshold, window, seed, numbers_at_once
        )
        components = connected_components(found.select("point", "other"))
        members = _find_dense_cluster_members(found, components, window)
        zones = materialize_result(
            partial(_build_comparison_zones, points, members, threshold, window)
        )
        if passes or max_label_size <= window + 1:
            return found, components, zones

        # Exclude dense clusters: their links are exact and numerous enough to mask low recall elsewhere.
        sparse_points = points.join(zones.filter("is_home"), "point", "left_anti")
        low_recall_labels = materialize_result(
            partial(_find_low_recall_labels, sparse_points, found, threshold, window)
        )
        max_remaining_size = low_recall_labels.agg(F.max("points")).first()[0]
        if not max_remaining_size:
            return found, components, zones
        search_points = materialize(
            join_lookup(sparse_points, low_recall_labels, _LABEL, "inner")
        )
        pass_ids = range(pass_ids.stop, 2 * pass_ids.stop)
        if max_remaining_size <= 2 * len(pass_ids) * window:
            members = members.union(search_points.select("point", "first_point"))
            return (
                found,
                components,
                materialize_result(
                    partial(_build_comparison_zones, points, members, threshold, window)
                ),
            )
        release_materialized(components, zones, low_recall_labels)


def _find_low_recall_labels(
    points: DataFrame, found: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return (label, size, points, first_point) for labels whose probe recall in `found` is below `RECALL`."""
    labels = materialize(
        points.groupBy(_LABEL).agg(
            F.count("*").alias("points"), F.min("point").alias("first_point")
        )
    )
    interval = F.greatest(
        F.lit(1),
        F.least(F.lit(_PROBE_EVERY), integer_divide(F.col("points"), _LEAST_PROBES)),
    )
    probes = join_lookup(points, labels, _LABEL).filter(
        F.pmod("digest.low", interval) == 0
    )
    targets = probes.select(*_LABEL, "point", "embedding", F.lit(threshold)).toDF(
        *_LABEL, "target", "centre", "least"
    )
    targets = materialize(targets)
    endpoints = F.least("target", "point").alias("point"), F.greatest(
        "target", "point"
    ).alias("other")
    true_links = (
        _find_points_near_targets(targets, points, window)
        .filter("target != point")
        .select("target", *endpoints)
    )
    checked = true_links.join(
        found.filter("NOT in_crowd"), ["point", "other"], "left"
    ).join(targets, "target")
    recalls = checked.groupBy(_LABEL).agg(
        (F.count("in_crowd") / F.count("*")).alias("recall")
    )
    return labels.join(recalls.filter(F.col("recall") < RECALL), _LABEL, "left_semi")


def _run_passes(
    found: DataFrame,
    points: DataFrame,
    pass_ids: range,
    threshold: float,
    window: int,
    seed: int,
    numbers_at_once: int,
) -> DataFrame:
    """Union `found` with the verified pairs from `pass_ids`, materializing the result after each batch of passes."""
    num_points = points.count() or 1
    with_means = join_lookup(
        points, materialize(_compute_mean_vectors(points, _LABEL)), _LABEL
    )

    def batch_passes(values_per_pass: int) -> list[range]:
        batch_size = max(1, numbers_at_once // values_per_pass)
        return [
            pass_ids[start : start + batch_size]
            for start in range(0, len(pass_ids), batch_size)
        ]

    def prefilter(batch: range) -> DataFrame:
        return _build_candidate_blocks(
            _rank_points_per_pass(with_means, num_points, batch, seed).join(
                sketches, "point"
            ),
            threshold,
            window,
        )

    sketch = F.arrow_udf(
        lambda embeddings: _compute_sketches(embeddings, seed), "binary"
    )("embedding")
    sketches = materialize(
        points.select("point", "label", "size", sketch.alias("sketch"))
    )
    candidate_batches = [
        materialize_result(partial(prefilter, batch))
        for batch in batch_passes(num_points * _SKETCH_NUMBERS)
    ]
    candidates = reduce(DataFrame.union, candidate_batches)
    candidate_points = points.join(
        candidates.select("point").distinct(), "point", "left_semi"
    )
    vectors = materialize(
        candidate_points.select("point", "label", "size", "embedding")
    )

    for batch in batch_passes(vectors.agg(F.sum("size")).first()[0] or 1):
        batch_vectors = candidates.filter(
            F.col("turn").between(batch[0], batch[-1])
        ).join(vectors, "point")
        previous = found
        found = materialize(
            _verified_pairs(batch_vectors, threshold, window).union(found).distinct()
        )
        release_materialized(previous)
    release_materialized(sketches, vectors, *candidate_batches)
    return found


def _rank_points_per_pass(
    points: DataFrame, num_points: int, pass_ids: range, seed: int
) -> DataFrame:
    """Return (point, turn, position), ranking the points by sort key within each pass (`turn`) in `pass_ids`."""

    @F.arrow_udf("array<bigint>")
    def sort_keys(embeddings: pa.Array, means: pa.Array) -> pa.Array:
        return _compute_sort_keys(embeddings, means, pass_ids, seed)

    keyed = points.select(
        "point",
        *_LABEL,
        "digest",
        F.posexplode(sort_keys("embedding", "mean")).alias("turn", "key"),
    )
    keyed = keyed.withColumn("turn", F.col("turn") + pass_ids.start)
    keys = materialize(
        keyed.withColumn("tie", F.xxhash64("digest", "turn")).drop("digest")
    )
    ranked = with_position(keys, ["turn", "label", "size", "key", "tie"])
    release_materialized(keys)
    return ranked.select(
        "point", "turn", (F.col("position") % num_points).alias("position")
    )


def _build_candidate_blocks(
    ranked_points: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return the points with a similar `sketch` in their window, in blocks that overlap by one window."""
    block_size = _WINDOWS_PER_BLOCK * window
    min_dot_product = _SKETCH_BITS - 2 * max_sketch_distance(threshold)
    own_block, overlap_block = (
        integer_divide(F.greatest(F.col("position") - offset, F.lit(0)), block_size)
        for offset in (0, window)
    )
    with_blocks = ranked_points.withColumn(
        "block", F.explode(F.sequence(overlap_block, own_block))
    )

    def filter_by_sketch(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        bits = np.unpackbits(
            concat_text_bytes(block["sketch"].combine_chunks())[0]
        ).reshape(len(block), -1)
        signs = bits.astype(np.float32) * 2 - 1
        pairs = _find_similar_pairs_in_windows(
            signs, np.count_nonzero(block["is_own"]), min_dot_product, window
        )
        return block.select(["turn", "block", "position", "is_own", "point"]).take(
            np.unique(pairs)
        )

    blocks = with_blocks.withColumn("is_own", F.col("block") == own_block).groupBy(
        "turn", "label", "size", "block"
    )
    return blocks.applyInArrow(
        filter_by_sketch,
        "turn int, block bigint, position bigint, is_own boolean, point bigint",
    )


def _verified_pairs(suspects: DataFrame, threshold: float, window: int) -> DataFrame:
    """Return (point, other, in_crowd): verified links, plus an edge from each dense cluster member to its root."""

    def verify_block(block: pa.Table) -> pa.Table:
        return _find_pairs_in_block(block.sort_by("position"), threshold, window)

    return suspects.groupBy("turn", "label", "size", "block").applyInArrow(
        verify_block, _PAIRS
    )


def _find_dense_cluster_members(
    found: DataFrame, components: DataFrame, window: int
) -> DataFrame:
    """Return (point, crowd) for all points in components that exceed the window size or have `in_crowd` edges."""
    large = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") >= window)
        .select("component")
    )
    dense = relabel_by_component(
        found.filter("in_crowd").select(F.col("point").alias("component")),
        "component",
        components,
    )
    roots = large.union(dense).distinct()
    non_roots = join_lookup(components, roots, ["component"], "inner").select(
        "node", "component"
    )
    return non_roots.union(roots.select("component", "component")).toDF(
        "point", "crowd"
    )


def _build_comparison_zones(
    points: DataFrame, members: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return (crowd, point, angle, is_home): the points to compare per cluster, with their angle to its centroid.

    A point's home is its own dense cluster or, for a non-member, the nearest cluster whose assignment
    radius (`beside`) covers it. A zone also includes, as guests, any other points that could link to
    its home points. Every link involving a home point falls in exactly one zone: for any two clusters,
    only the one with the smaller id includes the other's points as guests.
    """
    members, num_members = materialize_counted(members)
    if not num_members:
        return create_local_dataframe(points.sparkSession, [], _ZONES)
    link_angle = math.acos(threshold) + _SLACK
    angle = F.col("angle")
    clusters = _compute_centroids(materialize(points.join(members, "point")))
    clusters = materialize(
        clusters.withColumn("beside", F.least("radius", F.lit(link_angle)) + link_angle)
    )
    min_cosine = (
        F.cos(F.least(F.greatest("radius", "beside") + link_angle, F.pi())) - _SLACK
    )
    targets = clusters.select(
        *_LABEL, F.col("crowd").alias("target"), "centre", min_cosine.alias("least")
    )
    nearby = _find_points_near_targets(targets, points, window).withColumnRenamed(
        "target", "crowd"
    )
    nearby = materialize(
        nearby.select("crowd", "point", _angle(F.col("cosine")).alias("angle"))
    )

    assignable = join_lookup(
        nearby, clusters.select("crowd", "beside"), ["crowd"]
    ).filter("angle <= beside")
    nearest = (
        assignable.join(members, "point", "left_anti")
        .groupBy("point")
        .agg(F.min_by("crowd", "angle"))
    )
    assigned = materialize(
        nearby.join(members.union(nearest).toDF("point", "home"), "point", "left")
    )
    extents = (
        assigned.filter("crowd = home")
        .groupBy("crowd")
        .agg(F.max("angle").alias("extent"))
    )
    in_range = join_lookup(assigned, extents, ["crowd"]).filter(
        angle <= F.col("extent") + link_angle
    )
    deduplicated = in_range.filter("home IS NULL OR crowd <= home")
    return materialize(
        deduplicated.select(
            "crowd", "point", "angle", F.expr("crowd <=> home").alias("is_home")
        )
    )


def _find_points_near_targets(
    targets: DataFrame, points: DataFrame, window: int
) -> DataFrame:
    """Return (target, point, cosine) for same-label points whose cosine with a target's `centre` is >= `least`."""

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(_LABEL).agg(
            F.ceil(F.count("*") / (_WINDOWS_PER_BLOCK * window)).alias(f"{side}_blocks")
        )

    def replicate_to_grid(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        rows = join_lookup(rows, grid, _LABEL, "inner")
        rows = rows.withColumn(
            f"{side}_block", F.pmod(F.xxhash64(side), F.col(f"{side}_blocks"))
        )
        return rows.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )

    grid = materialize(
        count_blocks(targets, "target").join(count_blocks(points, "point"), _LABEL)
    )
    vectors = replicate_to_grid(
        points.select(*_LABEL, "point", "embedding"), "point", "target"
    )
    combined = vectors.unionByName(
        replicate_to_grid(targets, "target", "point"), allowMissingColumns=True
    )
    block_pairs = combined.groupBy(*_LABEL, "target_block", "point_block")
    return block_pairs.applyInArrow(
        _find_neighbors_in_block, "target bigint, point bigint, cosine double"
    )


def _compute_link_counts_and_components(
    points: DataFrame,
    found: DataFrame,
    components: DataFrame,
    zones: DataFrame,
    threshold: float,
    window: int,
) -> tuple[DataFrame, DataFrame]:
    """Return (digest, point, n_links) and the final components, combining pairs, zones and exact duplicates."""
    home_points = zones.filter("is_home").select("point")
    explicit_pairs = found.filter("NOT in_crowd").join(
        home_points, "point", "left_anti"
    )
    links = explicit_pairs.join(home_points.toDF("other"), "other", "left_anti").select(
        "point", "other"
    )
    copy_counts = points.select(F.col("point").alias("other"), "copies")
    partial_counts = (
        links.union(links.select("other", "point"))
        .join(copy_counts, "other")
        .select("point", "copies")
    )
    if not zones.isEmpty():
        vectors = zones.join(points.select("point", "copies", "embedding"), "point")
        zone_links = materialize_result(
            partial(
                _count_links_in_zones,
                vectors,
                threshold,
                _WINDOWS_PER_BLOCK * window // 2,
            )
        )
        partial_counts = partial_counts.union(zone_links.select("point", "copies"))
        edges = zone_links.select("point", "other").union(
            components.select("node", "component")
        )
        components = connected_components(edges)

    totals = partial_counts.groupBy("point").agg(F.sum("copies").alias("links"))
    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    return (
        points.join(totals, "point", "left").select(
            "digest", "point", n_links.alias("n_links")
        ),
        components,
    )


def _count_links_in_zones(
    zones: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return (point, other, copies), where `copies` is a partial link count and `other` is in the same component."""
    is_home = F.col("is_home")
    is_core = F.col("is_core")
    zones = materialize(
        zones.withColumn(
            "is_core", is_home & (F.col("angle") < math.acos(threshold) / 2 - _SLACK)
        )
    )
    zone_stats = zones.groupBy("crowd").agg(
        F.min(F.when(is_core, F.col("point"))).alias("other"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(is_core) / tile_size).alias("core_tiles"),
        F.ceil(F.count_if(is_home & ~is_core) / tile_size).alias("rim_tiles"),
        F.ceil(F.count_if(~is_home) / tile_size).alias("guest_tiles"),
    )
    zones = join_lookup(zones, materialize(zone_stats), ["crowd"])
    core_links = zones.filter(is_core).select(
        "point", "other", (F.col("core_copies") - F.col("copies")).alias("copies")
    )

    # Rim (non-core home) tiles are numbered first and pair with every tile. Skip core-core and guest-guest pairs.
    n_rim = F.col("rim_tiles")
    n_core = F.col("core_tiles")
    n_guest = F.col("guest_tiles")
    point_hash = F.xxhash64("point")
    home_tile = F.when(is_core, n_rim + F.pmod(point_hash, n_core)).when(
        is_home, F.pmod(point_hash, n_rim)
    )
    tiled = zones.withColumn(
        "tile", home_tile.otherwise(n_rim + n_core + F.pmod(point_hash, n_guest))
    )
    paired = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_rim + n_core + n_guest - 1))
    )
    tile, partner = F.col("tile"), F.col("partner")
    low = F.least(tile, partner)
    high = F.greatest(tile, partner)
    needs_comparison = (low < n_rim) | (
        (low < n_rim + n_core) & (high >= n_rim + n_core)
    )
    tile_pairs = paired.filter(needs_comparison).withColumns({"low": low, "high": high})

    def count_links(tiles: pa.Table) -> pa.Table:
        return _count_links_between_tiles(tiles.sort_by("point"), threshold)

    tile_links = tile_pairs.groupBy("crowd", "low", "high").applyInArrow(
        count_links, "point bigint, other bigint, copies bigint"
    )
    return core_links.union(tile_links)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return (label, size, crowd, centre, radius): each cluster's unit centroid and largest member angle to it."""
    # If the members sum to zero, the mean direction is undefined and an arbitrary one works.
    mean = F.col("mean")
    direction = F.when(F.exists(mean, lambda value: value != 0), mean).otherwise(
        F.array_repeat(F.lit(1.0), "size")
    )
    centroids = materialize(
        _compute_mean_vectors(members, [*_LABEL, "crowd"])
        .withColumn("centre", _normalize_vector(direction))
        .drop("mean")
    )
    with_centroids = join_lookup(
        members.select("crowd", "embedding"), centroids, ["crowd"]
    )
    radius = F.max(_angle(_dot(_normalize_vector(F.col("embedding")), F.col("centre"))))
    return centroids.join(
        with_centroids.groupBy("crowd").agg(radius.alias("radius")), "crowd"
    )


def _compute_mean_vectors(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys..., mean) of the unit vectors using map-side aggregation, rounded to mask summation order."""
    elements = points.select(
        *keys,
        F.posexplode(_normalize_vector(F.col("embedding"))).alias("axis", "value"),
    )
    means = elements.groupBy(*keys, "axis").agg(
        F.round(F.avg("value"), 6).alias("value")
    )
    return means.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias("mean")
    )


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalize_vector(vector: Column) -> Column:
    norm = F.aggregate(vector, F.lit(0.0), F.hypot)
    return let(
        norm, lambda norm: F.transform(vector, lambda value: F.try_divide(value, norm))
    )


def _normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as L2-normalized rows. Scaling first avoids overflow and underflow."""
    matrix = (
        np.asarray(pc.list_flatten(embeddings))
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_projection_signs(
    embeddings: pa.Array,
    seeds: Sequence[Sequence[int]],
    num_bits: int,
    means: pa.Array | None = None,
) -> np.ndarray:
    """Return `num_bits` packed projection signs per unit vector and seed, subtracting `means` first if given."""
    dims = np.asarray(pc.list_value_length(embeddings))
    signs = np.empty((len(embeddings), len(seeds), num_bits // 8), np.uint8)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        unit_vectors = _normalize_rows(embeddings.take(rows))
        if means is not None:
            unit_vectors -= np.asarray(pc.list_flatten(means.take(rows))).reshape(
                unit_vectors.shape
            )
        for seed_idx, seed in enumerate(seeds):
            directions = np.random.default_rng(seed).standard_normal((dim, num_bits))
            signs[rows, seed_idx] = np.packbits(unit_vectors @ directions > 0, axis=1)
    return signs


def _compute_sort_keys(
    embeddings: pa.Array, means: pa.Array, pass_ids: range, seed: int
) -> pa.Array:
    keys = (
        _random_projection_signs(
            embeddings, [(seed, pass_id) for pass_id in pass_ids], 64, means
        )
        .view(">i8")
        .astype(np.int64)
    )
    return pa.FixedSizeListArray.from_arrays(keys.ravel(), len(pass_ids)).cast(
        pa.list_(pa.int64())
    )


def _compute_sketches(embeddings: pa.Array, seed: int) -> pa.Array:
    """Compute binary sketches. The three-part seed keeps their projections independent of every pass."""
    return pa.array(
        [
            signs.tobytes()
            for signs in _random_projection_signs(
                embeddings, [(seed, 0, 1)], _SKETCH_BITS
            )
        ],
        pa.binary(),
    )


def _find_pairs_in_block(block: pa.Table, threshold: float, window: int) -> pa.Table:
    points = block["point"].to_numpy()
    num_owned = np.count_nonzero(block["is_own"])
    left, right = _find_similar_pairs_in_windows(
        _normalize_rows(block["embedding"]), num_owned, threshold, window
    )

    is_dense = (
        np.bincount(np.append(left, right), minlength=len(points)) * _CROWD_SHARE
        >= window
    )
    is_dense_pair = is_dense[left] & is_dense[right]
    roots = merge_sets(
        np.arange(len(points)), left[is_dense_pair], right[is_dense_pair]
    )
    links = np.sort(
        [points[left[~is_dense_pair]], points[right[~is_dense_pair]]], axis=0
    )
    point, other = np.concatenate(
        [links, [points[is_dense], points[roots[is_dense]]]], axis=1
    )
    return pa.table(
        {
            "point": point,
            "other": other,
            "in_crowd": np.arange(len(point)) >= links.shape[1],
        }
    )


def _find_similar_pairs_in_windows(
    rows: np.ndarray, num_owned: int, min_dot_product: float, window: int
) -> np.ndarray:
    """Return row index pairs (i, j) that reach `min_dot_product`, where i < `num_owned` and i < j <= i + `window`."""
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, num_owned, window):
        end = min(start + window, num_owned)
        is_similar = rows[start:end] @ rows[start : end + window].T >= min_dot_product
        left, right = matches = np.stack(
            np.divmod(np.flatnonzero(is_similar), is_similar.shape[1])
        )
        pairs.append(matches[:, (left < right) & (right <= left + window)] + start)
    return np.concatenate(pairs, axis=1)


def _find_neighbors_in_block(block: pa.Table) -> pa.Table:
    targets, points = (
        block.filter(block[name].is_valid()) for name in ("target", "point")
    )
    cosines = np.empty((len(targets), len(points)))
    if cosines.size:
        np.matmul(
            _normalize_rows(targets["centre"]),
            _normalize_rows(points["embedding"]).T,
            out=cosines,
        )
    matches = np.flatnonzero(cosines >= targets["least"].to_numpy()[:, None])
    left, right = np.divmod(matches, max(1, len(points)))
    endpoints = {
        "target": targets["target"].take(left),
        "point": points["point"].take(right),
    }
    return pa.table(endpoints | {"cosine": cosines.ravel()[matches]})


def _count_links_between_tiles(tiles: pa.Table, threshold: float) -> pa.Table:
    """Count each point's links across two tiles, or within a single tile, weighted by the neighbours' `copies`.

    `other` is the first point of the component formed by these links. Points with no links are omitted.
    """
    unit_vectors = _normalize_rows(tiles["embedding"])
    copies = tiles["copies"].to_numpy()
    tile = tiles["tile"].to_numpy()
    low, high = (
        np.flatnonzero(tile == tiles[side][0].as_py()) for side in ("low", "high")
    )
    is_similar = (unit_vectors[low] @ unit_vectors[high].T >= threshold) & (
        low[:, None] != high
    )
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    link_counts[low], link_counts[high] = (
        is_similar @ copies[high],
        copies[low] @ is_similar,
    )
    while (is_similar := is_similar & (roots[low, None] != roots[high])).any():
        rows = is_similar.any(axis=1)
        columns = is_similar.any(axis=0)
        roots = merge_sets(roots, low[rows], high[is_similar.argmax(axis=1)[rows]])
        roots = merge_sets(
            roots, high[columns], low[is_similar.argmax(axis=0)[columns]]
        )
    return pa.table(
        {
            "point": tiles["point"],
            "other": tiles["point"].take(roots),
            "copies": link_counts,
        }
    ).filter(link_counts > 0)
