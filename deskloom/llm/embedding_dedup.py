"""Near-duplicate embedding detection: bucket vectors by spherical-cap filter, then verify the candidates.

Only ids and short sign sketches take part in the join. Within a bucket, the sketches separate likely
neighbours from random collisions. Only these candidate groups have their embeddings fetched and compared.
Anisotropic embeddings are filtered per shell with their dominant subspace removed; see `residual_shells`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from deskloom.llm.batches import (
    ModelBroadcast,
    limit_arrow_batch_size,
    list_lengths,
    lengths_to_offsets,
    iter_sorted_groups,
)
from deskloom.llm.cap_filters import RANDOM_COLLISION_LOAD, CapFilters, design_filters
from deskloom.llm.components import assign_component_ids, spanning_stars
from deskloom.llm.residual_shells import (
    DominantSubspace,
    fit_dominant_subspaces,
    max_residual_angles,
)
from deskloom.llm.sign_sketches import (
    SignSketches,
    design_sketches,
    find_near_pairs,
    hamming_radii_for_angles,
)
from deskloom.llm.vectors import (
    to_matrix,
    normalize_and_pad,
    squared_norms,
    valid_vectors_by_dimension,
)
from deskloom.operators.joins import (
    broadcast_if_small,
    hide_partitioning,
    with_membership,
)
from deskloom.sources.scratch import materialize, stage

# Buckets with more vectors than this are oversized. They are sliced, and each slice pair is verified separately.
SLICE_ROWS = 512

# Fraction of the false-negative budget allocated to the sketches; the filters get the rest.
_SKETCH_MISSES = 0.1
_MEETINGS_PER_BATCH = 1000
_ROUNDING = 1e-9
_ANGLE_STEPS = 256
# The low bits of a filter id are its tag, which encodes the shell and the dimension class.
_CLASS_BITS, _TAG_BITS = 5, 9


class _SearchPlan(NamedTuple):
    """Search parameters for a dimension class: `caps` and `sketches` per shell of the dominant subspace `lean`.

    `radii` gives the maximum Hamming distance between two sketches, indexed by the tilts of their vectors.
    The core shell uses a single radius for all pairs.
    """

    lean: DominantSubspace
    caps: list[CapFilters]
    sketches: list[SignSketches]
    radii: list[np.ndarray]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    seed: int = 42,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every row of `embeddings`.

    Two vectors are linked if they pass a common filter and their double-precision cosine similarity is at
    least `min_cosine`. A pair exactly at the threshold is found with probability `recall`, and closer pairs
    with higher probability, regardless of anisotropy. Each connected component is identified by its smallest
    `vec_id`, which is marked `kept`.

    Identical vectors, including repeated rows, are always linked and are searched once. Vectors are matched
    against all others of the same dimension. A vector has no links if it is null, zero, or has a null or
    non-finite element. Rows with a null id can be linked but are never kept. Other columns are ignored, and
    empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and slice_rows > 0):
        raise ValueError(
            "min_cosine must be in (0, 1], the recall in (0, 1) and slice_rows positive"
        )
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    hashes = (
        xxhash64(lit(salt), array_size("embedding"), "embedding") for salt in (1, 2)
    )
    rows = embeddings.select("vec_id", "embedding", struct(*hashes).alias("digest"))
    subspaces = fit_dominant_subspaces(
        rows,
        _get_dimension_classes(rows, slice_rows),
        min_cosine,
        slice_rows // 4,
        seed,
    )
    plans = {
        bits: _build_search_plan(subspace, recall, seed, slice_rows)
        for bits, subspace in subspaces.items()
    }
    radii = {
        shell << _CLASS_BITS | bits: radius
        for bits in plans
        for shell, radius in enumerate(plans[bits].radii)
    }
    distinct = rows.groupBy("digest").agg(
        first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    encoded = distinct.withColumn(
        "codes", _encode_embeddings(ModelBroadcast(spark, plans))
    )
    nodes = stage(encoded.withColumn("node", monotonically_increasing_id())).filter(
        isnotnull("codes")
    )

    groups = _find_candidate_groups(nodes, radii, slice_rows)
    candidates = nodes.select("node", "copies", "embedding").join(
        broadcast_if_small(_assign_candidate_groups(groups)), "node"
    )
    leaders = _select_leaders(candidates, slice_rows)
    angle = math.acos(min_cosine)
    candidates = _with_tight_groups(candidates, leaders, angle)
    tiles = _tiles(_select_members_to_compare(candidates, leaders, angle), slice_rows)
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    verified = tiles.mapInArrow(verify, "node bigint, root bigint, links bigint")
    links = materialize(verified.union(_links_in_tight_groups(candidates)))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    components = hide_partitioning(
        assign_component_ids(
            nodes.drop("embedding", "codes"), links.select("node", "root")
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select("digest", "component_id", n_links.alias("n_links"))
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(components, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _get_dimension_classes(rows: DataFrame, slice_rows: int) -> list[tuple[int, int]]:
    """Return the maximum dimension and the maximum per-dimension row count of each dimension class.

    Dimensions with the same bit length form a class and share a search plan. Minority classes whose rows fit
    in one slice get no plan; their vectors go into a single bucket per dimension.
    """
    dim_counts = (
        rows.groupBy(array_size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    classes = (
        dim_counts.groupBy(length(F.bin("length")))
        .agg(F.max("length"), F.max("count"))
        .collect()
    )
    min_rows = min(max((count for *_, count in classes), default=0), slice_rows + 1)
    return [(max_dim, count) for _, max_dim, count in classes if count >= min_rows]


def _build_search_plan(
    subspace: DominantSubspace, recall: float, seed: int, slice_rows: int
) -> _SearchPlan:
    dim = len(subspace.axes)
    miss_rate = _SKETCH_MISSES * (1 - recall)
    load = RANDOM_COLLISION_LOAD * slice_rows / SLICE_ROWS
    caps = [
        design_filters(dim, shell.rows, shell.cosine, recall + miss_rate, seed, load)
        for shell in subspace.shells
    ]
    sketches = [
        design_sketches(dim, shell.cosine, 1 - miss_rate, seed)
        for shell in subspace.shells
    ]
    max_angles = max_residual_angles(subspace.shells[-1].cosine)
    radii = []
    for shell, sketcher in zip(subspace.shells[:-1], sketches):
        angles = np.linspace(0, math.acos(shell.cosine), _ANGLE_STEPS)
        ceil_idx = np.searchsorted(angles[:-1], max_angles)
        radii.append(
            hamming_radii_for_angles(
                angles, sketcher.normals.shape[1], 1 - miss_rate
            ).astype(np.int16)[ceil_idx]
        )
    return _SearchPlan(
        subspace, caps, sketches, [*radii, np.array(sketches[-1].radius, np.int16)]
    )


def _encode_embeddings(plans: ModelBroadcast[dict[int, _SearchPlan]]) -> Column:
    """Encode `embedding` as its matching `filters`, `sketch` and `tilt` per shell, or null if it is invalid."""

    def encode_shells(
        values: np.ndarray, plan: _SearchPlan | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        if plan is None:
            members = np.arange(len(values))
            zeros = np.zeros((len(values), 1), np.int64)
            yield members, members, zeros.ravel(), zeros, zeros.ravel()
            return
        shells = plan.lean.split(normalize_and_pad(values, len(plan.lean.axes)))
        for (members, directions, tilts), caps, sketcher in zip(
            shells, plan.caps, plan.sketches
        ):
            yield members, *caps.passed_by(directions), sketcher.of(directions), tilts

    def build_codes(
        rows: np.ndarray, filters: np.ndarray, sketch: np.ndarray, tilts: np.ndarray
    ) -> pa.Array:
        filter_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(sketch))), filters
        )
        words = pa.ListArray.from_arrays(
            np.arange(len(sketch) + 1) * sketch.shape[1], sketch.ravel()
        )
        return pa.StructArray.from_arrays(
            [filter_lists, words, tilts.astype(np.int8)], ["filters", "sketch", "tilt"]
        )

    @arrow_udf(
        "array<struct<filters: array<bigint>, sketch: array<bigint>, tilt: tinyint>>"
    )
    def list_decode(vectors: pa.Array) -> pa.Array:
        empty = np.empty(0, np.int64)
        row_indices = [empty]
        codes = [build_codes(empty, empty, empty[:, None], empty)]
        for positions, values in valid_vectors_by_dimension(vectors):
            dim = values.shape[1]
            bits = values.shape[1].bit_length()
            for shell, (members, rows, cap_ids, *sketch_fields) in enumerate(
                encode_shells(values, plans.value.get(bits))
            ):
                # Pack the dimension and tag into the filter id to keep it unique across dimensions and shells.
                filters = (
                    (cap_ids << bits | dim) << _TAG_BITS | shell << _CLASS_BITS | bits
                )
                row_indices.append(positions[members])
                codes.append(build_codes(rows, filters, *sketch_fields))
        row_indices = np.concatenate(row_indices)
        counts = np.bincount(row_indices, minlength=len(vectors))
        sorted_codes = pa.concat_arrays(codes).take(
            np.argsort(row_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), sorted_codes, mask=pa.array(counts == 0)
        )

    return list_decode("embedding")


def _find_candidate_groups(
    nodes: DataFrame, radii: Mapping[int, int], slice_rows: int
) -> DataFrame:
    """Return one row per `node` and candidate group (`meeting`), with the group's member `count`.

    A candidate group is a connected component of similar sketches within a bucket. Its id is a hash of its
    members, so groups are deduplicated across buckets. An oversized bucket is too large for one task and
    becomes a single group without screening.
    """
    postings = (
        nodes.select("node", inline("codes"))
        .withColumn("filter", explode("filters"))
        .drop("filters")
    )
    oversized = broadcast_if_small(
        postings.groupBy("filter").count().filter(col("count") > slice_rows)
    )
    # Always negative, so it cannot collide with a filter id.
    group_id = bitwise_not(shiftrightunsigned(xxhash64("nodes"), 1))
    screened = (
        postings.join(oversized, "filter", "left_anti")
        .repartition("filter")
        .sortWithinPartitions("filter")
        .mapInArrow(partial(_screen_filters, radii=radii), "nodes array<bigint>")
        .distinct()
        .withColumns({"meeting": group_id, "count": size("nodes")})
        .select(explode("nodes").alias("node"), "meeting", "count")
    )
    return screened.union(
        postings.join(oversized, "filter").select("node", "filter", "count")
    )


def _screen_filters(
    batches: Iterator[pa.RecordBatch], radii: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate group's sorted `nodes` from postings sorted by filter. `radii` is keyed by tag."""

    def iter_candidate_groups() -> Iterator[np.ndarray]:
        for filter_id, chunks in iter_sorted_groups(batches, "filter"):
            postings = pa.concat_batches(list(chunks))
            radius = radii.get(filter_id % (1 << _TAG_BITS), 0)
            nodes = postings["node"].to_numpy()
            if np.ndim(radius):
                tilts = postings["tilt"].to_numpy()
                radius = radius[tilts].take(tilts, axis=1)
            a, b = find_near_pairs(
                postings["sketch"].flatten().to_numpy().reshape(len(nodes), -1), radius
            )
            if len(a):
                endpoints, roots = spanning_stars(nodes[a], nodes[b])
                yield from (endpoints[roots == root] for root in np.unique(roots))

    groups = iter_candidate_groups()
    while batch := list(islice(groups, _MEETINGS_PER_BATCH)):
        yield pa.record_batch([pa.array(batch, pa.list_(pa.int64()))], names=["nodes"])


def _assign_candidate_groups(groups: DataFrame) -> DataFrame:
    """Return each `node` with the candidate groups it must be verified in (`visits`), largest first.

    A pair can share many groups but is verified only in the first. A group is therefore pruned if all its
    members have the same earlier first group, which holds for most groups in a cluster of near-duplicates.
    """
    sort_key = struct((-col("count")).alias("minus_members"), "meeting")
    groups = materialize(
        groups.withColumn(
            "first", F.min(sort_key).over(Window.partitionBy("node"))["meeting"]
        )
    )
    is_needed = (F.min("first") != F.max("first")) | (F.min("first") == col("meeting"))
    needed = (
        groups.groupBy("meeting").agg(is_needed.alias("is_needed")).filter("is_needed")
    )
    return (
        groups.join(hide_partitioning(needed.select("meeting")), "meeting", "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list(sort_key)).alias("visits"))
    )


def _select_leaders(candidates: DataFrame, slice_rows: int) -> DataFrame:
    """Among vectors with the same oversized first group, select the one whose groups have the most members."""
    first_group = col("visits")[0]
    leader = struct(
        expr("aggregate(visits.minus_members, 0L, (sum, x) -> sum + x)").alias(
            "minus_met"
        ),
        col("node").alias("leader"),
        col("embedding").alias("centre"),
        col("visits.meeting").alias("meetings"),
    )
    oversized = candidates.filter(-first_group["minus_members"] > slice_rows).groupBy(
        first_group["meeting"]
    )
    return broadcast_if_small(
        oversized.agg(F.min(leader).alias("best")).select("best.*")
    )


def _with_tight_groups(
    candidates: DataFrame, leaders: DataFrame, angle: float
) -> DataFrame:
    """Add `group`: the best leader in a vector's first candidate group, if within half the threshold `angle`.

    By the triangle inequality, all vectors in such a tight group are linked and need no pairwise comparison.
    """
    by_group = leaders.withColumn("first", explode("meetings")).groupBy("first")
    best = by_group.agg(
        F.min(struct("minus_met", "leader", "centre")).alias("best")
    ).select("first", "best.*")
    joined = candidates.withColumn("first", col("visits")[0]["meeting"]).join(
        broadcast_if_small(best), "first", "left"
    )
    group = when(_cosine_to_leader() > math.cos(angle / 2) + _ROUNDING, col("leader"))
    return materialize(joined.select(*candidates.columns, group.alias("group")))


def _cosine_to_leader() -> Column:
    def dot(left: str, right: str) -> Column:
        return expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)"
        )

    return (
        dot("embedding", "centre")
        / sqrt(dot("embedding", "embedding"))
        / sqrt(dot("centre", "centre"))
    )


def _links_in_tight_groups(candidates: DataFrame) -> DataFrame:
    members = candidates.filter(isnotnull("group"))
    totals = members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return members.join(broadcast_if_small(totals), "group").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _select_members_to_compare(
    candidates: DataFrame, leaders: DataFrame, angle: float
) -> DataFrame:
    """Return the members that need comparing, with their candidate group's `outer_rows` and `core_rows`.

    A candidate group's core is its largest tight group. The core is skipped unless another member is close
    enough to its leader to possibly link with a core vector.
    """
    members = candidates.select(
        "*", posexplode("visits").alias("place", "visit")
    ).select("*", "visit.*")
    group_sizes = (
        members.filter(isnotnull("group"))
        .groupBy("meeting", col("group").alias("leader"))
        .count()
    )
    cores = group_sizes.groupBy("meeting").agg(
        F.max(struct("count", "leader")).alias("core")
    )
    cores = cores.select("meeting", "core.*").join(
        leaders.select("leader", "centre"), "leader"
    )
    members = members.join(broadcast_if_small(cores), "meeting", "left")
    in_core = expr("coalesce(group = leader, false)")
    core_size = coalesce("count", lit(0))
    is_close = ~in_core & (_cosine_to_leader() > math.cos(1.5 * angle) - _ROUNDING)
    core_columns = {
        "in_core": in_core,
        "outer_rows": -col("minus_members") - core_size,
        "core_rows": when(col("is_approached"), core_size).otherwise(0),
    }
    flagged = with_membership(
        members, members.filter(is_close).select("meeting"), "is_approached"
    )
    return flagged.withColumns(core_columns).filter("is_approached OR NOT in_core")


def _tiles(members: DataFrame, slice_rows: int) -> DataFrame:
    """Return one row per slice pair of a candidate group, with the `members` of both. Skip core-core pairs."""
    in_core = col("in_core")
    n_outer, n_core = (
        ceil(col(count_col) / slice_rows) for count_col in ("outer_rows", "core_rows")
    )
    slice_id = when(in_core, n_outer + pmod(F.hash("node"), n_core)).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    n_pairs = when(in_core, n_outer).otherwise(n_outer + n_core)
    tile_keys = "meeting", "low", "high"
    member = struct(
        "node",
        "copies",
        "embedding",
        coalesce("group", -1 - col("node")).alias("group"),
        slice_id.alias("slice"),
        F.slice("visits.meeting", lit(1), "place").alias("earlier"),
    )
    return (
        members.withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .select(
            "meeting", least(slice_id, "other"), greatest(slice_id, "other"), member
        )
        .toDF(*tile_keys, "member")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("member").alias("members"))
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the per-tile link count and component root of each linked member. Pairs are not emitted."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes, copies, groups, slices = (
            members.field(n).to_numpy() for n in ("node", "copies", "group", "slice")
        )
        flat_values = to_matrix(members.field("embedding"), 1)
        offsets = lengths_to_offsets(list_lengths(members.field("embedding")))
        spans = pairwise(lengths_to_offsets(list_lengths(batch["members"])))
        results = []
        for (start, end), low, high in zip(
            spans, batch["low"].to_numpy(), batch["high"].to_numpy()
        ):
            left, right = (
                start + np.flatnonzero(slices[start:end] == side)
                for side in (low, high)
            )
            values = flat_values[offsets[start] : offsets[end]].reshape(end - start, -1)
            sides = values[left - start], values[right - start]
            linked = (
                sides[0]
                @ sides[1].T
                / np.outer(*(np.sqrt(squared_norms(side)) for side in sides))
                >= min_cosine
            )
            linked &= groups[left, None] != groups[right]
            if low == high:
                linked &= left[:, None] < right
            if not linked.any():
                continue
            earlier_groups = _incidence_matrix(
                members.field("earlier").slice(start, end - start)
            )
            a, b = np.nonzero(
                linked
                & (earlier_groups[left - start] @ earlier_groups[right - start].T == 0)
            )
            a, b = left[a], right[b]
            links = np.bincount(
                np.concatenate([a, b]) - start, copies[np.concatenate([b, a])]
            )
            endpoints, roots = spanning_stars(a, b)
            results.append(
                np.stack(
                    [
                        nodes[endpoints],
                        nodes[roots],
                        links[endpoints - start].astype(np.int64),
                    ]
                )
            )
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), names=["node", "root", "links"]
            )


def _incidence_matrix(lists: pa.Array) -> np.ndarray:
    """Build a matrix with a row per list and a column per distinct value, 1 where the list contains the value."""
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(lists), len(values)), np.float32)
    matrix[np.repeat(np.arange(len(lists)), list_lengths(lists)), columns] = 1
    return matrix
