"""Cluster similar sets from candidate buckets without enumerating all pairs in each bucket.

Finds every connection that an all-pairs comparison within each bucket would find, and verifies every link.

1. Deduplicate identical sets by digest. Only the smallest id of each group moves on to the next step.
2. Compare each bucket member with the bucket's *pivot*, the member with the most bucket collisions. Among edited
   copies the pivot is the original, which they resemble more than they resemble each other. Similar sets share many
   buckets, so buckets are grouped by pivot. A group is resolved if all its members end up in one component.
3. Stratify the remaining sets by their exclusive elements, which appear in no other set. Two sets with too many
   of these combined cannot be similar. This prunes buckets caused by a shared passage or a common template.
4. Split each pivot's remaining members into blocks of bounded size. Compare two blocks with one matrix product and
   emit only links that merge two components. A set is replicated only to the blocks that its stratum can match,
   and blocks of the largest component are not compared with each other.

Steps 1 to 3 are linear in the input. Step 4 is quadratic in the sets that step 3 cannot prune, but is distributed
across tasks.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ledgerloom.llm.batches import flatten_list_array
from ledgerloom.llm.salting import join_salted, find_duplicates, with_salted_aggregates
from ledgerloom.llm.union_find import connected_components, find_component_roots
from ledgerloom.sources.storage import keeps_only_its_result, materialize

BLOCK_SETS = 1024
BLOCK_ELEMENTS = 2**19
_PRODUCT_COLUMNS = 4096
# Odd, so that two sets that each use just over half of the dissimilarity budget are not compared.
_STRATA = 15
# Block capacity is measured in integer units, so that a retried task computes the same block assignment.
_LOAD_UNITS = 2**20


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that sets exactly at the threshold compare as similar."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def set_digests(sets: pa.ListArray) -> pa.Array:
    """Return a 128-bit digest of each sorted set."""
    offsets, elements = flatten_list_array(sets)
    return pa.array(
        map(xxh3_128_digest, np.split(elements, offsets[1:-1])), pa.binary()
    )


@keeps_only_its_result
def similarity_classes(
    sketches: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``component_id`` (the component's smallest id) for each row of ``sketches``.

    ``sketches`` has ``doc_id`` and each set's ``size``, ``digest`` and ``buckets``. ``sets_of`` takes a materialized
    DataFrame of ``doc_id`` and returns their sets as ``doc_id, elements``; only sets that share a bucket are
    requested. Two such sets are linked if their Jaccard similarity is at least ``threshold``. Empty sets and null
    ids are never linked.
    """
    min_jaccard = threshold_to_fraction(threshold)
    sketches = materialize(sketches, "sketches")
    linkable = sketches.where("doc_id IS NOT NULL AND size > 0").dropDuplicates(
        ["doc_id", "digest"]
    )
    duplicates = materialize(
        find_duplicates(linkable.select("digest", "doc_id"), "digest").distinct(),
        "copies",
    )
    deduplicated = linkable.join(duplicates, ["doc_id", "digest"], "anti")

    postings = deduplicated.select(explode("buckets").alias("bucket"), "doc_id")
    pairs = materialize(_with_central_pivots(postings), "pairs")
    candidates = pairs.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    sets = materialize(sets_of(materialize(candidates, "candidates")), "sets")
    initial_components = connected_components(
        duplicates.select("doc_id", "pivot").union(
            _find_pivot_links(pairs, sets, min_jaccard)
        )
    )

    unresolved = materialize(
        _find_unresolved_members(pairs, initial_components), "unsettled"
    )
    merged = connected_components(
        _find_block_links(unresolved, sets, min_jaccard, block_sets)
    ).toDF("known_id", "merged_id")
    components = sketches.select("doc_id", "size").join(
        initial_components, "doc_id", "left"
    )
    components = components.withColumn("known_id", coalesce("component_id", "doc_id"))
    components = join_salted(components, merged, "known_id", "left")
    return components.select(
        "doc_id", "size", coalesce("merged_id", "known_id").alias("component_id")
    )


def _with_central_pivots(postings: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of each bucket it shares. Ties for pivot go to the smallest id."""
    shared_postings = with_salted_aggregates(
        postings, "bucket", "n_members > 1", n_members=(F.sum, "1")
    )
    n_collisions = F.sum(col("n_members") - 1).over(Window.partitionBy("doc_id"))
    ranked = materialize(
        shared_postings.select("bucket", "doc_id", n_collisions.alias("company")),
        "shared-buckets",
    )
    with_pivots = with_salted_aggregates(
        ranked, "bucket", "true", best=(F.min, "struct(-company AS rank, doc_id)")
    )
    return (
        with_pivots.selectExpr("doc_id", "best.doc_id AS pivot")
        .where("doc_id != pivot")
        .distinct()
    )


def _meets_threshold(
    n_shared: Column | np.ndarray, size_sum: Column | np.ndarray, min_jaccard: Fraction
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        n_shared * min_jaccard.denominator
        >= (size_sum - n_shared) * min_jaccard.numerator
    )


def _find_pivot_links(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    set_pairs = join_salted(pairs, sets.toDF("pivot", "pivot_elements"), "pivot").join(
        sets, "doc_id"
    )
    n_shared = size(array_intersect("elements", "pivot_elements")).cast("long")
    return set_pairs.where(
        _meets_threshold(
            n_shared, size("elements") + size("pivot_elements"), min_jaccard
        )
    ).select("doc_id", "pivot")


def _find_unresolved_members(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of pivots that still span several component labels. ``lead`` is the most common ``label``."""
    with_components = pairs.join(components, "doc_id", "left")
    labelled = with_components.select(
        "pivot", "doc_id", coalesce("component_id", "doc_id").alias("label")
    )
    label_counts = labelled.groupBy("pivot", "label").count()
    top_labels = label_counts.groupBy("pivot").agg(
        expr("max(struct(count, label)).label AS lead"), count("*").alias("n")
    )
    return join_salted(labelled, top_labels.where("n > 1").drop("n"), "pivot")


def _assign_strata(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the ``size`` and ``stratum`` of each ``doc_id`` that can still be linked.

    If r is the ratio of a set's exclusive to shared elements, two sets have a similarity of at most 1 / (1 + r + r').
    The threshold therefore sets a budget for r + r'. The stratum counts the slices of it that one set uses alone.
    """
    set_metadata = struct(
        "doc_id",
        xxhash64("elements").alias("version"),
        size("elements").cast("long").alias("size"),
    )
    postings = sets.select(set_metadata.alias("owner"), "elements").select(
        "owner.*", explode("elements").alias("element")
    )
    key_aggs = [F.min(name).alias(name) for name in ("doc_id", "version")]
    exclusive_elements = (
        postings.groupBy("element")
        .agg(count("*").alias("n_holders"), *key_aggs)
        .where("n_holders = 1")
    )
    set_stats = sets.select(set_metadata.alias("owner")).select("owner.*")
    set_stats = set_stats.join(
        exclusive_elements.groupBy("doc_id", "version").count(),
        ["doc_id", "version"],
        "left",
    ).fillna(0)
    used_sql = f"count * {min_jaccard.numerator}"
    budget_sql = f"(size - count) * {min_jaccard.denominator - min_jaccard.numerator}"
    stratum = expr(
        f"int(min({_STRATA} * {used_sql} DIV greatest({budget_sql}, 1))) AS stratum"
    )
    return (
        set_stats.where(f"{used_sql} <= {budget_sql}")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), stratum)
    )


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign each member a ``block`` within its pivot, and count how many of the first blocks could hold a match.

    Blocks are filled in stratum order. The largest component's blocks are numbered from -1 down, the rest from 0 up.
    """
    load = expr(
        f"sum(ceil({_LOAD_UNITS} * greatest(size / {BLOCK_ELEMENTS}, 1 / {block_sets}))) AS load"
    )
    members = members.withColumn("is_lead", col("label") == col("lead"))
    label_bounds = F.min("label").alias("first"), F.max("label").alias("last")
    by_pivot = (
        members.groupBy("pivot", "is_lead", "stratum")
        .agg(load, *label_bounds)
        .groupBy("pivot")
    )
    loads = collect_list(struct("is_lead", "stratum", "load")).alias("loads")
    pivots = by_pivot.agg(
        loads, (F.min("first") < F.max("last")).alias("is_mixed")
    ).where("is_mixed")

    def cumulative_load_sql(stratum: str, is_lead: str) -> str:
        predicate = f"each.is_lead = {is_lead} AND each.stratum <= {stratum}"
        return f"aggregate(loads, 0L, (total, each) -> total + if({predicate}, each.load, 0))"

    block_index = f"(start + pmod(xxhash64(doc_id), stop - start)) DIV {_LOAD_UNITS}"
    max_partner_stratum = f"{_STRATA} - stratum"
    n_other_blocks, n_lead_blocks = (
        f"ceil({cumulative_load_sql(max_partner_stratum, is_lead)} / {_LOAD_UNITS})"
        for is_lead in ("false", "true")
    )
    stratum_bounds = (
        f"{cumulative_load_sql('stratum - 1', 'is_lead')} AS start",
        f"{cumulative_load_sql('stratum', 'is_lead')} AS stop",
    )
    return (
        join_salted(members, pivots, "pivot")
        .selectExpr("*", *stratum_bounds)
        .selectExpr(
            "pivot",
            "doc_id",
            "label",
            f"if(is_lead, -1 - {block_index}, {block_index}) AS block",
            f"{n_other_blocks} AS other_partners",
            f"if(is_lead, 0, {n_lead_blocks}) AS lead_partners",
        )
    )


def _build_tiles(
    unresolved: DataFrame, sets: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    """Replicate each unpruned set to every tile (pair of blocks) in which it could have a match."""
    sets = sets.join(unresolved.select("doc_id").distinct(), "doc_id")
    assignments = _assign_blocks(
        unresolved.join(
            materialize(_assign_strata(sets, min_jaccard), "open-sets"), "doc_id"
        ),
        block_sets,
    )
    return (
        assignments.where("other_partners + lead_partners > 0")
        .join(sets, "doc_id")
        .withColumn(
            "partner", expr("explode(sequence(-lead_partners, other_partners - 1))")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("pivot", "low", "high", "block", "label", "elements")
    )


def _find_block_links(
    unresolved: DataFrame, sets: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    tiles = _build_tiles(unresolved, sets, min_jaccard, block_sets).groupBy(
        "pivot", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, min_jaccard), "a long, b long"
    )


def _find_tile_links(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Compare two blocks, or one block with itself, and link each component to the smallest label connected to it."""
    offsets, elements = flatten_list_array(tile["elements"])
    sizes = np.diff(offsets)
    blocks = tile["block"].to_numpy()
    is_left, is_right = (blocks == tile[side][0].as_py() for side in ("low", "high"))
    n_shared = _compute_intersection_sizes(sizes, elements, is_left, is_right)
    left, right = np.nonzero(
        _meets_threshold(n_shared, sizes[is_left, None] + sizes[is_right], min_jaccard)
    )
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[
        find_component_roots(
            label_indices[is_left][left], label_indices[is_right][right], len(labels)
        )
    ]
    return pa.table({"a": labels, "b": roots}).filter(labels != roots)


def _compute_intersection_sizes(
    sizes: np.ndarray, elements: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Multiply the left and right incidence matrices in column chunks, skipping elements found in only one set."""
    order = np.argsort(elements)
    is_repeat = np.diff(elements[order]) == 0
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(np.append(True, ~is_repeat)[is_shared]) - 1

    n_shared = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_PRODUCT_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        n_shared += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return n_shared
