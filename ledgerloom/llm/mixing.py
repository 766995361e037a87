"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. Rounding each independently at
random would miss the target by many documents. Instead, pairs of documents randomly transfer their fractional mass,
measured in words, until one of them has an integer count. Every document keeps its expected number of copies, and
the source's total is preserved until a single residual fraction is left.

That residual could belong to a document as large as the entire target. Documents are therefore rounded in size
tiers, largest first, and each tier's sampling rate compensates for the rounding error of earlier tiers. A large
source has only the last tier.

Only built-in functions run on executors, and the rounding shuffles document sizes, never text.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import WORD_PATTERN, join_few, let, text_or_empty
from ledgerloom.operators.skew import join_lookup, with_row_number
from ledgerloom.sources.storage import materialize

# Number of fractions merged at each node of the reduction tree.
FAN_IN = 64
# Size thresholds for the first, second and third tier, as fractions of the source's target.
TIERS = (1 / 4, 1 / 12, 1 / 36)
# Relative deviation from the target within which rounding stays random.
SLACK = 0.005

_UNIT_KEYS = ["source_key", "unit"]
_TIER_NUMBERS = range(len(TIERS) + 1)
_TIER_AGGREGATES = (
    "count_if(tier = {0} AND size > 0) AS rows_{0}",
    "sum(if(tier = {0}, size, 0)) AS size_{0}",
    "0D AS rate_{0}",
    "bigint(NULL) AS last_{0}",
)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering names by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"corpus": lit(0), "unnamed": isnull("source")})
    )
    numbered = with_row_number(
        materialize(sources, "sources"), "corpus", ["unnamed", "source"], "place"
    )
    values = array(*(lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", values[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` and ``content`` (a row hash) for each row.

    Sizes are word counts. ``share`` of all words is allocated to the sources by their ``weight`` in ``weights``. A
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight. A source's
    output differs from its target by less than its largest row, and by under 1.4% if it has enough small rows. The
    result is deterministic regardless of partitioning.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and multiple weights
    for one source are summed. Null or empty text has size 0 and gets no copies. ``doc_id`` may be null, and duplicate
    rows are rounded separately. Empty input yields empty output. Other columns are ignored.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = docs.select(
        "doc_id", "source", _source_key(), _content(), size.alias("size")
    )
    sizes = _number_duplicates(sizes).withColumn(
        "unit", col("content").bitwiseXOR(col("place") - 1)
    )
    budgets = _compute_source_targets(sizes, weights, share, max_copies).selectExpr(
        "source_key",
        "source_size",
        "target",
        "target AS wanted",
        "source_size AS unsettled",
    )
    tier_aggs = [
        expr(template.format(tier))
        for tier in _TIER_NUMBERS
        for template in _TIER_AGGREGATES
    ]
    budgets = materialize(
        _join_source_budgets(sizes, budgets).groupBy(budgets.columns).agg(*tier_aggs),
        "mix-accounts",
    )
    rounded_up = sizes.select(_UNIT_KEYS).limit(0)
    for tier, max_rows in enumerate(
        budgets.select(*(F.max(f"rows_{tier}") for tier in _TIER_NUMBERS)).first()
    ):
        if max_rows:
            budgets, units = _round_tier(
                sizes, budgets, tier, max_rows, max_copies, seed
            )
            rounded_up = rounded_up.union(units)

    rate, residual_unit = (
        f"array({', '.join(f'{name}_{tier}' for tier in _TIER_NUMBERS)})[tier]"
        for name in ("rate", "last")
    )
    copies = f"if(size > 0, floor({rate}) + int(is_raised <=> true OR unit <=> {residual_unit}), 0) AS copies"
    rows = _join_source_budgets(sizes, budgets).join(
        rounded_up.withColumn("is_raised", lit(True)), _UNIT_KEYS, "left"
    )
    return rows.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies, "content"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs`` unchanged, with the number of copies assigned by :func:`plan_mix`.

    Rows with the same ``doc_id``, ``source`` and ``text`` split their copies evenly. The remainder goes to the rows
    that sort first by a hash of all columns.
    """
    plan = plan_mix(docs, weights, share=share, max_copies=max_copies, seed=seed)
    totals = plan.groupBy("content").agg(
        F.sum("copies").alias("total"), count("*").alias("n_rows")
    )
    changed = materialize(totals.where("total != n_rows"), "mix-plan")
    even_splits = changed.selectExpr(
        "content", "if(total % n_rows = 0, total DIV n_rows, 0) AS copies"
    )
    uneven_splits = changed.where("total % n_rows > 0")

    rows = docs.select(struct("*").alias("whole"), _content())
    with_copies = join_few(rows, even_splits, "content").fillna({"copies": 1})
    if not uneven_splits.isEmpty():
        duplicates = join_few(rows, uneven_splits, "content", "inner").withColumn(
            "tie", expr("xxhash64(string(whole))")
        )
        allocated = _number_duplicates(duplicates, "tie").selectExpr(
            "content", "whole", "(total + n_rows - place) DIV n_rows"
        )
        with_copies = with_copies.union(allocated)
    return with_copies.selectExpr(
        "whole", "explode(array_repeat(0, int(copies)))"
    ).select("whole.*")


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _content() -> Column:
    return xxhash64(col("doc_id").cast("long"), _source_key(), text_or_empty()).alias(
        "content"
    )


def _number_duplicates(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``place``, the row number within each ``content`` hash. Materializes first, so retries see the same rows."""
    materialized = materialize(
        df.withColumn("arrival", monotonically_increasing_id()), "mix-rows"
    )
    return with_row_number(materialized, "content", [*order_by, "arrival"], "place")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    valid_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "source_key", "left").fillna({"weight": 0.0}),
        "mix-sources",
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * max_copies
    weight = col("weight")

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _join_source_budgets(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    tier = sum(
        (col("size") <= threshold * col("target")).cast("int") for threshold in TIERS
    )
    return join_lookup(sizes, budgets, ["source_key"], "inner").withColumn("tier", tier)


def _round_tier(
    sizes: DataFrame,
    budgets: DataFrame,
    tier: int,
    max_rows: int,
    max_copies: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Round one tier. Return the updated source budgets and the units that the reduction tree rounded up.

    A budget tracks the remaining target (``wanted``), the words not yet rounded (``unsettled``), and each tier's rate
    and residual unit, if that was rounded up. The residual is rounded at random, unless one direction would leave
    the smaller rows unable to meet the target.
    """
    rate = f"least(greatest(try_divide(wanted, unsettled), 0), {max_copies})"
    tier_rows = _join_source_budgets(sizes, budgets).where(col("tier") == tier)
    fractions = tier_rows.selectExpr(
        "source_key", "unit", "size", f"size * ({rate} % 1) AS mass"
    ).where("mass > 0")
    reduced = materialize(
        _tree_reduce_fractions(fractions, max_rows, seed), "mix-draws"
    )

    remaining_size = expr(f"unsettled - size_{tier}")
    target_if_rounded_down = expr(f"wanted - {rate} * size_{tier} + coalesce(mass, 0)")
    error_up, error_down = (
        greatest(
            -remaining_target,
            remaining_target - max_copies * remaining_size,
            SLACK * col("target"),
        )
        for remaining_target in (
            target_if_rounded_down - col("size"),
            target_if_rounded_down,
        )
    )
    bernoulli_draw = _deterministic_uniform(seed, col("unit")) * col("size") < col(
        "mass"
    )
    is_rounded_up = isnotnull("mass") & when(
        error_up == error_down, bernoulli_draw
    ).otherwise(error_up < error_down)
    updates = {
        f"rate_{tier}": expr(rate),
        f"last_{tier}": expr("if(is_raised, unit, NULL)"),
        "wanted": target_if_rounded_down - expr("if(is_raised, size, 0)"),
        "unsettled": remaining_size,
    }
    with_residuals = budgets.join(
        reduced.where("mass IS NOT NULL"), "source_key", "left"
    ).withColumn("is_raised", is_rounded_up)
    updated_budgets = materialize(
        with_residuals.withColumns(updates).select(budgets.columns), "mix-accounts"
    )
    return updated_budgets, reduced.where("mass IS NULL").select(_UNIT_KEYS)


def _tree_reduce_fractions(fractions: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return the units that are rounded up, plus each source's residual unit with its ``mass``.

    Units are hashed to enough leaves that even the largest source expects at most ``FAN_IN`` per leaf. Each node
    rounds all but one of its fractions and passes the residual to its parent.
    """
    rounded_up = []
    for depth in reversed(range(max(1, math.ceil(math.log(max_rows, FAN_IN))))):
        node = pmod(xxhash64("unit", lit(seed)), lit(FAN_IN**depth)).alias("node")
        entries = sort_array(collect_list(struct("unit", "size", "mass"))).alias(
            "entries"
        )
        nodes = fractions.groupBy("source_key", node).agg(entries)
        reduced = nodes.select(
            "source_key", _reduce_node_entries(col("entries"), seed).alias("outcome")
        )
        rounded_up.append(
            reduced.select("source_key", explode("outcome.raised").alias("unit"))
        )
        fractions = reduced.select("source_key", "outcome.residual.*")
    return fractions.unionByName(
        reduce(DataFrame.union, rounded_up), allowMissingColumns=True
    )


def _reduce_node_entries(entries: Column, seed: int) -> Column:
    """Reduce a node's entries to the rounded-up units (``raised``) and one ``residual``. The rest round down to 0."""

    def build_state(residual: Column, rounded_up: Column) -> Column:
        return struct(residual.alias("residual"), rounded_up.alias("raised"))

    def round_pair(acc: Column, second: Column) -> Column:
        first, rounded_up = acc["residual"], acc["raised"]
        total = first["mass"] + second["mass"]
        first_gain, second_gain = (
            least(entry["size"], total) - entry["mass"] for entry in (first, second)
        )
        # This probability preserves the expected mass of both entries.
        first_receives = (
            _deterministic_uniform(seed, first["unit"], second["unit"])
            * (first_gain + second_gain)
            < second_gain
        )

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            overflow = build_state(
                donor.withField("mass", total - receiver["size"]),
                array_append(rounded_up, receiver["unit"]),
            )
            return when(total >= receiver["size"], overflow).otherwise(
                build_state(receiver.withField("mass", total), rounded_up)
            )

        return let(
            when(first_receives, array(first, second)).otherwise(array(second, first)),
            transfer_mass,
        )

    initial_state = build_state(entries[0], array().cast("array<long>"))
    return aggregate(F.slice(entries, 2, F.size(entries)), initial_state, round_pair)


def _deterministic_uniform(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), so that a retried task draws the same value."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
