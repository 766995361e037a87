"""Hard-negative mining: find rows with a different label that score nearly as high against an anchor as its positives.

Two exact searches run in sequence: one for the positives, then one for the negatives in the score band below each
positive. Both are blocked cross joins, where each tile (an anchor block and a row block) runs in a bounded-size task
that prunes with :mod:`segment_bounds` and returns only its top-k matches. Blocks are hash-partitioned by id, so frequent
labels and heavily duplicated vectors do not cause skew. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from ledgerloom.llm.batches import ship_package
from ledgerloom.llm.segment_bounds import BandSearch, Summarized
from ledgerloom.llm.vectors import is_valid_vector, measure, quantize
from ledgerloom.sources.storage import keeps_only_its_result, materialize

# Approximate number of vector components per block, or 32 MB of task memory.
BLOCK_COMPONENTS = 2**22

_ANCHORS_PER_BATCH = 128
_UNBOUNDED_SCORE_BAND = (
    f"array(struct(0L AS band, {-(2**62)}L AS low, {2**62}L AS high))"
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "band", "match_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least`` and ``most`` times its positive's score. Higher-scoring rows are more likely
    mislabelled than hard. Scores are inner products of vectors quantized as ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    least: float = 0.3
    most: float = 0.9
    scale: float = 256

    def band(self, score_col: str) -> str:
        """Return SQL for the inclusive integer bounds on a negative's score, using exact arithmetic."""

        def floor_product_sql(ratio: float) -> str:
            fraction = Fraction(ratio).limit_denominator(10**6)
            product = f"{score_col} * {fraction.numerator}BD"
            return f"(({product} - pmod({product}, {fraction.denominator})) DIV {fraction.denominator})"

        return f"-{floor_product_sql(-self.least)} AS low, {floor_product_sql(self.most)} AS high"


@keeps_only_its_result
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return triplets as ``anchor_id, positive_id, rank, negative_id`` with ``positive_score`` and ``negative_score``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. An anchor's positives are the top-scoring other rows
    with the same label. A positive's negatives are the top-scoring rows with a different label in its score band, ranked
    from 1. Ties are broken by lowest id. Positives with no negatives, such as those scoring below 0, are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short and empty vectors are
    zero-padded, and there is no length limit. Rows are deduplicated by id, keeping the first ordered by label and
    vector. Empty input yields empty output. Other columns are ignored unless ``is_anchor`` references them. Raises
    ValueError if the scores could overflow 64 bits.
    """
    ship_package(embeddings.sparkSession.sparkContext)
    valid_rows = embeddings.where(
        is_valid_vector() & isnotnull("vec_id") & isnotnull("label")
    )
    first_record = F.min(
        struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    ).alias("first")
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        first_record
    )
    rows = materialize(deduplicated.select("vec_id", "first.*"), "vectors")
    tiling = _Tiling.of(rows, mining.scale, block_components)

    anchors = rows.where("is_anchor")
    positive_matches = tiling.best(
        anchors.withColumn("bands", expr(_UNBOUNDED_SCORE_BAND)),
        mining.positives,
        same_label=True,
    )
    positives = materialize(
        positive_matches.selectExpr(
            "anchor_id", "match_id AS band", "score AS positive_score"
        ),
        "positives",
    )
    bands = expr(
        f"collect_list(struct(band, {mining.band('positive_score')})) AS bands"
    )
    anchors_with_bands = anchors.join(
        positives.groupBy(expr("anchor_id AS vec_id")).agg(bands), "vec_id"
    )
    negatives = tiling.best(anchors_with_bands, mining.negatives, same_label=False)
    triplet_cols = [
        "anchor_id",
        "band AS positive_id",
        "rank",
        "match_id AS negative_id",
    ]
    score_cols = ["positive_score", "score AS negative_score"]
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        *triplet_cols, *score_cols
    )


@dataclass(frozen=True)
class _Tiling:
    rows: DataFrame
    scale: float
    width: int
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, scale: float, block_components: int) -> "_Tiling":
        """Choose block counts. Rows are replicated per anchor block, so only row blocks are added to use all cores."""
        width, n_rows, n_anchors = measure(
            rows, scale, F.count("*"), count_if("is_anchor")
        )
        anchor_blocks, row_blocks = (
            count * (width + 1) // block_components + 1 for count in (n_anchors, n_rows)
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            scale,
            width,
            anchor_blocks,
            max(row_blocks, math.ceil(parallelism / anchor_blocks)),
        )

    def best(self, anchors: DataFrame, size: int, *, same_label: bool) -> DataFrame:
        """Return the top ``size`` matches in each of the anchors' ``bands``, with their ``rank``."""
        search = partial(
            _search_tile,
            scale=self.scale,
            width=self.width,
            size=size,
            same_label=same_label,
        )
        left = self._in_tiles(
            anchors,
            _hash_block_id(self.anchor_blocks),
            _explode_block_ids(self.row_blocks),
        )
        right = self._in_tiles(
            self.rows,
            _explode_block_ids(self.anchor_blocks),
            _hash_block_id(self.row_blocks),
        )
        matches = left.cogroup(right).applyInArrow(
            lambda tile_anchors, tile_rows: pa.Table.from_batches(
                search(tile_anchors, tile_rows), _MATCH_SCHEMA
            ),
            ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
        )
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "match_id"
        )
        return matches.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= size
        )

    def _in_tiles(
        self, rows: DataFrame, anchor_block: Column, row_block: Column
    ) -> GroupedData:
        with_block_ids = rows.select(
            "*", anchor_block.alias("anchor_block"), row_block.alias("row_block")
        )
        tiled = with_block_ids.select(
            *rows.columns, expr(f"anchor_block * {self.row_blocks} + row_block AS tile")
        )
        # Both cogroup sides derive from the same table, so re-alias the columns to avoid ambiguous references.
        tiled = tiled.toDF(*tiled.columns)
        return tiled.repartitionById(
            self.anchor_blocks * self.row_blocks, "tile"
        ).groupBy("tile")


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_tile(
    anchors: pa.Table,
    rows: pa.Table,
    *,
    scale: float,
    width: int,
    size: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top matches. Anchors are batched by label so rows ineligible for a whole batch can be skipped."""
    if not anchors or not rows:
        return
    anchors = anchors.sort_by("label").combine_chunks()
    rows = rows.sort_by("vec_id")
    labels = rows["label"].unique()
    row_ids = rows["vec_id"].to_numpy()
    row_labels = pc.index_in(rows["label"], labels).to_numpy()
    summaries = Summarized.of(quantize(rows["embedding"], scale, width))

    for batch in anchors.to_batches(_ANCHORS_PER_BATCH):
        anchor_ids, anchor_labels = (
            batch["vec_id"].to_numpy(),
            pc.index_in(batch["label"], labels).fill_null(-1).to_numpy(),
        )

        def is_eligible(row_slice: slice) -> np.ndarray:
            labels_match = anchor_labels[:, None] == row_labels[row_slice]
            return (
                labels_match & (anchor_ids[:, None] != row_ids[row_slice])
                if same_label
                else ~labels_match
            )

        band_ids, lows, highs = _band_matrices(batch["bands"])
        search = BandSearch(
            Summarized.of(quantize(batch["embedding"], scale, width)), lows, highs, size
        )
        anchor_idx, band_idx, row_idx, scores = search.run(summaries, is_eligible)
        yield pa.record_batch(
            [
                anchor_ids[anchor_idx],
                band_ids[anchor_idx, band_idx],
                row_ids[row_idx],
                scores,
            ],
            _MATCH_SCHEMA,
        )


def _band_matrices(bands: pa.ListArray) -> np.ndarray:
    """Return matrices of band ids, lower bounds and upper bounds, with one row per anchor, padded with empty bands."""
    counts = bands.value_lengths().to_numpy()
    matrices = np.tile(np.array([0, 1, 0])[:, None, None], (len(bands), counts.max()))
    matrices[:, np.arange(counts.max()) < counts[:, None]] = [
        field.to_numpy() for field in bands.flatten().flatten()
    ]
    return matrices
