"""Product quantization that compresses embeddings to a few bytes, with codebooks trained on the full dataset.

Each task splits its vectors into bounded blocks and builds a :mod:`cover_tree` per block and subspace. The trees are
built once and written to storage. Each iteration of Lloyd's algorithm traverses them and shuffles one partial sum
per codebook entry and task; vectors are never shuffled. All arithmetic uses integers, so the result is independent
of partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, lit, size, when

from ledgerloom.llm.batches import binary_array, list_array, ship_package, struct_array
from ledgerloom.llm.cover_tree import CoverTree
from ledgerloom.llm.frames import with_struct_fields
from ledgerloom.llm.vectors import is_valid_vector, measure, quantize, row_products
from ledgerloom.sources.storage import OwnFolder, join_path, create_scratch_folder

# Maximum number of vector components per tree. A tree always holds at least one subvector.
TREE_COMPONENTS = 2**17


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. ``entries[part, index]`` is a subspace centroid of ``floor(scale * vector)``."""

    entries: np.ndarray
    scale: float

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, to identify which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of quantized vectors, indexed by (subspace, row, component) and sized to fit a tree."""
        n_subspaces, _, subvector_dim = self.entries.shape
        block_size = max(TREE_COMPONENTS // max(subvector_dim, 1), 1)
        for block in (
            vectors[start : start + block_size]
            for start in range(0, len(vectors), block_size)
        ):
            matrix = quantize(block, self.scale, n_subspaces * subvector_dim)
            yield np.ascontiguousarray(
                matrix.reshape(len(block), n_subspaces, subvector_dim).swapaxes(0, 1)
            )

    def encode(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index per subspace and the squared error for each vector in a block."""
        codes = np.array(
            [
                CoverTree.of(points).nearest(codebook)
                for points, codebook in zip(parts, self.entries, strict=True)
            ]
        )
        residuals = parts - np.take_along_axis(self.entries, codes[:, :, None], axis=1)
        return np.ascontiguousarray(codes.T, np.uint8), sum(
            map(row_products, residuals, residuals)
        )


def train_codebooks(
    embeddings: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: float = 4096,
) -> Codebooks:
    """Train a codebook of up to 256 ``entries`` for each of ``parts`` equal subspaces of the ``embedding`` column.

    Centroids are initialized from the vectors with the smallest ``vec_id``. Each iteration updates a centroid to the
    floored mean of its assigned subvectors. Ties go to the lower index, and empty clusters keep their centroid.

    Vectors that are null or have a null or non-finite component are dropped. The rest are zero-padded to the maximum
    length, rounded up to a multiple of ``parts``. Rows are not deduplicated, equal ids are ordered by vector, and
    null ids sort last. With fewer rows than ``entries``, each codebook has one entry per row (none for empty input).
    Other columns are ignored. Raises ValueError if the distances could overflow 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            f"A part is coded in one byte, which cannot tell {entries} entries apart."
        )
    spark = embeddings.sparkSession
    ship_package(spark.sparkContext)
    valid_df = embeddings.where(is_valid_vector()).select("vec_id", "embedding")
    (max_dim,) = measure(valid_df, scale)
    subvector_dim = -(-max_dim // parts)
    initial_vectors = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(
        quantize(initial_vectors, scale, parts * subvector_dim)
        .reshape(len(initial_vectors), parts, subvector_dim)
        .swapaxes(0, 1),
        scale,
    )

    trees_path = join_path(create_scratch_folder(spark, "cover-trees"), "trees")
    trees_folder = OwnFolder(
        _build_trees(valid_df, codebooks), trees_path, large_rows=True
    )
    trees = spark.read.parquet(trees_path)
    for _ in range(rounds):
        codebooks = _refine_codebooks(codebooks, trees)
    trees_folder.remove()
    return codebooks


def with_codes(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector of ``embedding``) and ``error`` (the squared quantization error).

    Both are null if the vector is null, has a null or non-finite component or exceeds the codebooks' dimension, or
    if the codebooks are empty. Shorter vectors are zero-padded. Rows are encoded independently, so duplicates get
    identical codes and empty input gives empty output. Other columns pass through, except that existing ``code``
    and ``error`` columns are overwritten.
    """
    sc = embeddings.sparkSession.sparkContext
    ship_package(sc)
    n_subspaces, n_entries, subvector_dim = codebooks.entries.shape
    broadcast_codebooks = sc.broadcast(codebooks)

    @arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        blocks = [(np.empty((0, n_subspaces), np.uint8), np.empty(0, np.int64))]
        blocks += map(
            broadcast_codebooks.value.encode,
            broadcast_codebooks.value.blocks(vectors.drop_null()),
        )
        codes, errors = map(np.concatenate, zip(*blocks, strict=True))
        encoded = struct_array(
            code=binary_array(np.arange(len(codes) + 1) * n_subspaces, codes),
            error=errors,
        )
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        return encoded.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    is_encodable = (
        is_valid_vector()
        & (size("embedding") <= n_subspaces * subvector_dim)
        & lit(n_entries > 0)
    )
    return with_struct_fields(embeddings, encode(when(is_encodable, col("embedding"))))


def with_decoded_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or overwrite ``decoded``, the vector reconstructed from ``code``. Null codes decode to null."""
    sc = df.sparkSession.sparkContext
    ship_package(sc)
    n_subspaces, _, subvector_dim = codebooks.entries.shape
    broadcast_centroids = sc.broadcast(codebooks.entries / codebooks.scale)

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_subspaces)
        components = broadcast_centroids.value[np.arange(n_subspaces), indices].ravel()
        vectors = list_array(
            np.arange(len(indices) + 1) * n_subspaces * subvector_dim, components
        )
        has_code = codes.is_valid().to_numpy(zero_copy_only=False)
        return vectors.take(pa.array(np.cumsum(has_code) - 1, mask=~has_code))

    return df.withColumn("decoded", decode("code"))


def _build_trees(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in codebooks.blocks(batch["embedding"]):
                trees = [CoverTree.of(points).to_bytes() for points in block]
                yield pa.record_batch({"part": np.arange(len(trees)), "tree": trees})

    return valid_df.select("embedding").mapInArrow(
        build_partition_trees, "part long, tree binary"
    )


def _refine_codebooks(codebooks: Codebooks, trees: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Only codebook-sized aggregates are collected to the driver."""
    n_subspaces, n_entries, subvector_dim = codebooks.entries.shape
    shape = n_subspaces, n_entries, subvector_dim + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape, np.int64)
        for batch in batches:
            for subspace, tree in zip(
                batch["part"].to_pylist(), batch["tree"], strict=True
            ):
                partial_sums[subspace] += CoverTree.from_bytes(tree.as_py()).totals(
                    codebooks.entries[subspace]
                )
        yield pa.record_batch(
            {
                "place": np.flatnonzero(partial_sums),
                "total": partial_sums[partial_sums != 0],
            }
        )

    aggregated = (
        trees.mapInArrow(aggregate_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    sums, counts = np.split(totals, [subvector_dim], axis=2)
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )
