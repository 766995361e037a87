"""Helpers for running NumPy and Arrow code over a text column in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerloom.sources.storage import join_path, create_scratch_folder, write_bytes

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
    *,
    shares_worker: bool = False,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Texts are never split, and nulls become empty strings.

    Working memory scales with ``slice_bytes`` or the longest text, regardless of the session's Arrow batch size.
    Results are returned per slice. With ``shares_worker`` they are returned per batch instead, which lets Spark
    evaluate several such columns in one Python worker.
    """
    ship_package(SparkSession.active().sparkContext)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Arrow's pool retains freed memory, and the worker is reused across tasks and stages.
            pa.default_memory_pool().release_unused()
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice].cast(pa.string()).fill_null(""))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_slices(iter([texts]))))

    return arrow_udf(process_batch if shares_worker else process_slices, result_type)(
        text
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each at most ``slice_bytes`` excluding its last text."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
    )


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items, each at most ``target_size`` in total excluding its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from byte offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric Arrow list array."""
    return (
        sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@cache
def ship_package(context: SparkContext) -> None:
    """Make this library importable on all of the application's executors, including those added later."""
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    zip_path = join_path(
        create_scratch_folder(spark, "code"), f"{package_dir.name}-executors.zip"
    )
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
