"""Read CSV and JSON files of any size as *parts*: rows of complete records that can be parsed in parallel.

Spark reads a CSV file with quoted line breaks, or a JSON array, in a single task. Here a large file is read as text in
byte-range splits, and its blocks are materialized with statistics from :mod:`functions.boundaries`. A prefix scan over
those statistics (one narrow row per megabyte) gives each block its initial quote state and running totals. The body
of a block then becomes a part without a shuffle; only records that span blocks are shuffled and reassembled.
"""

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    ltrim,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions import boundaries
from ledgerloom.functions.csv_text import split_csv_records
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

_BLOCK_WINDOW_SPEC = "PARTITION BY file_path ORDER BY split_start, block"
_OVER_PRECEDING_BLOCKS = (
    f"OVER ({_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_WHOLE_FILE = f"OVER ({_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_DECODE_CONTENT_EXPR = "make_valid_utf8(string(content)) AS content"


@dataclass(frozen=True)
class SplitConfig:
    """Split sizes: a file of up to ``whole_bytes`` is one part; larger files are split about every ``block_bytes``."""

    whole_bytes: int = 4 * 2**20
    block_bytes: int = 2**20


class TextFiles:
    """Reader for the text files at one or more locations. ``options`` are passed to Spark's file sources.

    A zero-byte file produces no parts, and each record must fit in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | list[str],
        splitting: SplitConfig = SplitConfig(),
        **options: object,
    ):
        self._spark = spark
        self._splitting = splitting
        self._options = options
        self._location = location if isinstance(location, list) else str(location)
        files = spark.read.load(self._location, "binaryFile", **options)
        self._files = files.select(
            "_metadata.file_path", "_metadata.file_size", "content"
        )
        self._is_large = col("file_size") > splitting.whole_bytes

    def where(self, condition: Column) -> "TextFiles":
        """Filter the files by a condition on ``file_path``. Excluded files are not opened."""
        filtered = copy(self)
        filtered._files, filtered._is_large = (
            self._files.where(condition),
            self._is_large & condition,
        )
        return filtered

    def whole(self) -> DataFrame:
        """Return the ``file_path`` and unsplit ``content`` of every file."""
        return self._files.selectExpr("file_path", _DECODE_CONTENT_EXPR)

    def csv_parts(self) -> DataFrame:
        """Return CSV parts with ``file_path``, ``content`` and the ``first_record`` index (the header is record 0).

        Parts after the first include the file's ``header``. An unclosed quote is treated as a literal character.
        """
        small_parts = to_csv_parts(self._small(), "file_path")
        if (
            blocks := self._blocks(
                "\n", boundaries.examine_csv, "records long, open_lines long"
            )
        ) is None:
            return small_parts
        parts = _parts(
            blocks, _split_csv_blocks(_resolve_quote_state(blocks))
        ).withColumnRenamed("number", "first_record")
        # Prepend an empty line so that a record's leading U+FEFF is not mistaken for a byte-order mark.
        parts = parts.withColumn("content", concat(lit("\n"), "content"))
        return small_parts.unionByName(to_csv_parts(parts, "file_path"))

    def json_parts(self) -> DataFrame:
        """Return parts with ``file_path`` and ``content`` for files holding a JSON array of objects or JSON Lines.

        ``is_array`` gives the file's format, which its parts share. ``content`` is null if malformed JSON is detected.
        """
        without_bom = self._small().withColumn(
            "content", ltrim("content", lit("\N{BYTE ORDER MARK}"))
        )
        small_parts = without_bom.withColumn(
            "is_array", col("content").rlike(r"\A\s*\[")
        )
        # A complete document never ends in a colon, so the delimiter appended after its last fragment is safe to drop.
        blocks = self._blocks(
            ":", boundaries.examine_json, "rise long, lowest long, opens_array boolean"
        )
        if blocks is None:
            return small_parts
        split_points = materialize(
            _split_json_blocks(_resolve_quote_state(blocks)), "json-cuts"
        )
        malformed = (
            split_points.where("NOT is_balanced")
            .selectExpr("file_path", "string(NULL)", "is_array")
            .distinct()
        )
        parts = _parts(
            blocks, split_points.where("is_balanced"), "is_array", "last_number"
        )
        return small_parts.union(malformed).union(
            parts.select("file_path", _to_json_document(), "is_array")
        )

    def _small(self) -> DataFrame:
        return self._files.where(~self._is_large).selectExpr(
            "file_path", _DECODE_CONTENT_EXPR
        )

    def _blocks(
        self, delimiter: str, scan_block: boundaries.Examiner, stats_fields: str
    ) -> DataFrame | None:
        """Return the blocks of the large files, if any. They are materialized so that retries see the same blocks."""
        if self._files.where(self._is_large).isEmpty():
            return None
        stats_type = (
            f"struct<ends_inside boolean, first_cut int, last_cut int, {stats_fields}>"
        )
        schema = StructType.fromDDL(
            f"file_path string, split_start long, block long, content binary, outside {stats_type}, inside {stats_type}"
        )
        arrow_schema = to_arrow_schema(schema)
        block_bytes = self._splitting.block_bytes

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = boundaries.examined_blocks(
                    batch, delimiter.encode(), block_bytes, scan_block
                )
                yield pa.RecordBatch.from_pylist(list(blocks), arrow_schema)

        fragments = (
            self._spark.read.load(
                self._location, "text", lineSep=delimiter, **self._options
            )
            .select(
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_block_start",
                "value",
            )
            .withColumnRenamed("file_block_start", "split_start")
            .where(self._is_large)
            .selectExpr(
                "file_path",
                "split_start",
                "monotonically_increasing_id() AS block",
                "binary(value) AS piece",
            )
        )
        return materialize(
            fragments.mapInArrow(build_blocks, schema), "text-blocks", large_rows=True
        )


def to_csv_parts(documents: DataFrame, key: str) -> DataFrame:
    """Add the ``first_record`` and ``header`` columns of :meth:`TextFiles.csv_parts` to whole or split documents."""
    if "header" in documents.columns:
        return documents
    if "first_record" not in documents.columns:
        return documents.selectExpr("*", "0L AS first_record", "string(NULL) AS header")
    headers = documents.where("first_record = 0").select(
        key, get(split_csv_records(col("content")), 0).alias("header")
    )
    return join_lookup(documents, materialize(headers, "headers"), [key])


def _resolve_quote_state(blocks: DataFrame) -> DataFrame:
    """Determine whether each block ``starts_inside`` quotes and select the statistics for that state.

    The state comes from the last preceding block whose end state does not depend on its start state, and is
    toggled by each block since then that flips it.
    """
    flip_count = f"count_if(outside.ends_inside AND NOT inside.ends_inside) {_OVER_PRECEDING_BLOCKS}"
    known_state = "if(outside.ends_inside = inside.ends_inside, int(outside.ends_inside) + flips, NULL)"
    return (
        blocks.drop("content")
        .selectExpr("*", f"{flip_count} AS flips")
        .selectExpr(
            "*",
            f"(coalesce(last({known_state}, true) {_OVER_PRECEDING_BLOCKS}, 0) + flips) % 2 = 1 AS starts_inside",
        )
        .selectExpr("*", "if(starts_inside, inside, outside) AS found")
        .select("file_path", "split_start", "block", "starts_inside", "found.*")
    )


def _split_csv_blocks(block_stats: DataFrame) -> DataFrame:
    """Number the head, body and tail of each block by the record that they start in.

    Lines after an unclosed quote are numbered as separate records so that they are not merged into one part.
    """
    is_unclosed = f"earlier + records = sum(records) {_OVER_WHOLE_FILE}"
    return (
        block_stats.selectExpr(
            "*", f"coalesce(sum(records) {_OVER_PRECEDING_BLOCKS}, 0) AS earlier"
        )
        .selectExpr("*", f"if({is_unclosed}, open_lines, 0) AS loose_lines")
        .selectExpr(
            "*",
            f"earlier + coalesce(sum(loose_lines) {_OVER_PRECEDING_BLOCKS}, 0) AS head_no",
            "if(records > int(starts_inside), earlier + int(starts_inside), NULL) AS body_no",
            "earlier + records AS tail_no",
        )
    )


def _split_json_blocks(block_stats: DataFrame) -> DataFrame:
    """Keep the split points between top-level objects and number the resulting segments."""
    ends_balanced = (
        f"sum(rise) {_OVER_WHOLE_FILE} = 0 AND NOT last(ends_inside) {_OVER_WHOLE_FILE}"
    )
    return (
        block_stats.withColumn(
            "lowest", expr(f"lowest + coalesce(sum(rise) {_OVER_PRECEDING_BLOCKS}, 0)")
        )
        .withColumns(
            {
                column: expr(f"if(lowest = 0, {column}, NULL)")
                for column in ("first_cut", "last_cut")
            }
        )
        .selectExpr(
            "*",
            f"2 * count(first_cut) {_OVER_PRECEDING_BLOCKS} AS head_no",
            f"2 * count(first_cut) {_OVER_WHOLE_FILE} AS last_number",
            f"first(opens_array) {_OVER_WHOLE_FILE} AS is_array",
            f"{ends_balanced} AND count_if(lowest < 0) {_OVER_WHOLE_FILE} = 0 AS is_balanced",
        )
        .selectExpr("*", "head_no + 1 AS body_no", "head_no + 2 AS tail_no")
    )


def _parts(blocks: DataFrame, split_points: DataFrame, *extra_cols: str) -> DataFrame:
    """Split blocks into parts.

    A block's body lies between its two split points. Heads and tails with the same ``number`` are concatenated in
    file order.
    """
    lookup = materialize(
        split_points.select(
            "block",
            "first_cut",
            "last_cut",
            "head_no",
            "body_no",
            "tail_no",
            *extra_cols,
        ),
        "cuts",
    )
    joined = join_lookup(blocks.drop("outside", "inside"), lookup, ["block"], "inner")
    bodies = joined.where("body_no IS NOT NULL AND first_cut < last_cut").selectExpr(
        "file_path",
        *extra_cols,
        "body_no AS number",
        "substring(content, first_cut + 1, last_cut - first_cut) AS content",
    )
    head_tail_expr = """stack(2, head_no, substring(content, 1, coalesce(first_cut, length(content))),
                       tail_no, substring(content, last_cut + 1)) AS (number, piece)"""
    sorted_fragments = sort_array(
        collect_list(struct("split_start", "block", "piece"))
    )["piece"]
    fragments = joined.selectExpr(
        "file_path", *extra_cols, "split_start", "block", head_tail_expr
    ).where("length(piece) > 0")
    concatenated = array_join(sorted_fragments.cast("array<string>"), "").cast("binary")
    boundary_parts = fragments.groupBy("file_path", *extra_cols, "number").agg(
        concatenated
    )
    return bodies.union(boundary_parts).selectExpr(
        "file_path", *extra_cols, "number", _DECODE_CONTENT_EXPR
    )


def _to_json_document() -> Column:
    """Make each part standalone JSON. Array segments get their missing brackets and lose the required leading comma."""
    is_last = col("number") == col("last_number")
    text = when(is_last, expr("left(content, length(content) - 1)")).otherwise(
        col("content")
    )
    prefix_pattern = r"\A\s*+(?:,(?=\s*+[^\]])|(?=\]))"
    with_open_bracket = when(col("number") == 0, text).when(
        text.rlike(prefix_pattern), regexp_replace(text, prefix_pattern, "[")
    )
    return when(
        col("is_array"), concat(with_open_bracket, when(is_last, "").otherwise("]"))
    ).otherwise(text)
