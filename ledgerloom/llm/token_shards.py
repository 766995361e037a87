"""Storage for a tokenized corpus: shard files, each holding a compressed wavelet matrix, and a Parquet manifest.

A shard file is the 8-byte ``MAGIC`` followed by one checksummed Zstandard frame with this little-endian payload:

    3 x u64    token count, document count and distinct token count
    bytes      bit planes, most significant first, each padded to 512-bit blocks
    i64 each   document ids, then each document's exclusive end offset
    u32 each   token id for each code
    u8 each    null mask, 1 if the document id is null

Every task attempt writes uniquely named files, and only those listed in the manifest are valid. Spark commits the
manifest, so files left by failed or speculative attempts are never read.
"""

import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm.batches import (
    binary_array,
    flatten_list_array,
    list_array,
    sizes_to_offsets,
    iter_slices_by_size,
    ship_package,
    iter_text_slices,
)
from ledgerloom.llm.chunks import ChunkedEncoder
from ledgerloom.llm.frames import get_shuffle_partitions, text_or_empty
from ledgerloom.llm.wavelet import BitPlane, WaveletMatrix
from ledgerloom.sources.storage import (
    absolute_uri,
    join_path,
    is_committed,
    writer_with_success_marker,
    materialize,
)

MAGIC = b"LLWAVE01"
SHARD_TOKENS = 2**22
# Each distinct word is looked up once per slice, so larger slices need fewer lookups.
_SLICE_BYTES = 4 * 2**20

# Latin letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ]+")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"
_WRITTEN_SHARDS_SCHEMA = "file string, part int, start long, n_tokens long, n_docs long"


@dataclass(frozen=True)
class Shard:
    """A contiguous run of complete documents. Document ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize to the shard file format."""
        header = struct.pack(
            "<3Q", len(self.matrix), len(self.doc_ids), len(self.matrix.alphabet)
        )
        sections = [
            *(plane.blocks for plane in self.matrix.planes),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.offsets[1:].astype("<i8"),
            self.matrix.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        payload = b"".join([header, *(section.tobytes() for section in sections)])
        return MAGIC + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            payload
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard file, raising an error if it is corrupt."""
        if not data.startswith(MAGIC):
            raise ValueError("This is not a token shard.")
        reader = pa.BufferReader(zstandard.decompress(data[len(MAGIC) :]))

        def read_section(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        n_tokens, n_docs, n_distinct = read_section("<u8", 3).tolist()
        n_planes = WaveletMatrix.plane_count(n_distinct)
        planes = [
            BitPlane(read_section("u1", BitPlane.packed_bytes(n_tokens)), n_tokens)
            for _ in range(n_planes)
        ]
        doc_ids = read_section("<i8", n_docs)
        ends = read_section("<i8", n_docs)
        alphabet = read_section("<u4", n_distinct)
        return cls(
            pa.array(doc_ids, mask=read_section("?", n_docs)),
            np.append(0, ends),
            WaveletMatrix(alphabet, planes),
        )


class TokenShards:
    """Reader for a sharded corpus. Positions are global token offsets across all shards."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = absolute_uri(spark, join_path(location, "shards"))
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            join_path(location, "manifest")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": binary_array(4 * shard.offsets, shard.matrix.tokens()),
            }

        return self._map_shards(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + len(shard.matrix))
            )
            return {
                "position": positions,
                "token": shard.matrix.access(positions - shard_start).astype(np.int64),
            }

        overlapping_shards = self.manifest.where(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._map_shards(
            overlapping_shards, read_tokens, "position long, token long"
        )

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each given ``token``. An empty corpus gives no rows."""
        token_ids = np.array(sorted(set(tokens)), np.int64)

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token": token_ids,
                "count": np.array(
                    [shard.matrix.count(token) for token in token_ids], np.int64
                ),
            }

        shard_counts = self._map_shards(
            self.manifest, count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            local_positions = shard.matrix.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.offsets, local_positions, side="right") - 1
            )
            offsets_in_doc = local_positions - shard.offsets[doc_indices]
            return {
                "position": shard_start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets_in_doc,
            }

        return self._map_shards(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self, entries: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        ship_package(entries.sparkSession.sparkContext)
        shard_dir = self.folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(shard_dir)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(join_path(path, entry["file"])) as stream:
                    yield pa.record_batch(
                        shard_fn(Shard.from_bytes(stream.read()), entry["start"])
                    )

        return entries.repartition(get_shuffle_partitions(entries), "start").mapInArrow(
            read_partition, schema
        )


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a byte-level BPE file in the ``tokenizers`` format; no special tokens are added.
    ``location`` must not already contain a corpus, and must be accessible to PyArrow on every executor. Documents
    are never split, so a shard holds at most ``shard_tokens`` tokens plus its last document.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows sharing an id are all written, ordered
    by text hash. Empty input gives a corpus with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    if is_committed(spark, join_path(location, "manifest")):
        raise FileExistsError(f"{location} already holds token shards.")
    ship_package(spark.sparkContext)
    shard_dir = absolute_uri(spark, join_path(location, "shards"))
    encoder = spark.sparkContext.broadcast(
        ChunkedEncoder(_LibraryEncoder(Path(tokenizer_path)))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shard_dir)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, rows in enumerate(
            _group_into_shards(
                _encode_batches(batches, encoder.value, end_id), shard_tokens
            )
        ):
            offsets, tokens = flatten_list_array(rows["ids"])
            filename = f"{partition_id:06}-{shard_index:05}-{uuid.uuid4().hex}.wavelet"
            with fs.open_output_stream(join_path(path, filename)) as stream:
                stream.write(
                    Shard(
                        rows["doc_id"].combine_chunks(),
                        offsets,
                        WaveletMatrix.of(tokens),
                    ).to_bytes()
                )
            entry = {
                "file": filename,
                "part": np.int32(partition_id),
                "start": start,
                "n_tokens": len(tokens),
                "n_docs": len(rows),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(tokens)

    # Break ties between identical rows by source partition, so they do not all land in one task.
    tiebreakers = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_shards = materialize(
        sorted_texts.mapInArrow(write_partition, _WRITTEN_SHARDS_SCHEMA), "shard-list"
    )
    writer_with_success_marker(_with_global_offsets(written_shards)).mode(
        "overwrite"
    ).parquet(join_path(location, "manifest"))
    return TokenShards(spark, location)


class _LibraryEncoder:
    """Encodes chunks with the ``tokenizers`` library. The tokenizer is sent to executors as its JSON definition."""

    def __init__(self, path: Path):
        self._definition = path.read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_added_words = not all(
            re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or has_added_words
        ):
            raise ValueError(f"{path.name} is not a plain byte-level tokenizer.")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, chunks: Sequence[str]) -> tuple[list[int], list[int]]:
        """Encode chunks and return their offsets and flattened token ids.

        A plain word is a single pre-token, so it goes directly to the model at a third of the full pipeline's cost.
        """
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        ids = []
        offsets = [0]
        for chunk in chunks:
            if _PLAIN_WORD.fullmatch(chunk):
                ids += [
                    token.id
                    for token in model.tokenize(
                        chunk.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                ids += tokenizer.encode(chunk, add_special_tokens=False).ids
            offsets.append(len(ids))
        return offsets, ids


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: ChunkedEncoder, end_id: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            offsets, ids = flatten_list_array(
                encoder.encode(batch["text"][row_slice].cast(pa.string()))
            )
            sizes = np.diff(offsets) + 1
            terminated_ids = list_array(
                sizes_to_offsets(sizes), np.insert(ids, offsets[1:], end_id)
            )
            yield pa.table(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": sizes,
                    "ids": terminated_ids,
                }
            )


def _group_into_shards(
    tables: Iterator[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup documents into shards, ending each shard with the document that brings it to ``shard_tokens``."""
    buffered: list[pa.Table] = []
    for table in tables:
        rows = pa.concat_tables([*buffered, table])
        while (
            shard_slice := next(
                iter_slices_by_size(rows["n_tokens"].to_numpy(), shard_tokens)
            )
        ).stop < len(rows):
            yield rows[shard_slice]
            rows = rows[shard_slice.stop :]
        buffered = [rows]
    yield from buffered


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global ones, using a broadcast prefix sum with one row per partition."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("earlier"),
    )
    global_start = (col("earlier") + col("start")).alias("start")
    return shards.join(broadcast(partition_offsets), "part").select(
        "file", global_start, "n_tokens", "n_docs"
    )
