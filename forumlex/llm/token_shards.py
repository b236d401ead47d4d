"""Store a tokenized corpus as compressed shards that can be searched without decoding the tokens.

A shard file is the magic bytes ``WVM1`` followed by one checksummed Zstandard frame. The frame
contains, all little-endian: the token, document, symbol and plane counts (4 x int64); the document
ids and sizes (int64 each); the wavelet matrix bit planes (uint64 words); its alphabet (uint32);
and a null mask with one byte per document, set to 1 where the id is null.

Each task attempt writes uniquely named files. Only files in the ``manifest`` table, which Spark
commits, belong to the corpus, so losing an executor cannot cause missing or duplicate data.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.llm.batches import to_list_array, iter_chunks, sizes_to_offsets
from forumlex.llm.documents import select_texts
from forumlex.llm.encoding import LibraryEncoder
from forumlex.llm.wavelet import BitPlane, WaveletMatrix
from forumlex.plans.partitioning import shuffle_partitions
from forumlex.plans.windows import with_prefix_sum
from forumlex.sources.paths import exists, qualify_path
from forumlex.sources.scratch import materialize

TOKENS_PER_SHARD = 2**21
_MAGIC = b"WVM1"
_POSITIONS_SCHEMA = "position long, doc_id long, token int"
_POSITIONS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Shard:
    """One shard file of whole documents, where ``offsets[i:i + 2]`` delimits document i."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        matrix = self.matrix
        counts = [
            matrix.size,
            len(self.doc_ids),
            len(matrix.alphabet),
            len(matrix.planes),
        ]
        header = [counts, self.doc_ids.fill_null(0).to_numpy(), np.diff(self.offsets)]
        sections = [
            np.concatenate(header).astype("<i8"),
            *(plane.words for plane in matrix.planes),
            matrix.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        payload = b"".join(section.tobytes() for section in sections)
        return _MAGIC + zstandard.ZstdCompressor(write_checksum=True).compress(payload)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard, raising an error if the data is corrupt or in another format."""
        if not content.startswith(_MAGIC):
            raise ValueError("not a token shard")
        reader = pa.BufferReader(zstandard.decompress(content[len(_MAGIC) :]))

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        num_tokens, num_docs, num_symbols, num_planes = read_array(4, "<i8").tolist()
        doc_ids = read_array(num_docs, "<i8")
        sizes = read_array(num_docs, "<i8")
        plane_bytes = reader.size() - reader.tell() - 4 * num_symbols - num_docs
        planes = [
            BitPlane(read_array(plane_bytes // num_planes // 8, "<u8"))
            for _ in range(num_planes)
        ]
        matrix = WaveletMatrix(num_tokens, read_array(num_symbols, "<u4"), planes)
        return cls(
            pa.array(doc_ids, mask=read_array(num_docs, "?")),
            sizes_to_offsets(sizes),
            matrix,
        )

    def documents_at(self, positions: np.ndarray) -> pa.Array:
        """Return the id of the document containing each of the shard-relative ``positions``."""
        return self.doc_ids.take(
            np.searchsorted(self.offsets, positions, side="right") - 1
        )


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> "TokenShards":
    """Encode each ``text``, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``output_dir`` must not exist yet and must be accessible to both Spark and PyArrow. Null text is
    treated as empty and yields only ``end_id``. Null ids sort first, duplicate ids are ordered by
    text hash, and every row is written. Documents are never split across shards, regardless of
    length. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_path))
    uri = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _iter_shards(batches, encoder.value, end_id, tokens_per_shard)
        ):
            relative_path = (
                f"shards/{partition_id:06d}/{shard_index:05d}-{uuid.uuid4().hex}.wvm"
            )
            fs, path = _resolve_path(uri, relative_path)
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(path) as stream:
                stream.write(shard.to_bytes())
            entry = {
                "shard": (partition_id << 32) + shard_index,
                "file": relative_path,
                "tokens": shard.matrix.size,
            }
            yield pa.RecordBatch.from_pylist([entry])

    keyed_docs = select_texts(docs).withColumn("tie", F.xxhash64("text"))
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    files = materialize(
        sorted_docs.mapInArrow(write_partition, "shard long, file string, tokens long"),
        "files",
    )
    file_offsets = with_prefix_sum(
        files, [], "shard", "tokens", F.shiftright("shard", 40)
    )
    manifest = file_offsets.select("file", F.col("sum_before").alias("start"), "tokens")
    manifest.write.parquet(f"{output_dir}/manifest")
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reader for a shard directory. A ``position`` is a zero-based token offset in the corpus."""

    def __init__(self, spark: SparkSession, shard_dir: str):
        self.manifest = spark.read.parquet(f"{shard_dir}/manifest")
        self._uri = qualify_path(spark, shard_dir)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``."""

        def decode_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_ids = to_list_array(
                shard.matrix.tokens().view(np.int32), shard.offsets
            )
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "ids": token_ids,
            }

        return self.map_shards(
            decode_documents, "doc_id long, start long, ids array<int>"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token`` for each position in ``[start, end)``."""

        def read_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            for positions in _steps(
                max(start - shard_start, 0), min(end - shard_start, shard.matrix.size)
            ):
                tokens = shard.matrix.access(positions).view(np.int32)
                yield _build_position_columns(shard, shard_start, positions, tokens)

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("tokens") > start
        )
        return self._map(
            self.manifest.filter(overlaps_range), read_tokens, _POSITIONS_SCHEMA
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each requested ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            end = np.array([shard.matrix.size])
            token_counts = [shard.matrix.rank(token, end)[0] for token in unique_tokens]
            yield {"token": unique_tokens, "found": np.array(token_counts, np.int64)}

        shard_counts = self.map_shards(count_tokens, "token int, found long")
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token`` for every occurrence of a token."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            for ranks in _steps(
                0, shard.matrix.rank(token, np.array([shard.matrix.size]))[0]
            ):
                positions = shard.matrix.select(token, ranks)
                yield _build_position_columns(
                    shard,
                    shard_start,
                    positions,
                    np.full(len(positions), token, np.int32),
                )

        return self.map_shards(find_occurrences, _POSITIONS_SCHEMA)

    def map_shards(
        self, func: Callable[[Shard, int], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and its start position, returning the yielded columns."""
        return self._map(self.manifest, func, schema)

    def _map(self, entries: DataFrame, func: Callable, schema: str) -> DataFrame:
        uri = self._uri

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                fs, path = _resolve_path(uri, entry["file"])
                with fs.open_input_stream(path) as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from map(pa.record_batch, func(shard, entry["start"]))

        repartitioned = entries.repartition(
            shuffle_partitions(entries.sparkSession), "file"
        )
        return repartitioned.mapInArrow(process_partition, schema)


def _build_position_columns(
    shard: Shard, shard_start: int, positions: np.ndarray, tokens: np.ndarray
) -> dict:
    return {
        "position": shard_start + positions,
        "doc_id": shard.documents_at(positions),
        "token": tokens,
    }


def _steps(start: int, end: int) -> Iterator[np.ndarray]:
    for chunk_start in range(start, end, _POSITIONS_PER_CHUNK):
        yield np.arange(chunk_start, min(chunk_start + _POSITIONS_PER_CHUNK, end))


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: LibraryEncoder,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[Shard]:
    buffer = []

    def flush_buffer() -> Shard:
        doc_ids, sizes, token_ids = zip(*buffer)
        buffer.clear()
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        return Shard(
            pa.concat_arrays(doc_ids), sizes_to_offsets(np.concatenate(sizes)), matrix
        )

    for batch in iter_chunks(batches, "text", min(tokens_per_shard, TOKENS_PER_SHARD)):
        token_ids, offsets = encoder.encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )
        )
        if sum(len(token_ids) for _, _, token_ids in buffer) >= tokens_per_shard:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _resolve_path(base_uri: str, relative_path: str) -> tuple[FileSystem, str]:
    # Hadoop and PyArrow use different URI schemes for S3.
    fs, base_path = FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return fs, f"{base_path}/{relative_path}"
