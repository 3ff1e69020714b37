"""On-disk storage for tokenized corpora, with each document compressed independently.

A store is a directory with three parts:

* ``frames/``: files of Zstandard frames, one frame per document, sorted by document id. A frame
  holds little-endian token ids of two bytes each, or four if the vocabulary requires it.
* ``index/``: a Parquet table with each document's file, byte range and token count, plus the
  SHA-256 of the dictionary needed to decompress its frame.
* ``manifest/``: a single Parquet row with that dictionary, its hash and the token id width. It
  is written last, so its presence marks the store as complete.

The shared dictionary lets short documents compress well independently, and any document can be
read with a single range request.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_binary_array,
    chunk_by_size,
    split_batches,
)
from shelfcast.llm.documents import get_texts_by_id, valid_utf8_text
from shelfcast.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    WordSplitter,
    can_encode_in_chunks,
    load_tokenizer,
    read_tokenizer,
)
from shelfcast.operators.running_totals import with_running_totals
from shelfcast.sources.folders import list_names, qualify_path

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, n_tokens long, start_in_file long, "
    "dictionary_sha256 string"
)
_MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, id_bytes int, tokenizer_sha256 string"
)


@dataclass(frozen=True)
class CompressionConfig:
    """Frame compression settings. They do not affect the decompressed data.

    Attributes:
        level: Zstandard compression level.
        dictionary_bytes: Maximum size of the dictionary.
        sample_pieces: Number of text segments to train the dictionary on. Every document is
            split into consecutive segments, which are sampled uniformly across the corpus.
        sample_characters: Length of each segment.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_pieces: int = 2_000
    sample_characters: int = 4_000


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Executors access it through Arrow file systems."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        compression: CompressionConfig = CompressionConfig(),
    ) -> "TokenStore":
        """Encode documents with the ``tokenizers`` library and write them to a new directory.

        ``end_id`` is appended to every document and is the only token of a null or empty text.
        Rows with a null id are dropped and the rest are deduplicated (see ``deduplicate_by_id``).
        The dictionary is empty if the corpus is too small to train one.

        Each task attempt writes a uniquely named file, which only becomes part of the store
        when Spark commits the index. This makes task failures and retries safe.

        Raises:
            FileExistsError: If the directory is not empty.
        """
        spark = docs.sparkSession
        if list_names(spark, path):
            raise FileExistsError(path)
        store = cls(spark, path)
        tokenizer_json = read_tokenizer(tokenizer_file)
        max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
        serializer = _Serializer(
            spark.sparkContext.broadcast(tokenizer_json),
            can_encode_in_chunks(tokenizer_json),
            end_id,
            id_bytes=2 if max_token_id < 1 << 16 else 4,
        )
        texts = get_texts_by_id(docs)
        dictionary = _train_dictionary(texts, serializer, compression)
        frames_uri = store._frames_uri()

        def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _write_file(
                batches, frames_uri, serializer, dictionary, compression.level
            )

        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        index = sorted_texts.select("doc_id", valid_utf8_text()).mapInArrow(
            write_frames, _INDEX_SCHEMA
        )
        index.write.parquet(f"{path}/index")
        manifest = spark.range(1, numPartitions=1).select(
            lit(dictionary).alias("dictionary"),
            lit(_sha256(dictionary)).alias("dictionary_sha256"),
            lit(serializer.id_bytes).alias("id_bytes"),
            lit(_sha256(tokenizer_json.encode())).alias("tokenizer_sha256"),
        )
        manifest.write.parquet(f"{path}/manifest")
        return store

    def index(self) -> DataFrame:
        """Return the index with ``start``, each document's token offset within the corpus."""
        entries = self._entries()
        file_stats = entries.groupBy("file").agg(
            F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens")
        )
        file_ends = with_running_totals(
            file_stats, ["first_id"], {"end": col("tokens")}
        )
        file_starts = file_ends.select(
            "file", (col("end") - col("tokens")).alias("start")
        )
        doc_start = col("start") + col("start_in_file")
        return entries.join(file_starts, "file").withColumn("start", doc_start)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read documents as ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

        The job fails if a frame is corrupt or was compressed with a different dictionary.

        Args:
            where: Predicate on the index. Only the frames of matching documents are fetched.
        """
        manifest = (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.path}/manifest")
            .first()
        )
        dictionary = bytes(manifest["dictionary"])
        id_bytes = manifest["id_bytes"]
        frames_uri = self._frames_uri()

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            digest = _sha256(dictionary)
            decompressor = zstandard.ZstdDecompressor(zstd_dict)
            for batch in batches:
                if batch["dictionary_sha256"].unique().to_pylist() != [digest]:
                    raise ValueError(
                        "The frames need another dictionary than the manifest has"
                    )
                for row_slice in chunk_by_size(
                    batch["n_tokens"].to_numpy(), SLICE_BYTES
                ):
                    entries = batch[row_slice]
                    payloads = [
                        decompressor.decompress(frame)
                        for frame in _fetch_frames(entries, frames_uri)
                    ]
                    token_counts = np.int64(
                        [len(payload) // id_bytes for payload in payloads]
                    )
                    ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype(
                        ID_TYPE
                    )
                    packed_ids = to_binary_array(ids, lengths_to_offsets(token_counts))
                    columns = [
                        entries["doc_id"],
                        entries["start"],
                        token_counts,
                        packed_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        entries = self.index() if where is None else self.index().filter(where)
        # The index is far smaller than the frames, so its size must not determine parallelism.
        num_partitions = max(1, len(self._entries().inputFiles()))
        sorted_entries = entries.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id")
        return sorted_entries.mapInArrow(
            read_frames, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def _frames_uri(self) -> str:
        return quote(qualify_path(self.spark, f"{self.path}/frames"), "/:@").replace(
            "s3a:", "s3:", 1
        )


@dataclass(frozen=True)
class _Serializer:
    """Serializes texts into the token id arrays stored in frames."""

    definition: Broadcast
    may_cut: bool
    end_id: int
    id_bytes: int

    def serialize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(self.definition.value)
        splitter = WordSplitter(tokenizer, self.may_cut)
        tokenize = tokenizer.model.tokenize

        def encode_chunks(chunks: list[str]) -> list[list[int]]:
            word_by_chunk = splitter.single_words(chunks)
            return [
                (
                    [token.id for token in tokenize(word_by_chunk[chunk])]
                    if chunk in word_by_chunk
                    else tokenizer.encode(chunk, add_special_tokens=False).ids
                )
                for chunk in chunks
            ]

        encoder = ChunkEncoder(encode_chunks, self.may_cut)
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                f"<u{self.id_bytes}"
            )
            payloads = to_binary_array(
                terminated_ids, offsets + np.arange(len(offsets))
            )
            yield pa.record_batch([batch["doc_id"], payloads], ["doc_id", "array"])


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, compression: CompressionConfig
) -> bytes:
    segment_length = compression.sample_characters
    texts = texts.select("doc_id", valid_utf8_text())
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(segment_length))

    def hash_segment(start: Column) -> Column:
        return xxhash64("doc_id", start)

    def extract_segment(start: Column) -> Column:
        # Sorting by hash shuffles the segments, so a long text cannot dominate contiguous
        # ranges of the sample, each of which gets an equal share of the dictionary.
        text = substr("text", start, lit(segment_length))
        return struct(hash_segment(start).alias("doc_id"), text.alias("text"))

    hashes = texts.select(explode(transform(starts, hash_segment)).alias("draw"))
    max_hash = (
        hashes.orderBy("draw")
        .limit(compression.sample_pieces)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled_starts = F.filter(starts, lambda start: hash_segment(start) <= max_hash)
    segments = texts.select(inline(transform(sampled_starts, extract_segment)))
    payloads = segments.hint("rebalance").mapInArrow(
        serializer.serialize, "doc_id long, array binary"
    )
    samples = [bytes(payload) for _, payload in sorted(payloads.collect())]
    try:
        zstd_dict = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


def _write_file(
    batches: Iterator[pa.RecordBatch],
    frames_uri: str,
    serializer: _Serializer,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a new file and yield their index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    digest = _sha256(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    file_system, frames_dir = FileSystem.from_uri(frames_uri)
    file_system.create_dir(frames_dir)
    file_name = f"{TaskContext.get().partitionId():07}-{uuid.uuid4().hex}.zst"
    tokens_written = 0
    with file_system.open_output_stream(
        f"{frames_dir}/{file_name}", compression=None
    ) as file:
        for batch in serializer.serialize(chain([first_batch], batches)):
            payloads = batch["array"].to_pylist()
            frames = [compressor.compress(payload) for payload in payloads]
            frame_lengths = np.int64([len(frame) for frame in frames])
            token_counts = np.int64(
                [len(payload) // serializer.id_bytes for payload in payloads]
            )
            entries = {
                "doc_id": batch["doc_id"],
                "file": pa.repeat(file_name, len(batch)),
                "offset": file.tell() + lengths_to_offsets(frame_lengths)[:-1],
                "length": frame_lengths,
                "n_tokens": token_counts,
                "start_in_file": tokens_written + lengths_to_offsets(token_counts)[:-1],
                "dictionary_sha256": pa.repeat(digest, len(batch)),
            }
            file.write(b"".join(frames))
            tokens_written += token_counts.sum()
            yield pa.record_batch(entries)


def _fetch_frames(entries: pa.RecordBatch, frames_uri: str) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing adjacent frames into one range request."""
    file_system, frames_dir = FileSystem.from_uri(frames_uri)
    offsets = lengths_to_offsets(entries["length"].to_numpy())
    # Adjacent frames have the same delta between their file offset and their cumulative offset.
    deltas = entries["offset"].to_numpy() - offsets[:-1]
    start = 0
    for (file_name, delta), run in groupby(
        zip(entries["file"].to_pylist(), deltas, strict=True)
    ):
        end = start + len(list(run))
        with file_system.open_input_file(f"{frames_dir}/{file_name}") as file:
            data = file.read_at(offsets[end] - offsets[start], offsets[start] + delta)
        yield from (
            data[lo:hi]
            for lo, hi in pairwise(offsets[start : end + 1] - offsets[start])
        )
        start = end


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
