"""Read and write tokenized corpora as compressed binary files.

A corpus is a directory of Parquet files with one row per segment. A segment holds complete documents: their ids and
lengths, and their concatenated token ids in the checksummed blocks of :mod:`opsloom.llm.range_coder`. Files and
segments are sorted by ascending ``doc_id``. Parquet is only the container format. It lets Spark commit the files on
any storage system, split them among readers, and read the index without the blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, asc_nulls_last, col, posexplode, xxhash64

from opsloom.llm import range_coder
from opsloom.llm.pretokens import Vocabulary, in_slices
from opsloom.operators.offsets import with_offsets

SEGMENTS_SCHEMA = "segment bigint, doc_ids array<bigint>, doc_lengths array<bigint>, blocks array<binary>"
IDS_PER_BLOCK = 4_096
IDS_PER_SEGMENT = 2**18
# Size limit for cached pre-tokens and their ids. The cache index adds 12 bytes per entry.
MEMO_BYTES = 2**25
HASH_FACTORS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class _CachingEncoder:
    """Encodes texts, calling the tokenizer only for pre-tokens that are not cached.

    Lookups use binary search on sorted hashes to avoid scanning the whole cache. A pre-token's ids are stored as
    bytes, which Arrow gathers much faster than lists.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = vocabulary.load()
        self._id_type = np.min_scalar_type(self._encoder.largest_id())
        # The empty string is a sentinel with the maximum hash, so every search returns a valid row.
        self._pretokens = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pretoken_lists = self._encoder.cut(texts)
        encoded = pretoken_lists.flatten().dictionary_encode()
        offsets, data = _get_offsets_and_bytes(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        ids = data.view(self._id_type)
        return ids, np.diff(offsets[pretoken_lists.offsets.to_numpy()]) // ids.itemsize

    def _ids_of(self, distinct_pretokens: pa.Array) -> pa.Array:
        hashes = _hashes(distinct_pretokens)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows[slots]
        is_cached = np.asarray(
            pc.equal(self._pretokens.take(rows), distinct_pretokens.take(order))
        )
        hits, misses = order[is_cached], order[~is_cached]
        new_pretokens = distinct_pretokens.take(misses)
        new_ids = _to_binary_array(self._encoder.encode(new_pretokens), self._id_type)
        ids = pa.concat_arrays([self._ids.take(rows[is_cached]), new_ids])
        # Stop adding entries once the cache is full: frequent pre-tokens are seen early, so no eviction is needed.
        if (
            len(misses)
            and self._pretokens.nbytes + self._ids.nbytes + new_ids.nbytes <= MEMO_BYTES
        ):
            self._hashes = np.insert(self._hashes, slots[~is_cached], hashes[misses])
            self._rows = np.insert(
                self._rows, slots[~is_cached], len(self._ids) + np.arange(len(misses))
            )
            self._pretokens = pa.concat_arrays([self._pretokens, new_pretokens])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        positions = np.empty_like(order)
        positions[np.concatenate([hits, misses])] = np.arange(len(order))
        return ids.take(positions)


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a large string or large binary array, which must not be a slice."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _to_binary_array(
    id_lists: pa.LargeListArray, id_type: np.dtype
) -> pa.LargeBinaryArray:
    ids = id_lists.values.to_numpy().astype(id_type)
    buffers = [
        None,
        pa.py_buffer(id_lists.offsets.to_numpy() * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)


def _hashes(pretokens: pa.LargeStringArray) -> np.ndarray:
    """Hash each pre-token as the sum of its bytes, weighted by a per-position factor."""
    offsets, data = _get_offsets_and_bytes(pretokens)
    positions = np.arange(len(data), dtype=np.uint8) - offsets[:-1].astype(
        np.uint8
    ).repeat(np.diff(offsets))
    terms = HASH_FACTORS[positions]
    terms *= data
    return np.add.reduceat(terms, offsets[:-1])


def encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, block_ids: int = IDS_PER_BLOCK
) -> DataFrame:
    """Encode ``docs`` into segments, tokenizing each full text without special tokens and appending ``end_id``.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple blocks. Every row is kept: rows
    with the same id are adjacent and ordered by a hash of their text, and null ids sort last. Other columns are
    ignored, and empty input produces no segments.
    """
    if not 0 < block_ids <= range_coder.MAX_BLOCK_IDS:
        raise ValueError(
            f"block_ids must lie between 1 and {range_coder.MAX_BLOCK_IDS}, got {block_ids}"
        )
    vocabulary = Vocabulary.read(tokenizer_file)
    # Each Python worker reuses its copy of a broadcast value, so the encoder cache persists across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _CachingEncoder(vocabulary)
        ids, lengths = worker_state.value["encoder"].encode(batch["text"])
        ids = ids.astype(
            np.min_scalar_type(max(end_id, int(ids.max(initial=0)))), copy=False
        )
        return lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_segment_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths, ids = map(np.concatenate, zip(*map(tokenize, in_slices(batch))))
            # Arrow's pool would otherwise retain the memory allocated for a slice, leaving it unavailable to NumPy.
            pa.default_memory_pool().release_unused()
            segments = _build_segment_batch(
                next_segment_id, batch["doc_id"], lengths, ids, block_ids
            )
            next_segment_id += len(segments)
            yield segments

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, SEGMENTS_SCHEMA)
    )


def _build_segment_batch(
    number: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, block_ids: int
) -> pa.RecordBatch:
    starts = np.cumsum(lengths) - lengths
    first_docs = np.flatnonzero(np.diff(starts // IDS_PER_SEGMENT, prepend=-1))
    blocks = [
        np.split(segment, range(block_ids, len(segment), block_ids))
        for segment in np.split(ids, starts[first_docs[1:]])
    ]
    encoded = pa.array(
        range_coder.encode_blocks([block for segment in blocks for block in segment]),
        pa.binary(),
    )
    doc_offsets = np.append(first_docs, len(lengths))
    columns = {
        "segment": number + np.arange(len(blocks)),
        "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
        "doc_lengths": pa.ListArray.from_arrays(doc_offsets, lengths),
        "blocks": pa.ListArray.from_arrays(np.cumsum([0, *map(len, blocks)]), encoded),
    }
    return pa.record_batch(columns)


def write_segments(segments: DataFrame, path: str) -> None:
    """Write segments to a new directory. Parquet compression is disabled because the blocks are already compressed."""
    segments.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Encode ``docs`` with :func:`encode_documents` and write the segments to a new directory."""
    write_segments(encode_documents(docs, tokenizer_file, end_id, block_ids), path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``segment``, ``place``, ``doc_id``, ``n_tokens`` and ``start`` without decoding blocks.

    ``place`` is the position within the segment. ``start`` is the total token count of all preceding documents.
    """
    entry = posexplode(arrays_zip("doc_ids", "doc_lengths")).alias("place", "entry")
    entries = spark.read.schema(SEGMENTS_SCHEMA).parquet(path).select("segment", entry)
    entries = entries.select("segment", "place", "entry.*").toDF(
        "segment", "place", "doc_id", "n_tokens"
    )
    return with_offsets(entries, ["segment", "place"], {"start": col("n_tokens")})


def read_token_ids(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``segment``, ``place`` in the segment, ``doc_id`` and ``ids``. Corrupt blocks fail the job.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments_per_slice = range_coder.ID_BATCH_SIZE // IDS_PER_SEGMENT - 1
        for batch in batches:
            for start in range(0, len(batch), segments_per_slice):
                yield _decode_segments(batch.slice(start, segments_per_slice), packed)

    schema = f"segment bigint, place int, doc_id bigint, ids {'binary' if packed else 'array<int>'}"
    return (
        spark.read.schema(SEGMENTS_SCHEMA)
        .parquet(path)
        .mapInArrow(decode_partition, schema)
    )


def _decode_segments(segments: pa.RecordBatch, packed: bool) -> pa.RecordBatch:
    ids = np.concatenate(
        range_coder.decode_blocks(segments["blocks"].flatten().to_pylist())
    )
    offsets = np.concatenate(
        [[0], np.cumsum(segments["doc_lengths"].flatten().to_numpy())]
    )
    if offsets[-1] != len(ids):
        raise range_coder.CorruptBlockError(
            "The blocks of a segment do not add up to the lengths of its documents"
        )
    if packed:
        buffers = [
            None,
            pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1],
            pa.py_buffer(ids),
        ]
        ids_by_doc = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    else:
        ids_by_doc = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    doc_counts = segments["doc_ids"].value_lengths().to_numpy()
    columns = {
        "segment": np.repeat(segments["segment"].to_numpy(), doc_counts),
        "place": np.concatenate(
            [np.arange(count, dtype=np.int32) for count in doc_counts]
        ),
        "doc_id": segments["doc_ids"].flatten(),
        "ids": ids_by_doc,
    }
    return pa.record_batch(columns)
