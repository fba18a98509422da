"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in a corpus only once.

1. Texts are split into pre-tokens (words) and grouped into blocks. Each block is dictionary-encoded
   into its distinct words and a layout that maps each position to a word.
2. Words are hash-partitioned, so all requests for a word land in the same bucket, where it is
   encoded once. Even the most frequent word is sent only once per block.
3. Token ids are shuffled back to the requesting blocks, joined with the layouts and reassembled in
   their original order.

Each block sends one compressed message per bucket. Shuffling one row per position would take
several times the size of the corpus.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, pmod

from panelcast.llm.batches import (
    ITEMS_PER_SLICE,
    to_list_array,
    hash_strings,
    limit_buffers,
    map_lists,
    sizes_to_offsets,
    broadcast_value,
    sizes_of,
    slice_by_size,
)
from panelcast.llm.rows import pack_columns
from panelcast.llm.text import matches
from panelcast.llm.unicode_classes import expand_unicode_classes
from panelcast.operators.skew import get_parallelism
from panelcast.operators.tasks import Batches, map_batches

# Pre-tokenization pattern used by GPT-2 and related vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

# Prime, so that blocks from adjacent tasks go to different partitions for any partition count.
_ADDRESSES_PER_TASK = 1_000_000_007

_ENCODED_DDL = "doc_id long, ids array<int>"
# Block addresses count up from 0, bucket addresses down from -1. Only layouts have ``doc_ids``.
_MESSAGE_DDL = "address long, sender long, doc_ids array<long>, vectors array<binary>"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.binary()),
    }
)


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    entries = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    words_per_block: int = 2_000_000,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id`` and token ``ids`` and dropping other columns.

    Each match of ``pattern`` is encoded independently, using Arrow's Unicode letter and number
    classes. There are no special tokens. Null or empty text yields no token ids. Null and duplicate
    document ids are preserved.

    ``round_trip`` adds a ``decoded`` column with the output of :func:`decode`, avoiding the second
    Python process per task that a separate call would need.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    spark = docs.sparkSession
    limit_buffers(spark)
    n_buckets = get_parallelism(spark)
    get_ranks = broadcast_value(spark, dict(ranks))

    # Sort so that a retried task produces the same blocks.
    sorted_docs = pack_columns(docs).sortWithinPartitions("doc_id", "text")
    pre_tokens = matches("text", expand_unicode_classes(spark, pattern))
    words = sorted_docs.select("doc_id", pre_tokens.alias("words"))
    messages = map_batches(
        words,
        lambda batches: _partition_words(batches, n_buckets, words_per_block),
        _MESSAGE_DDL,
    )

    def repartition_by_address(df: DataFrame) -> DataFrame:
        routed = df.withColumn("task", pmod("address", lit(n_buckets)).cast("int"))
        return routed.repartitionById(n_buckets, "task")

    # Filters are not pushed down through a generator, so both message types share one shuffle.
    shuffled = repartition_by_address(messages).withColumn(
        "is_layout", explode(array(col("address") >= 0))
    )
    layouts = shuffled.filter("is_layout").drop("is_layout")
    requests = shuffled.filter("NOT is_layout").drop("is_layout")
    responses = repartition_by_address(
        map_batches(
            requests, lambda batches: _encode_bucket(batches, get_ranks()), _MESSAGE_DDL
        )
    )
    blocks = layouts.groupBy("task", "address").cogroup(
        responses.groupBy("task", "address")
    )
    if not round_trip:
        return blocks.applyInArrow(_reassemble, _ENCODED_DDL)
    decoder = _make_decoder(spark, ranks)

    def reassemble_and_decode(layout: pa.Table, block_responses: pa.Table) -> pa.Table:
        encoded = _reassemble(layout, block_responses)
        decoded = pa.chunked_array(map(decoder, encoded["ids"].chunks))
        pa.default_memory_pool().release_unused()
        return encoded.append_column("decoded", decoded)

    return blocks.applyInArrow(reassemble_and_decode, f"{_ENCODED_DDL}, decoded binary")


def decode(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, or to null if it is null or contains an unknown id.

    The lookup table has one entry per vocabulary token. It is broadcast and applied map-side,
    which preserves token order and avoids a shuffle.
    """
    return map_lists(ids, _make_decoder(spark, ranks), "binary")


def _make_decoder(
    spark: SparkSession, ranks: Ranks
) -> Callable[[pa.ListArray], pa.Array]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)], pa.binary()
    )
    get_tokens = broadcast_value(spark, tokens)
    unknown_id = len(tokens) - 1

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = get_tokens().take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        decoded = pc.binary_join(to_list_array(sizes_of(id_lists), token_bytes), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode_batch


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by merging its lowest-ranked adjacent pair until no pair forms a token.

    Ties go to the leftmost pair.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = [(ranks.get(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        for left, split, right in (prev_starts[start], start, end), (
            start,
            end,
            token_ends[end],
        ):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(word[left:right])) is not None
            ):
                heapq.heappush(heap, (rank, left, split, right))
    return [
        ranks[word[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]


def _partition_words(batches: Batches, n_buckets: int, words_per_block: int) -> Batches:
    first_address = TaskContext.get().partitionId() * _ADDRESSES_PER_TASK
    for address, block in enumerate(
        _iter_blocks(batches, words_per_block), first_address
    ):
        yield pa.RecordBatch.from_pylist(
            list(_build_messages(block, address, n_buckets)), _MESSAGE_ARROW_SCHEMA
        )
        pa.default_memory_pool().release_unused()


def _iter_blocks(batches: Batches, max_words: int) -> Iterator[pa.Table]:
    """Yield blocks of consecutive texts with up to ``max_words`` words, at any input batch size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        # Count an empty text as one word, so that a block's row count is bounded too.
        sizes = np.maximum(sizes_of(batch["words"]), 1)
        for row_slice in slice_by_size(sizes, max_words):
            if buffer and n_buffered + sizes[row_slice].sum() > max_words:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(batch[row_slice])
            n_buffered += sizes[row_slice].sum()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_messages(block: pa.Table, address: int, n_buckets: int) -> Iterator[dict]:
    words = pc.list_flatten(block["words"]).dictionary_encode().combine_chunks()
    buckets = (hash_strings(words.dictionary.to_pylist()) % n_buckets).astype(np.int64)
    n_words = np.concatenate(list(map(sizes_of, block["words"].chunks)))
    layout = _compress_vectors(n_words, words.indices.to_numpy(), buckets)
    yield {
        "address": address,
        "doc_ids": block["doc_id"].to_pylist(),
        "vectors": layout,
    }

    words_by_bucket = words.dictionary.take(np.argsort(buckets, kind="stable")).cast(
        pa.binary()
    )
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    for bucket, (start, end) in zip(
        bucket_ids, pairwise(sizes_to_offsets(counts)), strict=True
    ):
        bucket_words = words_by_bucket[start:end]
        content = np.frombuffer(b"".join(bucket_words.to_pylist()), np.uint8)
        request = _compress_vectors(pc.binary_length(bucket_words).to_numpy(), content)
        yield {"address": -1 - int(bucket), "sender": address, "vectors": request}


def _encode_bucket(batches: Batches, ranks: Ranks) -> Batches:
    cache = {}
    for batch in batches:
        responses = []
        for request in batch.to_pylist():
            block_address = request["sender"]
            bucket_address = request["address"]
            lengths, content = _decompress_vectors(request["vectors"])
            word_bytes, offsets = content.tobytes(), sizes_to_offsets(lengths).tolist()
            words = [word_bytes[start:end] for start, end in pairwise(offsets)]
            cache.update(
                {word: encode_word(word, ranks) for word in words if word not in cache}
            )
            ids = [cache[word] for word in words]
            n_ids = np.fromiter(map(len, ids), np.int64)
            response = _compress_vectors(
                n_ids, np.fromiter(chain.from_iterable(ids), np.int64)
            )
            responses.append(
                {
                    "address": block_address,
                    "sender": bucket_address,
                    "vectors": response,
                }
            )
        yield pa.RecordBatch.from_pylist(responses, _MESSAGE_ARROW_SCHEMA)


def _reassemble(layout: pa.Table, answers: pa.Table) -> pa.Table:
    n_words, word_indices, buckets = _decompress_vectors(layout["vectors"][0].as_py())
    payloads = map(
        _decompress_vectors,
        answers.sort_by([("sender", "descending")])["vectors"].to_pylist(),
    )
    id_lists = [to_list_array(n_ids, ids.astype(np.int32)) for n_ids, ids in payloads]
    ids_by_bucket = pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks()
    ids_by_word = ids_by_bucket.take(np.argsort(np.argsort(buckets, kind="stable")))
    word_offsets, ids = sizes_to_offsets(n_words), []
    for doc_slice in slice_by_size(n_words, ITEMS_PER_SLICE):
        ids_by_position = ids_by_word.take(
            word_indices[word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]]
        )
        token_offsets = ids_by_position.offsets.take(
            sizes_to_offsets(n_words[doc_slice])
        )
        ids.append(pa.ListArray.from_arrays(token_offsets, ids_by_position.values))
    return pa.table(
        {"doc_id": layout["doc_ids"][0].values, "ids": pa.chunked_array(ids)}
    )


def _compress_vectors(*vectors: np.ndarray) -> list[bytes]:
    """Compress non-negative integer vectors with byte shuffling followed by Zstandard."""
    packed = []
    for vector in vectors:
        width = np.min_scalar_type(int(vector.max(initial=0))).itemsize
        byte_planes = vector.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        packed.append(bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1))
    return packed


def _decompress_vectors(packed: list[bytes]) -> list[np.ndarray]:
    vectors = []
    for blob in packed:
        byte_planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
            blob[0], -1
        )
        vectors.append(np.frombuffer(byte_planes.T.tobytes(), f"<u{blob[0]}"))
    return vectors
