"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

1. Winnowing (Schleimer et al., 2003) anchors each window of the threshold length at its smallest
   n-gram hash. Equal windows get equal anchors, and only about a fifth of positions are anchors.
2. Documents are grouped by anchor. An anchor that occurs in several documents is a seed.
3. Seeds are extended left and right to the threshold length, and documents are grouped again.
   A match is confirmed when an earlier document has the same extension.
4. Overlapping confirmed matches are merged into maximal repeats.

Documents that share a seed are matched by aggregation, never pairwise. Results are joined back only
to the sole document containing a unique anchor, or to the first document containing an extension.
A passage in a third of all documents therefore costs each task one row per anchor and extension.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    size,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.batches import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    sizes_of,
    slice_by_size,
)
from panelcast.llm.rows import pack_columns, unpack_columns
from panelcast.llm.spans import gaps, total_length
from panelcast.llm.text import split_on_whitespace
from panelcast.operators.tasks import Batches, map_batches

_BYTES_PER_SLICE = 1 << 19
# An anchor collision only adds a spurious seed, so anchors can be shorter than the other hashes.
_ANCHOR_MASK = 2**48 - 1


class _WinnowedTexts(NamedTuple):
    """Concatenated texts. Positions are word offsets from the start of the first text."""

    words: np.ndarray
    offsets: np.ndarray
    anchor_of: np.ndarray
    """Anchor position of the window starting at each position, or -1 if none starts there."""
    places: np.ndarray
    anchors: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def remove_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 5
) -> DataFrame:
    """Find sequences of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, using 96 bits of hashes. Adds
    ``n_words``, ``repeats`` (disjoint spans of word positions), ``n_removed`` and ``kept_text``
    (the remaining words joined by spaces). ``seed_words`` affects the cost but not the result.

    Repeats within a document are kept. Rows with the same id form one document, whose distinct
    anchors must fit in a task. Rows with a null id are excluded from matching and keep all words.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    matcher = _Matcher(min_words, seed_words)
    # Rows with a null id ignore their join results, so key them by text hash to avoid skew.
    packed = pack_columns(docs).withColumn(
        "holder", coalesce("doc_id", xxhash64("text"))
    )
    text = when(col("doc_id").isNotNull(), col("text")).alias("text")

    anchors = map_batches(
        packed.select("holder", text), matcher.anchors, "anchor long, holder long"
    )
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter("holder = last_holder")
        .groupBy("holder")
        .agg(collect_list("anchor").alias("lone"))
    )
    seeded = packed.join(unique_anchors, "holder", "left")
    extensions = map_batches(
        seeded.select("holder", text, "lone"),
        matcher.extensions,
        "anchor int, extension long, holder long",
    )
    first_occurrences = (
        extensions.groupBy("anchor", "extension")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .agg(collect_list("extension").alias("original"))
    )

    def find_repeats(
        texts: pa.Array, unique_anchors: pa.Array, first_occurrences: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            list(matcher.repeats(texts, unique_anchors, first_occurrences))
        )

    repeats = arrow_udf(find_repeats, "array<struct<start: int, end: int>>")(
        text, "lone", "original"
    )
    annotated = seeded.join(first_occurrences, "holder", "left").withColumns(
        {"repeats": repeats, "words": split_on_whitespace("text")}
    )
    retained_segments = transform(
        gaps(col("repeats"), size("words")),
        lambda gap: F.slice("words", gap["start"] + 1, gap["end"] - gap["start"]),
    )
    results = {
        "n_words": size("words").cast("long"),
        "repeats": col("repeats"),
        "n_removed": total_length(col("repeats")),
        "kept_text": array_join(flatten(retained_segments), " "),
    }
    return unpack_columns(annotated, docs, results)


class _Matcher(NamedTuple):
    min_words: int
    seed_words: int

    def anchors(self, batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, texts in self._winnow(batch["text"]):
                doc_keys = batch["holder"][row_slice].take(texts.owners(texts.places))
                yield pa.record_batch({"anchor": texts.anchors, "holder": doc_keys})

    def extensions(self, batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, texts in self._winnow(batch["text"]):
                starts, anchors, extensions = self._extend(
                    texts, batch["lone"][row_slice]
                )
                doc_keys = batch["holder"][row_slice].take(texts.owners(starts))
                columns = {
                    "anchor": anchors,
                    "extension": extensions,
                    "holder": doc_keys,
                }
                yield pa.record_batch(columns)

    def repeats(
        self,
        batch: pa.Array,
        unique_anchors: pa.ListArray,
        first_occurrences: pa.ListArray,
    ) -> Iterator[pa.ListArray]:
        for row_slice, texts in self._winnow(batch):
            starts, _, extensions = self._extend(texts, unique_anchors[row_slice])
            match_starts = np.sort(
                starts[
                    ~_is_in_row_list(
                        extensions, texts.owners(starts), first_occurrences[row_slice]
                    )
                ]
            )
            row_indices = texts.owners(match_starts)
            is_boundary = np.ones(len(match_starts) + 1, bool)
            is_boundary[1:-1] = (np.diff(match_starts) > self.min_words) | (
                np.diff(row_indices) > 0
            )
            local_starts = (match_starts - texts.offsets[row_indices]).astype(np.int32)
            ends = local_starts[is_boundary[1:]] + self.min_words
            spans = to_struct_array(start=local_starts[is_boundary[:-1]], end=ends)
            n_spans = np.bincount(
                row_indices[is_boundary[:-1]], minlength=len(texts.offsets) - 1
            )
            yield to_list_array(n_spans, spans)

    def _winnow(self, batch: pa.Array) -> Iterator[tuple[slice, _WinnowedTexts]]:
        batch = batch.fill_null("")
        ngrams_per_window = self.min_words - self.seed_words + 1
        for row_slice in slice_by_size(
            pc.binary_length(batch).to_numpy(), _BYTES_PER_SLICE
        ):
            word_hashes, sizes = _hash_words(batch[row_slice])
            offsets = sizes_to_offsets(sizes)
            padded = np.append(word_hashes, np.zeros(self.min_words, np.uint64))
            ngram_hashes = _hash_rows(sliding_window_view(padded, self.seed_words))
            starts = concat_ranges(
                offsets[:-1], np.maximum(sizes - self.min_words + 1, 0)
            )
            min_positions = (
                starts
                + sliding_window_view(ngram_hashes, ngrams_per_window).argmin(axis=1)[
                    starts
                ]
            )
            anchor_of = np.full(len(padded), -1)
            anchor_of[starts] = min_positions
            positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
            yield row_slice, _WinnowedTexts(
                padded,
                offsets,
                anchor_of,
                positions,
                ngram_hashes[positions] & _ANCHOR_MASK,
            )

    def _extend(
        self, texts: _WinnowedTexts, unique_anchors: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, anchor and hash of each window whose anchor is a seed."""
        is_seed = ~_is_in_row_list(
            texts.anchors, texts.owners(texts.places), unique_anchors
        )
        seed_positions = texts.places[is_seed, None]
        candidate_starts = seed_positions - np.arange(
            self.min_words - self.seed_words + 1
        )
        is_anchored = texts.anchor_of[candidate_starts] == seed_positions
        starts = candidate_starts[is_anchored]
        windows = sliding_window_view(texts.words, self.min_words)
        anchors = np.repeat(
            texts.anchors[is_seed].astype(np.int32), is_anchored.sum(axis=1)
        )
        return starts, anchors, _hash_rows(windows, starts)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, computed in 8-byte chunks, and each text's word count."""
    joined = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b" " * 7])
    content = np.frombuffer(joined, np.uint8)
    is_space = (content == 0x20) | (content >= 0x09) & (content <= 0x0D)
    starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    uint64_view = np.ndarray(len(content) - 7, "<u8", joined, strides=(1,))
    chunks = uint64_view[chunk_starts] << 64 - 8 * np.minimum(remaining, 8)
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining), sizes_to_offsets(n_chunks)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def _hash_rows(
    word_hashes: np.ndarray, row_indices: np.ndarray | slice = np.s_[:]
) -> np.ndarray:
    hashes = word_hashes[row_indices, 0]
    for column in word_hashes.T[1:]:
        hashes = mix64(hashes) + column[row_indices]
    return hashes.view(np.int64)


def _is_in_row_list(
    hashes: np.ndarray, row_indices: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Check whether each hash is in the list for its row."""
    row_salts = mix64(np.arange(len(lists), dtype=np.uint64)).view(np.int64)
    salted_values = lists.flatten().to_numpy() + np.repeat(row_salts, sizes_of(lists))
    return pc.is_in(hashes + row_salts[row_indices], pa.array(salted_values)).to_numpy(
        zero_copy_only=False
    )
