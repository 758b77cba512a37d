"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

A *window* is any ``min_length`` consecutive bytes of a document. :mod:`clicktide.llm.bwt` finds identical windows
within shards of bounded size, so this module co-locates identical windows without shuffling each one separately:

1. Documents are hash-partitioned into blocks. A window's *anchor* is its minimizer, the minimum hash of its shorter
   substrings, so identical windows have the same anchor and adjacent windows usually share one. Each block emits
   its distinct anchors.
2. Anchors found in only one document cannot produce a match. Every other anchor gets a *group key* (the ``home``
   column) identifying the first corpus segment that contains it. The anchors of a duplicated passage share that
   key, so the passage is shuffled as a single *chunk* (the ``piece`` column).
3. Chunks with the same group key go to one shard, where a Burrows-Wheeler transform finds the earliest document
   containing each window.
4. Anchors found in very many documents are hot keys, so their chunks are partitioned by content hash instead. The
   first occurrences of their windows in each shard are then shuffled individually and deduplicated across shards.

Identical chunks are deduplicated before and after every shuffle to avoid skew. Records are packed into one row of
arrays per source and destination bucket, which is much cheaper than shuffling one Spark row per record.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm import bwt
from clicktide.llm.arrays import (
    GOLDEN_GAMMA,
    coverage_mask,
    merge_spans,
    batch_slices,
    concat_ranges,
    run_starts,
    mix64,
    stable_argsort,
)
from clicktide.llm.text import Texts, byte_lengths

BLOCK_BYTES = 4 * 2**20
HOT_KEY_THRESHOLD = 256

_ROW_BYTES = 64
_SCAN_BYTES = 2**15
_SHARD_BYTES = 2**17
_GROUP_BYTES = 1024
_CHUNK_WINDOWS = 2048
_HOT_KEY_MARKER = -1
_MAX_ID = 2**63 - 1

# An address stores the byte offset within a block in this many low bits, and the block id in the high bits.
_POSITION_BITS = 32

_COUNTS_SCHEMA = "bucket long, block long, tag array<int>, stretch array<short>, holders array<short>"
_ANCHOR_GROUPS_SCHEMA = "bucket long, anchor array<long>, home array<long>"
_PACKED_CHUNKS_SCHEMA = "bucket long, home array<long>, doc array<long>, address array<long>, length array<int>, piece array<binary>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window also found in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal ``removed`` byte spans and
    the ``kept`` bytes, which may split a multibyte character. Matches are computed on the original input and never
    cross document boundaries. Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Other columns are ignored, and empty
    input produces empty output.

    ``block_bytes`` is the target size of each group a task loads. Anchors found in more than ``crowd`` documents
    are treated as hot keys and spread across buckets. Neither setting affects the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    binary_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.nvl("text", F.lit("")).cast("binary").alias("text"),
    )
    [(total_bytes,)] = binary_docs.agg(F.sum(F.length("text") + _ROW_BYTES)).collect()
    stages = _DedupStages(
        min_length, max(math.ceil((total_bytes or 0) / block_bytes), 8), crowd
    )

    # All three stages that read the blocks reuse the same shuffle.
    keyed = binary_docs.withColumn("order", F.xxhash64("doc_id", "text"))
    blocks = keyed.withColumn("bucket", F.pmod("order", F.lit(stages.buckets)))

    def apply_per_bucket(df: DataFrame, stage: Callable, schema: str) -> DataFrame:
        return df.groupBy("bucket").applyInArrow(
            lambda key, group: stage(key[0].as_py(), group), schema
        )

    def cogroup_with_blocks(df: DataFrame, stage: Callable, schema: str) -> DataFrame:
        cogrouped = (
            blocks.toDF(*blocks.columns).groupBy("bucket").cogroup(df.groupBy("bucket"))
        )
        return cogrouped.applyInArrow(
            lambda key, block, group: stage(key[0].as_py(), block, group), schema
        )

    anchor_counts = apply_per_bucket(blocks, stages.tally_anchors, _COUNTS_SCHEMA)
    anchor_groups = apply_per_bucket(
        anchor_counts, stages.find_homes, _ANCHOR_GROUPS_SCHEMA
    )
    chunks = cogroup_with_blocks(
        anchor_groups, stages.cut_pieces, _PACKED_CHUNKS_SCHEMA
    )
    shard_results = apply_per_bucket(
        chunks, stages.search_shards, _PACKED_CHUNKS_SCHEMA
    )
    duplicates = apply_per_bucket(
        shard_results, stages.compare_winners, _PACKED_CHUNKS_SCHEMA
    )
    return cogroup_with_blocks(duplicates, _remove_duplicate_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupStages:
    """Per-group transformations that run between shuffles."""

    length: int
    buckets: int
    crowd: int

    def tally_anchors(self, bucket: int, block: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a block with its first segment (``stretch``) and doc count (``holders``)."""
        texts = Texts.of(_sort_block(block)["text"])
        starts, _, anchors = self._anchor_runs(texts)
        order = stable_argsort(anchors)
        anchors, starts, doc_indices = (
            anchors[order],
            starts[order],
            texts.text_at(starts)[order],
        )
        group_starts = run_starts(anchors)
        is_new_doc = np.zeros(len(anchors), dtype=np.int64)
        is_new_doc[group_starts] = is_new_doc[run_starts(doc_indices)] = 1
        anchor_counts = {
            "tag": anchors[group_starts].astype(np.int32),
            "stretch": (starts[group_starts] // _GROUP_BYTES).astype(np.int16),
            "holders": np.add.reduceat(is_new_doc, group_starts)
            .clip(max=2**15 - 1)
            .astype(np.int16),
        }
        packed = _pack(pa.table(anchor_counts), anchors[group_starts] >> 32)
        return packed.add_column(1, "block", pa.repeat(bucket, len(packed)))

    def find_homes(self, bucket: int, packed: pa.Table) -> pa.Table:
        """Assign a group key to each anchor found in multiple documents and route it back to the anchor's blocks."""
        anchor_counts = _unpack(packed.drop_columns("block"))
        hashes = anchor_counts["tag"].to_numpy().view(np.uint32).astype(np.int64)
        block_ids = np.repeat(
            packed["block"].to_numpy(), pc.list_value_length(packed["tag"]).to_numpy()
        )
        anchor_indices, distinct_hashes = pd.factorize(hashes)
        doc_counts = np.bincount(anchor_indices, anchor_counts["holders"].to_numpy())
        keys = np.full(len(distinct_hashes), _MAX_ID)
        np.minimum.at(
            keys,
            anchor_indices,
            block_ids << 16 | anchor_counts["stretch"].to_numpy().view(np.uint16),
        )
        keys[doc_counts > self.crowd] = _HOT_KEY_MARKER
        shared = np.flatnonzero(doc_counts[anchor_indices] > 1)
        anchor_groups = {
            "anchor": bucket << 32 | hashes[shared],
            "home": keys[anchor_indices[shared]],
        }
        return _pack(pa.table(anchor_groups), block_ids[shared])

    def cut_pieces(self, bucket: int, block: pa.Table, packed: pa.Table) -> pa.Table:
        """Extract chunks of consecutive windows that share a group key and partition them by that key."""
        block = _sort_block(block)
        anchor_groups = _unpack(packed)
        texts = Texts.of(block["text"])
        starts, ends, anchors = self._anchor_runs(texts)
        lookup_indices = pd.Index(anchor_groups["anchor"].to_numpy()).get_indexer(
            anchors
        )
        shared = lookup_indices >= 0
        starts = starts[shared]
        ends = ends[shared]
        keys = anchor_groups["home"].to_numpy()[lookup_indices[shared]]

        is_boundary = np.ones(len(keys) + 1, dtype=bool)
        is_boundary[1:-1] = (
            (starts[1:] != ends[:-1])
            | (keys[1:] != keys[:-1])
            | (keys[1:] == _HOT_KEY_MARKER)
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        keys = keys[is_boundary[:-1]]
        chunk_counts = -((starts - ends) // _CHUNK_WINDOWS)
        starts = np.repeat(starts, chunk_counts) + _CHUNK_WINDOWS * concat_ranges(
            0, chunk_counts
        )
        ends = (
            np.minimum(starts + _CHUNK_WINDOWS, np.repeat(ends, chunk_counts))
            + self.length
            - 1
        )
        keys = np.repeat(keys, chunk_counts)

        is_hot_key = keys == _HOT_KEY_MARKER
        keys[is_hot_key] = ~_content_group_keys(
            texts, starts[is_hot_key], ends[is_hot_key]
        )
        doc_ids = block["doc_id"].fill_null(_MAX_ID).to_numpy()[texts.text_at(starts)]
        addresses = bucket << _POSITION_BITS | starts
        return self._send(
            *_deduplicate_chunks(
                _pieces(keys, doc_ids, addresses, texts.cut(starts, ends))
            )
        )

    def search_shards(self, _: int, packed: pa.Table) -> pa.Table:
        """Find duplicate spans in a bucket's chunks shard by shard, never splitting a group across shards."""
        chunks, duplicates = _deduplicate_chunks(_unpack(packed))
        chunks = chunks.sort_by("home")
        candidates = [chunks[:0]]
        duplicates = [duplicates]
        for shard_slice in batch_slices(
            chunks["length"].to_numpy(), _SHARD_BYTES, chunks["home"].to_numpy()
        ):
            shard_candidates, shard_duplicates = self._search(chunks[shard_slice])
            candidates.append(shard_candidates)
            duplicates.append(shard_duplicates)
        return self._send(pa.concat_tables(candidates), pa.concat_tables(duplicates))

    def compare_winners(self, _: int, packed: pa.Table) -> pa.Table:
        """Add duplicate spans for windows that are the first occurrence in their shard but not globally."""
        candidates, duplicates = _deduplicate_chunks(_unpack(packed))
        return self._send(candidates[:0], duplicates)

    def _search(self, shard: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return a shard's first occurrences of hot-key windows and the spans duplicating its earlier documents."""
        texts = Texts.of(shard["piece"])
        keys, doc_ids, addresses = (
            shard[name].to_numpy() for name in ("home", "doc", "address")
        )
        window_counts = texts.lengths - self.length + 1
        starts = concat_ranges(texts.offsets[:-1], window_counts)
        addresses = concat_ranges(addresses, window_counts)
        window_doc_ids = np.repeat(doc_ids, window_counts)
        is_duplicate = (
            bwt.min_substring_labels(texts, doc_ids, self.length)[starts]
            < window_doc_ids
        )
        duplicates = _build_duplicate_spans(
            addresses[is_duplicate], addresses[is_duplicate] + self.length
        )

        pending = np.repeat(keys < 0, window_counts) & ~is_duplicate
        spans = starts[pending], starts[pending] + self.length
        candidates = _pieces(
            _content_group_keys(texts, *spans),
            window_doc_ids[pending],
            addresses[pending],
            texts.cut(*spans),
        )
        return candidates, duplicates

    def _anchor_runs(self, texts: Texts) -> np.ndarray:
        """Return a three-row array with the start, end and anchor of each run of windows that share an anchor.

        An anchor stores its aggregation bucket in the high bits and a hash in the low 32. Collisions cause extra
        work but do not affect correctness.
        """
        results = [np.empty((3, 0), dtype=np.int64)]
        for batch_slice in batch_slices(texts.lengths, _SCAN_BYTES):
            offsets = texts.offsets[batch_slice.start : batch_slice.stop + 1]
            batch = Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            min_hashes = self._least_hashes(batch)
            runs = batch.runs(min_hashes)
            hashes = mix64(min_hashes[runs.starts])
            anchors = (mix64(hashes) % self.buckets << 32 | hashes >> 32).view(np.int64)
            results.append(
                np.stack([runs.starts + offsets[0], runs.ends + offsets[0], anchors])
            )
        return np.concatenate(results, axis=1)

    def _least_hashes(self, texts: Texts) -> np.ndarray:
        """Return the minimum hash of the half-length substrings in each position's window, or 0 if no window fits."""
        width = 8 * max(self.length // 16, 1)
        octets = np.append(
            mix64(texts.octets.copy()), np.zeros(self.length, dtype=np.uint64)
        )
        size = len(octets) - width
        hashes = octets[:size].copy()
        for step in range(8, width, 8):
            hashes *= GOLDEN_GAMMA
            hashes += octets[step : step + size]
        num_covered = 1
        num_substrings = self.length - width + 1
        while step := min(num_covered, num_substrings - num_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered = num_covered + step
        hashes |= 1
        tail_lengths = np.minimum(texts.lengths, self.length - 1)
        hashes[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = 0
        return hashes

    def _send(self, chunks: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Pack rows for the next shuffle, bucketing chunks by group key and duplicate spans by source block."""
        chunk_buckets = (mix64(chunks["home"].to_numpy()) % self.buckets).view(np.int64)
        block_ids = duplicates["address"].to_numpy() >> _POSITION_BITS
        return _pack(
            pa.concat_tables([chunks, duplicates]),
            np.concatenate([chunk_buckets, block_ids]),
        )


def _remove_duplicate_spans(_: int, block: pa.Table, packed: pa.Table) -> pa.Table:
    block = _sort_block(block)
    duplicates = _unpack(packed)
    texts = Texts.of(block["text"])
    starts = duplicates["address"].to_numpy() & (2**_POSITION_BITS - 1)
    is_removed = coverage_mask(
        len(texts.data), starts, starts + duplicates["length"].to_numpy()
    )
    runs = texts.runs(is_removed)
    doc_starts = texts.offsets[runs.owners]
    spans = pa.StructArray.from_arrays(
        [runs.starts - doc_starts, runs.ends - doc_starts], ["start", "end"]
    )
    offsets = (
        texts.offsets - np.append(0, np.cumsum(runs.ends - runs.starts))[runs.offsets]
    )
    deduplicated = Texts(texts.codes[~is_removed].tobytes(), offsets).cut(
        offsets[:-1], offsets[1:]
    )
    removed = pa.ListArray.from_arrays(runs.offsets, spans)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "removed": removed,
            "kept": deduplicated,
        }
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that addresses are stable across tasks and retries."""
    return block.sort_by([("order", "ascending"), ("doc_id", "ascending")])


def _content_group_keys(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return (texts.hash_spans(starts, ends) >> 1).view(np.int64)


def _pieces(
    keys: np.ndarray, doc_ids: np.ndarray, addresses: np.ndarray, contents: pa.Array
) -> pa.Table:
    """Build a table of chunks still to be checked for duplicates. Hot-key chunks have negative group keys."""
    lengths = byte_lengths(contents).astype(np.int32)
    return pa.table(
        {
            "home": keys,
            "doc": doc_ids,
            "address": addresses,
            "length": lengths,
            "piece": contents,
        }
    )


def _build_duplicate_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Build a table of confirmed duplicate spans. They are shuffled along with the chunks, with null content."""
    starts, ends = merge_spans(starts, ends)
    placeholder = np.zeros_like(starts)
    lengths = (ends - starts).astype(np.int32)
    contents = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "home": placeholder,
            "doc": placeholder,
            "address": starts,
            "length": lengths,
            "piece": contents,
        }
    )


def _deduplicate_chunks(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows into chunks and duplicate spans, keeping identical chunks only for the earliest document."""
    contents = rows["piece"].combine_chunks().dictionary_encode(null_encoding="encode")
    content_indices = contents.indices.to_numpy()
    doc_ids = rows["doc"].to_numpy()
    min_doc_ids = np.full(len(contents.dictionary), _MAX_ID)
    np.minimum.at(min_doc_ids, content_indices, doc_ids)
    is_duplicate = (doc_ids > min_doc_ids[content_indices]) | rows[
        "piece"
    ].is_null().to_numpy()
    starts = rows["address"].to_numpy()[is_duplicate]
    return rows.filter(~is_duplicate), _build_duplicate_spans(
        starts, starts + rows["length"].to_numpy()[is_duplicate]
    )


def _pack(rows: pa.Table, buckets: np.ndarray) -> pa.Table:
    """Pack rows into a single row of list columns per bucket."""
    order = stable_argsort(buckets)
    bucket_starts, rows = run_starts(buckets[order]), rows.take(order)
    offsets = np.append(bucket_starts, len(rows))
    lists = {
        name: pa.ListArray.from_arrays(offsets, rows[name].combine_chunks())
        for name in rows.column_names
    }
    return pa.table({"bucket": buckets[order[bucket_starts]], **lists})


def _unpack(packed: pa.Table) -> pa.Table:
    return pa.table(
        {
            name: packed[name].combine_chunks().flatten()
            for name in packed.column_names
            if name != "bucket"
        }
    )
