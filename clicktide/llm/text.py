"""Vectorized byte-level tokenization and 64-bit hashing of text batches within a Spark task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_segment_ids,
    batch_slices,
    concat_ranges,
    mix64,
)

# Tasks process each batch in slices of about this many bytes to bound the size of temporary arrays.
SLICE_BYTES = 2**19

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables from byte to character class. A word is a run of one class; class 0 marks delimiters.
_BYTES = [bytes([value]) for value in range(256)]
NON_SPACE = bytes(not byte.isspace() for byte in _BYTES)
NON_NEWLINE = bytes(byte != b"\n" for byte in _BYTES)
LETTERS = bytes(byte.isalpha() or not byte.isascii() for byte in _BYTES)
LETTERS_AND_DIGITS = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
WORDS_AND_PUNCTUATION = bytes(
    a + b for a, b in zip(NON_SPACE, LETTERS_AND_DIGITS, strict=True)
)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, so remaining non-ASCII bytes belong to words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " ")


@dataclass(frozen=True)
class Texts:
    """A batch of texts concatenated into one UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        texts = (
            column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls(b"".join(texts), lengths_to_offsets(byte_lengths(column)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, dtype=np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, read as a little-endian uint64."""
        return np.ndarray(
            len(self.data), dtype="<u8", buffer=self.data + bytes(8), strides=1
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def classes(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(class_table), dtype=np.uint8)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes with a nonzero class in each text."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self.classes(class_table) != 0), self.offsets
            )
        )

    def words(self, class_table: bytes = NON_SPACE) -> "Words":
        return self.runs(self.classes(class_table))

    def runs(self, classes: np.ndarray) -> "Words":
        """Return the maximal runs of bytes with the same nonzero class, split at text boundaries."""
        is_boundary = np.ones(len(classes) + 1, dtype=bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        return Words(self, boundaries[word_runs], boundaries[word_runs + 1])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span into a binary array."""
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty span in 8-byte chunks."""
        chunks, lengths = self.octets, ends - starts

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(bytes_left, 8)).view(np.uint64)
            return mix64(
                (chunks[positions] << excess_bits >> excess_bits)
                + bytes_left.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_spans] - 1) // 8
        positions = np.repeat(starts[long_spans], num_tail_chunks) + 8 * concat_ranges(
            1, num_tail_chunks
        )
        tail_hashes = hash_chunks(
            positions, np.repeat(ends[long_spans], num_tail_chunks) - positions
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return hashes


@dataclass(frozen=True)
class Words:
    """The words of a :class:`Texts` batch, stored as ordered byte spans."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hash_spans(self.starts, self.ends)

    def hash_phrases(self, start_indices: np.ndarray, n: int) -> np.ndarray:
        """Hash the word n-gram starting at each of ``start_indices``."""
        hashes = self.hashes[start_indices]
        for offset in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset:][start_indices]
        return mix64(hashes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram that lies within a single text."""
        end_text_ids = self.owners[n - 1 :]
        start_indices = np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)
        return start_indices, self.hash_phrases(start_indices, n)


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(column)
        .fill_null(0)
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
    )


def text_slices(texts: pa.Array) -> list[pa.Array]:
    """Split a column into consecutive slices of about ``SLICE_BYTES`` without splitting any text."""
    return [
        texts[batch_slice]
        for batch_slice in batch_slices(byte_lengths(texts), SLICE_BYTES)
    ]
