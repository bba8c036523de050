"""Vectorised tokenization and n-gram hashing over the UTF-8 bytes of a batch of texts."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.llm.arrays import (
    GOLDEN_GAMMA,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)

# Approximate amount of text a task processes at a time. Longer texts are not split.
BLOCK_BYTES = 1 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def all_bytes_except(excluded: bytes) -> bytes:
    """Return all byte values not in `excluded`."""
    return bytes(range(256)).translate(None, excluded)


def build_byte_class_table(*byte_classes: bytes) -> bytes:
    """Build a lookup table mapping each byte to its one-based class id, or 0 if it has no class."""
    class_ids = {
        byte: class_id
        for class_id, byte_class in enumerate(byte_classes, 1)
        for byte in byte_class
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


WORDS = build_byte_class_table(all_bytes_except(WHITESPACE))
WORDS_AND_PUNCTUATION = build_byte_class_table(
    all_bytes_except(WHITESPACE + PUNCTUATION), PUNCTUATION
)


class Texts:
    """A batch of texts concatenated in the `data` buffer. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, texts: list[bytes]) -> "Texts":
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Return the class id of each byte."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to `byte_values`."""
        match_offsets = np.flatnonzero(
            self.classify(build_byte_class_table(byte_values)).view(bool)
        )
        return np.diff(np.searchsorted(match_offsets, self.offsets))


class Tokens:
    """The maximal runs of same-class bytes in each text. Text `i` has tokens `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: Texts, class_table: bytes = WORDS):
        class_ids = texts.classify(class_table)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        self.data = texts.data
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_parent_indices(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def repeats_in_text(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the per-token `hashes` that are duplicated within the same text."""
        return is_duplicated(
            hashes
            + np.repeat(
                mix64(np.arange(len(self.counts), dtype=np.uint64)), self.counts
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole token, read in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = (
            mix64(uint64_view[self.starts] & LOW_BYTE_MASKS[lengths.clip(max=8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        long_indices = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = (
            uint64_view[self.starts[token_indices] + offsets]
            & LOW_BYTE_MASKS[(lengths[token_indices] - offsets).clip(max=8)]
        )
        np.add.at(
            hashes,
            token_indices,
            mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def ngrams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each token, truncated at the end of its text."""
        padded_indices = np.arange(len(hashes)) + self.owners * (n - 1)
        length = len(hashes) + len(self.counts) * (n - 1)
        padded_hashes = np.zeros(length + n, np.uint64)
        padded_hashes[padded_indices] = hashes
        ngram_hashes = np.zeros(length, np.uint64)
        for offset in range(n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded_hashes[offset : offset + length]
        return mix64(ngram_hashes[padded_indices])


def iter_text_blocks(
    strings: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[Texts]:
    """Split a batch of strings into blocks of whole texts to bound task memory. Nulls become empty texts."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(strings).fill_null(0).to_numpy()
    )[:-1]
    block_starts = np.flatnonzero(is_run_start(byte_offsets // block_bytes))
    for start, end in zip(block_starts, [*block_starts[1:], len(strings)]):
        yield Texts.of(
            [
                text or b""
                for text in strings[start:end].cast(pa.large_binary()).to_pylist()
            ]
        )


def map_texts(
    text_col: Column | str, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF, returning a column with one result per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            yield from map(func, iter_text_blocks(strings))

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter and field that uses its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text_col)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def word_count(text_col: Column | str) -> Column:
    """Count the words in each text, delimited by ASCII whitespace."""
    return map_texts(text_col, lambda texts: pa.array(Tokens(texts).counts), "long")
