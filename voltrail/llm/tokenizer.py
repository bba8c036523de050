"""SentencePiece BPE encoding and decoding that matches the output of the reference library.

Encoding does not apply merges directly. A sequence of pieces is a valid BPE encoding if and only if every adjacent pair
is compatible, i.e. is the BPE encoding of its own concatenated text. Each prefix therefore has exactly one possible
last token: among the pieces that an automaton matches at that position, the one compatible with the last token of the
preceding prefix. Dynamic programming fills a last-token table from left to right, and backtracking recovers the ids.

Texts are first split into chunks at boundaries that no piece can span. The distinct chunks of a batch are then
processed together with vectorised numpy operations, one byte per step. No shuffle is required.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    list_array,
    lengths_to_offsets,
)
from voltrail.llm.piece_model import NO_MERGE_RANK, SPACE_MARK, compile_model
from voltrail.llm.text import Texts, map_texts, struct_array

COMPATIBILITY_CACHE_BITS = 21
# Below this many remaining chunks, a vectorised numpy step is slower than a scalar loop over their bytes.
MIN_VECTORISED_CHUNKS = 48


class PieceTokenizer:
    """Column expressions for a SentencePiece model, loaded from a driver-local path or a URI that Spark can read.

    Only BPE models with byte fallback and identity normalisation are supported; others are rejected.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        if urlparse(model_path).scheme:
            model_bytes = bytes(
                spark.read.format("binaryFile").load(model_path).first().content
            )
        else:
            model_bytes = Path(model_path).read_bytes()
        self._tables = spark.sparkContext.broadcast(compile_model(model_bytes))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS ids. Null or empty text yields an empty array."""
        tables = self._tables
        return map_texts(text, lambda texts: encode(texts, tables.value), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array yields an empty string, null ids are skipped, and unknown ids raise."""
        tables = self._tables

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (decode(id_lists, tables.value) for id_lists in batches)

        return F.arrow_udf(decode_batches, "string")(
            F.coalesce(F.array_compact(ids), F.array())
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of the token `ids` and the `decoded` text."""
        tables = self._tables

        def encode_and_decode(texts: Texts) -> pa.Array:
            ids = encode(texts, tables.value)
            return struct_array(ids=ids, decoded=decode(ids, tables.value))

        return map_texts(text, encode_and_decode, "ids array<int>, decoded string")


def encode(texts: Texts, tables: SimpleNamespace) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    texts = Texts.of(
        [text and tables.prefix + text.replace(SPACE_MARK, b" ") for text in texts]
    )
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~tables.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    chunks = binary_array(boundaries, data).dictionary_encode()
    unique_chunks = Texts.of(chunks.dictionary.to_pylist())
    ids = _backtrack_token_ids(
        _find_last_tokens(unique_chunks, tables), unique_chunks.offsets, tables
    ).take(chunks.indices)
    return list_array(
        ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)], ids.values
    )


def decode(id_lists: pa.ListArray, tables: SimpleNamespace) -> pa.Array:
    """Decode each list of token ids to text. Control tokens are omitted, and each invalid UTF-8 byte becomes U+FFFD."""
    ids = id_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    is_visible = tables.lengths[ids] > 0
    # Split at control tokens so that the bytes on either side are not decoded as a single character.
    boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
    parts = [
        _decode_utf8(part)
        for part in pc.binary_join(
            list_array(boundaries, tables.surfaces.take(ids)), b""
        ).to_pylist()
    ]
    texts = (
        "".join(parts[start:end])
        for start, end in pairwise(np.searchsorted(boundaries, offsets))
    )

    # Strip the dummy prefix space added by encoding, but only if the first visible token is an ordinary piece.
    visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
    has_prefix = np.append(tables.is_ordinary[ids], False)[
        visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
    ]
    prefixes = (tables.prefix.decode() if prefixed else "" for prefixed in has_prefix)
    return pa.array(map(str.removeprefix, texts, prefixes), pa.string())


def are_compatible(
    left: np.ndarray, right: np.ndarray, tables: SimpleNamespace
) -> np.ndarray:
    """Return whether each pair of pieces is the BPE encoding of its concatenated text.

    Replays the merges of both pieces in rank order, breaking ties leftmost first. A pair is incompatible if, at any
    step, a merge across the boundary between the two pieces would take priority.
    """
    compatible = np.ones(len(left), bool)
    pending = np.arange(len(left))
    width = tables.ranks.shape[1]
    left, right = left * width, right * width
    while len(pending):
        left_rank = tables.ranks.take(left)
        right_rank = tables.ranks.take(right)
        boundary_keys = tables.tails.take(left).astype(np.int64) * len(
            tables.lengths
        ) + tables.heads.take(right)
        key_indices = np.searchsorted(tables.merge_keys, boundary_keys)
        boundary_rank = np.where(
            tables.merge_keys[key_indices] == boundary_keys,
            tables.merge_ranks[key_indices],
            NO_MERGE_RANK,
        )
        merges_across = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
        compatible[pending[merges_across]] = False

        is_active = ~merges_across & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
        left_is_next = left_rank <= right_rank
        pending = pending[is_active]
        left = (left + left_is_next)[is_active]
        right = (right + ~left_is_next)[is_active]
    return compatible


def _are_compatible_cached(
    left: np.ndarray, right: np.ndarray, tables: SimpleNamespace
) -> np.ndarray:
    """Memoise `are_compatible` in a fixed-size cache stored on each worker's copy of the model."""
    if not hasattr(tables, "verdicts"):
        tables.verdicts = np.full(1 << COMPATIBILITY_CACHE_BITS, -1)
    pair_keys = left * len(tables.lengths) + right
    slots = (
        pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - COMPATIBILITY_CACHE_BITS
    ).view(np.int64)
    entries = tables.verdicts[slots]
    misses = np.flatnonzero(entries >> 1 != pair_keys)
    entries[misses] = pair_keys[misses] << 1 | are_compatible(
        left[misses], right[misses], tables
    )
    tables.verdicts[slots[misses]] = entries[misses]
    return entries & 1 == 1


def _find_last_tokens(chunks: Texts, tables: SimpleNamespace) -> np.ndarray:
    """Return the last token of the chunk prefix ending at each byte, or the byte fallback id if no piece ends there."""
    data = np.frombuffer(chunks.data, np.uint8)
    last_tokens = tables.byte_ids[data]
    positions = chunks.offsets[:-1]
    ends = chunks.offsets[1:]
    states = np.zeros(len(positions), np.int64)
    prefix_length = 0
    while len(positions) >= MIN_VECTORISED_CHUNKS:
        states = tables.transitions[states, data[positions]]
        prefix_length = prefix_length + 1
        pending = positions
        pieces = tables.longest[states]
        while len(pending := pending[pieces >= 0]):
            pieces = pieces[pieces >= 0]
            sizes = tables.lengths[pieces]
            inner = np.flatnonzero(sizes < prefix_length)
            last_tokens[pending] = pieces
            incompatible = inner[
                ~_are_compatible_cached(
                    last_tokens[pending[inner] - sizes[inner]], pieces[inner], tables
                )
            ]
            pending = pending[incompatible]
            pieces = tables.shorter[pieces[incompatible]]
        is_active = positions + 1 < ends
        positions = positions[is_active] + 1
        ends = ends[is_active]
        states = states[is_active]

    @cache
    def is_compatible(left: int, right: int) -> bool:
        return _are_compatible_cached(
            np.array([left]), np.array([right]), tables
        ).item()

    for start, end, state in zip(positions.tolist(), ends.tolist(), states.tolist()):
        for position in range(start, end):
            state = tables.transitions.item(state, chunks.data[position])
            piece = tables.longest.item(state)
            while piece >= 0:
                last_tokens[position], previous_end = (
                    piece,
                    position - tables.lengths.item(piece),
                )
                is_valid = previous_end < start - prefix_length or is_compatible(
                    last_tokens.item(previous_end), piece
                )
                piece = -1 if is_valid else tables.shorter.item(piece)
    return last_tokens


def _backtrack_token_ids(
    last_tokens: np.ndarray, offsets: np.ndarray, tables: SimpleNamespace
) -> pa.ListArray:
    """Recover each chunk's token ids by backtracking through the last-token table from the end of the chunk."""
    is_token_end = np.zeros(len(last_tokens), bool)
    sizes = tables.lengths[last_tokens]
    starts, positions = offsets[:-1], offsets[1:] - 1
    while len(positions):
        is_token_end[positions] = True
        positions = positions - sizes[positions]
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    token_ends = np.flatnonzero(is_token_end)
    return list_array(
        np.searchsorted(token_ends, offsets), last_tokens[token_ends].astype(np.int32)
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
