"""Compile a SentencePiece BPE model into the lookup tables that the tokenizer broadcasts."""

import io
from collections.abc import Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece

# SentencePiece's whitespace marker. The lookup tables use a literal space, which takes fewer bytes.
SPACE_MARK = "▁".encode()
# Sentinel rank for pairs that cannot be merged.
NO_MERGE_RANK = np.iinfo(np.int32).max

# Protobuf field numbers of the model's submessages, and their settings as (submessage, field, default).
PIECE = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TYPE, EXOTIC_TYPES = 3, (4, 5)
DUMMY_PREFIX = (NORMALIZER, 3, 1)
UNKNOWN_SURFACE = (TRAINER, 44, " ⁇ ".encode())
REQUIRED_SETTINGS = {
    "the BPE model type": ((TRAINER, 3, 1), 2),
    "byte fallback": ((TRAINER, 35, 0), 1),
    "spaces as prefixes": ((TRAINER, 24, 0), 0),
    "identity normalisation": ((NORMALIZER, 2, b""), b""),
    "white space kept as it is": ((NORMALIZER, 4, 1), 0),
    "identity denormalisation": ((DENORMALIZER, 2, b""), b""),
}


@lru_cache(maxsize=2)
def compile_model(model: bytes) -> SimpleNamespace:
    """Compile a serialised model into lookup tables. Size depends only on the vocabulary: ~40 MB for 32,000 pieces.

    - `surfaces` maps each id to its bytes and `lengths` to its byte length. `byte_ids` maps each byte to its id.
    - `joinable` flags the byte pairs, packed as 16-bit integers, that are adjacent in any piece.
    - `transitions` is an Aho-Corasick automaton over bytes, and `longest` is the longest piece ending at each state.
      `shorter` maps a piece to the longest piece that is a proper suffix of it. Both use -1 for no match.
    - `ranks`, `heads` and `tails` record each piece's merge history: for each step, the rank of the merge applied, and
      the first and last symbol before that merge.
    - `merge_keys` holds the sorted mergeable pairs as `left * len(surfaces) + right`; `merge_ranks` holds their ranks.
    """
    specs = {
        field_number: dict(_iter_protobuf_fields(message))
        for field_number, message in _iter_protobuf_fields(model)
        if field_number != PIECE
    }

    def get_setting(
        spec_number: int, field_number: int, default: int | bytes
    ) -> int | bytes:
        return specs.get(spec_number, {}).get(field_number, default)

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    is_special = [
        processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
        for i in ids
    ]
    pieces = {
        processor.id_to_piece(i).replace("▁", " "): i for i in ids if not is_special[i]
    }

    missing = [
        name
        for name, (setting, expected) in REQUIRED_SETTINGS.items()
        if get_setting(*setting) != expected
    ]
    if any(
        dict(_iter_protobuf_fields(message)).get(PIECE_TYPE) in EXOTIC_TYPES
        for field_number, message in _iter_protobuf_fields(model)
        if field_number == PIECE
    ):
        missing.append("no user-defined or unused pieces")
    if not pieces.keys() >= set("".join(pieces)):
        missing.append("a piece for every character of its pieces")
    if missing:
        raise ValueError(f"the model must have {', '.join(missing)}")

    surfaces = [b""] * len(ids)
    surfaces[processor.unk_id()] = get_setting(*UNKNOWN_SURFACE)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    for byte, byte_id in enumerate(byte_ids):
        surfaces[byte_id] = bytes([byte])
    for piece, piece_id in pieces.items():
        surfaces[piece_id] = piece.encode()

    # Higher scores merge first, and equal scores share a rank.
    rank_by_id = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
        1
    ].tolist()
    rank_by_piece = {piece: rank_by_id[piece_id] for piece, piece_id in pieces.items()}
    histories, reachable_ids = _build_merge_histories(pieces, rank_by_piece, len(ids))
    return SimpleNamespace(
        prefix=b" " if get_setting(*DUMMY_PREFIX) else b"",
        surfaces=pa.array(surfaces),
        lengths=np.array([len(surface) for surface in surfaces]),
        byte_ids=np.array(byte_ids),
        is_ordinary=~np.array(is_special),
        joinable=_find_joinable_bytes([piece.encode() for piece in pieces]),
        **histories,
        **_build_merge_table(pieces, rank_by_piece, len(ids)),
        **_build_automaton(
            {surfaces[piece_id]: piece_id for piece_id in reachable_ids}, len(ids)
        ),
    )


def _find_joinable_bytes(pieces: list[bytes]) -> np.ndarray:
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [
            first << 8 | second
            for piece in pieces
            for first, second in zip(piece, piece[1:])
        ]
    ] = True
    return joinable


def _build_merge_histories(
    pieces: dict[str, int], rank_by_piece: dict[str, int], vocab_size: int
) -> tuple[dict[str, np.ndarray], list[int]]:
    """Run BPE on each piece's text, recording every merge. Pieces that do not reduce to one symbol are unreachable."""
    max_piece_length = max(map(len, pieces))
    ranks = np.full((vocab_size, max_piece_length), NO_MERGE_RANK, np.int32)
    heads, tails = np.tile(
        np.arange(vocab_size, dtype=np.int32)[:, None], (2, 1, max_piece_length)
    )
    reachable_ids = []
    for piece, piece_id in pieces.items():
        symbols = list(piece)
        for step in range(len(piece) - 1):
            best_rank, pos = min(
                (rank_by_piece.get(symbols[pos] + symbols[pos + 1], NO_MERGE_RANK), pos)
                for pos in range(len(symbols) - 1)
            )
            if best_rank == NO_MERGE_RANK:
                break
            index = piece_id, step
            ranks[index], heads[index], tails[index] = (
                best_rank,
                pieces[symbols[0]],
                pieces[symbols[-1]],
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        else:
            reachable_ids.append(piece_id)
    return {"ranks": ranks, "heads": heads, "tails": tails}, reachable_ids


def _build_merge_table(
    pieces: dict[str, int], rank_by_piece: dict[str, int], vocab_size: int
) -> dict[str, np.ndarray]:
    """Build a sorted table of piece pairs that concatenate to a piece. A sentinel key keeps searches in bounds."""
    merges = sorted(
        (
            pieces[piece[:split]] * vocab_size + pieces[piece[split:]],
            rank_by_piece[piece],
        )
        for piece in pieces
        for split in range(1, len(piece))
        if piece[:split] in pieces and piece[split:] in pieces
    )
    keys, ranks = zip(*merges, (vocab_size * vocab_size, NO_MERGE_RANK))
    return {"merge_keys": np.array(keys), "merge_ranks": np.array(ranks, np.int32)}


def _build_automaton(
    pieces: dict[bytes, int], vocab_size: int
) -> dict[str, np.ndarray]:
    """Build one Aho-Corasick state per piece prefix, breadth-first so that failure links point to completed states."""
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    children = [[] for _ in prefixes]
    for prefix in prefixes[1:]:
        children[states[prefix[:-1]]].append((prefix[-1], states[prefix]))

    transitions = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
    failure_links = [0] * len(prefixes)
    longest_match = [-1] * len(prefixes)
    suffix_match = [-1] * vocab_size
    for state, prefix in enumerate(prefixes):
        row = transitions[state]
        row[:] = transitions[failure_links[state]]
        for byte, child in children[state]:
            failure_links[child], row[byte] = int(row[byte]), child
        longest_match[state] = pieces.get(prefix, longest_match[failure_links[state]])
        if prefix in pieces:
            suffix_match[pieces[prefix]] = longest_match[failure_links[state]]
    return {
        "transitions": transitions,
        "longest": np.array(longest_match),
        "shorter": np.array(suffix_match),
    }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs. SentencePiece has no API for reading model settings."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
