"""Small numpy helpers for the work inside a task."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the runs between these offsets, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    later = np.flatnonzero(~is_run_start(values[order]))
    repeated = np.zeros(len(values), bool)
    repeated[order[later]] = repeated[order[later - 1]] = True
    return repeated


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The runs of values between the offsets, as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of the runs of values between the offsets, without copying them."""
    ends = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends.buffers()[1], pa.py_buffer(values)]
    )


def find_hash_positions(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The positions of those hashes that are in the sorted array `wanted`. A bitmap rules most others out first."""
    slots = 1 << min(24, max(16, len(wanted).bit_length() + 6))
    occupied = np.zeros(slots, bool)
    occupied[wanted.view(np.int64) & (slots - 1)] = True
    likely = np.flatnonzero(occupied[hashes.view(np.int64) & (slots - 1)])
    nearest = np.searchsorted(wanted, hashes[likely]).clip(max=len(wanted) - 1)
    return likely[wanted[nearest] == hashes[likely]]
