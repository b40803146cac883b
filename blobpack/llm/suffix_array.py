"""Two-stage suffix sorting (Itoh and Tanaka, 1999), to a given depth."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blobpack.llm.arrays import (
    lengths_to_offsets,
    sliding_int_view,
    chunk_slices,
    concat_ranges,
    run_offsets,
)

_SORT_BATCH_SIZE = 1 << 10


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``text`` by their first ``depth`` bytes, zero-padded past the end.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. L-type
    suffixes precede them in each first-byte bucket and follow the order of their successors, so
    they are induced in a single scan of the buckets.
    """
    is_s_type = _is_s_type(text)
    s_suffixes = _bucket_sort(text, np.flatnonzero(is_s_type).astype(np.int32), depth)
    offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffixes = np.empty(len(text), np.int32)
    suffixes[concat_ranges(offsets[1:] - s_counts, s_counts)] = s_suffixes
    heads = offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        predecessors = successors[successors > 0] - 1
        l_suffixes = predecessors[~is_s_type[predecessors]]
        first_bytes = text[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(offsets)):
        cursor = offsets[byte]
        # A run of identical bytes appends to the bucket currently being scanned.
        while cursor < (head := heads[byte]):
            induce(suffixes[cursor:head])
            cursor = head
        induce(suffixes[cursor : offsets[byte + 1]])
    return suffixes


def common_prefix_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length (LCP) with the previous one, up to ``depth``."""
    words = sliding_int_view(np.append(text, np.zeros(depth, np.uint8)), "<u8")
    lengths = np.full(len(suffixes), depth, np.int32)
    matching = np.arange(1, len(suffixes), dtype=np.int32)
    for offset in range(0, depth, 8):
        difference = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching - 1] + offset]
        )
        differs = difference != 0
        difference = difference[differs]
        equal_bits = np.bitwise_count(~difference & (difference - 1)).astype(np.int32)
        lengths[matching[differs]] = np.minimum(offset + equal_bits // 8, depth)
        matching = matching[~differs]
    lengths[:1] = 0
    lengths[1:] = np.minimum(
        lengths[1:], len(text) - np.maximum(suffixes[1:], suffixes[:-1])
    )
    return lengths


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. A run of equal bytes shares one type, set by the byte after the run."""
    if len(text) == 0:
        return np.zeros(0, bool)
    changes = text[:-1] != text[1:]
    run_is_s_type = np.append((text[:-1] < text[1:])[changes], False)
    return run_is_s_type[np.cumsum(np.append(False, changes), dtype=np.int32)]


def _bucket_sort(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Bucket suffixes by their first two bytes, then sort each bucket by string comparison."""
    bucket_keys = sliding_int_view(text, ">u2")[suffixes].astype(np.uint16)
    order = np.argsort(bucket_keys, kind="stable")
    suffixes = suffixes[order]
    offsets = run_offsets(bucket_keys[order])
    prefixes = sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)
    for buckets in chunk_slices(offsets, _SORT_BATCH_SIZE):
        chunk = suffixes[offsets[buckets.start] : offsets[buckets.stop]]
        chunk[:] = chunk[
            np.argsort(prefixes[chunk].view(f"S{depth}").ravel(), kind="stable")
        ]
    return suffixes
