"""Hashes of the words of a text, computed for all its words together."""

import numpy as np
from xxhash import xxh3_64_intdigest

IN_WORD = np.array([code not in b" \t\n\v\f\r" for code in range(256)])
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256


def hashed_words(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash; words end at ASCII white space."""
    data = np.frombuffer(body + bytes(8), np.uint8)
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = IN_WORD[data[:-8]]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = sizes.astype(np.uint64) * FACTOR
    eight = np.ndarray(len(body) + 1, "<u8", data, strides=(1,))  # the eight bytes from each place on
    left, done = np.flatnonzero(sizes <= LONG_WORD), 0
    while len(left):
        size = sizes[left] - done
        mixed = (hashes[left] ^ eight[starts[left] + done] & LOW_BYTES[np.minimum(size, 8)]) * FACTOR
        hashes[left] = mixed ^ mixed >> np.uint64(32)
        left, done = left[size > 8], done + 8
    hashes = hashes * FACTOR
    hashes ^= hashes >> np.uint64(29)
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxh3_64_intdigest(body[starts[i]:starts[i] + sizes[i]])
    return starts, hashes
