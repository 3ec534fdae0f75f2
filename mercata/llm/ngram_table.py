"""An open-addressed table that interns the n-grams of a batch of texts in NumPy arrays.

Every n-gram is a span of bytes in one buffer. Its XXH64 picks a slot; an occurrence
that meets another n-gram there moves on to the next slot. Equal hashes are told apart by
comparing the bytes, so two n-grams never share a slot.
"""

from __future__ import annotations

import numpy as np

#: The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5))

#: Spans from this length on are hashed and compared one by one; words are rarely as long.
_LONG = 32

#: Zero bytes that must follow the last span, so that eight bytes can be read anywhere.
PADDING = b"\0" * 8


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _eights(buffer: bytes) -> np.ndarray:
    """The eight bytes from every position of a padded buffer, as little-endian numbers."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


def span_hashes(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 with seed 0 of every span."""
    from xxhash import xxh64_intdigest

    at_every = _eights(buffer)
    hashes = _P5 + lengths.astype("u8")
    for done in range(0, _LONG, 8):
        some = np.flatnonzero((lengths >= done + 8) & (lengths < _LONG))
        if not len(some):
            break
        lane = _rotated(at_every[starts[some] + done] * _P2, 31) * _P1
        hashes[some] = _rotated(hashes[some] ^ lane, 27) * _P1 + _P4
    ends = starts + (lengths & ~7)
    some = np.flatnonzero(lengths & 4)
    lane = (at_every[ends[some]] & np.uint64(0xFFFFFFFF)) * _P1
    hashes[some] = _rotated(hashes[some] ^ lane, 23) * _P2 + _P3
    ends += lengths & 4
    for i in range(3):
        some = np.flatnonzero((lengths & 3) > i)
        lane = (at_every[ends[some] + i] & np.uint64(0xFF)) * _P5
        hashes[some] = _rotated(hashes[some] ^ lane, 11) * _P1
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _P2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _P3
    hashes ^= hashes >> np.uint64(32)
    for i in np.flatnonzero(lengths >= _LONG).tolist():
        hashes[i] = xxh64_intdigest(buffer[starts[i]:starts[i] + lengths[i]])
    return hashes


def _equal(buffer: bytes, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans at ``a`` and ``b``, of equal lengths, hold the same bytes."""
    at_every = _eights(buffer)
    same = np.ones(len(a), bool)
    for done in range(0, _LONG, 8):
        some = np.flatnonzero((lengths > done) & (lengths < _LONG))
        if not len(some):
            break
        unused = np.uint64(8) * np.maximum(8 - (lengths[some] - done), 0).astype("u8")
        differing = at_every[a[some] + done] ^ at_every[b[some] + done]
        same[some] &= (differing << unused) == 0
    for i in np.flatnonzero(lengths >= _LONG).tolist():
        same[i] = buffer[a[i]:a[i] + lengths[i]] == buffer[b[i]:b[i] + lengths[i]]
    return same


def intern(buffer: bytes, starts: np.ndarray, lengths: np.ndarray,
           hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Give every occurrence the slot of its n-gram.

    Returns the slot of each span and, for each slot, the number of the span that holds
    it, or -1. ``buffer`` ends with ``PADDING``. At most half of the slots are taken.
    """
    if hashes is None:
        hashes = span_hashes(buffer, starts, lengths)
    mask = (1 << int(2 * len(starts)).bit_length()) - 1
    holders = np.full(mask + 1, -1, "i4")
    slots = (hashes & np.uint64(mask)).astype("i8")
    open_ = np.arange(len(starts))
    while len(open_):
        wanted = slots[open_]
        free = holders[wanted] < 0
        holders[wanted[free]] = open_[free]
        held = holders[wanted]
        same = (hashes[held] == hashes[open_]) & (lengths[held] == lengths[open_])
        close = np.flatnonzero(same & (held != open_))
        same[close] = _equal(buffer, starts[held[close]], starts[open_[close]],
                             lengths[open_[close]])
        open_ = open_[~same]
        slots[open_] = (slots[open_] + 1) & mask
    return slots, holders
