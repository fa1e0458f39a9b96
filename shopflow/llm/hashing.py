"""Word and shingle hashes of whole texts, computed with NumPy over the UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z are lower-cased.
Hashes are 64 bits wide, the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    start = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(start * np.uint64(_STEP)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = constants(1, 256)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTES = _byte_values()
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the step and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def _pieces(data: bytes) -> Iterator[np.ndarray]:
    """Cut long texts between words, so that memory does not grow with the text."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield np.frombuffer(data, np.uint8, end - start, start)
        start = end
    yield np.frombuffer(data, np.uint8, len(data) - start, start)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in the order of the text."""
    found = []
    for piece in _pieces(data):
        word = np.zeros(len(piece) + 2, bool)
        word[1:-1] = ~_SPACE[piece]
        starts = np.flatnonzero(word[1:] & ~word[:-1])
        if not len(starts):
            continue
        ends = np.flatnonzero(~word[1:] & word[:-1])
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * up[: len(piece)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of all five-word shingles; a shorter sequence is one shingle."""
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k, factor in enumerate(constants(2, SHINGLE_WORDS)[:n]):
        total += words[k : len(words) - n + 1 + k] * factor
    return np.unique(mix(total))
