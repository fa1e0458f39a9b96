"""Prediction by partial matching over bytes: a trie of contexts with escapes and exclusion.

A text is scored byte by byte. The longest context seen in training predicts the next byte; if the
byte never followed it, the model escapes to the context one byte shorter, where the bytes already
ruled out no longer take any share. The escape's weight is the number of distinct bytes that followed
the context. Below the empty context every byte is equally likely, so each text has a probability.

The trie is held as one sorted count table per context length. A gram packs a context and the byte
that follows it into an integer, the latest byte lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shopflow.llm.hashing import mix

# Bytes that no UTF-8 text holds mark the start and the end of a text.
START, END = 0xFF, 0xFE
SYMBOLS = 257
SHARED = 2  # bytes of the longest context that every part of a divided model knows


PART_BYTES = 1 << 20


def grams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """For each byte of ``text`` and its end: that byte below its ``order`` preceding bytes.

    Long texts come in several arrays, so that memory does not grow with the text.
    """
    padded = np.frombuffer(bytes([START]) * order + text + bytes([END]), np.uint8)
    for start in range(0, len(text) + 1, PART_BYTES):
        size = min(PART_BYTES, len(text) + 1 - start)
        packed = np.zeros(size, np.uint64)
        for k in range(start, start + order + 1):
            packed <<= np.uint64(8)
            packed |= padded[k : k + size]
        yield packed


class Lookup:
    """Positions of 64-bit keys: buckets by a hash, so a search touches one or two cache lines."""

    def __init__(self, keys: np.ndarray):
        self.bits = np.uint64(64 - max(1, int(len(keys)).bit_length()))
        buckets = (mix(keys) >> self.bits).astype(np.int64)
        self.order = np.argsort(buckets, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        counts = np.bincount(buckets, minlength=1 << (64 - int(self.bits)))
        self.starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted key among the keys given at the start; -1 where there is none."""
        found = np.full(len(wanted), -1, np.int32)
        bucket = (mix(wanted) >> self.bits).astype(np.int64)
        at, end = self.starts[bucket], self.starts[bucket + 1]
        open_ = np.flatnonzero(at < end)
        at, end, wanted = at[open_], end[open_], wanted[open_]
        while len(open_):
            hit = self.keys[at] == wanted
            found[open_[hit]] = self.order[at[hit]]
            at = at + 1
            left = ~hit & (at < end)
            open_, at, end, wanted = open_[left], at[left], end[left], wanted[left]
        return found


class ByteModel:
    """Scores texts from the counts of their longest grams; shorter contexts are sums of these.

    ``top`` may be a part of all grams, if it has every gram of the ``SHARED`` + 1 latest context bytes that
    it has any of. ``shared`` then holds the grams of ``SHARED`` + 1 bytes, and their counts, of the whole.
    """

    def __init__(self, top: np.ndarray, counts: np.ndarray, order: int, shared: tuple[np.ndarray, np.ndarray] | None = None):
        self.order = order
        self.levels = []
        codes, counts = top.astype(np.uint64), counts.astype(np.float64)
        tables = []
        for k in range(order, -1, -1):
            if k == SHARED and shared is not None:
                codes, counts = shared
            codes, inverse = np.unique(codes & np.uint64((1 << (8 * (k + 1))) - 1), return_inverse=True)
            counts = np.bincount(inverse, counts, len(codes))
            tables.append((codes, counts))
        for k, (codes, counts) in enumerate(reversed(tables)):
            contexts, starts, kinds = np.unique(codes >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, starts) if len(codes) else counts
            level = {"grams": Lookup(codes), "contexts": Lookup(contexts), "log_count": np.log10(counts).astype(np.float32)}
            level["log_all"] = np.log10(total + kinds).astype(np.float32)
            level["log_escape"] = (np.log10(kinds) - np.log10(total + kinds)).astype(np.float32)
            if k:
                below = self.levels[-1]
                # What is left of the next shorter context once this context's bytes are ruled out.
                shorter = below["contexts"].find(contexts & np.uint64((1 << (8 * (k - 1))) - 1))
                same = below["grams"].find(codes & np.uint64((1 << (8 * k)) - 1))
                left = below["total"][shorter] - np.add.reduceat(below["count"][same], starts)
                kinds_left = below["kinds"][shorter] - kinds
                room = np.maximum(left + kinds_left, 1)
                level["log_left"] = np.log10(room).astype(np.float32)
                level["log_escape_left"] = np.where(
                    kinds_left > 0, np.log10(np.maximum(kinds_left, 1)) - np.log10(room), 0
                ).astype(np.float32)
            level |= {"count": counts, "total": total, "kinds": kinds}
            self.levels.append(level)
        self.log_uniform = -np.log10(max(1, SYMBOLS - (self.levels[0]["kinds"][0] if len(codes) else 0)))
        for level in self.levels:
            for name in ("count", "total", "kinds"):
                del level[name]

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after its context."""
        score = np.zeros(len(packed))
        open_ = np.arange(len(packed))
        above = np.full(len(packed), -1, np.int32)  # the context one byte longer, if it was seen
        for k in range(self.order, -1, -1):
            if not len(open_):
                break
            level, longer = self.levels[k], self.levels[k + 1] if k < self.order else None
            codes = packed[open_] & np.uint64((1 << (8 * (k + 1))) - 1)
            at = level["grams"].find(codes)
            hit, was = at >= 0, above >= 0
            context = np.full(len(open_), -1, np.int32)
            plain = ~(hit & was)
            context[plain] = level["contexts"].find(codes[plain] >> np.uint64(8))
            seen = context >= 0
            one, two = hit & was, hit & ~was
            if longer is not None:
                score[open_[one]] += level["log_count"][at[one]] - longer["log_left"][above[one]]
                miss = ~hit & was
                score[open_[miss]] += longer["log_escape_left"][above[miss]]
            score[open_[two]] += level["log_count"][at[two]] - level["log_all"][context[two]]
            first = ~hit & ~was & seen
            score[open_[first]] += level["log_escape"][context[first]]
            open_, above = open_[~hit], context[~hit]
        score[open_] += self.log_uniform
        return score
