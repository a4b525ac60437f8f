"""Hashing the words and word n-grams of a batch of texts, inside a task."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed about this many bytes at a time, which keeps the work in the processor's cache.
CHUNK_BYTES = 2**19
_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end, each element's group and place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def iter_chunks(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes exceed ``limit`` by less than their last element."""
    run = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(run, prepend=-1)), len(run)]
    return map(slice, bounds, bounds[1:])


class TokenizedTexts:
    """The words of some UTF-8 texts, split at ASCII white space and numbered throughout.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``. Methods that take ``first``
    and ``end`` work on many such runs of words at once.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._bytes = np.frombuffer(b"\n".join([b"", *texts, b" " * 7]), np.uint8)
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        blank = (self._bytes == 0x20) | ((self._bytes >= 0x09) & (self._bytes <= 0x0D))
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self._starts = edges[::2].copy()
        self._ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self._starts, self._origins)

        self._hashes = self._word_hashes()
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(self._hashes * powers))

    def __len__(self) -> int:
        return len(self._starts)

    def _word_hashes(self) -> np.ndarray:
        word, piece = ragged_indices((self._ends - self._starts + 7) // 8)
        start = self._starts[word] + 8 * piece
        left = (self._ends[word] - start).astype(np.uint64)
        eight_bytes = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)[
            start
        ]
        own_bytes = eight_bytes << (64 - 8 * np.minimum(left, 8))
        return np.add.reduceat(
            splitmix64(own_bytes + left * _HASH_BASE), np.flatnonzero(piece == 0)
        )

    def line_bounds(self) -> np.ndarray:
        """Like ``bounds``, for lines instead of texts."""
        return np.searchsorted(self._starts, np.flatnonzero(self._bytes == 0x0A))

    def byte_ranges(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each run starts and ends within its own text."""
        origin = self._origins[np.searchsorted(self.bounds, first, side="right") - 1]
        return self._starts[first] - origin, self._ends[end - 1] - origin

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run, in constant time."""
        return splitmix64(
            (self._sums[end] - self._sums[first]) * self._inverse_powers[first]
        )

    def fingerprints(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """A hash of each run that is long enough to identify it within a whole corpus."""
        runs = (self._hashes[a:b] for a, b in zip(first.tolist(), end.tolist()))
        return [hashlib.blake2b(run, digest_size=16).digest() for run in runs]

    def shingles(
        self, first: np.ndarray, end: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The hashed n-grams of non-empty runs, and how many each has. A short run is one."""
        counts = np.maximum(end - first - size + 1, 1)
        run, place = ragged_indices(counts)
        start = first[run] + place
        return self.hashes(start, np.minimum(start + size, end[run])), counts


def split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Cut batches with a binary ``text`` column into small ones, each with its words."""
    for batch in batches:
        texts = batch["text"].fill_null(b"")
        for chunk in iter_chunks(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            yield batch[chunk], TokenizedTexts(texts[chunk].to_pylist())


def jaccard_similarity(
    shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The Jaccard similarity of pairs of runs, given their shingles as ``Words.shingles`` does.

    Shingles that several runs have become columns of a bit matrix, built a slab at a time.
    """
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    run = ragged_indices(counts)[0][order]
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    distinct = is_new | np.append(True, run[1:] != run[:-1])
    shingle = np.cumsum(is_new)[distinct] - 1
    run = run[distinct]
    sizes = np.bincount(run, minlength=len(counts))

    is_shared = np.bincount(shingle) > 1
    column = (np.cumsum(is_shared) - 1)[shingle][is_shared[shingle]]
    run = run[is_shared[shingle]]
    n_columns = int(is_shared.sum())
    width = 64 * (1 + min(n_columns // 64, 2**19 // (len(left) + len(counts))))
    common = np.zeros(len(left), np.int64)
    for start in range(0, n_columns, width):
        slab = slice(*np.searchsorted(column, [start, start + width]))
        matrix = np.zeros((len(counts), width), bool)
        matrix[run[slab], column[slab] - start] = True
        bits = np.packbits(matrix, axis=1).view(np.uint64)
        common += np.bitwise_count(bits[left] & bits[right]).sum(axis=1, dtype=np.int64)
    return common / (sizes[left] + sizes[right] - common)
