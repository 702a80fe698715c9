"""Locality-sensitive hash (LSH) keys that match text windows to passages despite word-level edits.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit, fixed for that step and symbol, decides whether to advance. Walks over similar
sequences resynchronise after an edit, so a small edit distance maps to a small Hamming distance. Keys are sampled from
the embedding, and the number of walks is calibrated to the target recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from indexpanel.llm.arrays import list_array, sizes_to_offsets

# Passages with lengths between two consecutive edges share a window width. Longer passages must be split into chunks.
_BAND_EDGES = (1, 2, 3, 4, 5, 7, 10, 15, 20, 25, 30, 40)
MAX_PASSAGE_WORDS = _BAND_EDGES[-1] - 1

# With fewer samples, common words alone would make a window collide with some passage of a large benchmark.
_KEYS_PER_WALK, _SAMPLES_PER_KEY = 4, 4
_WALKS_PER_TRIAL = 2
_MAX_CELLS_PER_CHUNK = 1 << 20


class Sequences(NamedTuple):
    """Texts encoded as a ragged array of 64-bit symbols. Zero is reserved for padding."""

    symbols: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lists(lists: pa.Array) -> Sequences:
        return Sequences(
            lists.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_lists(self) -> pa.Array:
        return list_array(self.offsets, self.symbols.view(np.int64))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, starts: np.ndarray, width: int, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return ``width`` symbols from each start, zero-padded outside the corresponding text in ``text_indices``."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= self.offsets[text_indices, None]) & (
            positions < self.offsets[text_indices + 1, None]
        )
        return self.symbols.take(positions, mode="clip") * in_bounds


class RandomWalks(NamedTuple):
    """Walk parameters: a coin-flip seed per walk and step, and the sampled steps and multipliers per walk and key."""

    coins: np.ndarray
    samples: np.ndarray
    multipliers: np.ndarray

    @staticmethod
    def draw(rng: np.random.Generator, num_walks: int, width: int) -> RandomWalks:
        """Draw random walks, which average two steps per symbol. Each key's samples are stratified over the steps."""
        num_steps = 2 * width
        shape = (num_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        samples = (
            (np.arange(_SAMPLES_PER_KEY) + rng.random(shape))
            * num_steps
            / _SAMPLES_PER_KEY
        )
        return RandomWalks(
            _random_odd_integers(rng, (num_walks, num_steps)),
            samples.astype(int),
            _random_odd_integers(rng, shape),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, indexed by step, walk and window. A walk stops advancing at the padding."""
        num_walks, num_steps = self.coins.shape
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(np.arange(len(padded)) * padded.shape[1], (num_walks, 1))
        embeddings = np.empty((num_steps, *positions.shape), np.uint64)
        for step in range(num_steps):
            embeddings[step] = padded.take(positions)
            positions += (embeddings[step] * self.coins[:, step, None]).view(
                np.int64
            ) < 0
        return embeddings

    def keys(
        self, texts: Sequences, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the LSH keys of the windows at ``starts``, one column per window, in chunks to bound memory use."""
        num_walks, num_steps = self.coins.shape
        chunk_size = max(_MAX_CELLS_PER_CHUNK // self.coins.size, 1)
        for chunk_start in range(0, len(starts), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            embeddings = self.embed(
                texts.windows(
                    starts[chunk], num_steps // 2, texts.owners(starts[chunk])
                )
            )
            sampled = embeddings[self.samples, np.arange(num_walks)[:, None, None]]
            sampled *= self.multipliers[..., None]
            yield chunk, sampled.sum(axis=2).reshape(num_walks * _KEYS_PER_WALK, -1)


class LengthBand(NamedTuple):
    """LSH parameters for passages of ``width`` to ``longest`` words, keyed by their first and last ``width`` words."""

    width: int
    longest: int
    most_edits: int
    walks: RandomWalks


def max_allowed_edits(num_words: int, max_edit_share: float) -> int:
    return int(num_words * max_edit_share + 1e-9)


def build_length_bands(
    lengths: Iterable[int], max_edit_share: float, recall: float, seed: int
) -> list[LengthBand]:
    """Return the calibrated bands that cover the given passage lengths."""
    bounds = {
        (low, high - 1)
        for length in lengths
        for low, high in pairwise(_BAND_EDGES)
        if low <= length < high
    }
    return [
        _calibrate_band(
            low, high, max_allowed_edits(high, max_edit_share), recall, seed
        )
        for low, high in sorted(bounds)
    ]


@cache
def _calibrate_band(
    width: int, longest: int, edits: int, recall: float, seed: int
) -> LengthBand:
    """Add walks until they reach ``recall`` on synthetic passages across the band, each with ``edits`` edits."""
    rng = np.random.default_rng([seed, width])
    num_trials = round(5 / (1 - recall))
    shifts = np.arange(-2, 3)
    originals = [
        _random_odd_integers(rng, size)
        for size in rng.integers(max(width, edits + 1), longest + 1, num_trials)
    ]
    margin = edits + len(shifts)
    padded = [
        np.insert(
            _random_odd_integers(rng, 2 * margin),
            margin,
            _apply_random_edits(original, edits, rng),
        )
        for original in originals
    ]
    passages, texts = (
        Sequences(np.concatenate(arrays), sizes_to_offsets([*map(len, arrays)]))
        for arrays in (originals, padded)
    )
    index_starts = np.column_stack(
        [passages.offsets[:-1], passages.offsets[1:] - width]
    )
    probe_starts = np.column_stack(
        [texts.offsets[:-1] + margin, texts.offsets[1:] - margin - width]
    )

    walk_batches, missed = [], np.arange(num_trials)
    # The sample is small, so allow only a fifth of the permitted misses to be reasonably confident of the recall.
    while len(missed) > 1:
        walk_batches.append(
            RandomWalks.draw(rng, max(_WALKS_PER_TRIAL, len(walk_batches) // 4), width)
        )
        index_keys, probe_keys = (
            np.hstack(
                [keys for _, keys in walk_batches[-1].keys(source, starts.ravel())]
            ).reshape(-1, *starts.shape)
            for source, starts in (
                (passages, index_starts[missed, :, None]),
                (texts, probe_starts[missed, :, None] + shifts),
            )
        )
        missed = missed[~(index_keys == probe_keys).any(axis=(0, 2, 3))]
    return LengthBand(
        width, longest, edits, RandomWalks(*map(np.concatenate, zip(*walk_batches)))
    )


def _random_odd_integers(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    symbols: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Delete, substitute or insert a symbol at each of ``edits`` random positions."""
    positions = rng.choice(len(symbols), edits, replace=False)
    repeats = np.ones(len(symbols), int)
    repeats[positions] = rng.integers(3, size=edits)
    edited = np.repeat(symbols, repeats)
    new_symbol_positions = positions[repeats[positions] > 0]
    edited[sizes_to_offsets(repeats)[new_symbol_positions]] = _random_odd_integers(
        rng, len(new_symbol_positions)
    )
    return edited
