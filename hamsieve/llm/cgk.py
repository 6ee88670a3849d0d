"""Approximate word sequence matching using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step
emits the current word, then advances or stays according to a random bit for that step and word.
Walks over similar sequences diverge at an edit and later resynchronise, so a small edit distance
becomes a small Hamming distance. Each hash table samples a few steps of one walk, and a window
that matches an item's words at those steps is a candidate for that item.

Word IDs start at 1, and 0 represents any out-of-vocabulary word.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hamsieve.errors import ConfigError
from hamsieve.llm.batches import sizes_to_offsets, concat_ranges, splitmix64

SAMPLES_PER_TABLE = 3
MAX_TABLES = 2000

# Embedding distortion is quadratic in the number of edits, so longer items are split into equal
# parts. At least one part has no more than its proportional share of the edits.
MAX_PART_WORDS = 96


def cgk_walk(
    codes: np.ndarray, positions: np.ndarray, step_seeds: np.ndarray
) -> np.ndarray:
    """Advance the walks from `positions` by one step per seed and return their end positions."""
    positions = positions.copy()
    for step_seed in step_seeds:
        positions += (codes.take(positions, mode="clip") * step_seed) >> 31
    return positions


def _extend_signatures(signatures: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return signatures * 0x9E3779B97F4A7C15 + codes


@dataclass(frozen=True)
class _SignatureTable:
    """LSH table of the parts' words at one embedding's sampled steps, sorted by full signature."""

    legs: list[np.ndarray]
    first_words: np.ndarray
    prefixes: list[np.ndarray]
    first_sampled: np.ndarray

    def collisions(
        self, words: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first sampled position of each colliding window and of its matching part.

        A walk's remaining path depends only on its current position, so trying every position at
        the first sampled step covers all window starts. A walk is pruned as soon as its signature
        prefix is missing from the table.
        """
        starts = positions = np.flatnonzero(self.first_words.take(words))
        signatures = codes[positions].astype(np.uint64)
        for step_seeds, prefixes in zip(self.legs, self.prefixes):
            positions = cgk_walk(codes, positions, step_seeds)
            signatures = _extend_signatures(
                signatures, codes.take(positions, mode="clip")
            )
            matched = (
                prefixes.take(prefixes.searchsorted(signatures), mode="clip")
                == signatures
            )
            starts = starts[matched]
            positions = positions[matched]
            signatures = signatures[matched]
        bucket_starts = self.prefixes[-1].searchsorted(signatures)
        counts = self.prefixes[-1].searchsorted(signatures, "right") - bucket_starts
        return (
            np.repeat(starts, counts),
            self.first_sampled[concat_ranges(bucket_starts, counts)],
        )


class _SizeClassIndex:
    """Hash tables for parts of similar size, which also determines the search window size.

    Sequences are first filtered to the vocabulary of these parts. Dropping the same words from two
    sequences never increases their edit distance, and leaves only a fraction of the corpus to walk.
    """

    def __init__(
        self, item_words: np.ndarray, parts: list[np.ndarray], is_embedded: np.ndarray
    ):
        self.parts = [item_words[part] for part in parts]
        self.positions = np.concatenate(
            [part[is_embedded[item_words[part]]] for part in parts]
        )
        self.bounds = sizes_to_offsets(
            [is_embedded[words].sum() for words in self.parts]
        )
        self.words = item_words[self.positions]
        self.alphabet = np.bincount(self.words, minlength=len(is_embedded)) > 0
        self.codes = splitmix64(np.arange(len(is_embedded))).astype(np.uint32)
        self.tables: list[_SignatureTable] = []

    def candidates(
        self, words: np.ndarray, tables: Sequence[_SignatureTable]
    ) -> np.ndarray:
        """Return candidate pairs as two rows: positions in `words` and positions in the items."""
        vocab_positions = np.flatnonzero(self.alphabet.take(words))
        filtered = words[vocab_positions].astype(np.intp)
        codes = self.codes[filtered]
        text_pos, part_pos = np.hstack(
            [table.collisions(filtered, codes) for table in tables]
        )
        return np.stack([vocab_positions[text_pos], self.positions[part_pos]])

    def add_table(self, rng: np.random.Generator) -> np.ndarray:
        """Sample a random embedding into a new table and return a mask of the parts it indexes.

        A part is indexed only if all samples fall on distinct positions within it. No table is
        added if no part qualifies.
        """
        walk_length = 2 * np.diff(self.bounds).min()
        step_seeds = rng.integers(1 << 32, size=walk_length, dtype=np.uint32) | 1
        steps = np.sort(rng.choice(walk_length, SAMPLES_PER_TABLE, replace=False))
        segments = [step_seeds[start:end] for start, end in pairwise(steps)]
        codes = self.codes[self.words]
        samples = [cgk_walk(codes, self.bounds[:-1], step_seeds[: steps[0]])]
        for segment in segments:
            samples.append(cgk_walk(codes, samples[-1], segment))
        indexed = (np.diff([*samples, self.bounds[1:]], axis=0) > 0).all(axis=0)
        if indexed.any():
            first, *rest = np.array(samples)[:, indexed]
            prefixes = [codes[first].astype(np.uint64)]
            for positions in rest:
                prefixes.append(_extend_signatures(prefixes[-1], codes[positions]))
            first_words = np.bincount(self.words[first], minlength=len(self.codes)) > 0
            sorted_prefixes = [np.sort(prefix) for prefix in prefixes[1:]]
            self.tables.append(
                _SignatureTable(
                    segments,
                    first_words,
                    sorted_prefixes,
                    first[prefixes[-1].argsort()],
                )
            )
        return indexed

    def reach(self, recall: float, edit_share: float, rng: np.random.Generator) -> None:
        """Add tables until all parts are indexed and `recall` is met on maximally edited copies."""
        part_ids = rng.integers(len(self.parts), size=math.ceil(25 / (1 - recall)))
        copies = [
            apply_random_edits(self.parts[part_id], edit_share, rng)
            for part_id in part_ids
        ]
        words = np.concatenate(copies)
        copy_ends = np.cumsum([len(copy) for copy in copies])
        part_ends = self.positions[self.bounds[1:] - 1]
        indexed = np.zeros(len(self.parts), bool)
        found = np.zeros(len(copies), bool)
        for _ in range(MAX_TABLES):
            if (in_new_table := self.add_table(rng)).any():
                indexed |= in_new_table
                text_pos, item_pos = self.candidates(words, self.tables[-1:])
                copy = copy_ends.searchsorted(text_pos, "right")
                found[copy[part_ids[copy] == part_ends.searchsorted(item_pos)]] = True
            # Target half the allowed miss rate to leave a margin for sampling error.
            if indexed.all() and 1 - found.mean() <= (1 - recall) / 2:
                return
        raise ConfigError(
            f"recall {recall} is out of reach at an edit share of {edit_share}"
        )


def apply_random_edits(
    words: np.ndarray, edit_share: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with as many random edits (insert, delete, substitute) as `edit_share` allows."""
    edited = words.tolist()
    for _ in range(int(edit_share * len(words))):
        pos = rng.integers(len(edited))
        new_word = words[rng.integers(len(words))]
        edited[pos : pos + 1] = ([], [new_word], [new_word, edited[pos]])[
            rng.integers(3)
        ]
    return np.array(edited)


class WindowIndex:
    """LSH index over items, given as a flat array of words and the offset of each item.

    An exact copy of an item always collides. A copy with the full `edit_share` of random edits
    collides with probability at least `recall`, as measured on simulated copies.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        edit_share: float,
        recall: float,
        seed: int,
    ):
        word_counts = np.bincount(words)
        self.last_word = len(word_counts) - 1
        is_rare = word_counts < max(8, len(words) / 1000)
        parts_by_class = defaultdict(list)
        for start, end in pairwise(offsets):
            n_parts = math.ceil((end - start) / MAX_PART_WORDS)
            for part in np.array_split(np.arange(start, end), n_parts):
                # Frequent words cause many collisions, so embed them only if rare words are too few.
                n_rare = is_rare[words[part]].sum()
                rare_only = n_rare >= max(2 * SAMPLES_PER_TABLE, len(part) / 3)
                parts_by_class[
                    rare_only, int(math.log(n_rare if rare_only else len(part), 1.5))
                ].append(part)

        rng = np.random.default_rng(seed)
        self.classes = [
            _SizeClassIndex(words, parts, is_rare | (not rare_only))
            for (rare_only, _), parts in parts_by_class.items()
        ]
        for size_class in self.classes:
            size_class.reach(recall, edit_share, rng)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Return candidate pairs as two rows: positions in `words` and positions in the items."""
        words = np.where(words <= self.last_word, words, 0)
        return np.hstack(
            [index.candidates(words, index.tables) for index in self.classes]
        )


class ExactIndex:
    """Index of prefix signatures for items that are too short to embed.

    An exact copy of an item always collides. Approximate matching is not supported.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self.codes = splitmix64(np.arange(words.max() + 1))
        starts, sizes = offsets[:-1], np.diff(offsets)
        self.first_words = np.bincount(words[starts], minlength=len(self.codes)) > 0
        self.steps = []
        signatures = np.zeros(len(starts), np.uint64)
        for step in range(sizes.max()):
            active = sizes > step
            starts, sizes = starts[active], sizes[active]
            signatures = _extend_signatures(
                signatures[active], self.codes[words[starts + step]]
            )
            order = signatures.argsort()
            completed = order[sizes[order] == step + 1]
            self.steps.append(
                (signatures[order], signatures[completed], starts[completed])
            )

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Return candidate pairs as two rows: positions in `words` and positions in the items."""
        positions = np.flatnonzero(self.first_words.take(words))
        signatures = np.zeros(len(positions), np.uint64)
        pairs = []
        for step, (prefixes, full_signatures, starts) in enumerate(self.steps):
            signatures = _extend_signatures(
                signatures, self.codes[words.take(positions + step, mode="clip")]
            )
            matched = (
                prefixes.take(prefixes.searchsorted(signatures), mode="clip")
                == signatures
            )
            positions = positions[matched]
            signatures = signatures[matched]
            bucket_starts = full_signatures.searchsorted(signatures)
            counts = full_signatures.searchsorted(signatures, "right") - bucket_starts
            pairs.append(
                [
                    np.repeat(positions, counts),
                    starts[concat_ranges(bucket_starts, counts)],
                ]
            )
        return np.hstack(pairs)
