"""Similarity sketches for sets of hashed shingles, and similar-pair search within a single task.

A batch of sets is represented by a flat ``shingles`` array and the ``sizes`` of the sets in it.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditframe.llm.chunks import GOLDEN_GAMMA, Words, lengths_to_offsets, mixed

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_PARITY_BITS_PER_SHINGLE = 3


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed shingles and set sizes of the texts, after ASCII lowercasing."""
    return Words.of(pc.ascii_lower(texts)).shingle_sets(width)


def split_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split the flat shingle array into one array per set."""
    return [
        shingles[start:end]
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]


def compute_similarity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a similarity sketch for each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each round assigns every shingle to one bin, with a value greater than any from earlier rounds,
    and each bin keeps its minimum. A sketch is complete once all its bins are filled, which takes a
    single round for a large set. The first ``n_bins`` rounds pick bins by hash; the rest visit the
    bins in order, which guarantees that all are filled. The probability that two sketches match in
    a bin equals the Jaccard similarity of their sets.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    active, next_check = np.flatnonzero(sizes), 0
    for round_idx in range(2 * n_bins):
        if not len(active):
            break
        hashes = mixed(shingles + np.uint64(GOLDEN_GAMMA * (round_idx + 1) % 2**64))
        bin_ids = (
            (hashes >> _VALUE_BITS).astype(np.int64) % n_bins
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(
            sketches.ravel(),
            np.repeat(active * n_bins, sizes[active]) + bin_ids,
            values,
        )
        # Extra rounds cannot change a complete sketch, so back off the checks to save scanning wide ones.
        if round_idx >= next_check:
            next_check = round_idx * 1.25
            unfilled = sketches[active].max(axis=1) == _EMPTY_BIN
            shingles = shingles[np.repeat(unfilled, sizes[active])]
            active = active[unfilled]
    return sketches


def compute_band_hashes(
    shingles: np.ndarray, sizes: np.ndarray, n_bands: int, band_width: int
) -> np.ndarray:
    """Return a row of ``n_bands`` LSH band hashes per set, each over ``band_width`` sketch bins."""
    sketches = compute_similarity_sketches(shingles, sizes, n_bands * band_width)
    hashes = np.arange(n_bands, dtype=np.uint64)
    for offset in range(band_width):
        hashes = mixed(hashes) + sketches[:, offset::band_width]
    return hashes.view(np.int64)


def compute_parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a bitmap per set, as a column of 64-bit words, in which each shingle flips one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two sketches is a lower
    bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    n_words = ceil(_PARITY_BITS_PER_SHINGLE * sizes.mean() / 64)
    sketches = np.zeros((n_words, len(sizes)), np.uint64)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    flat_indices = (shingles % n_words).astype(np.int64) * len(sizes) + set_indices
    np.bitwise_xor.at(sketches.ravel(), flat_indices, np.uint64(1) << (shingles >> 58))
    return sketches


def find_spanning_edges(
    sets: list[np.ndarray],
    groups: np.ndarray,
    threshold: Fraction,
    sides: np.ndarray | None = None,
) -> dict:
    """Find a spanning forest of the ``groups`` whose sets meet the Jaccard ``threshold``.

    The traversal expands from one group at a time and compares against unvisited sets only. Pairs
    that pass the parity sketch filter are verified exactly. Returns the groups at the edges'
    endpoints as ``ones`` and ``others``, and the number of pairs ``screened`` and ``verified``.
    If ``sides`` is given, only sets on different sides are compared.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(distance, total_size):
        return distance * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    sizes = np.array([len(shingle_set) for shingle_set in sets])
    parities = compute_parity_sketches(np.concatenate(sets), sizes)
    result = {"ones": [], "others": [], "screened": 0, "verified": 0}
    unvisited, frontier = np.arange(len(sets)), []
    while len(unvisited):
        reached = set() if frontier else {groups[unvisited[0]]}
        if frontier:
            current = frontier.pop()
            candidates = (
                unvisited
                if sides is None
                else unvisited[sides[unvisited] != sides[current]]
            )
            hamming = np.bitwise_count(
                parities.take(candidates, axis=1) ^ parities[:, [current]]
            )
            result["screened"] += len(candidates)
            for other in candidates[
                meets_threshold(hamming.sum(axis=0), sizes[candidates] + sizes[current])
            ]:
                if groups[other] not in reached:
                    result["verified"] += 1
                    distance = len(
                        np.setxor1d(sets[current], sets[other], assume_unique=True)
                    )
                    if meets_threshold(distance, sizes[current] + sizes[other]):
                        reached.add(groups[other])
            result["ones"] += [groups[current]] * len(reached)
            result["others"] += reached
        if reached:
            is_reached = np.isin(groups[unvisited], list(reached), kind="sort")
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]
    return result
