"""Learned binary quantisation of vectors, and multi-index hash tables for exact Hamming radius search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kerbside.llm.batches import sizes_to_offsets, concat_ranges

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes centred, rotated vectors as sign bits, split into substrings of `substring_bits` bits."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_substrings: int, substring_bits: int, seed: int = 1
    ) -> BinaryQuantizer:
        """Learn a rotation of the sample's principal components that minimises quantisation error.

        Uses iterative quantisation (Gong and Lazebnik, 2011). If the code has more bits than the vectors have
        dimensions, several rotations with different random initialisations are concatenated.
        """
        n_bits = n_substrings * substring_bits
        rng = np.random.default_rng(seed)
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_bits:]
        reduced, rotations = centred @ components, []
        while len(rotations) * components.shape[1] < n_bits:
            rotation = np.linalg.qr(
                rng.standard_normal((components.shape[1], components.shape[1]))
            ).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(
                    reduced.T @ np.sign(reduced @ rotation) + 1e-9 * rotation
                )
                rotation = u @ vt
            rotations.append(components @ rotation)
        return cls(centre, np.hstack(rotations)[:, :n_bits], substring_bits)

    @property
    def n_bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed substrings."""
        signs = (vectors - self.centre) @ self.projection > 0
        bits = signs.reshape(
            len(vectors), self.n_bits // self.substring_bits, self.substring_bits
        )
        return (bits @ (1 << np.arange(self.substring_bits))).astype(np.int32)


def hamming_distance(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query_code).sum(axis=1, dtype=np.int32)


class MultiIndexHashTables:
    """One hash table per substring position, mapping each substring value to the codes that contain it.

    If two codes of m substrings differ in at most m * q + a bits, then one of the first a + 1 substrings differs in
    at most q bits, or one of the others in fewer. Probing those buckets therefore finds every code within the radius
    (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).
    """

    def __init__(self, codes: np.ndarray, substring_bits: int, radius: int):
        self._codes, self._radius = codes, radius
        n_tables = codes.shape[1]
        self._table_starts = np.arange(n_tables) << substring_bits
        buckets = (codes + self._table_starts).ravel()
        self._sizes = np.bincount(buckets, minlength=n_tables << substring_bits)
        self._offsets = sizes_to_offsets(self._sizes)
        self._entries = np.argsort(buckets, kind="stable") // n_tables

        base_radius, remainder = divmod(radius, n_tables)
        probe_radii = np.where(
            np.arange(n_tables) <= remainder, base_radius, base_radius - 1
        )
        self._tables, self._flips = np.nonzero(
            np.bitwise_count(np.arange(1 << substring_bits)) <= probe_radii[:, None]
        )

    def within_radius(self, query_code: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within the Hamming radius of `query_code`."""
        buckets = (query_code + self._table_starts)[self._tables] ^ self._flips
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._entries[concat_ranges(self._offsets[buckets], self._sizes[buckets])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distance(self._codes[candidates], query_code) <= self._radius
        ]
