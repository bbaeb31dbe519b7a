"""b-bit MinHash signatures, and bucket keys that guarantee a collision for any pair within a Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from kerbside.llm.words import mix64


@dataclass(frozen=True)
class SignatureScheme:
    """A signature layout of `n_chunks` chunks of `chunk_size` symbols, each symbol the low `bits` of one MinHash.

    By the pigeonhole principle, signatures that differ in at most `max_distance` symbols have a chunk with at most
    `chunk_errors` mismatches. A *probe* is a chunk with one combination of that many symbols omitted, so such
    signatures are guaranteed to match on at least one probe (Norouzi et al., "Fast search in Hamming space with
    multi-index hashing", 2012).

    The defaults allow 63 mismatches in 160 symbols. Sets with Jaccard similarity 0.75 average 40 mismatches and exceed
    63 with probability 2e-5; at similarity 0.8 that probability is below 1e-8.
    """

    n_chunks: int = 32
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_size):
            raise ValueError(
                "a symbol has 1 to 16 bits, and a chunk more symbols than errors"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def probes(self) -> np.ndarray:
        """Symbol positions, with one row per probe."""
        chunks = np.arange(self.n_symbols).reshape(self.n_chunks, -1)
        return np.array(
            [
                probe
                for chunk in chunks
                for probe in combinations(chunk, len(chunk) - self.chunk_errors)
            ]
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature per set from concatenated shingle hashes and start `offsets`. No set may be empty."""
        seeds = mix64(
            np.arange(self.n_symbols, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.n_symbols, len(offsets)), np.uint32)
        for multiplier, increment, row in zip(
            seeds.astype(np.uint32) | 1, (seeds >> 32).astype(np.uint32), min_hashes
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, offsets, out=row)
        return (min_hashes.T & ((1 << self.bits) - 1)).astype("<u2", order="C")

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.n_symbols)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each probe of each signature to a bucket key. The key modulo the probe count is the probe index."""
        keys = np.zeros((len(signatures), len(self.probes)), np.uint64)
        for positions in self.probes.T:
            keys = keys * np.uint64(65537) + signatures[:, positions]
        hashes = (mix64(keys) >> (len(self.probes).bit_length() + 1)).view(np.int64)
        return hashes * len(self.probes) + np.arange(len(self.probes))

    def are_close(self, match_mask: np.ndarray) -> np.ndarray:
        """Return whether each signature pair is within `max_distance`, given its per-symbol match mask."""
        return (
            match_mask.sum(axis=-1, dtype=np.int16)
            >= self.n_symbols - self.max_distance
        )

    def first_shared_probe(self, match_mask: np.ndarray) -> np.ndarray:
        """Return the index of each close pair's first matching probe. The pair is processed only under that key."""
        return match_mask[:, self.probes].all(axis=2).argmax(axis=1)
