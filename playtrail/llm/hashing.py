"""64-bit hashes of words and word n-grams, as NumPy arrays."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 that maps similar inputs to uncorrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: list[bytes], n: int) -> np.ndarray:
    """Return the hash of every n-gram of ``n`` consecutive words, in order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_ngrams = max(len(words) - n + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes
