"""DartMinHash signatures of documents as weighted sets of word shingles.

A document weighs each run of five words by how often it occurs. Darts, placed by hashing,
fall on every element over time at a rate in proportion to its weight; each dart belongs to
one coordinate of the signature, which keeps its earliest dart. Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity. Only about
K log K darts are thrown per document, however long it is.
"""

from __future__ import annotations

import numpy as np

from thermolake.llm.flat_text import LOWER_VALUES, WHITE_SPACE, find_words, mix, ordinals, prefix_hashes, separators, span_hashes

SHINGLE_WORDS = 5


def shingle_units(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block, by text, and where each text's begin.

    The second, third... occurrence of a shingle in a text has a hash of its own, so the
    plain sets of these units have the weighted similarity of the texts. Texts of fewer
    words are one shingle; texts without words have none.
    """
    starts, ends, first = find_words(data, offsets, separators(WHITE_SPACE))
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    words = np.concatenate([span_hashes(prefix_hashes(data, LOWER_VALUES), starts, ends), np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(n)), n)
    at = first[:-1][text] + ordinals(n)
    hashes = np.zeros(len(at), np.uint64)
    last = first[1:][text]
    for k in range(size):
        hashes = mix(hashes + np.where(at + k < last, words[at + k], np.uint64(k)) + np.uint64(0x9E3779B97F4A7C15))
    # Sorted within each text, equal shingles are neighbours and can be numbered.
    bits = np.uint64(16)  # enough for the texts of a block
    hashes = np.sort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)) << bits
    begin = np.concatenate([[0], np.cumsum(n)])
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][n > 0]] = True
    copies = ordinals(np.diff(np.append(np.flatnonzero(new), len(hashes))))
    return mix(hashes + copies.astype(np.uint64)), begin


def dart_signatures(units: np.ndarray, begin: np.ndarray, k: int) -> np.ndarray:
    """One row of `k` 32-bit values for each text; texts without units get zeros."""
    n = np.diff(begin)
    best = np.full((len(n), k), np.iinfo(np.uint64).max, np.uint64)
    open_texts, horizon = n > 0, k * (np.log(k) + 3) / np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    while open_texts.any():
        use = np.flatnonzero(open_texts[text])
        element, owner, time = units[use], text[use], np.zeros(len(use))
        while len(element):
            # The next dart of each element comes after an exponentially distributed time.
            element = mix(element + np.uint64(0xD1B54A32D192ED03))
            chance = ((element >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            time = time - np.log(chance)
            soon = np.flatnonzero(time < horizon[owner])
            element, owner, time = element[soon], owner[soon], time[soon]
            dart = mix(~element)
            coordinate = ((dart >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
            early = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best.reshape(-1), owner * k + coordinate.astype(np.int64), early | (dart & np.uint64(0xFFFFFFFF)))
        # A coordinate without a dart yet: throw on, twice as long.
        open_texts = open_texts & (best == np.iinfo(np.uint64).max).any(1)
        horizon = horizon * 2
    best[n == 0] = 0
    return best.astype(np.uint32)
