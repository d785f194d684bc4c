"""Word shingling: each text becomes a sorted set of 64-bit shingle hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.words import Words, offsets_to_segment_ids, splitmix64


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text with no words yields
    an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    offsets = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[
        np.arange(words.bounds[-1]) + width * offsets_to_segment_ids(words.bounds)
    ] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[step : step - width]
    shingles = splitmix64(rolling_hashes).view(np.int64)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        n_words = stop - start - width
        text_shingles = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        duplicates = np.flatnonzero(text_shingles[1:] == text_shingles[:-1])
        sets.append(
            np.delete(text_shingles, duplicates) if len(duplicates) else text_shingles
        )
    return sets
