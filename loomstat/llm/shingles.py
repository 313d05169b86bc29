"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from loomstat.llm.arrow_text import mix, word_hashes


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of every text, and the n + 1 offsets of the sets.

    A text of fewer words has its whole word sequence as its only shingle; one without words
    has an empty set. Within a set the hashes ascend.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    step = np.uint64(0xD6E8FEB86659FD93)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled * step + words[k : k + len(rolled)])
    sets = []
    for start, n in zip(at[:-1].tolist(), counts.tolist()):
        if n >= width:
            own = np.sort(rolled[start : start + n - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            short = np.uint64(n)
            with np.errstate(over="ignore"):
                for w in words[start : start + n]:
                    short = mix(np.array([short * step + w]))[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.empty(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])
