"""Hashes of words and of word shingles, computed over whole columns of text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
SHINGLE = 5
#: Text is worked on in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers: the finishing steps of SplitMix64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit factors, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_PLACE = odd_numbers(1 << 12, 1)
_IN_SHINGLE = odd_numbers(SHINGLE + 1, 2)


def _hash_slice(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``data``; a word also ends at each of ``edges``."""
    word = ~_IS_GAP[data]
    starts_here = word.copy()
    starts_here[1:] &= ~word[:-1]
    starts_here[edges] = word[edges]
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sizes = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    factor = _PLACE[place & 4095]
    if sizes.max() > 4096:
        factor = factor * (2 * (place >> 12).astype(np.uint64) + np.uint64(1))
    letters = (_LOWER[data[starts[0] :]].astype(np.uint64) + np.uint64(1)) * word[starts[0] :]
    return starts, mix(np.add.reduceat(letters * factor, starts - starts[0]))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 texts laid end to end; text i is data[offsets[i]:offsets[i+1]].

    A to Z count as lower case.  Slices end at gaps, so no word is cut.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _IS_GAP[data[end]]:
            gaps = np.flatnonzero(_IS_GAP[data[end : end + SLICE_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + SLICE_BYTES, len(data))
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        s, h = _hash_slice(data[at:end], edges)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def _windows(words: np.ndarray) -> np.ndarray:
    """The hash of each run of SHINGLE words."""
    n = len(words) - SHINGLE + 1
    return mix(sum(words[k : k + n] * _IN_SHINGLE[k] for k in range(SHINGLE))) if n > 0 else words[:0]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of five words.

    A text with fewer words has all of them as its one shingle; one without words, or a missing one, has none.
    """
    texts = texts.cast(pa.large_string())
    done = 0
    while done < len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        upto = max(done + 1, int(np.searchsorted(offsets[: len(texts) + 1], offsets[done] + SLICE_BYTES, "right")) - 1)
        first, last = int(offsets[done]), int(offsets[upto])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
        own = offsets[done : upto + 1] - first
        starts, words = word_hashes(data, own)
        windows = _windows(words)
        places = np.searchsorted(starts, own)
        for a, b in zip(places[:-1].tolist(), places[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(windows[a : b - SHINGLE + 1])
            else:
                few = np.append(words[a:b], np.uint64(b - a)) * np.append(_IN_SHINGLE[: b - a], _IN_SHINGLE[SHINGLE])
                yield mix(few.sum(keepdims=True)) if b > a else words[:0]
        done = upto
