"""Word hashing over whole texts, vectorised with numpy.

A word is a run of characters other than ASCII white space (``\\x20`` and
``\\x09`` to ``\\x0D``); only A-Z are lower-cased.  Words, and windows of words,
become 64-bit numbers that depend on the text alone, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_MASK = (1 << 64) - 1


def constants(count: int, start: int) -> np.ndarray:
    """``count`` fixed odd 64-bit numbers (splitmix64 of a counter)."""
    out = []
    for i in range(start, start + count):
        z = (i * 0x9E3779B97F4A7C15) & _MASK
        z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
        out.append((z ^ (z >> 31)) | 1)
    return np.array(out, dtype=np.uint64)


_BYTE_VALUE = constants(256, 1)
_BYTE_VALUE[[32, 9, 10, 11, 12, 13]] = 0
_PLACE = constants(1024, 1000)
_BASE = int(constants(1, 5000)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; longer texts are worked through in pieces that end between words.
_PIECE = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result, in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_table(base: int, count: int) -> np.ndarray:
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, _PIECE), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def text_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the bounds of each text's words among them."""
    raws = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join(raws) + b" ", dtype=np.uint8)
    word = _BYTE_VALUE[data] != 0
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        k = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, side="right")))
        first, places = starts[i], starts[i:k] - starts[i]
        values = _BYTE_VALUE[data[first:ends[k - 1]]]
        values *= _power_table(_BASE, len(values))[:len(values)]
        hashes[i:k] = np.add.reduceat(values, places) * _power_table(_INVERSE, len(values))[places]
        i = k
    hashes += (ends - starts).astype(np.uint64)
    offsets = np.cumsum([0] + [len(r) + 1 for r in raws])
    return mix(hashes), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash of the words at ``offsets`` from every position at which all of them exist."""
    offsets = list(offsets)
    count = max(0, len(words) - max(offsets))
    total = np.full(count, len(offsets), dtype=np.uint64)
    for i, offset in enumerate(offsets):
        total += words[offset:offset + count] * _PLACE[i]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its windows of ``width`` words.

    A text with fewer words is one shingle, a text without words has none.
    """
    words, bounds = text_words(texts)
    windows = window_hashes(words, range(width))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(windows[a:b - width + 1])
        elif b > a:
            yield window_hashes(words[a:b], range(b - a))
        else:
            yield words[:0]


def slices(texts: list, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
