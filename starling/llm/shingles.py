"""Word-shingle sets of texts as sorted 64-bit hashes, computed with numpy.

Words are runs of characters other than space and the control characters tab to
carriage return; only the letters A-Z are lower-cased. A text shorter than one
shingle forms a single shingle of all its words, and a text without words has
the empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of each."""
    if "up" not in _powers or len(_powers["up"]) < length:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def _block_sets(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(block) + b" ", np.uint8)
    up, down = _power_tables(len(data) + 1)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([0, *(len(x) + 1 for x in block)])
    first = np.searchsorted(starts, bounds)
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        grams += mix(words[k : k + len(grams)], k + 1)
    grams = mix(grams)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for k in range(b - a):
                short = short + mix(words[a + k : a + k + 1], k + 1)
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; a null text counts as empty."""
    for block in _blocks(texts):
        yield from _block_sets(block, width)


def set_identity(hashes: np.ndarray) -> int:
    """A signed 64-bit identity of a whole set of hashes."""
    if not len(hashes):
        return 0
    total = np.array([np.bitwise_xor.reduce(mix(hashes, 11)), mix(hashes, 12).sum()])
    return int(mix(mix(total[:1], len(hashes)) + total[1:]).view(np.int64)[0])
