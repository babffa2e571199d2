"""A byte-level convolutional network that gives texts a probability, in numpy.

Learned filters of four bytes slide over the whole text. Their responses are
max-pooled over overlapping chunks of 256 bytes, each chunk becomes a few hidden
features, and the largest and mean features over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH, BLOCK = 4, 128  # bytes seen by a filter; a chunk is two neighbouring blocks
BATCH_BYTES = 1 << 16  # texts scored at once; longer texts pass the filters in slices of this size
STEP_TEXTS, STEP_BYTES = 32, 1 << 16  # a training step ends with the text that reaches either
LEAST_STEPS = 500


def _bytes(text: str | bytes | None) -> bytes:
    return text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")


class ByteNetwork:
    """Parameters of the network; ``fit`` trains them, ``score`` applies them."""

    def __init__(self, filters: int = 32, hidden: int = 16, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.filters = (draw.normal(size=(WIDTH, 256, filters)) * 0.5).astype(np.float32)
        self.mixing = (draw.normal(size=(filters, hidden)) / filters**0.5).astype(np.float32)
        self.shift = np.zeros(hidden, np.float32)
        self.output = (draw.normal(size=2 * hidden) * 0.1).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.filters, self.mixing, self.shift, self.output, self.bias]

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to every pair of bytes, so that a filter costs two look-ups."""
        f = self.filters
        return tuple((f[k][:, None] + f[k + 1][None]).reshape(65536, -1) for k in (0, 2))

    @staticmethod
    def _layout(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts laid end to end, each filled up to whole blocks; and their first blocks."""
        blocks = [max(1, -(-len(t) // BLOCK)) for t in texts]
        data = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks, strict=True)) + b"\0" * WIDTH
        return np.frombuffer(data, np.uint8).astype(np.int32), np.cumsum([0, *blocks[:-1]])

    @staticmethod
    def _responses(data: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        codes, n = data[:-1] * 256 + data[1:], len(data) - WIDTH
        return (pairs[0].take(codes[:n], 0) + pairs[1].take(codes[2 : n + 2], 0)).reshape(-1, BLOCK, pairs[0].shape[1])

    def _forward(self, texts: Sequence[bytes], pairs: tuple[np.ndarray, np.ndarray], training: bool = False) -> dict:
        data, first = self._layout(texts)
        cuts = range(0, len(data) - WIDTH, BATCH_BYTES)
        slices = (self._responses(data[a : a + BATCH_BYTES + WIDTH], pairs) for a in cuts)
        if training:
            block, peak = map(np.concatenate, zip(*((wide.max(1), wide.argmax(1)) for wide in slices), strict=True))
        else:
            block = np.concatenate([wide.max(1) for wide in slices])
        after = np.minimum(np.arange(1, len(block) + 1), len(block) - 1)
        after[np.append(first[1:], len(block)) - 1] = np.append(first[1:], len(block)) - 1  # a text's last chunk ends with it
        chunk = np.maximum(block, block[after])
        features = np.maximum(chunk @ self.mixing + self.shift, 0)
        counts = np.diff(np.append(first, len(block)))
        top = np.maximum.reduceat(features, first)
        mean = np.add.reduceat(features, first) / counts[:, None]
        logit = np.hstack([top, mean]) @ self.output + self.bias[0]
        return locals()

    def _gradients(self, run: dict, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the summed loss, given its derivative by each text's logit."""
        hidden = len(self.shift)
        top, mean, counts, features = run["top"], run["mean"], run["counts"], run["features"]
        d_output = np.hstack([top, mean]).T @ error
        owner = np.repeat(np.arange(len(counts)), counts)
        is_top = features == top[owner]
        is_top = is_top / np.maximum(np.add.reduceat(is_top, run["first"]), 1)[owner]
        back = error[:, None] * self.output[None]
        d_features = (back[owner, :hidden] * is_top + (back[:, hidden:] / counts[:, None])[owner]) * (features > 0)
        d_chunk = d_features @ self.mixing.T
        own = run["block"] >= run["block"][run["after"]]
        d_block = d_chunk * own
        np.add.at(d_block, run["after"], d_chunk * ~own)
        place = run["peak"] + np.arange(len(d_block))[:, None] * BLOCK
        d_filters = np.zeros_like(self.filters)
        column = np.broadcast_to(np.arange(self.filters.shape[2]), place.shape)
        for k in range(WIDTH):
            np.add.at(d_filters[k], (run["data"][place + k], column), d_block)
        return [d_filters, run["chunk"].T @ d_features, d_features.sum(0), d_output, np.array([error.sum()])]

    def fit(self, texts: Sequence[str | bytes | None], labels: Sequence[int], epochs: int = 12, rate: float = 0.01, seed: int = 3) -> None:
        """Adam on the log loss, both classes weighing the same; one class alone sets only the bias."""
        data, y = [_bytes(t) for t in texts], np.asarray(labels, np.float32)
        share = y.mean() if len(y) else 0.5
        if share in (0, 1) or not len(y):
            self.output[:] = 0
            self.bias[:] = {0: -3.0, 1: 3.0}.get(float(share), 0.0)
            return
        weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        draw, step = np.random.default_rng(seed), 0
        steps = max(len(data) / STEP_TEXTS, sum(map(len, data)) / STEP_BYTES)
        epochs = max(epochs, int(np.ceil(LEAST_STEPS / steps)))  # small samples are seen more often
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self._parameters()]
        for epoch in range(epochs):
            for pick in self._steps(draw.permutation(len(data)), data):
                step += 1
                run = self._forward([data[k] for k in pick], self._pairs(), training=True)
                error = (1 / (1 + np.exp(-run["logit"])) - y[pick]) * weight[pick] / len(pick)
                pace = rate * (1 - epoch / epochs) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                for p, g, (m, v) in zip(self._parameters(), self._gradients(run, error), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= pace * m / (np.sqrt(v) + 1e-8)

    @staticmethod
    def _steps(order: np.ndarray, data: list[bytes]) -> Iterator[np.ndarray]:
        start = size = 0
        for at, k in enumerate(order, 1):
            size += len(data[k])
            if at - start == STEP_TEXTS or size >= STEP_BYTES or at == len(order):
                yield order[start:at]
                start, size = at, 0

    def score(self, texts: Sequence[str | bytes | None]) -> Iterator[float]:
        """The probability of label 1 for each whole text, in order; null counts as empty."""
        pairs, batch, size = self._pairs(), [], 0
        for text in texts:
            data = _bytes(text)
            for piece in self._close(batch, size + len(data) > BATCH_BYTES):
                yield from self._probabilities(piece, pairs)
                size = 0
            batch.append(data)
            size += len(data)
        if batch:
            yield from self._probabilities(batch, pairs)

    @staticmethod
    def _close(batch: list[bytes], full: bool) -> Iterator[list[bytes]]:
        if batch and full:
            yield list(batch)
            batch.clear()

    def _probabilities(self, texts: list[bytes], pairs: tuple[np.ndarray, np.ndarray]) -> list[float]:
        logit = self._forward(texts, pairs)["logit"].astype(float)
        return (1 / (1 + np.exp(-np.clip(logit, -50, 50)))).tolist()
