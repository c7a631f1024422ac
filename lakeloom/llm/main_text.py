"""The main text of web pages, chosen block by block by a recurrent labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads the hashed tag
path and words of each block, so every decision sees the whole page.  It learns
from made-up layouts, where the main text is known, and then labels all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.page_blocks import INPUTS, block_inputs, read_blocks
from lakeloom.llm.practice_pages import MARK, practice_page

HIDDEN = 16
#: Block steps that are labelled in one piece.
PIECE_BLOCKS = 16_384


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs, one from each end of the page, and a logistic output."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = [w for _ in range(2) for w in (draw(INPUTS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN))] + [draw(2 * HIDDEN)]

    @staticmethod
    def _read(x: np.ndarray, inside: np.ndarray, wx: np.ndarray, wh: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden states (time x pages x HIDDEN); pages shorter than the longest stop early."""
        drive = x @ wx
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = drive[t] + h @ wh
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, on = c, inside[t][:, None]
            c = (f * c + i * g) * on
            tanh_c = np.tanh(c)
            if steps is not None:
                steps.append((h, before, i, f, o, g, tanh_c, on))
            h = states[t] = o * tanh_c * on
        return states

    def _both(self, x: np.ndarray, inside: np.ndarray, steps: tuple = (None, None)) -> np.ndarray:
        ahead = self._read(x, inside, *self.weights[:2], steps[0])
        back = self._read(x[::-1], inside[::-1], *self.weights[2:4], steps[1])[::-1]
        return np.concatenate([ahead, back], axis=2)

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page of block inputs, the chance of each block to be main text."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            count = max(1, min(len(order), PIECE_BLOCKS // len(pages[order[-1]])))
            part, order = order[-count:], order[:-count]
            x, inside = _padded([pages[i] for i in part])
            chance = _sigmoid(self._both(x, inside) @ self.weights[4])
            for n, i in enumerate(part):
                out[i] = chance[: len(pages[i]), n]
        return out

    def learn(self, pages: list[np.ndarray], truth: list[np.ndarray], epochs: int = 12, rate: float = 0.01, batch: int = 50, seed: int = 0) -> None:
        """Back-propagation through time with the Adam step rule."""
        random, step = np.random.default_rng(seed), 0
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                x, inside = _padded([pages[i] for i in part])
                y = _padded([truth[i][:, None] for i in part])[0][:, :, 0]
                step += 1
                for n, slope in enumerate(self._slopes(x, inside, y)):
                    mean, square = moments[n]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[n] = self.weights[n] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, x: np.ndarray, inside: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        steps: tuple[list, list] = ([], [])
        states = self._both(x, inside, steps)
        error = (_sigmoid(states @ self.weights[4]) - y) * inside / inside.sum()
        slopes = []
        for side in range(2):
            inputs = x if side == 0 else x[::-1]
            part = (error if side == 0 else error[::-1])[:, :, None] * self.weights[4][side * HIDDEN : (side + 1) * HIDDEN]
            wh = self.weights[2 * side + 1]
            dh, dc, dwh = np.zeros_like(part[0]), np.zeros_like(part[0]), np.zeros_like(wh)
            dz = np.empty((len(x), x.shape[1], 4 * HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1):
                h, before, i, f, o, g, tanh_c, on = steps[side][t]
                dh = (dh + part[t]) * on
                dc = (dc + dh * o * (1 - tanh_c**2)) * on
                dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                dwh += h.T @ dz[t]
                dh, dc = dz[t] @ wh.T, dc * f
            slopes += [np.einsum("tpi,tpz->iz", inputs, dz, optimize=True), dwh]
        return [*slopes, np.einsum("tph,tp->h", states, error)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    inside = np.zeros(x.shape[:2], np.float32)
    for n, page in enumerate(pages):
        x[: len(page), n], inside[: len(page), n] = page, 1
    return x, inside


def practice(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Block inputs and labels of made-up pages."""
    random, inputs, truth = Random(seed), [], []
    for _ in range(count):
        blocks = read_blocks(practice_page(random))
        truth.append(np.array([MARK in block.text for block in blocks], np.float32))
        for block in blocks:
            block.text = block.text.replace(MARK, "") or "-"
        inputs.append(block_inputs(blocks))
    return inputs, truth


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 600, seed: int = 0) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages; the same in every run."""
    labeller = BlockLabeller(seed)
    labeller.learn(*practice(pages, seed))
    return labeller


def main_text(spark: SparkSession, html: str | Column, labeller: BlockLabeller | None = None) -> Column:
    """The main text of an HTML column: its blocks in page order, one on each line.

    References are decoded, white space inside a block is one space, and nothing
    is cut.  Null and empty pages, and pages without main text, give an empty text.
    """
    model = spark.sparkContext.broadcast(labeller or trained_labeller())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts: list[str] = []
            for i in range(0, len(pages), 512):
                blocks = [read_blocks(page.as_py() or "") for page in pages[i : i + 512]]
                inputs = block_inputs([block for page in blocks for block in page])
                ends = np.cumsum([len(page) for page in blocks])
                chances = model.value.chances(np.split(inputs, ends[:-1]))
                texts += ["\n".join(b.text for b, x in zip(page, chance, strict=True) if x >= 0.5) for page, chance in zip(blocks, chances, strict=True)]
            yield pa.array(texts, pa.string())

    return extract(html)
