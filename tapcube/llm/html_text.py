"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  Each block is described by hashed names
of the elements around it, hashed words and a few measures of its text; a
bidirectional long short-term memory reads the sequence both ways, so every
block is judged with the whole page in view.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.html_blocks import Block, blocks
from tapcube.llm.html_samples import MARK, sample_pages
from tapcube.llm.recurrent import Adam
from tapcube.llm.tables import table
from tapcube.llm.words import spaced_words, word_hashes

PATH_NAMES, WORD_NAMES = 1 << 12, 1 << 15
PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 24, 8, 8, 24
SAMPLE_PAGES = 1600
EPOCHS = 8

_paths: dict[tuple[str, ...], np.ndarray] = {}


def _path_names(path: tuple[str, ...]) -> np.ndarray:
    """Hashed element, class and id names; those of the nearest elements also by distance."""
    known = _paths.get(path)
    if known is None:
        names = []
        for distance, element in enumerate(path):
            tag, *given = re.findall(r"[a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", element).lower())
            names += [f"<{tag}", *given] + [f"{distance}<{tag}"] * (distance < 2)
        known = np.array([zlib.crc32(n.encode()) % PATH_NAMES for n in names or ["none"]])
        if len(_paths) > 50_000:
            _paths.clear()
        _paths[path] = known
    return known


def _means(table_: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean row of ``table_`` over each consecutive run of ``ids``; zeros for empty runs."""
    sums = np.vstack([np.zeros((1, table_.shape[1])), np.cumsum(table_[ids], axis=0, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return ((sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)[:, None]).astype(np.float32)


class _Described:
    """The blocks of one page as arrays."""

    def __init__(self, page: list[Block]):
        paths = [_path_names(b.path) for b in page]
        spaced = [spaced_words(b.text) for b in page]
        self.path_ids, self.path_lengths = np.concatenate(paths), np.array(list(map(len, paths)))
        joined = b"".join(spaced)
        self.word_ids = (word_hashes(joined) % np.uint64(WORD_NAMES)).astype(np.int64) if joined else np.zeros(0, np.int64)
        self.word_lengths = np.array([s.count(b" ") for s in spaced])
        length = np.array([len(b.text) for b in page], np.float32)
        stops = np.array([b.text.count(".") + b.text.count(",") for b in page], np.float32)
        self.measures = np.stack([
            np.log1p(length) / 5, np.log1p(self.word_lengths) / 4, np.array([b.linked for b in page]) / length,
            np.minimum(1, 5 * stops / np.maximum(1, self.word_lengths)), np.array([b.text[-1] in ".!?:\"”»" for b in page]),
            length / length.max(), np.linspace(0, 1, len(page)), np.full(len(page), np.log1p(len(page)) / 5),
        ], axis=1).astype(np.float32)


class BlockLabeller:
    """Gives every block of a page the log odds of being main text."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        size = PATH_SIZE + WORD_SIZE + MEASURES
        # names and words start at zero, so those that training never meets say nothing
        self.p = {"paths": np.zeros((PATH_NAMES, PATH_SIZE), np.float32), "words": np.zeros((WORD_NAMES, WORD_SIZE), np.float32), "out": draw(2 * HIDDEN + size + 1, 1)[:, 0]}
        for way in "fb":
            self.p["x" + way], self.p["h" + way] = draw(size + 1, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN)
            self.p["x" + way][-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def _inputs(self, pages: list[_Described]) -> tuple[np.ndarray, np.ndarray]:
        """Features (steps x pages x size) and the mask of real steps."""
        lengths = np.array([len(p.measures) for p in pages])
        mask = np.arange(lengths.max())[:, None] < lengths
        x = np.zeros((*mask.shape, PATH_SIZE + WORD_SIZE + MEASURES + 1), np.float32)
        for i, p in enumerate(pages):
            x[: lengths[i], i] = np.hstack([
                _means(self.p["paths"], p.path_ids, p.path_lengths), _means(self.p["words"], p.word_ids, p.word_lengths), p.measures, np.ones((lengths[i], 1), np.float32),
            ])
        return x, mask

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States of one direction; a page's padding, at its end, leaves the state empty."""
        given = x @ self.p["x" + way]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.zeros((*mask.shape, HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            a = given[t] + h @ self.p["h" + way]
            gates = 1 / (1 + np.exp(-a[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(a[:, 3 * HIDDEN :])
            real = mask[t][:, None]
            new_c = (f * c + i * g) * real
            squashed = np.tanh(new_c)
            if kept is not None:
                kept.append((t, h, c, i, f, o, g, squashed, real))
            h, c = o * squashed, new_c
            out[t] = h
        return out

    def log_odds(self, pages: list[_Described]) -> list[np.ndarray]:
        x, mask = self._inputs(pages)
        odds = np.concatenate([self._read("f", x, mask), self._read("b", x, mask), x], axis=2) @ self.p["out"]
        return [odds[: len(p.measures), i] for i, p in enumerate(pages)]

    def gradients(self, pages: list[_Described], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy of the labels, and its gradients by backpropagation through the whole page."""
        x, mask = self._inputs(pages)
        kept: dict[str, list] = {"f": [], "b": []}
        joined = np.concatenate([self._read("f", x, mask, kept["f"]), self._read("b", x, mask, kept["b"]), x], axis=2)
        odds = joined @ self.p["out"]
        wanted = np.zeros_like(odds)
        for i, y in enumerate(labels):
            wanted[: len(y), i] = y
        loss = float((np.logaddexp(0, odds) - wanted * odds)[mask].mean())
        d = (1 / (1 + np.exp(-odds)) - wanted) * mask / mask.sum()
        grads = {"out": np.tensordot(d, joined, ([0, 1], [0, 1]))}
        above = d[..., None] * self.p["out"]
        d_x = above[..., 2 * HIDDEN :].copy()
        for k, way in enumerate("fb"):
            d_given = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
            grads["h" + way] = np.zeros_like(self.p["h" + way])
            for t, h, c, i, f, o, g, squashed, real in reversed(kept[way]):
                d_out = d_h + above[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_new = (d_c + d_out * o * (1 - squashed**2)) * real
                d_given[t] = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), d_out * squashed * o * (1 - o), d_new * i * (1 - g**2)])
                grads["h" + way] += h.T @ d_given[t]
                d_h, d_c = d_given[t] @ self.p["h" + way].T, d_new * f
            grads["x" + way] = np.tensordot(x, d_given, ([0, 1], [0, 1]))
            d_x += d_given @ self.p["x" + way].T
        for name, a, size in (("paths", 0, PATH_SIZE), ("words", PATH_SIZE, WORD_SIZE)):
            grads[name] = np.zeros_like(self.p[name])
            for i, p in enumerate(pages):
                ids, lengths = (p.path_ids, p.path_lengths) if name == "paths" else (p.word_ids, p.word_lengths)
                share = d_x[: len(lengths), i, a : a + size] / np.maximum(lengths, 1)[:, None]
                np.add.at(grads[name], ids, np.repeat(share, lengths, axis=0))
        return loss, grads


@cache
def trained_labeller(sample: int = SAMPLE_PAGES, epochs: int = EPOCHS) -> BlockLabeller:
    """A labeller fitted on ``sample`` made-up pages; the same every time."""
    model, pages, labels = BlockLabeller(), [], []
    for page in map(blocks, sample_pages(sample)):
        labels.append(np.array([MARK in b.text for b in page], np.float32))
        pages.append(_Described([b._replace(text=b.text.replace(MARK, "") or "-") for b in page]))
    order = sorted(range(len(pages)), key=lambda i: len(labels[i]))
    batches = [order[i : i + 16] for i in range(0, len(order), 16)]
    adam, rng = Adam(model.p, rate=6e-3, steps=epochs * len(batches)), np.random.default_rng(3)
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            adam.step(model.gradients([pages[i] for i in batches[k]], [labels[i] for i in batches[k]])[1])
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks in page order, one per line."""
    split = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, page in enumerate(split) if page), key=lambda i: len(split[i]))
    while order:
        # pages read together have about the same number of blocks, and a bounded number in all
        longest = len(split[order[-1]])
        taken = [i for i in order[-max(1, 8192 // longest) :] if 2 * len(split[i]) + 8 >= longest][-128:]
        del order[-len(taken) :]
        for i, odds in zip(taken, model.log_odds([_Described(split[i]) for i in taken])):
            out[i] = "\n".join(b.text for b, o in zip(split[i], odds) if o > 0)
    return out


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with their main ``text`` and its length ``n_chars``, in place of the column ``html``.

    The whole page is read.  Null, empty and textless pages give the empty
    text.  Repeated rows are extracted each; columns named text or n_chars are
    replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())
    rest = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                texts = main_texts(rows.column(len(rest)).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[: len(rest)], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], [*rest, "text", "n_chars"]
                )

    given = pages.select(*rest, F.col(html).cast("string"))
    return given.mapInArrow(extract, given.select(*rest, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
