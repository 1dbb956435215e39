"""Many logistic regressions fitted together: each pass over the rows serves all of them.

Rows have numbers and codes. A code stands for one indicator per value, which is looked up rather
than stored. Each regression takes its own L-BFGS steps on standardised features. A pass sums
the losses and gradients of all regressions at the points they ask for, so its cost is that of
reading the rows once, however many classes, folds and feature sets are compared.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = 8  # labels are below this
PIECE_SCORES = 1 << 16
BLOCK_VALUES = 1 << 17


@dataclass(frozen=True)
class Regression:
    """Tells rows of ``label`` from all others, by the first ``numbers`` numbers and perhaps the
    codes, trained on every fold but ``left_out``."""
    label: int
    numbers: int
    coded: bool
    left_out: int = -1


@dataclass(frozen=True)
class Features:
    """Columns with numbers, and columns with codes below a size; the size itself stands for no value."""
    numbers: list[str]
    codes: dict[str, int]

    @property
    def width(self) -> int:
        return sum(size + 1 for size in self.codes.values())

    def arrays(self, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Numbers after a leading 1, and the places of codes among all values."""
        n = len(self.numbers)
        starts = np.cumsum([0, *(size + 1 for size in self.codes.values())])
        return np.column_stack([np.ones(len(columns[0])), *columns[:n]]), [codes + at for codes, at in zip(columns[n:], starts)]

    def read(self, batch: pa.RecordBatch, regressions: int) -> Iterator[tuple[np.ndarray, list[np.ndarray], pa.RecordBatch]]:
        """The arrays of a few rows at a time, with these rows: as many as keep all scores in a core's cache."""
        n = max(256, PIECE_SCORES // regressions)
        for start in range(0, batch.num_rows, n):
            piece = batch.slice(start, n)
            yield *self.arrays([piece.column(c).to_numpy(zero_copy_only=False) for c in (*self.numbers, *self.codes)]), piece


@dataclass
class Weights:
    """Of several regressions, one column each: intercepts and numbers, and codes of those that have them."""
    dense: np.ndarray
    coded: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, regressions: list[Regression], points: list[np.ndarray], n_dense: int) -> Weights:
        coded = np.flatnonzero([r.coded for r in regressions])
        codes = np.column_stack([points[i][n_dense:] for i in coded]) if len(coded) else np.zeros((0, 0))
        return cls(np.column_stack([p[:n_dense] for p in points]), coded, codes)

    def scores(self, numbers: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
        found = numbers @ self.dense
        if len(self.coded) and places:
            found[:, self.coded] += sum(self.codes[at] for at in places)
        return found


def fit_together(rows: DataFrame, features: Features, regressions: list[Regression], max_iter: int = 10, tol: float = 1e-6) -> list[np.ndarray]:
    """The weights of each regression: intercept, numbers, then codes.

    ``rows`` have the columns of ``features``, ``label`` and ``fold`` (whole numbers). Pass written rows, as
    every pass reads them. A value that a regression's own folds lack gets no weight.
    """
    n_dense = len(features.numbers) + 1
    folds = _moments(rows, features)
    whole = sum(folds.values())
    found: list[np.ndarray | None] = [None] * len(regressions)
    searches, asked, scales = {}, {}, {}
    for i, r in enumerate(regressions):
        sums = whole - folds.get(r.left_out, 0)
        n, labels, first, second = sums[0], sums[1:1 + LABELS], *np.split(sums[1 + LABELS:], 2)
        mean = first / n
        spread = np.sqrt(np.maximum(second / n - mean ** 2, 0))
        spread[r.numbers:n_dense - 1] = 0
        mean, spread = (x if r.coded else x[:n_dense - 1] for x in (mean, spread))
        scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-9 * np.abs(mean))
        with np.errstate(divide="ignore"):
            start = np.concatenate([[np.log(labels[r.label]) - np.log(n - labels[r.label])], np.zeros(len(scale))])
        if np.isinf(start[0]):  # all labels are equal, so there is nothing to learn
            found[i] = start
            continue
        scales[i] = n, mean, scale
        searches[i] = lbfgs(start, max_iter, tol)
        asked[i] = next(searches[i])
    raw = lambda i, x: np.concatenate([[x[0] - scales[i][1] @ (x[1:] * scales[i][2])], x[1:] * scales[i][2]])
    while asked:
        active = list(asked)
        sums = _losses(rows, features, [regressions[i] for i in active], [raw(i, asked[i]) for i in active])
        for i, (loss, slope) in zip(active, sums):
            n, mean, scale = scales[i]
            try:
                asked[i] = searches[i].send((loss / n, np.concatenate([slope[:1], scale * (slope[1:] - mean * slope[0])]) / n))
            except StopIteration as end:
                found[i] = raw(i, end.value)
                del asked[i]
    return found


def held_out_hits(rows: DataFrame, features: Features, regressions: list[Regression], points: list[np.ndarray]) -> DataFrame:
    """Whether each left-out row gets its own label from the highest score of those who left it out.

    Returns ``id, hits``, with one hit or miss for each feature set. ``regressions`` are ordered by the fold
    they left out, then by feature set, then by label from 0.
    """
    folds = sorted({r.left_out for r in regressions})
    n_labels = len({r.label for r in regressions})
    sent = rows.sparkSession.sparkContext.broadcast(Weights.of(regressions, points, len(features.numbers) + 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, places, piece in features.read(batch, len(regressions)):
                own = np.searchsorted(folds, piece.column("fold").to_numpy())
                scores = sent.value.scores(numbers, places).reshape(len(own), len(folds), -1, n_labels)[np.arange(len(own)), own]
                hits = scores.argmax(-1) == piece.column("label").to_numpy()[:, None]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(list(hits), pa.list_(pa.bool_()))], ["id", "hits"])

    return rows.where(F.col("fold").isin(folds)).mapInArrow(judge, "id bigint, hits array<boolean>")


def _moments(rows: DataFrame, features: Features) -> dict[int, np.ndarray]:
    """For each fold: rows, rows of each label, then the sums of all features and of their squares."""
    n, width = len(features.numbers), features.width
    found = {}
    sums = [F.count("*"), *[F.count_if(F.col("label") == i) for i in range(LABELS)], *[F.sum(c) for c in features.numbers], *[F.sum(F.col(c) * F.col(c)) for c in features.numbers]]
    for fold, *values in rows.groupBy("fold").agg(*sums).collect():
        first, second = np.split(np.array(values[1 + LABELS:], float), 2)
        found[fold] = np.concatenate([values[:1 + LABELS], first, np.zeros(width), second, np.zeros(width)])
    at = 1 + LABELS + n
    for name, size in features.codes.items():
        for fold, code, count in rows.where(F.col(name) < size).groupBy("fold", name).count().toPandas().itertuples(index=False):
            found[fold][[at + code, at + code + n + width]] = count
        at += size + 1
    return found


def _losses(rows: DataFrame, features: Features, regressions: list[Regression], points: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """The summed loss of each regression at its point, with its gradient."""
    context = rows.sparkSession.sparkContext
    n_dense = len(features.numbers) + 1
    labels, left_out = np.array([r.label for r in regressions]), np.array([r.left_out for r in regressions])
    sent = context.broadcast(Weights.of(regressions, points, n_dense))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        loss, dense, codes = np.zeros(len(labels)), np.zeros_like(weights.dense), np.zeros_like(weights.codes)
        for batch in batches:
            for numbers, places, piece in features.read(batch, len(labels)):
                label, fold = (piece.column(c).to_numpy()[:, None] for c in ("label", "fold"))
                sign = np.where(label == labels, -1.0, 1.0)
                off = weights.scores(numbers, places)
                off *= sign
                np.exp(np.minimum(off, 700, out=off), out=off)  # the odds of being wrong
                off *= fold != left_out
                more = off + 1
                off /= more
                off *= sign
                loss += np.log(more, out=more).sum(0)
                dense += numbers.T @ off
                if len(weights.coded):
                    off = off[:, weights.coded]
                    for at in places:
                        order = np.argsort(at)
                        starts = np.flatnonzero(np.diff(at[order], prepend=-1))
                        codes[at[order[starts]]] += np.add.reduceat(off[order], starts)
        flat = np.concatenate([loss, dense.ravel(), codes.ravel()])
        yield from _blocks({i: flat[at:at + BLOCK_VALUES] for i, at in enumerate(range(0, len(flat), BLOCK_VALUES))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(values)
        yield from _blocks(sums)

    # As many tasks as the cluster runs at once, as each returns a whole gradient.
    parts = rows.select(*features.numbers, *features.codes, "label", "fold").coalesce(2 * context.defaultParallelism).mapInArrow(total, "block int, sums binary")
    merged = parts.repartition("block").mapInArrow(add, "block int, sums binary").collect()
    sent.destroy()
    flat = np.concatenate([np.frombuffer(r.sums) for r in sorted(merged, key=lambda r: r.block)])
    k, coded = len(labels), np.flatnonzero([r.coded for r in regressions])
    loss, dense, codes = flat[:k], flat[k:k + n_dense * k].reshape(n_dense, k), flat[k + n_dense * k:].reshape(-1, max(1, len(coded)))
    column = {int(i): j for j, i in enumerate(coded)}
    return [(loss[i], np.concatenate([dense[:, i], codes[:, column[i]]]) if i in column else dense[:, i]) for i in range(k)]


def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, values in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["block", "sums"])


def lbfgs(x: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Minimise a function: yields the points to judge, is sent value and gradient, returns the lowest point."""
    value, slope = yield x
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, parts = -slope, []
        for step, bend in reversed(pairs):
            parts.append(step @ way / (step @ bend))
            way = way - parts[-1] * bend
        if pairs:
            step, bend = pairs[-1]
            way = way * (step @ bend / (bend @ bend))
        for (step, bend), part in zip(pairs, reversed(parts)):
            way = way + (part - bend @ way / (step @ bend)) * step
        fall = way @ slope
        if not fall < 0:
            break
        low, high, length = 0.0, np.inf, 1.0 if pairs else 1 / np.sqrt(-fall)
        for _ in range(20):
            new = x + length * way
            new_value, new_slope = yield new
            if not new_value <= value + 1e-4 * length * fall:
                high = length
            elif new_slope @ way < 0.9 * fall:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 4 * low
        if not new_value < value:
            break
        settled = value - new_value <= tol * abs(value)
        if (new - x) @ (new_slope - slope) > 0:
            pairs = [*pairs[-9:], (new - x, new_slope - slope)]
        x, value, slope = new, new_value, new_slope
        if settled:
            break
    return x
