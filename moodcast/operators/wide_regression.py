"""Multinomial logistic regression whose coefficients stay on the executors.

MLlib's optimiser takes a gradient as large as the model to Spark's driver at
every evaluation. Here coefficients, gradient and remembered steps are blocks
of an RDD. The driver gets only their dot products, from which L-BFGS can
derive its next direction (Chen, Wang and Zhou: Large-scale L-BFGS using
MapReduce, 2014). Loss, standardisation, starting point, line search and
stopping rules are those of MLlib, so both reach the same model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

REMEMBERED_STEPS = 10
CHECKPOINT_EVERY = 10


class Rows(NamedTuple):
    """Training rows of one partition, over the buckets that occur in it."""

    labels: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    places: list[np.ndarray]  # for each block, the columns it keeps


class Block(NamedTuple):
    """Some buckets' coefficients and all that the optimiser knows of them."""

    buckets: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    readers: dict[int, np.ndarray]  # for each partition of rows, the buckets it needs
    point: np.ndarray
    steps: list[np.ndarray]
    changes: list[np.ndarray]
    gradient: np.ndarray
    loss: float


class Trial(NamedTuple):
    """A point on the search line: its distance, loss, slope, blocks and their dot products."""

    length: float
    loss: float
    slope: float
    blocks: RDD | None = None
    products: np.ndarray | None = None


class Fit(NamedTuple):
    """Coefficients (classes by features), intercepts and the number of iterations."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    iterations: int


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a partition as one value of flat arrays."""
    if found := list(batches):
        table = pa.Table.from_batches(found)
        entries = table["entries"].combine_chunks()
        sizes = pc.list_value_length(entries).to_numpy(zero_copy_only=False)
        flat = entries.flatten()
        arrays = (table["label_index"].to_numpy().astype("int32"), np.repeat(np.arange(sizes.size, dtype="int32"), sizes),
                  flat.field("bucket").to_numpy(zero_copy_only=False), flat.field("value").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_pydict({"arrays": pa.array([pickle.dumps(arrays)], pa.binary())})


def _indexed(n_features: int, n_blocks: int, part: int, packed: Iterator) -> Iterator[tuple[int, Rows]]:
    for r in packed:
        labels, row, bucket, value = pickle.loads(r.arrays)
        present, column = np.unique(bucket, return_inverse=True)
        present = np.append(present, n_features)  # the intercept
        yield part, (present, Rows(labels, row, column.astype("int32"), value,
                                   [np.flatnonzero(present % n_blocks == b) for b in range(n_blocks)]))


def _moments(item: tuple) -> Iterator[tuple]:
    """For each block: its buckets in these rows, with their sums and sums of squares."""
    part, (present, rows) = item
    sums = np.bincount(rows.column, rows.value, present.size)
    squares = np.bincount(rows.column, rows.value ** 2, present.size)
    for b, at in enumerate(rows.places):
        yield b, (part, present[at], sums[at], squares[at])


def _first_blocks(n_features: int, class_sizes: np.ndarray, moments: Iterator) -> Iterator[tuple[int, Block]]:
    """Blocks of zero coefficients, with intercepts by the frequency of each class."""
    found = list(moments)
    if not found:
        return
    n = class_sizes.sum()
    buckets = np.unique(np.concatenate([present for _, (_, present, _, _) in found]))
    sums, squares, readers = np.zeros(buckets.size), np.zeros(buckets.size), {}
    for _, (part, present, s, q) in found:
        readers[part] = at = np.searchsorted(buckets, present)
        sums[at] += s
        squares[at] += q
    variance = np.maximum(squares - sums ** 2 / n, 0) / max(n - 1, 1)
    scale = np.divide(1, np.sqrt(variance), out=np.zeros(buckets.size), where=variance > 0)
    point = np.zeros((buckets.size, class_sizes.size))
    intercept = buckets == n_features
    scale[intercept] = 1
    point[intercept] = np.log1p(class_sizes) - np.log1p(class_sizes).mean()
    yield found[0][0], Block(buckets, scale, sums / n * scale, readers, point, [], [], np.zeros(point.shape), 0.0)


def _step(block: Block, move: np.ndarray) -> np.ndarray:
    """The combination ``move`` of remembered steps, changes of gradient and the gradient."""
    return sum(c * v for c, v in zip(move, [*block.steps, *block.changes, block.gradient], strict=True))


def _coefficients(move: np.ndarray, blocks: Iterator) -> Iterator[tuple]:
    """What each partition of rows needs of the coefficients after ``move``."""
    for b, block in blocks:
        point = block.point + _step(block, move)
        scaled, offset = point * block.scale[:, None], block.shift @ point
        for part, at in block.readers.items():
            yield part, (b, scaled[at], offset)


def _gradients(items: Iterator) -> Iterator[tuple]:
    """Loss and gradient over one partition of rows, the latter cut up for the blocks."""
    rows, pieces = None, []
    for part, item in items:
        if isinstance(item, Rows):
            rows, source = item, part
        else:
            pieces.append(item)
    if rows is None:
        return
    weights = np.empty((sum(at.size for at in rows.places), pieces[0][1].shape[1]))
    for b, piece, _ in pieces:
        weights[rows.places[b]] = piece
    every, classes = np.arange(rows.labels.size), range(weights.shape[1])
    margins = np.stack([np.bincount(rows.row, rows.value * weights[:, k][rows.column], every.size) for k in classes], 1)
    margins += weights[-1] - sum(offset for _, _, offset in pieces)
    margins -= margins.max(axis=1, keepdims=True)
    error = np.exp(margins)
    total = error.sum(axis=1)
    loss = float((np.log(total) - margins[every, rows.labels]).sum())
    error /= total[:, None]
    error[every, rows.labels] -= 1
    gradient = np.stack([np.bincount(rows.column, rows.value * error[:, k][rows.row], len(weights)) for k in classes], 1)
    gradient[-1] = error.sum(axis=0)
    for b, at in enumerate(rows.places):
        yield b, (source, gradient[at], gradient[-1], loss)


def _moved(move: np.ndarray, remember: int, n: int, items: Iterator) -> Iterator[tuple[int, Block]]:
    """The blocks after ``move``, with loss and gradient there."""
    block, pieces = None, []
    for b, item in items:
        if isinstance(item, Block):
            key, block = b, item
        else:
            pieces.append(item)
    if block is None:
        return
    gradient = np.zeros(block.point.shape)
    for part, piece, _, _ in pieces:
        gradient[block.readers[part]] += piece
    gradient = (gradient * block.scale[:, None] - np.outer(block.shift, sum(p[2] for p in pieces))) / n
    step = _step(block, move)
    steps, changes = [*block.steps, step], [*block.changes, gradient - block.gradient]
    first = len(steps) - min(remember, len(steps))
    yield key, block._replace(point=block.point + step, steps=steps[first:], changes=changes[first:],
                              gradient=gradient, loss=sum(p[3] for p in pieces) / n)


def _products(item: tuple[int, Block]) -> tuple[np.ndarray, float]:
    block = item[1]
    vectors = np.stack([*block.steps, *block.changes, block.gradient]).reshape(2 * len(block.steps) + 1, -1)
    return vectors @ vectors.T, block.loss


def direction(products: np.ndarray) -> np.ndarray:
    """L-BFGS direction as a combination of the vectors that ``products`` multiplies.

    The vectors are the remembered steps, as many changes of the gradient, and the gradient.
    """
    m = len(products) // 2
    move, taken = np.zeros(2 * m + 1), np.zeros(m)
    move[-1] = -1
    for i in reversed(range(m)):
        taken[i] = products[i] @ move / products[i, m + i]
        move[m + i] -= taken[i]
    if m:
        move *= products[m - 1, 2 * m - 1] / products[2 * m - 1, 2 * m - 1]
    for i in range(m):
        move[i] += taken[i] - products[m + i] @ move / products[i, m + i]
    return move


def line_search(at: Callable[[float], Trial], start: Trial, length: float, tries: int = 10) -> Trial | None:
    """A point that meets the strong Wolfe conditions, or None if none is found."""
    def too_high(t: Trial) -> bool:
        return t.loss > start.loss + 1e-4 * t.length * start.slope

    def flat(t: Trial) -> bool:
        return abs(t.slope) <= 0.9 * abs(start.slope)

    def between(low: Trial, high: Trial) -> Trial | None:
        for _ in range(tries):
            left, right = sorted((low, high), key=lambda t: t.length)
            width = right.length - left.length
            a = left.slope + right.slope - 3 * (left.loss - right.loss) / (left.length - right.length)
            b = np.sqrt(a * a - left.slope * right.slope)
            guess = right.length - width * (right.slope + b - a) / (right.slope - left.slope + 2 * b)
            t = at(float(np.clip(guess, left.length + 0.1 * width, left.length + 0.9 * width)))
            if too_high(t) or t.loss >= low.loss:
                high = t
                continue
            if flat(t):
                return t
            if t.slope * (high.length - low.length) >= 0:
                high = low
            low = t
        return None

    low = start
    for i in range(tries):
        t = at(length)
        if not np.isfinite(t.loss):
            length /= 2
            continue
        if too_high(t) or (i and t.loss >= low.loss):
            return between(low, t)
        if flat(t):
            return t
        if t.slope >= 0:
            return between(t, low)
        low, length = t, length * 1.5
    return None


def fit(rows: DataFrame, n_features: int, n_blocks: int, n_classes: int, max_iter: int, tol: float) -> Fit:
    """Fit rows of ``label_index`` and ``entries``, an array of (bucket, value).

    Unregularised, with intercepts, on standardised features. Needs a checkpoint folder.
    """
    sizes = np.zeros(n_classes)
    for r in rows.groupBy("label_index").count().collect():
        sizes[int(r.label_index)] = r["count"]
    packed = rows.select("label_index", "entries").mapInArrow(_packed, "arrays binary").rdd
    n_parts = packed.getNumPartitions()
    indexed = packed.mapPartitionsWithIndex(partial(_indexed, n_features, n_blocks)).persist(StorageLevel.MEMORY_AND_DISK)
    data = indexed.mapValues(lambda v: v[1]).partitionBy(n_parts).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = indexed.flatMap(_moments).partitionBy(n_blocks).mapPartitions(
        partial(_first_blocks, n_features, sizes), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    evaluations = 0

    def trial(origin: RDD, move: np.ndarray, length: float, remember: int = REMEMBERED_STEPS) -> Trial:
        nonlocal evaluations
        evaluations += 1
        coefficients = origin.mapPartitions(partial(_coefficients, length * move)).partitionBy(n_parts)
        gradients = data.union(coefficients).mapPartitions(_gradients).partitionBy(n_blocks)
        there = origin.union(gradients).mapPartitions(
            partial(_moved, length * move, remember, sizes.sum()), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        if evaluations % CHECKPOINT_EVERY == 0:
            there.checkpoint()
        found = there.map(_products).collect()
        products = sum(p for p, _ in found)
        slope = products[-1, len(products) // 2 - 1] / length if remember else 0.0
        return Trial(length, found[0][1], slope, there, products)

    now = trial(blocks, np.zeros(1), 1.0, remember=0)
    indexed.unpersist()
    blocks.unpersist()
    first, losses, iterations, restarted = now.loss, [np.inf], 0, False
    while iterations < max_iter:
        if abs(now.loss - max(losses)) <= tol * first or np.sqrt(now.products[-1, -1]) <= max(tol * now.loss, 1e-8):
            break
        tried: list[Trial] = []
        move = direction(now.products)
        start = Trial(0.0, now.loss, float(now.products[-1] @ move))

        def at(length: float) -> Trial:
            tried.append(trial(now.blocks, move, length))
            return tried[-1]

        found = line_search(at, start, 1.0 if iterations else 1 / np.sqrt(move @ now.products @ move)) if start.slope <= 0 else None
        for t in tried:
            if t is not found:
                t.blocks.unpersist()
        if found is None:
            if restarted:
                break
            restarted = True  # once more, straight down
            found = trial(now.blocks, np.zeros(len(move)), 1.0, remember=0)
        else:
            iterations += 1
            losses = [*losses, found.loss][-20:]
        now.blocks.unpersist()
        now = found

    coefficients, intercepts = np.zeros((n_classes, n_features + 1)), np.zeros(n_classes)
    for buckets, weights, offset in now.blocks.map(lambda kv: (kv[1].buckets, kv[1].point * kv[1].scale[:, None], kv[1].shift @ kv[1].point)).collect():
        coefficients[:, buckets] = weights.T
        intercepts -= offset
    now.blocks.unpersist()
    data.unpersist()
    intercepts += coefficients[:, -1]
    return Fit(coefficients[:, :-1] - coefficients[:, :-1].mean(axis=0), intercepts - intercepts.mean(), iterations)
