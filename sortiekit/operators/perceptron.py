"""Fits a perceptron's weights to counted cases.

Cases with equal inputs and label pull the weights the same way.  So each of
them is computed once and weighed by its count, which MLlib's own trainer can't
do; cases that differ in the label only share their way through the network.  The cases stay on the executors as packed matrices; per pass, the weights go
to the tasks and one loss and gradient per partition come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 1_024
"""Rows whose activations stay in a core's cache."""

CORRECTIONS = 10
"""Earlier steps from which L-BFGS estimates the curvature."""


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
        yield pa.RecordBatch.from_pydict({"block": pa.array([rows.tobytes()], pa.binary())})


def _layers(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and bias of each layer, as views of the flat weights in MLlib's order."""
    found, at = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        end = at + n_in * n_out
        found.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return found


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], rows: np.ndarray) -> np.ndarray:
    """Cross-entropy of ``rows`` (count, label, inputs) and, after it, its gradient; both are sums over all cases.

    Neighbours with equal inputs pass through the network once, whatever their labels.
    """
    result = np.zeros(1 + len(weights))
    network, slopes = _layers(weights, layers), _layers(result[1:], layers)
    first = np.append(True, (rows[1:, 2:] != rows[:-1, 2:]).any(axis=1))
    counts, place, outputs = rows[:, 0], np.cumsum(first) - 1, [rows[first, 2:]]
    for matrix, bias in network[:-1]:  # sigmoid(x) is (1 + tanh(x / 2)) / 2, which never overflows
        output = outputs[-1] @ (matrix / 2)
        output += bias / 2
        np.tanh(output, out=output)
        output += 1
        output /= 2
        outputs.append(output)
    error = outputs[-1] @ network[-1][0]
    error += network[-1][1]
    error -= error.max(axis=1, keepdims=True)
    own = place * layers[-1] + rows[:, 1].astype(int)
    raw = error.ravel()[own]
    np.exp(error, out=error)
    total = error.sum(axis=1)
    result[0] = counts @ (np.log(total)[place] - raw)
    error *= (np.bincount(place, counts) / total)[:, None]
    np.subtract.at(error.reshape(-1), own, counts)
    for (matrix, _), (slope, bias_slope), inputs in reversed(list(zip(network, slopes, outputs))):
        slope += inputs.T @ error
        bias_slope += error.sum(axis=0)
        if inputs is not outputs[0]:
            error = error @ matrix.T
            error *= inputs
            error *= 1 - inputs
    return result


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS descent direction from the latest moves and the gradient's changes along them."""
    direction, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append(move @ direction / (move @ change))
        direction = direction - shares[-1] * change
    if steps:
        move, change = steps[-1]
        direction = direction * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(shares)):
        direction = direction + (share - change @ direction / (move @ change)) * move
    return direction


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int,
             tol: float) -> tuple[np.ndarray, list[float]]:
    """L-BFGS: the point reached after at most ``max_iter`` steps, and the loss at the start and after each.

    Ends earlier once a step gains less than ``tol`` of the loss.
    """
    point, (loss, gradient) = start, function(start)
    history, steps = [loss], []
    for _ in range(max_iter):
        direction = _direction(gradient, steps)
        slope = gradient @ direction
        low, high, step = 0.0, np.inf, 1.0 if steps else 1 / max(np.linalg.norm(gradient), 1e-12)
        for _ in range(30):  # until the loss falls enough and the slope has flattened
            after, after_gradient = function(point + step * direction)
            if not after <= loss + 1e-4 * step * slope:
                high = step
            elif after_gradient @ direction < 0.9 * slope:
                low = step
            else:
                break
            step = (low + high) / 2 if np.isfinite(high) else 2 * low
        else:
            break
        steps = [*steps, (step * direction, after_gradient - gradient)][-CORRECTIONS:]
        gain, point, loss, gradient = loss - after, point + step * direction, after, after_gradient
        history.append(loss)
        if gain <= tol * abs(loss):
            break
    return point, history


def fit_weights(cases: DataFrame, layers: Sequence[int], start: Sequence[float], max_iter: int, tol: float) -> tuple[list[float], list[float]]:
    """Weights that fit ``cases`` best, and the mean loss at the start and after each iteration.

    ``cases`` has the columns count, label index and inputs, in this order, and no row twice.
    """
    context, layers = cases.sparkSession.sparkContext, tuple(layers)
    label, *inputs = cases.columns[1:]
    # one partition per core, equal inputs side by side; in a fixed order, so that another fit on the same cases ends at the same weights
    dealt = cases.repartition(context.defaultParallelism, *inputs).sortWithinPartitions(*inputs, label)
    width = len(cases.columns)
    blocks = dealt.mapInArrow(_packed, "block binary").rdd.map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_cases = blocks.map(lambda block: np.frombuffer(block).reshape(-1, width)[:, 0].sum()).sum()
        if not n_cases:
            raise ValueError("there are no complete cases to learn from")

        def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def summed(own: Iterable[bytes]) -> Iterator[np.ndarray]:
                total = np.zeros(1 + len(weights))
                for block in own:
                    rows = np.frombuffer(block).reshape(-1, width)
                    for at in range(0, len(rows), ROWS_AT_ONCE):
                        total += loss_and_gradient(weights, layers, rows[at:at + ROWS_AT_ONCE])
                yield total

            total = sum(blocks.mapPartitions(summed).collect()) / n_cases
            return float(total[0]), total[1:]

        weights, history = minimise(mean_loss, np.array(start, dtype=float), max_iter, tol)
    finally:
        blocks.unpersist()
    return weights.tolist(), history
