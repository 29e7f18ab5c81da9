"""A single-layer causal self-attention language model in NumPy, with manual backpropagation.

Each text is split into overlapping windows. Only the last ``stride`` positions of a window are
queries, so every token is predicted exactly once from more than ``context - stride`` preceding
tokens. The output layer is a hierarchical softmax over a Huffman tree, which gives exact
probabilities at a fraction of the cost of a full softmax over the vocabulary.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanloom.llm.arrays import (
    find_equal_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

_BRANCHING_FACTOR = 16
_MAX_LOGIT = np.float32(30)
# When the log-sum-exp exceeds this value, clipping the smallest logits matters less than rounding.
_SAFE_LOG_SUM = -10
# The top levels have few nodes with many tokens each; deeper levels have many nodes with few each.
_DENSE_LEVELS = 2
_DEEP_BLOCK_ROWS = 8
_MATMUL_CHUNK_ROWS = 1024
# Scores are independent of batching and scoring stores no gradients, so its batches can be larger.
_SCORING_WINDOWS = 1024
# Scoring runs the forward pass in chunks that fit in cache and that BLAS need not repack.
_CHUNK_WINDOWS = 208
# Sorting needs no weights, and is faster for many batches up front than between gradient steps.
_PRESORTED_BATCHES = 32


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and Adagrad training hyperparameters."""

    width: int = 16
    context: int = 24
    stride: int = 16
    batch_windows: int = 256
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ContextWindows:
    """Each window's input tokens, targets at its query positions (-1 if none) and text index."""

    inputs: np.ndarray
    targets: np.ndarray
    texts: np.ndarray


def _huffman_paths(counts: np.ndarray) -> np.ndarray:
    """Return path slots (node * branching factor + branch) by level and token, padded with -1."""
    n_nodes = max(1, -(-(len(counts) - 1) // (_BRANCHING_FACTOR - 1)))
    n_leaves = n_nodes * (_BRANCHING_FACTOR - 1) + 1
    heap = list(
        zip(np.pad(counts, (0, n_leaves - len(counts))).tolist(), range(n_leaves))
    )
    heapq.heapify(heap)
    parent_slots = np.full(n_leaves + n_nodes, -1, np.int32)
    for node in range(n_nodes):
        weights, children = zip(
            *(heapq.heappop(heap) for _ in range(_BRANCHING_FACTOR))
        )
        parent_slots[list(children)] = node * _BRANCHING_FACTOR + np.arange(
            _BRANCHING_FACTOR
        )
        heapq.heappush(heap, (sum(weights), n_leaves + node))

    bottom_up = [parent_slots[: len(counts)]]
    while (bottom_up[-1] >= 0).any():
        bottom_up.append(
            np.where(
                bottom_up[-1] < 0,
                -1,
                parent_slots[n_leaves + bottom_up[-1] // _BRANCHING_FACTOR],
            )
        )
    bottom_up = np.array(bottom_up)
    steps_from_leaf = (
        (bottom_up >= 0).sum(axis=0) - 1 - np.arange(len(bottom_up) - 1)[:, None]
    )
    return np.ascontiguousarray(
        np.take_along_axis(bottom_up, np.maximum(steps_from_leaf, -1), axis=0)
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is much faster than ``sum``."""
    ones = np.empty(values.shape[-1], values.dtype)
    ones.fill(1)
    return values.reshape(-1, len(ones)).dot(ones)


def _repeat_across_columns(row_values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Repeat each row's value across all columns; broadcasting along short rows is slower."""
    return row_values.repeat(like.shape[-1]).reshape(like.shape)


def _chunked_matmul(rows: np.ndarray, square_matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ square_matrix`` in chunks small enough that BLAS may skip repacking."""
    if len(rows) % _MATMUL_CHUNK_ROWS:
        return rows @ square_matrix
    chunks = rows.reshape(-1, _MATMUL_CHUNK_ROWS, len(square_matrix))
    return (chunks @ np.ascontiguousarray(square_matrix)).reshape(rows.shape)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as one item. The dtypes must match."""
    row_dtype = f"V{matrix.itemsize * matrix.shape[1]}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _mask_clipped(exp_logits: np.ndarray, min_logit: float) -> np.ndarray:
    """Set entries to NaN unless their logit is strictly between ``min_logit`` and the maximum."""
    lower = math.exp(min_logit)
    upper = math.exp(_MAX_LOGIT)
    if not (lower < exp_logits.min(initial=1) and exp_logits.max(initial=1) < upper):
        exp_logits[(exp_logits <= lower) | (exp_logits >= upper)] = np.nan
    return exp_logits


def _log_softmax_at(
    logits: np.ndarray, target_indices: np.ndarray, rows: np.ndarray | slice
) -> np.ndarray:
    """Return the log softmax at flat indices in ``rows``, or NaN where clipping would matter."""
    exp_logits = np.exp(logits, out=logits)
    probs = _mask_clipped(exp_logits.take(target_indices), -_MAX_LOGIT)
    probs /= _mask_clipped(_row_sums(exp_logits)[rows], _SAFE_LOG_SUM)
    return np.log(probs, out=probs)


def _logit_gradients(exp_logits: np.ndarray, target_indices: np.ndarray) -> np.ndarray:
    """Overwrite ``exp_logits`` with cross-entropy logit gradients, given flat target indices."""
    exp_logits /= _repeat_across_columns(_row_sums(exp_logits), exp_logits)
    np.subtract.at(exp_logits.ravel(), target_indices, exp_logits.dtype.type(1))
    return exp_logits


class _RowSegments:
    """Consecutive segments of the row indices in ``order``. Most segments have one or two rows."""

    def __init__(self, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        (self._pairs,), is_long = (sizes == 2).nonzero(), sizes > 2
        self._seconds = order.take(starts.take(self._pairs) + 1)
        (self._long,) = is_long.nonzero()
        self._firsts = order.take(starts)
        self._in_long = order[is_long.repeat(sizes)]
        self._long_starts = sizes_to_offsets(sizes.take(self._long))[:-1]

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of ``matrix`` within each segment."""
        sums = matrix.take(self._firsts, axis=0)
        long_rows = matrix.take(self._in_long, axis=0)
        pair_sums = sums.take(self._pairs, axis=0) + matrix.take(self._seconds, axis=0)
        _put_rows(sums, self._pairs, pair_sums)
        if matrix.shape[1] % 2 == 0:
            # reduceat processes one column at a time; a complex view packs two columns into one.
            long_rows = long_rows.view(f"c{2 * matrix.itemsize}")
        _put_rows(sums, self._long, np.add.reduceat(long_rows, self._long_starts))
        return sums


class _DenseLevel:
    """A tree level, built from each leaf's slot in it (-1 for trailing leaves that end earlier)."""

    def __init__(self, depth: int, slots: np.ndarray):
        nodes, self.branch_of = np.divmod(
            slots[slots >= 0].astype(np.intp), _BRANCHING_FACTOR
        )
        starts, sizes = find_equal_runs(nodes)
        self.nodes = nodes[starts]
        self.first_leaves = sizes_to_offsets(sizes)
        self.is_root = depth == 0


class _DenseRouting:
    """Routing of sorted leaves through a dense level. Each node's rows form a contiguous slice."""

    def __init__(self, level: _DenseLevel, leaves: np.ndarray):
        bounds = leaves.searchsorted(level.first_leaves).tolist()
        self.nodes = level.nodes
        self.parts = list(map(slice, bounds, bounds[1:]))
        self.is_root = level.is_root
        self.taken = np.arange(0, bounds[-1] * _BRANCHING_FACTOR, _BRANCHING_FACTOR)
        self.taken += level.branch_of.take(leaves[: bounds[-1]])

    def _logits(self, weights_t: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Compute branch logits from the transposed weights of each node in ``nodes``."""
        logits = np.empty((len(self.taken), _BRANCHING_FACTOR), states.dtype)
        for node_weights, rows in zip(weights_t, self.parts):
            states[rows].dot(node_weights, logits[rows])
        return logits

    def _odds(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        # With multiple rows, multiplying by a transposed copy is faster than by a transposed view.
        layouts = zip(weights.mT.copy(), weights.mT, self.parts)
        weights_t = [
            copy if rows.stop - rows.start > 1 else view for copy, view, rows in layouts
        ]
        return _clipped_exp(self._logits(weights_t, states))

    def add_logs(
        self, tree: np.ndarray, states: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Add the log probabilities of the target branches to ``log_probs``."""
        exp_logits = self._odds(tree.take(self.nodes, axis=0), states)
        log_probs[: len(exp_logits)] += np.log(
            exp_logits.take(self.taken) / _row_sums(exp_logits)
        )

    def add_unclipped_logs(
        self, tree_t: np.ndarray, states: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Like :meth:`add_logs` for a transposed tree, but add NaN where clipping would matter."""
        logits = self._logits(tree_t.take(self.nodes, axis=0), states)
        log_probs[: len(logits)] += _log_softmax_at(logits, self.taken, slice(None))

    def add_slopes(
        self, tree: np.ndarray, states: np.ndarray, d_states: np.ndarray
    ) -> np.ndarray:
        """Accumulate state gradients in ``d_states`` and return the nodes' weight gradients.

        Every row goes through the root first, so the root level initializes ``d_states``.
        """
        weights = tree.take(self.nodes, axis=0)
        d_logits = _logit_gradients(self._odds(weights, states), self.taken)
        d_weights = np.empty_like(weights)
        d_level_states = d_states[: len(d_logits)]
        if not self.is_root:
            d_level_states = np.empty_like(d_level_states)
        for node_weights, d_node_weights, rows in zip(weights, d_weights, self.parts):
            d_node_logits = d_logits[rows]
            d_node_logits.dot(node_weights, d_level_states[rows])
            d_node_logits.T.dot(states[rows], d_node_weights)
        if not self.is_root:
            d_states[: len(d_level_states)] += d_level_states
        return d_weights


class _DeepRouting:
    """Routing of ``deep_rows`` through the remaining levels, given their slots by level (or -1).

    Each node's rows are padded to whole blocks with the row index ``blank``, so that one batched
    matrix product covers all nodes at all levels.
    """

    def __init__(self, deep_rows: np.ndarray, paths: np.ndarray, blank: int):
        (path_indices,) = (paths.ravel() >= 0).nonzero()
        levels, self.visitors = np.divmod(path_indices, len(deep_rows))
        slots = paths.take(path_indices)
        rows = deep_rows.take(self.visitors)
        starts, sizes = find_equal_runs(slots // _BRANCHING_FACTOR)
        self.deep = deep_rows
        self.nodes = slots.take(starts) // _BRANCHING_FACTOR
        n_blocks = -(-sizes // _DEEP_BLOCK_ROWS)
        block_offsets = sizes_to_offsets(n_blocks)[:-1]
        self.block_nodes = self.nodes.repeat(n_blocks)
        positions = concat_ranges(block_offsets * _DEEP_BLOCK_ROWS, sizes)
        self.grid = np.full((len(self.block_nodes), _DEEP_BLOCK_ROWS), blank)
        self.grid.put(positions, rows)
        self.taken = positions * _BRANCHING_FACTOR + slots % _BRANCHING_FACTOR
        self.by_node = _RowSegments(np.arange(len(self.grid)), block_offsets, n_blocks)
        bounds = levels.searchsorted(np.arange(levels[-1] + 2)).tolist()
        self.by_level = [
            (rows[span], positions[span]) for span in map(slice, bounds, bounds[1:])
        ]

    def add_logs(
        self, tree: np.ndarray, states: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """See :meth:`_DenseRouting.add_logs`."""
        exp_logits = _clipped_exp(
            states.take(self.grid, axis=0) @ tree.take(self.block_nodes, axis=0).mT
        )
        probs = exp_logits.take(self.taken) / _row_sums(exp_logits).take(
            self.taken // _BRANCHING_FACTOR
        )
        log_probs[self.deep] += np.bincount(self.visitors, np.log(probs))

    def add_unclipped_logs(
        self, tree_t: np.ndarray, states: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """See :meth:`_DenseRouting.add_unclipped_logs`."""
        logits = states.take(self.grid, axis=0) @ tree_t.take(self.block_nodes, axis=0)
        branch_log_probs = _log_softmax_at(
            logits, self.taken, self.taken // _BRANCHING_FACTOR
        )
        log_probs[self.deep] += np.bincount(self.visitors, branch_log_probs)

    def add_slopes(
        self, tree: np.ndarray, states: np.ndarray, d_states: np.ndarray
    ) -> np.ndarray:
        """See :meth:`_DenseRouting.add_slopes`."""
        blocks = states.take(self.grid, axis=0)
        weights = tree.take(self.block_nodes, axis=0)
        d_logits = _logit_gradients(_clipped_exp(blocks @ weights.mT), self.taken)
        d_blocks = (d_logits @ weights).reshape(self.grid.size, -1)
        for rows, positions in self.by_level:
            _put_rows(
                d_states,
                rows,
                d_states.take(rows, axis=0) + d_blocks.take(positions, axis=0),
            )
        return self.by_node.sums((d_logits.mT @ blocks).reshape(len(blocks), -1))


@dataclass(frozen=True)
class _TreeTraversal:
    """Target positions sorted by leaf, the inverse mapping, and the routings through the tree."""

    places: np.ndarray
    back: np.ndarray
    visits: list[_DenseRouting | _DeepRouting]

    def states(self, hidden: np.ndarray) -> np.ndarray:
        """Gather states in leaf order, plus a zero row for padding and positions with no target."""
        states = np.empty((len(self.places) + 1, hidden.shape[1]), hidden.dtype)
        hidden.take(self.places, axis=0, out=states[:-1], mode="clip")
        states[-1] = 0
        return states


@dataclass(frozen=True)
class _TrainingBatch:
    """Windows presorted for one gradient step, and the distinct weight rows that it updates."""

    inputs: np.ndarray
    by_token: _RowSegments
    descent: _TreeTraversal
    rows: np.ndarray


class _Scorer:
    """Inference with frozen weights, using fewer passes over memory than training needs.

    Overlapping windows share their keys. ``bias`` is indexed by query and key, and masks future
    positions with negative infinity. Logits are not clipped; where clipping would matter, the
    result is NaN.
    """

    def __init__(
        self, config: ModelConfig, params: dict[str, np.ndarray], bias: np.ndarray
    ):
        self._shape = config
        self._parts = params
        self._bias = bias
        self._columns = params["tree"].mT.copy()

    def likelihoods(self, stream: np.ndarray, traversal: _TreeTraversal) -> np.ndarray:
        """Return the log likelihood of each window. Windows start every ``stride`` tokens."""
        stride = self._shape.stride
        overlap = self._shape.context - self._shape.stride
        hidden = np.empty((len(stream) - overlap, self._shape.width), self._bias.dtype)
        chunk_size = _CHUNK_WINDOWS * stride
        for start in range(0, len(hidden), chunk_size):
            self._forward(
                stream[start : start + overlap + chunk_size],
                hidden[start : start + chunk_size],
            )
        states = traversal.states(hidden)
        del hidden
        log_probs = np.zeros(len(states), states.dtype)
        for routing in traversal.visits:
            routing.add_unclipped_logs(self._columns, states, log_probs)
        return _row_sums(
            log_probs.take(traversal.back).astype(np.float64).reshape(-1, stride)
        )

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        context = self._shape.context
        stride = self._shape.stride
        shape = (len(rows) - context) // stride + 1, context, self._shape.width
        return np.ndarray(
            shape, rows.dtype, rows, 0, (stride * rows.strides[0], *rows.strides)
        )

    def _forward(self, stream: np.ndarray, hidden: np.ndarray) -> None:
        params, stride = self._parts, self._shape.stride
        keys = params["embedding"].take(stream, axis=0)
        query_inputs = keys[-len(hidden) :]
        queries = (query_inputs @ params["query"]).reshape(
            -1, stride, self._shape.width
        )
        attention = queries @ self._windows(np.asfortranarray(keys)).mT
        attention += self._bias
        np.exp(attention, out=attention)
        attention /= _repeat_across_columns(
            _mask_clipped(_row_sums(attention), _SAFE_LOG_SUM), attention
        )
        attended = np.matmul(attention, self._windows(keys), out=queries).reshape(
            query_inputs.shape
        )
        del attention
        residual = attended @ params["value"]
        residual += query_inputs
        activations = np.matmul(residual, params["up"], out=attended)
        np.matmul(
            activations.clip(0, np.inf, out=activations), params["down"], out=hidden
        )
        hidden += residual
        hidden[:, -1] = 1


class AttentionModel:
    """A causal self-attention language model with a hierarchical softmax output.

    All parameters are stored as rows of the ``weights`` matrix, so replicas are easy to average.
    ``counts`` holds the token frequencies, with the end-of-text token last. They determine the
    Huffman tree, and the untrained model predicts this unigram distribution.
    """

    def __init__(self, counts: np.ndarray, config: ModelConfig = ModelConfig()):
        counts = counts + 0.5
        self.shape, self.end = config, len(counts) - 1
        self._paths = _huffman_paths(counts)
        # Number the leaves so that every subtree is contiguous and the root's own leaves come last.
        depths = (self._paths >= 0).sum(axis=0)
        leaf_order = np.lexsort([*self._paths[::-1], depths == 1])
        # A trailing sentinel leaf represents the padding target -1.
        token_to_leaf = np.append(np.argsort(leaf_order), len(counts))
        self._leaf_of = token_to_leaf.astype(np.min_scalar_type(len(counts)))
        dense_paths = self._paths[:_DENSE_LEVELS, leaf_order]
        self._busy_levels = [
            _DenseLevel(depth, slots) for depth, slots in enumerate(dense_paths)
        ]
        self._deep_paths = np.ascontiguousarray(self._paths[_DENSE_LEVELS:, leaf_order])
        self._is_deep = depths[leaf_order] > _DENSE_LEVELS
        positions = np.arange(config.context)
        self._distances = positions[-config.stride :, None] - positions
        self._is_past = (self._distances >= 0).astype(np.float32)

        width = config.width
        sizes = dict(
            embedding=len(counts), query=width, value=width, up=width, down=width
        )
        sizes |= dict(distance=-(-config.context // width), tree=self._paths.max() + 1)
        self._first_row = dict(zip(sizes, sizes_to_offsets(list(sizes.values()))))
        self._n_rows = sizes
        initial_weights = np.random.default_rng(0).normal(
            0, 0.1, (sum(sizes.values()), width)
        )
        self.weights = initial_weights.astype(np.float32)
        self.squares = np.ones(len(self.weights), np.float32)

        position_bias = self._part("distance").reshape(-1)
        position_bias[:] = -np.abs(np.arange(len(position_bias)) - 1) / 2
        level, token = np.nonzero(self._paths >= 0)
        branch_counts = np.bincount(self._paths[level, token], counts[token]).reshape(
            -1, _BRANCHING_FACTOR
        )
        priors = np.maximum(
            branch_counts / branch_counts.sum(axis=1, keepdims=True),
            np.exp(-_MAX_LOGIT),
        )
        self._part("tree")[:] = 0
        self._part("tree")[:, -1] = np.log(priors).ravel()

    def _part(self, name: str) -> np.ndarray:
        return self.weights[self._first_row[name] :][: self._n_rows[name]]

    def windows(self, tokens: np.ndarray, sizes: np.ndarray) -> ContextWindows:
        """Split concatenated texts into windows. End tokens left-pad and terminate each text."""
        context = self.shape.context
        stride = self.shape.stride
        n_windows = sizes // stride + 1
        left_pad = context - stride + 1
        starts = sizes_to_offsets(left_pad + n_windows * stride)
        stream = np.full(starts[-1], self.end, np.int32)
        run_lengths = np.column_stack(
            [np.full(len(sizes), left_pad), sizes, n_windows * stride - sizes]
        )
        stream[
            np.tile([False, True, False], len(sizes)).repeat(run_lengths.ravel())
        ] = tokens
        text_indices = parent_indices(n_windows)
        spans = sliding_window_view(stream, context + 1)
        spans = spans[starts[text_indices] + concat_ranges(0, n_windows) * stride]
        targets = spans[:, left_pad:].copy()
        last_windows = n_windows.cumsum() - 1
        targets[last_windows] = np.where(
            np.arange(stride) <= (sizes % stride)[:, None], targets[last_windows], -1
        )
        return ContextWindows(spans[:, :-1], targets, text_indices)

    def log10_probabilities(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        context = self.shape.context
        stride = self.shape.stride
        params = self._parts()
        stream, windows = self._even_windows(tokens, sizes)
        log_probs = np.empty(len(windows.texts))
        bias = np.where(
            self._is_past, params["distance"].take(self._distances), -np.inf
        )
        scorer = _Scorer(self.shape, params, bias)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(log_probs), _SCORING_WINDOWS):
                targets = windows.targets[start : start + _SCORING_WINDOWS]
                batch_tokens = stream[start * stride :][
                    : context - stride + targets.size
                ]
                log_probs[start : start + len(targets)] = scorer.likelihoods(
                    batch_tokens, self._descent(targets)
                )
        nan_indices = np.flatnonzero(np.isnan(log_probs))
        for start in range(0, len(nan_indices), _SCORING_WINDOWS):
            to_rescore = nan_indices[start : start + _SCORING_WINDOWS]
            log_probs[to_rescore] = self.evaluate(
                windows.inputs[to_rescore], windows.targets[to_rescore]
            )
        return np.bincount(windows.texts, log_probs) / np.log(10)

    def _even_windows(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ContextWindows]:
        """Return a token stream and its :meth:`windows` as views spaced ``stride`` tokens apart.

        A text's trailing padding is the next text's left context, so its last window may have no
        targets.
        """
        stride = self.shape.stride
        overlap = self.shape.context - self.shape.stride
        n_windows = (sizes + overlap) // stride + 1
        run_lengths = np.column_stack([sizes, n_windows * stride - sizes])
        is_token = np.tile([True, False], len(sizes)).repeat(run_lengths.ravel())
        targets = np.full(len(is_token), -1, np.int32)
        targets[is_token] = tokens
        targets[sizes_to_offsets(n_windows)[:-1] * stride + sizes] = self.end
        stream = np.full(overlap + 1 + len(targets), self.end, np.int32)
        np.copyto(stream[overlap + 1 :], targets, where=is_token)
        inputs = sliding_window_view(stream[:-1], self.shape.context)[::stride]
        return stream, ContextWindows(
            inputs, targets.reshape(-1, stride), parent_indices(n_windows)
        )

    def learn(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Train for one epoch on shuffled mini-batches of the texts' windows."""
        windows = self.windows(tokens, sizes)
        batch_size = self.shape.batch_windows
        params = self._parts()
        order = np.random.default_rng(len(tokens)).permutation(len(windows.texts))
        batch_indices = (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        )
        batches = (
            self._batch(windows.inputs[idx], windows.targets.take(idx, axis=0))
            for idx in batch_indices
        )
        for presorted in batched(batches, _PRESORTED_BATCHES):
            for batch in presorted:
                self._step(batch.rows, self._gradient(params, batch))

    def evaluate(
        self, inputs: np.ndarray, targets: np.ndarray, gradients: list | None = None
    ):
        """Return the log likelihood of each window.

        If ``gradients`` is given, append a tuple of distinct row indices into ``weights`` and the
        loss gradient for those rows.
        """
        params = self._parts()
        traversal = self._descent(targets)
        if gradients is not None:
            batch = self._batch(inputs, targets)
            gradients.append((batch.rows, self._gradient(params, batch)))
        states = traversal.states(self._forward(params, inputs)[-1])
        log_probs = np.zeros(len(states), states.dtype)
        for routing in traversal.visits:
            routing.add_logs(params["tree"], states, log_probs)
        return (
            log_probs.take(traversal.back)
            .reshape(targets.shape)
            .sum(axis=1, dtype=np.float64)
        )

    def _parts(self) -> dict[str, np.ndarray]:
        """Return views of the weights by name, with the tree indexed by node and branch."""
        params = {name: self._part(name) for name in self._n_rows}
        return params | dict(
            tree=params["tree"].reshape(-1, _BRANCHING_FACTOR, self.shape.width)
        )

    def _descent(self, targets: np.ndarray) -> _TreeTraversal:
        leaves = self._leaf_of.take(targets.ravel())
        positions = leaves.argsort(kind="stable")[: np.count_nonzero(targets >= 0)]
        leaves = leaves.take(positions).astype(np.intp)
        routings = [_DenseRouting(level, leaves) for level in self._busy_levels]
        (deep_rows,) = self._is_deep.take(leaves).nonzero()
        if len(deep_rows):
            paths = self._deep_paths.take(leaves.take(deep_rows), axis=1)
            routings.append(_DeepRouting(deep_rows, paths, blank=len(positions)))
        inverse_indices = np.full(targets.size, len(positions))
        inverse_indices[positions] = np.arange(len(positions))
        return _TreeTraversal(positions, inverse_indices, routings)

    def _batch(self, inputs: np.ndarray, targets: np.ndarray) -> _TrainingBatch:
        traversal = self._descent(targets)
        tokens = inputs.ravel().astype(self._leaf_of.dtype)
        order = tokens.argsort(kind="stable")
        starts, sizes = find_equal_runs(tokens.take(order))
        nodes = np.concatenate([routing.nodes for routing in traversal.visits])
        dense_offset = self._first_row["query"]
        tree_offset = self._first_row["tree"]
        branch_rows = (tree_offset + nodes * _BRANCHING_FACTOR)[:, None] + np.arange(
            _BRANCHING_FACTOR
        )
        rows = (
            tokens.take(order.take(starts)),
            np.arange(dense_offset, tree_offset),
            branch_rows,
        )
        return _TrainingBatch(
            inputs,
            _RowSegments(order, starts, sizes),
            traversal,
            np.concatenate(rows, axis=None),
        )

    def _forward(
        self, params: dict[str, np.ndarray], inputs: np.ndarray
    ) -> list[np.ndarray]:
        """Run the forward pass and return each layer's output, from keys to hidden states."""
        width = self.shape.width
        stride = self.shape.stride
        keys = params["embedding"].take(inputs, axis=0)
        query_inputs = keys[:, -stride:].reshape(-1, width)
        queries = _chunked_matmul(query_inputs, params["query"]).reshape(
            -1, stride, width
        )
        attention = queries @ keys.mT
        attention += params["distance"].take(self._distances)
        attention = _clipped_exp(attention)
        attention *= self._is_past
        attention /= _repeat_across_columns(_row_sums(attention), attention)
        attended = (attention @ keys).reshape(-1, width)
        residual = _chunked_matmul(attended, params["value"])
        residual += query_inputs
        activations = _chunked_matmul(residual, params["up"])
        activations.clip(0, np.inf, out=activations)
        hidden = _chunked_matmul(activations, params["down"])
        hidden += residual
        # Fix the last unit at 1 so that the last column of the tree weights acts as a bias.
        hidden[:, -1] = 1
        return [
            keys,
            query_inputs,
            queries,
            attention,
            attended,
            residual,
            activations,
            hidden,
        ]

    def _gradient(
        self, params: dict[str, np.ndarray], batch: _TrainingBatch
    ) -> np.ndarray:
        """Compute the loss gradient with respect to the weight rows in ``batch.rows``.

        Arrays are freed or overwritten early so that later ones reuse memory still in cache.
        """
        width = self.shape.width
        stride = self.shape.stride
        traversal = batch.descent
        layers = self._forward(params, batch.inputs)
        states = traversal.states(layers.pop())
        d_states = np.empty_like(states)
        d_states[-1] = 0
        d_tree = [
            routing.add_slopes(params["tree"], states, d_states)
            for routing in traversal.visits
        ]
        d_hidden = d_states.take(traversal.back, axis=0)
        del states, d_states
        d_hidden[:, -1] = 0

        d_down = layers[-1].T @ d_hidden
        d_activations = _chunked_matmul(d_hidden, params["down"].T)
        d_activations *= layers.pop() > 0
        d_up = layers.pop().T @ d_activations
        d_residual = np.add(
            d_hidden, _chunked_matmul(d_activations, params["up"].T), out=d_hidden
        )
        del d_activations

        keys, query_inputs, queries, attention, attended = layers
        d_value = attended.T @ d_residual
        d_attended = _chunked_matmul(d_residual, params["value"].T)
        weighted_means = _row_sums(np.multiply(attended, d_attended, out=attended))
        d_attended = d_attended.reshape(queries.shape)
        d_logits = d_attended @ keys.mT
        d_logits -= _repeat_across_columns(weighted_means, d_logits)
        d_logits *= attention
        d_distance = np.zeros(params["distance"].size, keys.dtype)
        np.add.at(d_distance, self._distances.ravel(), d_logits.sum(axis=0).ravel())
        d_queries = (d_logits @ keys).reshape(query_inputs.shape)
        d_query = query_inputs.T @ d_queries
        d_residual += _chunked_matmul(d_queries, params["query"].T)
        d_keys = np.matmul(d_logits.mT, queries, out=keys)
        d_keys += attention.mT @ d_attended
        d_keys[:, -stride:] += d_residual.reshape(queries.shape)
        d_embedding = batch.by_token.sums(d_keys.reshape(-1, width))
        grads = [d_embedding, d_query, d_value, d_up, d_down, d_distance, *d_tree]
        return np.concatenate([grad.reshape(-1, width) for grad in grads])

    def _step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        sum_squares = self.squares.take(rows)
        sum_squares += _row_sums(gradient * gradient) / self.shape.width
        self.squares[rows] = sum_squares
        gradient *= _repeat_across_columns(
            self.shape.learning_rate / np.sqrt(sum_squares), gradient
        )
        updated_weights = np.subtract(
            self.weights.take(rows, axis=0), gradient, out=gradient
        )
        _put_rows(self.weights, rows, updated_weights)
