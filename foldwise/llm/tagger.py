"""A character-level bidirectional LSTM with CRF transitions that finds spans in texts of any length.

The network reads overlapping windows. Each character takes its tag scores from the window in which it has context
on both sides, and one Viterbi pass decodes the whole text, so a span may cross any number of windows.
Tags follow the BIO scheme: 0 is outside, 2i + 1 begins a span of kind i, and 2i + 2 continues it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from foldwise.llm import texts
from foldwise.llm.texts import Joined

WINDOW = 256
CONTEXT_CHARS = 16
WINDOWS_PER_CALL = 640
# Each ASCII character has its own symbol ID, and all other characters share the last one.
N_SYMBOLS = 129
PADDING = ord("\n")
EMBEDDING_DIM = 8
# Transition scores are clipped, and training uses a softmax-margin loss (Gimpel and Smith, 2010). Together they
# make the network confident enough on ordinary text that decoding can skip it.
MAX_TRANSITION = 1.0
MARGIN = 1.0
MAX_GRADIENT_NORM = 1.0

Span = tuple[str, int, int]
Weights = dict[str, np.ndarray]


def _to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    return np.minimum(code_points, N_SYMBOLS - 1).astype(np.uint8)


def initial_weights(n_tags: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with embeddings clustered by character class (digits, uppercase, lowercase)."""
    embedding = rng.normal(0, 0.7, (EMBEDDING_DIM, N_SYMBOLS))
    for first, last in ("09", "AZ", "az"):
        char_range = slice(ord(first), ord(last) + 1)
        embedding[:, char_range] = (
            embedding[:, [ord(first)]] + 0.3 * embedding[:, char_range]
        )
    embedding[:, -1] = embedding[:, ord("z")]
    gates = rng.normal(
        0,
        0.5 / np.sqrt(EMBEDDING_DIM + hidden_size),
        (2, 4 * hidden_size, EMBEDDING_DIM + 1 + hidden_size),
    )
    gates[:, hidden_size : 2 * hidden_size, EMBEDDING_DIM] = np.linspace(
        0, 1.5, hidden_size
    )
    output = rng.normal(0, 0.1, (2, n_tags, 1 + hidden_size))
    output[:, 0, 0] = 2
    weights = {
        "embedding": embedding,
        "gates": gates,
        "output": output,
        "transitions": np.zeros((n_tags, n_tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _forward_pass(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Run the BiLSTM on `symbols` (step, window) and return the tag scores (step, tag, window) and the states.

    A state stacks the embedding, a bias term and the previous hidden state, for both directions. `tape` records the
    activations for backpropagation. The sigmoid input, forget and output gates use tanh, like the cell candidate.
    """
    n_steps, batch_size = symbols.shape
    hidden_size = weights["gates"].shape[1] // 4
    states = np.empty(
        (n_steps + 1, 2, EMBEDDING_DIM + 1 + hidden_size, batch_size),
        weights["gates"].dtype,
    )
    embedded = weights["embedding"].take(symbols, axis=1, mode="wrap").swapaxes(0, 1)
    states[:n_steps, 0, :EMBEDDING_DIM], states[:n_steps, 1, :EMBEDDING_DIM] = (
        embedded,
        embedded[::-1],
    )
    states[:, :, EMBEDDING_DIM], states[0, :, -hidden_size:] = 1, 0
    cell = np.zeros((2, hidden_size, batch_size), states.dtype)
    gate_buffer = np.empty((2, 4 * hidden_size, batch_size), states.dtype)
    cell_buffer = np.empty_like(cell)
    gates = gate_buffer.reshape(2, 4, hidden_size, batch_size)
    sigmoid_gates = gate_buffer[:, : 3 * hidden_size]
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    for step in range(n_steps):
        np.tanh(
            np.matmul(weights["gates"], states[step], out=gate_buffer), out=gate_buffer
        )
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        prev_cell = None if tape is None else cell.copy()
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=cell_buffer)
        np.multiply(
            output_gate,
            np.tanh(cell, out=cell_buffer),
            out=states[step + 1, :, -hidden_size:],
        )
        if tape is not None:
            tape.append((gates.copy(), prev_cell, cell_buffer.copy()))
    scores = weights["output"][0] @ states[1:, 0, EMBEDDING_DIM:]
    scores += weights["output"][1] @ states[:0:-1, 1, EMBEDDING_DIM:]
    return scores, states


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of `tags` and its score and transition gradients with forward-backward."""
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    scores = scores - MARGIN * one_hot
    scores -= scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(scores)
    norms = np.empty(tags.shape, scores.dtype)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0, out=norms[step])
    potentials /= norms[:, None]
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (potentials[step] * backward[step])

    expected = exp_transitions * np.tensordot(
        forward[:-1], (potentials * backward)[1:], [(0, 2), (0, 2)]
    )
    observed = np.tensordot(one_hot[:-1], one_hot[1:], [(0, 2), (0, 2)])
    loss = (
        np.log(norms).sum() - (scores * one_hot).sum() - (transitions * observed).sum()
    )
    return float(loss), forward * backward - one_hot, expected - observed


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss for a batch of windows, and its gradients by backpropagation through time."""
    tape: list = []
    scores, states = _forward_pass(weights, symbols, tape)
    loss, grad_scores, grad_transitions = _crf_loss_and_gradients(
        scores, weights["transitions"], tags
    )
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_output = (weights["output"].mT @ grad_scores)[:, :, 1:]

    gates, prev_cell, cell_tanh = map(np.stack, zip(*tape, strict=True))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    gate_derivatives = 2 * gates * (1 - gates)
    gate_derivatives[:, :, 3] = 1 - candidate**2
    grad_gates = gate_derivatives * np.stack(
        [candidate, prev_cell, cell_tanh, input_gate], axis=2
    )
    cell_derivatives = output_gate * (1 - cell_tanh**2)
    hidden_size = candidate.shape[2]
    grad_gates_flat = grad_gates.reshape(len(tape), 2, 4 * hidden_size, -1)
    recurrent_weights = weights["gates"].mT[:, -hidden_size:].copy()
    grad_recurrent, grad_cell = 0, 0
    for step in reversed(range(len(tape))):
        grad_hidden = grad_output[step] + grad_recurrent
        grad_cell = grad_cell + grad_hidden * cell_derivatives[step]
        for gate, grad_upstream in enumerate(
            (grad_cell, grad_cell, grad_hidden, grad_cell)
        ):
            grad_gates[step, :, gate] *= grad_upstream
        grad_recurrent = recurrent_weights @ grad_gates_flat[step]
        grad_cell = grad_cell * forget_gate[step]

    grad_input = weights["gates"].mT[:, :EMBEDDING_DIM] @ grad_gates_flat
    grad_embedded = (grad_input[:, 0] + grad_input[::-1, 1]).swapaxes(0, 1)
    return loss, {
        "embedding": np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS)
                for row in grad_embedded
            ]
        ),
        "gates": (grad_gates_flat @ states[:-1].mT).sum(axis=0),
        "output": (grad_scores @ states[1:, :, EMBEDDING_DIM:].mT).sum(axis=0),
        "transitions": grad_transitions,
    }


def viterbi_tags(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode the concatenated segments in `scores` (character, tag), assuming tag 0 before and after each."""
    positions, steps = texts.time_major(lengths)
    path_scores = np.ascontiguousarray(scores[positions].T)
    path_scores[:, : len(lengths)] += transitions[0, :, None]
    for prev_step, step in zip(steps, steps[1:], strict=False):
        prev_scores = path_scores[
            :, None, prev_step.start : prev_step.start + step.stop - step.start
        ]
        path_scores[:, step] += (prev_scores + transitions[:, :, None]).max(axis=0)
    tags = np.empty(len(scores), np.intp)
    next_tags = np.zeros(len(lengths), np.intp)
    for step in reversed(steps):
        active_tags = next_tags[: step.stop - step.start]
        tags[positions[step]] = active_tags[:] = (
            path_scores[:, step] + transitions[:, active_tags]
        ).argmax(axis=0)
    return tags


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF model: its weights and the span kinds that it predicts."""

    kinds: tuple[str, ...]
    weights: Weights

    def window_scores(self, joined: Joined) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tag scores (step, tag, window) with the context trimmed, and each step's position (-1 for padding)."""
        stride = WINDOW - 2 * CONTEXT_CHARS
        symbols = _to_symbol_ids(joined.codes)
        window_counts = -(-(np.diff(joined.offsets) - 1) // stride)
        starts = np.repeat(joined.offsets[:-1], window_counts)
        ends = np.repeat(joined.offsets[1:] - 1, window_counts)
        window_starts = (
            starts
            + stride
            * texts.segment_indices(np.zeros_like(window_counts), window_counts)
            - CONTEXT_CHARS
        )
        for batch_start in range(0, len(window_starts), WINDOWS_PER_CALL):
            batch = slice(batch_start, batch_start + WINDOWS_PER_CALL)
            # Pad windows that extend past their text by repeating the newline separator on either side.
            positions = (window_starts[batch] + np.arange(WINDOW)[:, None]).clip(
                starts[batch] - 1, ends[batch]
            )
            scores, _ = _forward_pass(self.weights, symbols.take(positions))
            yield scores[CONTEXT_CHARS:-CONTEXT_CHARS], np.where(
                positions < ends[batch], positions, -1
            )[CONTEXT_CHARS:-CONTEXT_CHARS]

    def tags(self, joined: Joined) -> tuple[np.ndarray, np.ndarray]:
        """Decode each full text and return the sorted positions that fall inside a span, with their tags.

        Where tag 0 leads by more than any two transitions can offset, every optimal path uses it. Only the
        segments between such characters need decoding, and the result is still exact.
        """
        transitions = self.weights["transitions"]
        max_gain = (
            (transitions - transitions[:, :1]).max(axis=0)
            + (transitions - transitions[:1]).max(axis=1)
        )[1:, None]
        position_batches = [np.empty(0, np.int64)]
        score_batches = [np.empty((0, len(transitions)), np.float32)]
        for scores, positions in self.window_scores(joined):
            step, window = np.nonzero(
                ((scores[:, 1:] + max_gain).max(axis=1) >= scores[:, 0])
                & (positions >= 0)
            )
            position_batches.append(positions[step, window])
            score_batches.append(scores[step, :, window])
        order = np.argsort(np.concatenate(position_batches))
        candidates = np.concatenate(position_batches)[order]
        scores = np.concatenate(score_batches)[order]
        lengths = np.diff(
            np.flatnonzero(np.diff(candidates, prepend=-2) > 1), append=len(candidates)
        )
        tags = viterbi_tags(scores.astype(float) - scores[:, :1], lengths, transitions)
        return candidates[tags > 0], tags[tags > 0]

    def spans(self, chunk: Sequence[str]) -> list[list[Span]]:
        """Return each text's (kind, start, end) spans in code points. The kind is a majority vote over characters."""
        joined = Joined.of(chunk)
        positions, tags = self.tags(joined)
        start_indices = np.flatnonzero(
            (tags % 2 == 1) | (np.diff(positions, prepend=-2) > 1)
        )
        spans_by_text: list[list[Span]] = [[] for _ in chunk]
        span_starts = positions[start_indices]
        for text_index, span_start, span_tags in zip(
            joined.owners(span_starts),
            span_starts,
            np.split(tags, start_indices)[1:],
            strict=True,
        ):
            start = int(span_start - joined.offsets[text_index])
            spans_by_text[text_index].append(
                (
                    self.kinds[np.bincount((span_tags - 1) // 2).argmax()],
                    start,
                    start + len(span_tags),
                )
            )
        return spans_by_text


def _encode_windows(
    windows: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.full((WINDOW, len(windows)), PADDING, np.uint8)
    tags = np.zeros((WINDOW, len(windows)), np.intp)
    for column, (text, spans) in enumerate(windows):
        symbol_ids = _to_symbol_ids(Joined.of([text]).codes[:WINDOW])
        symbols[: len(symbol_ids), column] = symbol_ids
        for kind, start, end in spans:
            tags[max(start, 0) : max(end, 0), column] = 2 * kinds.index(kind) + 2
            tags[max(start, 0) : max(start + 1, 0), column] = 2 * kinds.index(kind) + 1
    return symbols, tags


def train_tagger(
    windows: Iterator[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    *,
    hidden_size: int = 12,
    updates: int = 500,
    batch_size: int = 16,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Maximise the CRF likelihood with Adam over an infinite iterator of labelled texts of up to WINDOW characters."""
    weights = initial_weights(
        2 * len(kinds) + 1, hidden_size, np.random.default_rng(seed)
    )
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, updates + 1):
        symbols, tags = _encode_windows(
            [next(windows) for _ in range(batch_size)], kinds
        )
        _, gradients = loss_and_gradients(weights, symbols, tags)
        grad_norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        scale = 1 / max(symbols.size, grad_norm / MAX_GRADIENT_NORM)
        step_size = learning_rate * min(1, 3 * (1 - (step - 1) / updates))
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (scale * gradient - first_moments[name])
            second_moments[name] += 0.02 * (
                (scale * gradient) ** 2 - second_moments[name]
            )
            denominator = np.sqrt(second_moments[name] / (1 - 0.98**step)) + 1e-8
            weights[name] -= (
                step_size * first_moments[name] / (1 - 0.9**step) / denominator
            )
        weights["transitions"].clip(
            -MAX_TRANSITION, MAX_TRANSITION, out=weights["transitions"]
        )
    return Tagger(tuple(kinds), weights)
