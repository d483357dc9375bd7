"""Character-level BiLSTM-CRF sequence tagger (Lample et al., NAACL 2016), implemented in NumPy.

The model is small enough to run on every character of a corpus. It uses hard (piecewise linear) sigmoid and tanh
activations, which cost an eighth as much as the smooth ones. Arrays have shape (time, feature, window), so each
timestep over a batch of windows is one small matrix multiplication. Tag 0 is the outside tag (not in any span).
"""

import math
import re
from dataclasses import dataclass

import numpy as np

from pollferry.llm.batches import SPACE, encode_texts, ragged_range
from pollferry.llm.training import Adam

# ASCII plus one out-of-vocabulary symbol for all other characters.
_VOCAB_SIZE = 129
_NUM_GATES = 4
_EMBEDDING_DIM = 7
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model parameters."""

    embedding: np.ndarray  # (feature, symbol)
    cells: (
        np.ndarray
    )  # (direction, gate unit, input); the input is the hidden state, the embedding and a constant 1
    output: np.ndarray  # (direction, tag, hidden unit)
    bias: np.ndarray  # (tag, 1)
    transitions: np.ndarray  # (from tag, to tag)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.cells, self.output, self.bias, self.transitions]

    def spans(
        self, texts: list[str], window: int = 320, margin: int = 24
    ) -> list[list[tuple[int, int, int]]]:
        """Predict the ``(tag, start, end)`` spans of each text, with offsets in code points.

        Texts are split into overlapping windows that are first decoded independently. Each character takes its scores
        from the window that gives it ``margin`` characters of context on both sides. Consecutive windows containing
        an entity are then decoded again as one sequence, so spans are not split or duplicated at window boundaries.
        """
        codes, bounds = encode_texts(texts)
        stride = window - 2 * margin
        window_counts = -(-(np.diff(bounds) - 1) // stride)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = ragged_range(window_counts) * stride
        # Pad each text with spaces to a whole number of windows so that adjacent texts cannot affect it.
        padded_starts = np.cumsum([0, *(window_counts * stride + 2 * margin)])
        padded = np.full(padded_starts[-1] + window, SPACE, np.uint8)
        for dest, start, end in zip(padded_starts + margin, bounds + 1, bounds[1:]):
            padded[dest : dest + end - start] = to_input_symbols(codes[start:end])
        windows = np.lib.stride_tricks.sliding_window_view(padded, window)

        entity_windows = [np.empty(0, np.int64)]
        scores = [np.empty((0, stride, len(self.bias)), np.float32)]
        for first_window in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(first_window, first_window + _WINDOWS_PER_BATCH)
            emissions = self.emissions(
                np.ascontiguousarray(
                    windows[padded_starts[text_indices[batch]] + offsets[batch]].T
                )
            )
            tagged = np.flatnonzero(_has_entity(emissions, self.transitions))
            entity_windows.append(first_window + tagged)
            scores.append(
                emissions[margin : margin + stride, :, tagged].transpose(2, 0, 1)
            )

        entity_windows = np.concatenate(entity_windows)
        scores = np.concatenate(scores)
        spans = [[] for _ in texts]
        run_starts = np.flatnonzero(
            (np.diff(entity_windows, prepend=-2) > 1) | (offsets[entity_windows] == 0)
        )
        tags = viterbi_decode(
            scores.reshape(-1, len(self.bias)),
            np.diff([*run_starts, len(entity_windows)]) * stride,
            self.transitions,
        )
        for first_window, path in zip(
            entity_windows[run_starts].tolist(), np.split(tags, run_starts[1:] * stride)
        ):
            text_index, offset = text_indices[first_window], int(offsets[first_window])
            run_spans = _path_to_spans(path[: len(texts[text_index]) - offset])
            spans[text_index] += [
                (tag, offset + start, offset + end) for tag, start, end in run_spans
            ]
        return spans

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag at each character, for ``symbols`` of shape (time, window)."""
        seq_len, batch_size = symbols.shape
        units = self.output.shape[2]
        inputs = np.zeros((2, self.cells.shape[2], batch_size), np.float32)
        inputs[:, -1] = 1
        cell_state = np.zeros((2, units, batch_size), np.float32)
        emissions = np.tile(self.bias, (seq_len, 1, batch_size))
        for t_forward, t_backward in enumerate(reversed(range(seq_len))):
            for direction, t in enumerate((t_forward, t_backward)):
                self.embedding.take(
                    symbols[t], axis=1, out=inputs[direction, units:-1], mode="clip"
                )
            _lstm_step(self.cells, inputs, cell_state, inputs[:, :units])
            scores = self.output @ inputs[:, :units]
            emissions[t_forward] += scores[0]
            emissions[t_backward] += scores[1]
        return emissions


def to_input_symbols(codes: np.ndarray) -> np.ndarray:
    """Map each code point to its symbol in the model's vocabulary."""
    return np.minimum(codes, _VOCAB_SIZE - 1).astype(np.uint8)


def train_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    units: int = 8,
    steps: int = 500,
    batch_size: int = 48,
    seed: int = 0,
) -> Tagger:
    """Train a tagger by maximum likelihood. ``symbols`` and ``tags`` both have shape (window, time)."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(n_tags, units, rng)
    optimiser = Adam(tagger.parameters)
    for step in range(steps):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, gradients = loss_and_gradients(
            tagger, symbols[batch_indices].T, tags[batch_indices].T
        )
        grad_norm = math.sqrt(
            sum(float(np.square(gradient).sum()) for gradient in gradients)
        )
        learning_rate = 0.015 * (1 + math.cos(math.pi * step / steps))
        optimiser.step(
            [gradient / max(grad_norm, 1) for gradient in gradients], learning_rate
        )
    return tagger


def init_tagger(n_tags: int, units: int, rng: np.random.Generator) -> Tagger:
    """Randomly initialise a tagger that predicts no spans. Letters share one initial embedding, digits another."""
    characters = "".join(map(chr, range(_VOCAB_SIZE - 1))) + "a"
    char_classes = list(
        re.sub(
            r"\s", " ", re.sub(r"\d", "0", re.sub("[A-Za-z]", "a", characters))
        ).encode()
    )
    cells = rng.normal(0, 0.08, (2, _NUM_GATES * units, units + _EMBEDDING_DIM + 1))
    cells[:, :, -1] = np.repeat([0.5, 0.8, 0.6, 0], units)
    bias = np.zeros((n_tags, 1))
    bias[0] = 3
    embedding = rng.normal(0, 1, (_EMBEDDING_DIM, _VOCAB_SIZE))[:, char_classes]
    output = rng.normal(0, 0.1, (2, n_tags, units))
    parameters = [embedding, cells, output, bias, 2 * np.eye(n_tags)]
    return Tagger(*(np.ascontiguousarray(array, np.float32) for array in parameters))


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Compute the mean negative log-likelihood and parameter gradients for a batch of shape (time, window)."""
    (seq_len, batch_size), units, dtype = (
        symbols.shape,
        tagger.output.shape[2],
        tagger.cells.dtype,
    )
    bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    inputs = np.zeros((seq_len + 1, 2, tagger.cells.shape[2], batch_size), dtype)
    inputs[:-1, :, units:-1], inputs[:, :, -1] = (
        tagger.embedding[:, bidir_symbols].transpose(1, 2, 0, 3),
        1,
    )
    cell_states = np.zeros((seq_len + 1, 2, units, batch_size), dtype)
    gates = np.empty((seq_len, 2, _NUM_GATES, units, batch_size), dtype)
    for t in range(seq_len):
        cell_states[t + 1] = cell_states[t]
        gates[t] = _lstm_step(
            tagger.cells, inputs[t], cell_states[t + 1], inputs[t + 1, :, :units]
        )
    hidden_states = inputs[1:, :, :units]
    scores = tagger.output @ hidden_states
    loss, d_emissions, d_transitions = _crf_loss_and_gradients(
        scores[:, 0] + scores[::-1, 1] + tagger.bias, tags, tagger.transitions
    )

    # Backpropagation through time. Gradients flow only through activations that are not saturated.
    d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1).astype(dtype)
    d_hidden = tagger.output.transpose(0, 2, 1) @ d_scores
    input_gate, forget_gate, output_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
    d_gates = np.stack(
        [candidate, cell_states[:-1], cell_states[1:], input_gate], axis=2
    )
    d_gates *= (gates < 1) & (gates > np.array([0, 0, 0, -1], dtype)[:, None, None])
    unsaturated = np.abs(cell_states[1:]) < 1
    transposed_weights = np.ascontiguousarray(tagger.cells.transpose(0, 2, 1))
    d_inputs = np.zeros_like(inputs)
    d_cell_state = np.zeros_like(cell_states[0])
    for t in reversed(range(seq_len)):
        d_hidden_total = d_hidden[t] + d_inputs[t + 1, :, :units]
        d_cell_state = (d_cell_state + d_hidden_total * output_gate[t]) * unsaturated[t]
        d_gates[t] *= np.stack(
            [d_cell_state, d_cell_state, d_hidden_total, d_cell_state], axis=1
        )
        d_inputs[t] = transposed_weights @ d_gates[t].reshape(2, -1, batch_size)
        d_cell_state *= forget_gate[t]

    d_features = d_inputs[:-1, :, units:-1].transpose(2, 0, 1, 3)
    d_embedding = np.array(
        [
            np.bincount(bidir_symbols.ravel(), d_feature.ravel(), _VOCAB_SIZE)
            for d_feature in d_features
        ]
    )
    d_cells = (
        d_gates.reshape(seq_len, 2, -1, batch_size) @ inputs[:-1].transpose(0, 1, 3, 2)
    ).sum(0)
    d_output = (d_scores @ hidden_states.transpose(0, 1, 3, 2)).sum(0)
    return loss, [
        d_embedding,
        d_cells,
        d_output,
        d_emissions.sum((0, 2))[:, None],
        d_transitions,
    ]


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode the sequences concatenated in ``emissions``, assuming an outside tag before and after each."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order].astype(np.int64)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(lengths), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(emissions.shape, np.int8)
    tags = np.empty(len(emissions), np.int8)
    for t, n_active in enumerate(active_counts):
        path_scores = best_scores[:n_active, :, None] + transitions
        backpointers[starts[:n_active] + t] = path_scores.argmax(1)
        best_scores[:n_active] = path_scores.max(1) + emissions[starts[:n_active] + t]
    current_tags = (best_scores + transitions[:, 0]).argmax(1)
    for t, n_active in reversed(list(enumerate(active_counts))):
        tags[starts[:n_active] + t] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[
            starts[:n_active] + t, current_tags[:n_active]
        ]
    return tags


def _lstm_step(
    weights: np.ndarray,
    inputs: np.ndarray,
    cell_state: np.ndarray,
    hidden_state: np.ndarray,
) -> np.ndarray:
    """Run one timestep in both directions, update ``cell_state`` and ``hidden_state`` in place and return the gates."""
    gates = (weights @ inputs).reshape(2, _NUM_GATES, *cell_state.shape[1:])
    np.clip(gates[:, :3], 0, 1, out=gates[:, :3])
    input_gate = gates[:, 0]
    forget_gate = gates[:, 1]
    output_gate = gates[:, 2]
    candidate = gates[:, 3]
    np.clip(candidate, -1, 1, out=candidate)
    cell_state *= forget_gate
    cell_state += input_gate * candidate
    np.clip(cell_state, -1, 1, out=cell_state)
    np.multiply(output_gate, cell_state, out=hidden_state)
    return gates


def _has_entity(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each window's best path contains an entity tag. Scores are relative to the all-outside path."""
    relative_transitions = (transitions - transitions[0, 0])[:, :, None]
    best_scores = np.full(emissions.shape[1:], -np.inf, np.float32)
    best_scores[0] = 0
    for scores in emissions:
        best_scores = (best_scores[:, None] + relative_transitions).max(0) + (
            scores - scores[0]
        )
    return (best_scores + relative_transitions[:, 0]).max(0) > 0


def _crf_loss_and_gradients(
    emissions: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean negative log-likelihood and its gradients with the scaled forward-backward algorithm."""
    seq_len, n_tags, batch_size = emissions.shape
    shifted = (emissions - emissions.max(1, keepdims=True)).astype(float)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scales = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        unscaled = exp_emissions[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(0)
        forward[t] = unscaled / scales[t]
    exp_emissions /= scales
    for t in reversed(range(seq_len - 1)):
        backward[t] = exp_transitions @ (exp_emissions[t + 1] * backward[t + 1])

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    observed_transitions = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(0)
    expected_transitions = (
        forward[:-1] @ (exp_emissions[1:] * backward[1:]).transpose(0, 2, 1)
    ).sum(0) * exp_transitions
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss) / batch_size,
        (forward * backward - one_hot) / batch_size,
        (expected_transitions - observed_transitions) / batch_size,
    )


def _path_to_spans(path: np.ndarray) -> list[tuple[int, int, int]]:
    bounds = np.flatnonzero(np.diff(path, prepend=-1, append=-1)).tolist()
    return [
        (int(path[start]), start, end)
        for start, end in zip(bounds, bounds[1:])
        if path[start]
    ]
