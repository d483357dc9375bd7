"""Locality-sensitive hashing for edit distance through the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

The embedding is a random walk over a string. Each step emits the current symbol, and a random bit that depends on the
step and the symbol decides whether to advance. Walks over two similar strings lose alignment at an edit but quickly
resynchronise, so their embeddings differ in few coordinates. An LSH key is a hash of randomly sampled coordinates.
"""

from dataclasses import dataclass

import numpy as np

ALPHABET_SIZE = 64


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and a sample of its coordinates."""

    moves: np.ndarray  # whether the walk advances, per step and symbol
    samples: np.ndarray  # indices of the sampled steps
    marks: np.ndarray  # random value added to the key, per sampled step and symbol

    @classmethod
    def draw(cls, window: int, n_samples: int, rng: np.random.Generator) -> "Walk":
        """Generate a random walk for strings of ``window`` symbols, averaging two steps per symbol."""
        n_steps = 2 * window
        # Use stratified sampling, since adjacent steps would often read the same symbol twice.
        strata_bounds = np.linspace(0, n_steps, min(n_samples, n_steps) + 1).astype(int)
        samples = rng.integers(strata_bounds[:-1], strata_bounds[1:])
        return cls(
            rng.random((n_steps, ALPHABET_SIZE)) < 0.5,
            samples,
            rng.integers(2**63, size=(len(samples), ALPHABET_SIZE)),
        )

    def transitions(self) -> np.ndarray:
        """Build the table of state increments per step and symbol, which avoids materialising the embedding.

        The state is packed into one integer: the low bits hold step * ``ALPHABET_SIZE``, the high bits the running key.
        """
        n_steps = len(self.moves)
        increments = np.full((n_steps, ALPHABET_SIZE), ALPHABET_SIZE)
        increments[self.samples] += self.marks << (n_steps * ALPHABET_SIZE).bit_length()
        table = np.zeros((n_steps + 1, ALPHABET_SIZE), np.int64)
        for step in reversed(range(n_steps)):
            table[step] = increments[step] + np.where(
                self.moves[step], 0, table[step + 1]
            )
        return table.ravel()


def window_keys(columns: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each window's LSH key for one walk. ``columns`` has one row per position and one column per window."""
    step_bits = (len(transitions) - ALPHABET_SIZE).bit_length()
    states, indices, increments = (
        np.zeros(columns.shape[1], np.int64) for _ in range(3)
    )
    for symbols in columns:
        np.bitwise_and(states, (1 << step_bits) - 1, out=indices)
        indices += symbols
        states += transitions.take(indices, out=increments, mode="clip")
    return states >> step_bits


def window_columns(symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Extract the windows of ``symbols`` beginning at ``starts``, in the layout ``window_keys`` expects."""
    if not len(starts):
        return np.empty((window, 0), np.int64)
    return np.lib.stride_tricks.sliding_window_view(symbols, window)[starts].T.astype(
        np.int64, order="C"
    )
