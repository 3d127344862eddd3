"""A small linear-chain conditional random field in numpy.

Sequences are arrays of feature numbers, one row per token; feature 0 stands for
anything unseen in training and has no weight. Training maximises the penalised
likelihood with exact gradients from the forward-backward recursions; decoding is
Viterbi. Both handle many padded sequences at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    emission: np.ndarray     # features x labels
    transition: np.ndarray   # label x next label


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def pad(sequences: list[np.ndarray], fill: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Stack sequences of different lengths; the second result marks real tokens."""
    longest = max(len(s) for s in sequences)
    out = np.full((len(sequences), longest, *sequences[0].shape[1:]), fill, np.int64)
    real = np.zeros((len(sequences), longest), bool)
    for i, sequence in enumerate(sequences):
        out[i, :len(sequence)] = sequence
        real[i, :len(sequence)] = True
    return out, real


def train_chain(features: list[np.ndarray], labels: list[np.ndarray], n_features: int, n_labels: int,
                steps: int = 150, rate: float = 0.3, penalty: float = 0.02) -> ChainModel:
    """Fit by full-batch Adagrad on the exact gradient of the log-likelihood."""
    x, real = pad(features)
    y, _ = pad(labels)
    batch, length = real.shape
    emission, transition = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    squares = [np.full_like(emission, 1e-6), np.full_like(transition, 1e-6)]
    gold = np.eye(n_labels)[y] * real[..., None]
    gold_steps = np.einsum("bti,btj->ij", gold[:, :-1], gold[:, 1:])
    for _ in range(steps):
        score = emission[x].sum(2)
        forward, backward = np.zeros((2, batch, length, n_labels))
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            step = _log_sum(forward[:, t - 1, :, None] + transition, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = _log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)
        unary = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + transition
                      + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None])
        pair_sum = (pair * real[:, 1:, None, None]).sum((0, 1))
        slope = np.zeros_like(emission)
        np.add.at(slope, x, np.broadcast_to((gold - unary)[:, :, None, :], (*x.shape, n_labels)))
        slope[0] = 0
        for weights, gradient, square in ((emission, slope - penalty * emission, squares[0]),
                                          (transition, gold_steps - pair_sum - penalty * transition, squares[1])):
            square += gradient ** 2
            weights += rate * gradient / np.sqrt(square)
        emission[0] = 0
    return ChainModel(emission, transition)


def decode_chain(model: ChainModel, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """The most likely labels of each sequence (Viterbi over one padded batch)."""
    if not sequences:
        return []
    x, real = pad(sequences)
    score = model.emission[x].sum(2)
    batch, length, n_labels = score.shape
    best, back = score[:, 0], np.zeros((batch, length, n_labels), np.int64)
    for t in range(1, length):
        ways = best[:, :, None] + model.transition
        step = np.where(real[:, t, None], ways.argmax(1), np.arange(n_labels))
        back[:, t] = step
        best = np.where(real[:, t, None], ways.max(1) + score[:, t], best)
    path = np.zeros((batch, length), np.int64)
    path[:, -1] = best.argmax(1)
    for t in range(length - 1, 0, -1):
        path[:, t - 1] = back[np.arange(batch), t, path[:, t]]
    return [row[:len(sequence)] for row, sequence in zip(path, sequences)]
