"""The arithmetic of a log-bilinear language model (Mnih and Teh, 2012), as tasks run it.

The vectors of the last few units, each scaled by its position's weights, add up to a prediction. The next unit is
chosen in two steps, first its group and then one of that group's members, so that two small softmaxes normalise
thousands of units. An option's score is the product of the prediction and its target vector, plus a bias, plus the
logarithm of its share of the corpus.
"""

import functools
import itertools
from typing import NamedTuple

import numpy as np

from plaudit.learning.averaging import Weights
from plaudit.llm.texts import run_offsets, run_indices, run_sums

# The unit that ends a text. It also fills the context before a text's first word.
END = 0
# The scores of this many tokens fit the processor's cache.
BLOCK_SIZE_TOKENS = 1024
# This many tokens of one group share their noise samples.
BUNDLE_TOKENS = 16


class Tokens(NamedTuple):
    """Texts laid end to end with filling between them, and the places of their words and ends in that `stream`."""

    stream: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray, counts: np.ndarray, context: int) -> "Tokens":
        stream = np.full(len(units) + (context + 1) * len(counts), END, np.uint16)
        stream[
            np.arange(len(units)) + (context + 1) * run_indices(counts) + context
        ] = units
        return cls(
            stream,
            np.arange(len(units) + len(counts))
            + context * (run_indices(counts + 1) + 1),
        )

    def histories(self, places: np.ndarray, context: int) -> list[np.ndarray]:
        return [self.stream.take(places - back) for back in range(1, context + 1)]


class Groups(NamedTuple):
    """Each unit's share of the corpus and its group, and the units in the order of their groups with their `bounds`."""

    shares: np.ndarray
    of_unit: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_frequency(cls, shares: np.ndarray, most: int) -> "Groups":
        """Groups with equal sums of the roots of their shares, which makes the second step cheapest on average."""
        members = np.argsort(-shares, kind="stable")
        roots = np.sqrt(shares[members])
        sizes = np.unique(
            ((np.cumsum(roots) - roots) / roots.sum() * most).astype(int),
            return_counts=True,
        )[1]
        return cls(
            shares,
            run_indices(sizes)[members.argsort()].astype(np.uint16),
            members,
            run_offsets(sizes),
        )

    @property
    def totals(self) -> np.ndarray:
        return run_sums(self.shares[self.members], np.diff(self.bounds))


def init_weights(groups: Groups, context: int, dimensions: int, seed: int) -> Weights:
    """Weights that predict each unit by its share alone. `target` has the units and then the groups, bias last."""
    units = len(groups.shares)
    return {
        "context": np.random.default_rng(seed)
        .normal(0, 0.1, (units, dimensions))
        .astype(np.float32),
        "position": np.ones((context, dimensions), np.float32)
        / np.arange(1, context + 1, dtype=np.float32)[:, None],
        "target": np.zeros((units + len(groups.totals), dimensions + 1), np.float32),
    }


def _predict_embeddings(weights: Weights, histories: list[np.ndarray]) -> np.ndarray:
    """One row per token, ending in the 1 that a bias is multiplied by."""
    total = np.ones(
        (len(histories[0]), weights["target"].shape[1]), weights["target"].dtype
    )
    np.einsum(
        "pnd,pd->nd",
        weights["context"].take(histories, axis=0),
        weights["position"],
        out=total[:, :-1],
    )
    return total


def _log_softmax_at(scores: np.ndarray, chosen: np.ndarray | int) -> np.ndarray:
    scores -= scores.max(axis=0)
    own = scores[chosen, np.arange(scores.shape[1])]
    return own - np.log(np.exp(scores, out=scores).sum(axis=0))


def log_probabilities(weights: Weights, groups: Groups, tokens: Tokens) -> np.ndarray:
    """The natural logarithm of each token's unit's probability, normalised over all units."""
    targets = weights["target"].copy()
    targets[:, -1] += np.log(np.append(groups.shares, groups.totals))
    units = tokens.stream[tokens.places]
    order = groups.of_unit[units].argsort(kind="stable")
    starts = run_offsets(np.bincount(groups.of_unit[units]))
    ranks = groups.members.argsort() - groups.bounds[groups.of_unit]
    result = np.empty(len(units), np.float32)
    for group, (start, end) in enumerate(itertools.pairwise(starts)):
        members = targets[
            groups.members[groups.bounds[group] : groups.bounds[group + 1]]
        ]
        for first in range(start, end, BLOCK_SIZE_TOKENS):
            block = order[first : min(first + BLOCK_SIZE_TOKENS, end)]
            predictions = _predict_embeddings(
                weights,
                tokens.histories(tokens.places[block], len(weights["position"])),
            ).T
            result[block] = _log_softmax_at(
                targets[len(groups.shares) :] @ predictions, group
            )
            result[block] += _log_softmax_at(members @ predictions, ranks[units[block]])
    return result


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-values, 60)))


@functools.lru_cache(maxsize=4)
def _flat_indices(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


def _scatter_add_rows(
    rows: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """A matrix of zeros with each line of `values` added to its row. NumPy scatters cells far faster than rows."""
    total = np.zeros(shape, values.dtype)
    np.add.at(
        total.ravel(), _flat_indices(*shape).take(rows, axis=0).ravel(), values.ravel()
    )
    return total


def contrastive_gradients(
    weights: Weights,
    histories: list[np.ndarray],
    real: np.ndarray,
    noise: np.ndarray,
    counted: np.ndarray,
) -> Weights:
    """The gradient of the loss for telling `real` options from `noise`.

    `real` has a target row for each bundle, token and step, and `noise` one for each bundle, sample and step. Noise is
    drawn by the corpus shares, so they cancel out of the odds. Tokens that are not `counted` only fill their bundles.
    """
    bundles, samples, _ = noise.shape
    predictions = _predict_embeddings(weights, histories).reshape(
        bundles, -1, weights["target"].shape[1]
    )
    # All tokens of a bundle have the same group, so it is scored in one product with the noise.
    shared = np.column_stack([real[:, 0, 0], noise.reshape(bundles, -1)])
    own = real[:, :, 1]
    shared_vectors = weights["target"].take(shared, axis=0)
    own_vectors = weights["target"].take(own, axis=0)
    shift = float(np.log(samples))
    shared_errors = _sigmoid(
        predictions @ np.ascontiguousarray(shared_vectors.mT) - shift
    )
    shared_errors[:, :, 0] -= 1
    shared_errors *= counted[:, :, None]
    own_errors = (
        (_sigmoid(np.einsum("btd,btd->bt", predictions, own_vectors) - shift) - 1)
        * counted
    )[:, :, None]

    pull = np.ascontiguousarray(
        (shared_errors @ shared_vectors + own_errors * own_vectors)[:, :, :-1]
    )
    pushes = np.concatenate(
        [shared_errors.mT @ predictions, own_errors * predictions], axis=1
    )
    pulls = np.stack(
        [
            _scatter_add_rows(history, pull, weights["context"].shape)
            for history in histories
        ]
    )
    return {
        "target": _scatter_add_rows(
            np.column_stack([shared, own]), pushes, weights["target"].shape
        ),
        "context": np.einsum("pud,pd->ud", pulls, weights["position"]),
        "position": np.einsum("pud,ud->pd", pulls, weights["context"]),
    }


def train_epoch(
    weights: Weights,
    groups: Groups,
    tokens: Tokens,
    steps: int,
    noise_samples: int,
    rate: float,
    seed: list[int],
) -> Weights:
    """The weights after one pass of noise-contrastive estimation over the tokens, in `steps` AdaGrad steps."""
    random = np.random.default_rng(seed)
    places, counted = _build_bundles(groups, tokens, random)
    units = tokens.stream[places]
    own_groups = groups.of_unit[units]
    real = np.stack([own_groups + len(groups.shares), units], axis=2)
    noise = _sample_noise(groups, own_groups[:, 0], noise_samples, random)

    weights = {name: values.copy() for name, values in weights.items()}
    squares = {
        name: np.ones((len(values), 1), np.float32) for name, values in weights.items()
    }
    steps = min(steps, len(places))
    for step in range(steps):
        # Bundles are in the order of their groups, so every step gets its share of each.
        batch = slice(step, None, steps)
        histories = tokens.histories(places[batch].ravel(), len(weights["position"]))
        gradients = contrastive_gradients(
            weights, histories, real[batch], noise[batch], counted[batch]
        )
        for name, gradient in gradients.items():
            squares[name] += np.einsum("nd,nd->n", gradient, gradient)[:, None]
            weights[name] -= gradient * (
                rate * (1 - step / steps / 2) / np.sqrt(squares[name])
            )
    return weights


def _build_bundles(
    groups: Groups, tokens: Tokens, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """All places in random bundles of one group each, and which entries are not repeats that fill a bundle."""
    places = random.permutation(tokens.places)
    own_groups = groups.of_unit[tokens.stream[places]]
    places = places[own_groups.argsort(kind="stable")]
    sizes = np.bincount(own_groups)
    gaps = np.cumsum(sizes).repeat(-sizes % BUNDLE_TOKENS)
    counted = np.insert(np.ones(len(places), np.float32), gaps, 0)
    return np.insert(places, gaps, places[gaps - 1]).reshape(
        -1, BUNDLE_TOKENS
    ), counted.reshape(-1, BUNDLE_TOKENS)


def _sample_noise(
    groups: Groups, own_groups: np.ndarray, samples: int, random: np.random.Generator
) -> np.ndarray:
    """For each bundle, the target rows of some groups and of some members of its own group, drawn by their shares."""
    # One draw from each equal slice of a distribution is far steadier than independent draws.
    first, second = (
        np.arange(samples) + random.random((2, len(own_groups), 1))
    ) / samples
    ends = np.cumsum(groups.shares[groups.members])[:-1]
    totals = groups.totals
    within = (np.cumsum(totals) - totals)[own_groups, None] + second * totals[
        own_groups, None
    ]
    other_groups = np.searchsorted(np.cumsum(totals)[:-1], first) + len(groups.shares)
    return np.stack(
        [other_groups, groups.members[np.searchsorted(ends, within)]], axis=2
    )
