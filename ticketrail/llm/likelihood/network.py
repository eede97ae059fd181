"""A feed-forward network that predicts a masked token from its left and right context window.

The context embeddings feed a single hidden layer. The output is a class-factored softmax (Goodman, 2001), which is
exactly normalized and costs about the square root of a full softmax. Long-tail tokens get a third factor, their
position within a small group, so that each training step updates only a few of their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ticketrail.llm.support.adam import Gradients, SparseGradient, init_random_weights
from ticketrail.llm.support.arrays import run_offsets, concat_ranges

# Masks out the unused positions in the last group.
_MASKED_LOGIT = -1e4


@dataclass(frozen=True)
class Bags:
    """Embedding bags: input `i` is the sum of the embeddings indexed by `pieces[offsets[i] : offsets[i + 1]]`."""

    pieces: np.ndarray
    offsets: np.ndarray

    def of_contexts(self, contexts: np.ndarray) -> tuple[np.ndarray, "Bags"]:
        """Return the reindexed contexts and the subset of bags they reference."""
        bag_ids, codes = _factorize(contexts.ravel())
        starts = self.offsets.take(bag_ids)
        sizes = self.offsets.take(bag_ids + 1) - starts
        return codes.reshape(contexts.shape), Bags(
            self.pieces.take(concat_ranges(starts, sizes)), run_offsets(sizes)
        )

    def embed(self, embedding: np.ndarray) -> np.ndarray:
        """Return one vector per bag, scaled to the variance of a single embedding."""
        sizes = np.diff(self.offsets)
        sums = np.add.reduceat(embedding.take(self.pieces, axis=0), self.offsets[:-1])
        return sums / np.sqrt(sizes, dtype=sums.dtype)[:, None]

    def gradient(self, d_vectors: np.ndarray) -> SparseGradient:
        """Backpropagate the gradient of `embed`'s output to the embedding table."""
        sizes, (piece_ids, codes) = np.diff(self.offsets), _factorize(self.pieces)
        d_pieces = np.repeat(
            d_vectors / np.sqrt(sizes, dtype=d_vectors.dtype)[:, None], sizes, axis=0
        )
        return SparseGradient(piece_ids, _segment_sum(codes, d_pieces, len(piece_ids)))


class WindowNetwork:
    """Network weights with their forward and backward passes, initialized to match the unigram model.

    `counts` holds the token frequencies. Classes are contiguous token ranges with equal sums of square-root
    frequencies, so frequent tokens fall into small classes. Tokens after the first `num_ungrouped` are predicted via
    their group, and the number of classes grows with the number of groups. Every token has its own output weights.
    """

    def __init__(
        self,
        counts: np.ndarray,
        inputs: int,
        context_size: int,
        embedding: int,
        hidden: int,
        classes: int,
        seed: int,
        num_ungrouped: int = 1024,
    ) -> None:
        self._ungrouped = min(num_ungrouped, len(counts))
        tail_counts = counts[num_ungrouped:]
        self._group_size = max(1, math.ceil(len(tail_counts) ** 0.25))
        groups, member_idx = np.divmod(np.arange(len(tail_counts)), self._group_size)
        group_counts = np.bincount(groups, tail_counts)
        member_weights = np.zeros(
            (len(group_counts), self._group_size, hidden + 1), np.float32
        )
        member_weights[:, :, -1] = _MASKED_LOGIT
        member_weights[groups, member_idx, -1] = np.log(
            tail_counts / group_counts[groups]
        )

        counts = np.append(counts[:num_ungrouped], group_counts)
        classes = round(classes * math.sqrt(len(counts) / self._ungrouped))
        rng = np.random.default_rng(seed)
        sqrt_counts = np.sqrt(counts)
        cum_mass = (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum()
        self._class_of = np.unique(
            (cum_mass * classes).astype(int), return_inverse=True
        )[1].astype(np.uint16)
        self._class_starts = run_offsets(np.bincount(self._class_of))
        class_counts = np.bincount(self._class_of, counts)

        def init_output_layer(priors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.zeros((len(priors), hidden)), np.log(priors)]
            ).astype(np.float32)

        self.weights = {
            "embedding": init_random_weights(rng, inputs, embedding),
            "hidden": init_random_weights(rng, hidden, context_size * embedding),
            "classes": init_output_layer(class_counts / counts.sum()),
            "tokens": init_output_layer(counts / class_counts[self._class_of]),
            "members": member_weights,
        }

    def as_vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate(
            [values.ravel() for values in self.weights.values()], dtype=np.float64
        )

    def load(self, vector: np.ndarray) -> None:
        """Load the weights from a flat vector in the layout of `as_vector`."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        for (name, values), chunk in zip(
            self.weights.items(), np.split(vector, ends[:-1])
        ):
            self.weights[name] = chunk.reshape(values.shape).astype(values.dtype)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, bags: Bags | None = None
    ) -> np.ndarray:
        """Return the log-probability of each target given its row in `contexts`.

        Context values index into `bags` if provided, and into the embedding table otherwise.
        """
        order, groups = self._in_class_order(targets)
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        if bags:
            contexts, bags = bags.of_contexts(contexts)
        _, hidden = self._encode(contexts, bags)
        log_probs = np.zeros(len(targets))
        tail_idx, member_idx, _, logits = self._members(targets, hidden)
        log_probs[tail_idx] = logits[member_idx, np.arange(len(member_idx))] - np.log(
            np.exp(logits).sum(axis=0)
        )
        for layer, weight_rows, columns, labels in self._choices(groups):
            logits = self.weights[layer][weight_rows] @ hidden[:, columns]
            logits -= logits.max(axis=0)
            log_probs[columns] += logits[labels, np.arange(len(labels))]
            log_probs[columns] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        result = np.empty(len(targets))
        result[order] = log_probs
        return result

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, bags: Bags | None = None
    ) -> Gradients:
        """Compute the gradients of the mean negative log-likelihood."""
        order, groups = self._in_class_order(targets)
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        if bags:
            contexts, bags = bags.of_contexts(contexts)
        window, hidden = self._encode(contexts, bags)
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "tokens")
        }
        d_hidden = np.zeros_like(hidden[:-1])

        tail_idx, member_idx, member_weights, logits = self._members(targets, hidden)
        d_logits = np.ascontiguousarray(
            _logits_to_gradients(logits, member_idx, len(targets)).T
        )
        group_ids, codes = _factorize(groups[tail_idx] - self._ungrouped)
        d_members = np.einsum("tm,th->tmh", d_logits, hidden.T[tail_idx])
        gradients["members"] = SparseGradient(
            group_ids, _segment_sum(codes, d_members, len(group_ids))
        )
        d_hidden[:, tail_idx] = (d_logits[:, None] @ member_weights)[:, 0, :-1].T

        for layer, weight_rows, columns, labels in self._choices(groups):
            logits = self.weights[layer][weight_rows] @ hidden[:, columns]
            logits -= logits.max(axis=0)
            d_logits = _logits_to_gradients(logits, labels, len(targets))
            gradients[layer][weight_rows] = d_logits @ hidden[:, columns].T
            d_hidden[:, columns] += self.weights[layer][weight_rows, :-1].T @ d_logits

        d_hidden *= 1 - hidden[:-1] ** 2
        gradients["hidden"] = d_hidden @ window
        num_inputs, embedding_dim = self.weights["embedding"].shape
        d_window = (self.weights["hidden"].T @ d_hidden).reshape(
            -1, embedding_dim, len(targets)
        )
        d_inputs = np.zeros(
            (embedding_dim, len(bags.offsets) - 1 if bags else num_inputs), window.dtype
        )
        for input_ids, d_position in zip(np.ascontiguousarray(contexts.T), d_window):
            for dim in range(embedding_dim):
                np.add.at(d_inputs[dim], input_ids, d_position[dim])
        d_inputs = np.ascontiguousarray(d_inputs.T)
        return gradients | {"embedding": bags.gradient(d_inputs) if bags else d_inputs}

    def _in_class_order(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort targets by class, and the group IDs in that order.

        An ungrouped token uses its token ID as its group ID.
        """
        groups = np.minimum(
            targets,
            self._ungrouped
            + np.maximum(targets - self._ungrouped, 0) // self._group_size,
        )
        order = np.argsort(self._class_of[groups], kind="stable")
        return order, groups[order]

    def _members(
        self, targets: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the grouped targets' indices, positions within their groups, group weights and logit columns."""
        tail_idx = np.flatnonzero(targets >= self._ungrouped)
        groups, member_idx = np.divmod(
            targets[tail_idx] - self._ungrouped, self._group_size
        )
        member_weights = self.weights["members"].take(groups, axis=0)
        logits = np.ascontiguousarray(
            (member_weights @ hidden.T[tail_idx][:, :, None])[:, :, 0].T
        )
        return tail_idx, member_idx, member_weights, logits - logits.max(axis=0)

    def _encode(
        self, contexts: np.ndarray, bags: Bags | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the hidden activations (one column per target, with a final bias row)."""
        input_vectors = (
            bags.embed(self.weights["embedding"]) if bags else self.weights["embedding"]
        )
        window = input_vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.ones((len(self.weights["hidden"]) + 1, len(contexts)), window.dtype)
        np.tanh(self.weights["hidden"] @ window.T, out=hidden[:-1])
        return window, hidden

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield (layer name, weight rows, target columns, labels) for each softmax. Targets must be sorted by class."""
        classes = self._class_of[targets]
        yield "classes", slice(None), slice(None), classes
        sizes = np.bincount(classes)
        offsets = run_offsets(sizes).tolist()
        for i in np.flatnonzero(sizes).tolist():
            weight_rows = slice(*self._class_starts[i : i + 2])
            columns = slice(*offsets[i : i + 2])
            yield "tokens", weight_rows, columns, targets[columns] - weight_rows.start


def _logits_to_gradients(
    logits: np.ndarray, labels: np.ndarray, batch_size: int
) -> np.ndarray:
    """Convert columns of logits to softmax cross-entropy gradients in place. All logits must be <= 0."""
    np.exp(logits, out=logits)
    logits *= 1 / (logits.sum(axis=0) * batch_size)
    logits[labels, np.arange(len(labels))] -= 1 / batch_size
    return logits


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and the inverse indices of an array of row indices, without sorting or hashing."""
    lookup = np.empty(values.max(initial=0) + 1, np.intp)
    positions = np.arange(len(values))
    lookup[values] = positions
    uniques = values[lookup.take(values) == positions]
    lookup[uniques] = positions[: len(uniques)]
    return uniques, lookup.take(values)


def _segment_sum(segment_ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows by segment ID. Every ID below `size` must occur; optimized for IDs that mostly occur only once."""
    width = math.prod(rows.shape[1:])
    positions = np.arange(len(segment_ids))
    first_idx = np.full(size, len(segment_ids))
    np.minimum.at(first_idx, segment_ids, positions)
    sums = rows.take(first_idx, axis=0)
    duplicate_idx = np.flatnonzero(first_idx.take(segment_ids) != positions)
    flat_idx = segment_ids[duplicate_idx, None] * width + np.arange(width)
    np.add.at(sums.ravel(), flat_idx.ravel(), rows.take(duplicate_idx, axis=0).ravel())
    return sums
