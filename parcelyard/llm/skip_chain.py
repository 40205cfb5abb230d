"""A skip-chain conditional random field (Sutton and McCallum, 2004), with vectorized loopy belief propagation.

Tokens form a linear chain within each text, and skip edges connect distant mentions of the same word. All chain edges
share one table of potentials and all skip edges another. Label 0 means that a token is not part of any entity.

The skip edges of a word form a star around its hub, the most confident mention: the one with the highest entity
probability given its context or, if no mention is likely an entity, the lowest. Every other mention receives a message
from the hub, and the hub receives one from the second most confident mention. For two mentions this is standard belief
propagation. For more it uses the strongest evidence instead of the product of messages, so evidence does not decay
across repeats, and no number of uninformative repeats can outweigh a confident mention.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# These bounds on log-potentials keep products of messages from overflowing or underflowing float32.
_LEAST_SCORE, _GREATEST_COUPLING = -25.0, 6.0
# A message has converged when no entry's relative change exceeds this tolerance.
_TOLERANCE = 1e-5
# Messages can oscillate indefinitely in a cycle, so damp each one by halving its step size at this interval.
_UPDATES_PER_HALVING = 8
# Dense updates process tokens in blocks of this size, so that their arrays fit in the CPU cache.
_BLOCK_TOKENS = 8192


@dataclass(frozen=True, eq=False)
class Graph:
    """Tokens of whole texts: their hashed ``features`` (one row per template) and the edges between them.

    ``chained`` indicates, for each token but the last, whether the next one is in the same text. Each token in
    ``later`` repeats the word of the corresponding token in ``earlier``; a token occurs at most once in each array.
    """

    features: np.ndarray
    chained: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


@dataclass(frozen=True, eq=False)
class Beliefs:
    """Per label and token: the unary potential, its product with the skip-edge message, and the chain messages."""

    local: np.ndarray
    own: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        """Label probabilities per token."""
        return _normalize_columns(self.own * self.from_left * self.from_right)


@dataclass(frozen=True, eq=False)
class SkipChain:
    """CRF log-potentials: ``weights`` indexed by feature and label, ``chain`` and ``skip`` by first and second label.

    Message passing runs until convergence, with no iteration limit. Convergence is checked per message, so the result
    for a text is independent of the other texts in its batch.
    """

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, graph: Graph) -> Beliefs:
        scores = np.ascontiguousarray(
            sum(self.weights.take(features, axis=0) for features in graph.features).T
        )
        local = np.exp(np.maximum(scores - scores.max(axis=0), _LEAST_SCORE))
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        has_next = np.append(graph.chained, False)
        has_previous = np.append(False, graph.chained)
        node_potentials = local.copy()
        from_left = np.ones_like(local)
        from_right = np.ones_like(local)
        mentions, word_ids = _find_repeated_tokens(graph)
        skip_messages = np.ones_like(local.take(mentions, axis=1))
        update_counts = np.zeros(len(mentions), np.float32)
        text_ids = np.cumsum(~has_previous)[mentions]

        senders = np.arange(local.shape[1])
        active = np.arange(len(mentions))
        while len(senders):
            _propagate_messages(
                chain.T, node_potentials, from_left, senders, has_next, 1
            )
            _propagate_messages(
                chain, node_potentials, from_right, senders, has_previous, -1
            )
            receivers = mentions[active]
            chain_probs = _chain_marginals(receivers, local, from_left, from_right)
            partners, _ = _partners(chain_probs, word_ids[active])
            incoming = chain_probs[:, partners]
            target = _normalize_columns(
                np.where(
                    receivers[partners] < receivers, skip.T @ incoming, skip @ incoming
                )
            )
            step_size = 0.5 ** (update_counts[active] // _UPDATES_PER_HALVING)
            log_delta = np.log(target / skip_messages.take(active, axis=1)) * step_size
            has_changed = np.abs(log_delta).max(axis=0) > _TOLERANCE
            updated = active[has_changed]
            senders = receivers[has_changed]
            update_counts[updated] += 1
            skip_messages[:, updated] *= np.exp(log_delta[:, has_changed])
            node_potentials[:, senders] = local[:, senders] * skip_messages[:, updated]
            # Edges never cross texts, so a text with no updated messages has converged and can be skipped.
            active = active[np.isin(text_ids[active], text_ids[updated])]
        return Beliefs(local, node_potentials, from_left, from_right)

    def fitted(
        self, batches: Iterable[tuple[Graph, np.ndarray]], step_size: float = 0.5
    ) -> "SkipChain":
        """Return a copy trained with one AdaGrad step per batch, using beliefs to approximate the exact marginals."""
        model = SkipChain(self.weights.copy(), self.chain.copy(), self.skip.copy())
        params = model.weights, model.chain, model.skip
        accumulators = [np.ones_like(param) for param in params]
        for graph, labels in batches:
            for param, accumulator, gradient in zip(
                params, accumulators, model._gradients(graph, labels)
            ):
                accumulator += gradient**2
                param += step_size * gradient / np.sqrt(accumulator)
            for param in (model.chain, model.skip):
                np.clip(param, -_GREATEST_COUPLING, _GREATEST_COUPLING, out=param)
        return model

    def _gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient of each parameter table: observed counts minus expected counts."""
        state = self.beliefs(graph)
        one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        grad = np.zeros_like(self.weights)
        for label, errors in enumerate(one_hot - state.marginals):
            grad[:, label] = np.bincount(
                graph.features.ravel(), np.tile(errors, len(graph.features)), len(grad)
            )
        left = np.flatnonzero(graph.chained)
        chain_ends = (state.own * state.from_left)[:, left], (
            state.own * state.from_right
        )[:, left + 1]
        chain_grad = one_hot[:, left] @ one_hot[:, left + 1].T - _expected_pair_counts(
            np.exp(self.chain), *chain_ends
        )
        mentions, word_ids = _find_repeated_tokens(graph)
        chain_probs = _chain_marginals(
            mentions, state.local, state.from_left, state.from_right
        )
        partners, spokes = _partners(chain_probs, word_ids)
        first, second = np.sort([spokes, partners[spokes]], axis=0)
        expected = _expected_pair_counts(
            np.exp(self.skip), chain_probs[:, first], chain_probs[:, second]
        )
        skip_grad = (
            one_hot[:, mentions[first]] @ one_hot[:, mentions[second]].T - expected
        )
        return grad, chain_grad, skip_grad


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)


def _chain_marginals(
    tokens: np.ndarray, local: np.ndarray, from_left: np.ndarray, from_right: np.ndarray
) -> np.ndarray:
    """Return label probabilities of ``tokens`` from features and chain messages, excluding their own skip edges."""
    return _normalize_columns(
        local.take(tokens, axis=1)
        * from_left.take(tokens, axis=1)
        * from_right.take(tokens, axis=1)
    )


def _propagate_messages(
    potentials: np.ndarray,
    own: np.ndarray,
    messages: np.ndarray,
    senders: np.ndarray,
    has_edge: np.ndarray,
    step: int,
) -> None:
    """Propagate ``messages`` in place along the chain in one direction, starting at ``senders``, until convergence."""
    while len(senders := senders[has_edge[senders]]):
        update_fn = (
            _update_messages_dense
            if 2 * len(senders) > len(has_edge)
            else _update_messages_sparse
        )
        senders = update_fn(potentials, own, messages, senders, step)


def _update_messages_sparse(
    potentials: np.ndarray,
    own: np.ndarray,
    messages: np.ndarray,
    senders: np.ndarray,
    step: int,
) -> np.ndarray:
    """Update the messages from ``senders`` to their neighbours, and return the neighbours whose message changed."""
    new_messages = _normalize_columns(
        potentials @ (own.take(senders, axis=1) * messages.take(senders, axis=1))
    )
    receivers = senders + step
    has_changed = _messages_changed(new_messages, messages.take(receivers, axis=1))
    messages[:, receivers] = new_messages
    return receivers[has_changed]


def _update_messages_dense(
    potentials: np.ndarray,
    own: np.ndarray,
    messages: np.ndarray,
    senders: np.ndarray,
    step: int,
) -> np.ndarray:
    """Like ``_update_messages_sparse``, but compute all messages, which is faster than indexing if most tokens send."""
    is_sender, has_changed = np.zeros((2, messages.shape[1]), bool)
    is_sender[senders] = True
    # Iterate over blocks against the message direction, so that each block reads the values from before this update.
    for start in range(0, len(is_sender) - 1, _BLOCK_TOKENS)[::-step]:
        end = min(start + _BLOCK_TOKENS, len(is_sender) - 1)
        left = slice(start, end)
        right = slice(start + 1, end + 1)
        src, dst = (left, right) if step > 0 else (right, left)
        new_messages = _normalize_columns(potentials @ (own[:, src] * messages[:, src]))
        inactive = np.flatnonzero(~is_sender[src])
        old_messages = messages[:, dst]
        new_messages[:, inactive] = old_messages[:, inactive]
        has_changed[dst] = _messages_changed(new_messages, old_messages)
        messages[:, dst] = new_messages
    return np.flatnonzero(has_changed)


def _messages_changed(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    ratios = new / old
    return np.maximum(ratios.max(axis=0) - 1, 1 - ratios.min(axis=0)) > _TOLERANCE


def _find_repeated_tokens(graph: Graph) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens whose word is repeated, and a word id that groups the mentions of each word."""
    mentions = np.union1d(graph.earlier, graph.later)
    word_ids = np.arange(len(mentions))
    word_ids[mentions.searchsorted(graph.later)] = mentions.searchsorted(graph.earlier)
    while (word_ids != word_ids[word_ids]).any():
        word_ids = word_ids[word_ids]
    return mentions, word_ids


def _partners(
    in_context: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each mention's partner (the most confident other mention of its word), and the non-hub mentions."""
    odds = in_context[1:].sum(axis=0) / in_context[0]
    is_entity_word = np.isin(words, words[odds > 1])
    ranked = np.lexsort([np.where(is_entity_word, -odds, odds), words])
    is_hub = np.diff(words[ranked], prepend=-1) != 0
    partners = np.empty_like(ranked)
    partners[ranked] = ranked[np.flatnonzero(is_hub)[is_hub.cumsum() - 1] + is_hub]
    return partners, ranked[~is_hub]


def _expected_pair_counts(
    potentials: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    first = _normalize_columns(first)
    second = _normalize_columns(second)
    return potentials * (first / (first * (potentials @ second)).sum(axis=0) @ second.T)
