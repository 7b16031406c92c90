"""Weighted finite-state transducers that rewrite one symbol at a time.

Weights are multiplied along a path and summed across paths.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

State = Hashable
Arc = tuple[str, State, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs(state, symbol)`` yields ``(output, next state, weight)``; a ``final`` weight of 0 is non-accepting."""

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output to ``other``."""

        def arcs(state: State, symbol: str) -> Iterable[Arc]:
            for intermediate, self_next, self_weight in self.arcs(state[0], symbol):
                for output, other_next, other_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield output, (self_next, other_next), self_weight * other_weight

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def acceptor(self, alphabet: Iterable[str]) -> "Acceptor":
        """Compile the reachable states into an acceptor's transition table, discarding output symbols."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        for state in states:
            transitions.append({symbol: [] for symbol in alphabet})
            for symbol, arcs in transitions[-1].items():
                for _, next_state, weight in self.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append((state_ids[next_state], weight))
        return Acceptor(transitions, [self.final(state) for state in states])


@dataclass(frozen=True)
class Acceptor:
    """A weighted automaton that starts in state 0."""

    arcs: list[dict[str, list[tuple[int, float]]]]
    final: list[float]

    def weigh(self, symbols: Iterable[str]) -> float:
        """Compute the total weight of all accepting paths using the forward algorithm."""
        weights = {0: 1.0}
        for symbol in symbols:
            next_weights: dict[int, float] = {}
            for state, weight in weights.items():
                for next_state, arc_weight in self.arcs[state][symbol]:
                    next_weights[next_state] = (
                        next_weights.get(next_state, 0.0) + weight * arc_weight
                    )
            weights = next_weights
        return sum(weight * self.final[state] for state, weight in weights.items())
