"""Deterministic weighted finite-state transducers and their composition. Weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import Self

# Next state, output symbol and weight.
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as ``arcs[state][symbol]``. Both are zero-based, and the initial state is 0."""

    arcs: list[list[Arc]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc], n_symbols: int
    ) -> Self:
        """Build a transducer from the states reachable from ``start`` via ``transition(state, symbol)``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            row = [transition(state, symbol) for symbol in range(n_symbols)]
            for target, _, _ in row:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            arcs.append(
                [
                    (state_ids[target], int(output), weight)
                    for target, output, weight in row
                ]
            )
        return cls(arcs)

    def then(self, other: Self) -> Self:
        """Return the composed transducer that feeds this transducer's output into ``other``."""

        def transition(state_pair: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arcs[state_pair[0]][symbol]
            second_state, output, second_weight = other.arcs[state_pair[1]][
                intermediate
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return self.explore((0, 0), transition, len(self.arcs[0]))

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the path weight for the input ``symbols``."""
        state, path_weight = 0, 1.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            path_weight *= weight
        return path_weight
