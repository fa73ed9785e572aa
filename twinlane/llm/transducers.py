"""Small weighted finite-state transducers over the tropical semiring that emit one symbol per input symbol."""

import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs(state, symbol)`` yields ``(next state, output, cost)``. Non-final states have infinite ``final_cost``."""

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    final_cost: Callable[[Hashable], float] = lambda state: 0.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and sums their costs."""

    def get_composed_arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
        for first_state, intermediate_symbol, first_cost in first.arcs(
            state[0], symbol
        ):
            for second_state, output, second_cost in second.arcs(
                state[1], intermediate_symbol
            ):
                yield (first_state, second_state), output, first_cost + second_cost

    return Transducer(
        (first.start, second.start),
        get_composed_arcs,
        lambda state: first.final_cost(state[0]) + second.final_cost(state[1]),
    )


class Acceptor:
    """A transition table over a transducer's reachable states, with output symbols dropped."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[Hashable]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[dict[Hashable, list[tuple[int, float]]]] = []
        for state in states:
            self._arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for target, _, cost in transducer.arcs(state, symbol):
                    if state_ids.setdefault(target, len(states)) == len(states):
                        states.append(target)
                    self._arcs[-1][symbol].append((state_ids[target], cost))
        self._final_costs = [transducer.final_cost(state) for state in states]

    def shortest_distance(
        self, lattice: Iterable[Sequence[tuple[Hashable, float]]]
    ) -> float:
        """Return the minimum path cost taking one ``(symbol, cost)`` per ``lattice`` step, or infinity if none exists."""
        costs = {0: 0.0}
        for candidates in lattice:
            prev_costs, costs = costs, {}
            for state, path_cost in prev_costs.items():
                for symbol, symbol_cost in candidates:
                    for target, arc_cost in self._arcs[state][symbol]:
                        costs[target] = min(
                            costs.get(target, math.inf),
                            path_cost + symbol_cost + arc_cost,
                        )
        return min(
            (cost + self._final_costs[state] for state, cost in costs.items()),
            default=math.inf,
        )
