"""Weighted finite-state transducers that emit one output symbol per input symbol.

A weight is a set of named factors stored as a bitmask. Factors are multiplied along a path and the products are summed
across paths. Weights stay symbolic, so factor values can change without another pass over the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to state ``target`` that emits ``output`` with weight ``factors``."""

    output: int
    target: Hashable
    factors: int = 0


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` lists the transitions on an input symbol. ``finals`` maps accepting states to factors."""

    arcs: list[list[list[Arc]]]
    finals: dict[int, int]

    @classmethod
    def explore(
        cls,
        num_symbols: int,
        start: Hashable,
        get_arcs: Callable[[Hashable, int], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], int | None] = lambda state: 0,
    ) -> Transducer:
        """Build a transducer by breadth-first search from ``start``, which becomes state 0.

        ``get_final_weight`` must return None for non-accepting states.
        """
        state_ids, queue, arcs = {start: 0}, [start], []

        def encode_arc(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(queue)
                queue.append(arc.target)
            return Arc(int(arc.output), state_ids[arc.target], int(arc.factors))

        for state in queue:
            arcs.append(
                [
                    [encode_arc(arc) for arc in get_arcs(state, symbol)]
                    for symbol in range(num_symbols)
                ]
            )
        return cls(
            arcs,
            {
                state_ids[state]: int(get_final_weight(state))
                for state in queue
                if get_final_weight(state) is not None
            },
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, using this one's output as the input to ``other``."""

        def get_arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.factors | second.factors,
                    )

        def get_final_weight(state: tuple[int, int]) -> int | None:
            is_accepting = state[0] in self.finals and state[1] in other.finals
            return (
                self.finals[state[0]] | other.finals[state[1]] if is_accepting else None
            )

        return self.explore(len(self.arcs[0]), (0, 0), get_arcs, get_final_weight)

    def weigh(self, symbols: Sequence[int]) -> dict[int, int]:
        """Count the accepting paths for ``symbols`` by factor set, using the forward algorithm."""
        path_counts = {(0, 0): 1}
        for symbol in symbols:
            next_counts = defaultdict(int)
            for (state, factors), count in path_counts.items():
                for _, target, arc_factors in self.arcs[state][symbol]:
                    next_counts[target, factors | arc_factors] += count
            path_counts = next_counts
        accepted_counts = defaultdict(int)
        for (state, factors), count in path_counts.items():
            if state in self.finals:
                accepted_counts[factors | self.finals[state]] += count
        return dict(accepted_counts)
