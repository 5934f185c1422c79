"""Find the minimum-cost edits that give a conversation a valid turn order, using run-length dynamic programming.

Valid sequences of role initials match `(s?(ua)+)?`, a four-state automaton. Each turn is encoded as one symbol, and
the costs of consuming that symbol between each pair of states form a matrix over the (min, +) semiring. A run of n
equal symbols uses the cached powers 1, 2, 4, ... of that matrix that sum to n. Its edits are reconstructed by
recursively halving those powers. The halves repeat and are also memoized, so a run takes log n steps.

Matrix multiplication is associative, so a conversation can be split anywhere: each chunk needs only the product of
the following chunks and the end state of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import groupby

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Per state, the initial of the only role that an edit can insert or assign.
EXPECTED_ROLE = "uuau"

# A turn is encoded as its role initial or OTHER_ROLE (uppercase if its text is truncated), or as UNUSABLE.
OTHER_ROLE = "o"
UNUSABLE = "-"

IDENTITY = np.where(np.eye(len(STATES)), 0.0, np.inf)
RUN_CACHE_SIZE = 1 << 14


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"edits must cost something, unlike in {self}")


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the (min, +) product of two matrices."""
    return (left[:, :, None] + right).min(axis=1)


def _before(matrix: np.ndarray, cost_to_go: tuple[float, ...]) -> tuple[float, ...]:
    """Return each state's cost-to-go before `matrix`, shifted to a minimum of zero as only differences affect choices."""
    costs = (matrix + cost_to_go).min(axis=1)
    return tuple((costs - costs.min()).tolist())


def _power_of_two_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Run-length encode `symbols` as (symbol, p) pairs, each representing 2 ** p repeats."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, power)
            for power in range(length.bit_length())
            if length >> power & 1
        )


class EditPlanner:
    """Computes edit plans, sharing caches across conversations.

    A plan has two characters per step: the edit (Delete, Insert, Keep or Rerole), and the initial of the inserted or
    assigned role, or a space. Ties between minimum-cost plans are broken lexicographically.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        insertion_matrix = IDENTITY.copy()
        insertion_matrix[
            STATES, [NEXT_STATE[state, EXPECTED_ROLE[state]] for state in STATES]
        ] = costs.insert
        self._insertions = reduce(product, [insertion_matrix] * len(STATES))
        self._closing = tuple(self._insertions[:, FINAL_STATES].min(axis=1).tolist())
        self._matrix = cache(self._matrix)
        self._unrolled = lru_cache(RUN_CACHE_SIZE)(self._unrolled)

    def _choices(self, state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
        """Yield (step, next state, cost) for each edit that consumes a turn."""
        yield "D ", state, self._costs.delete
        if symbol != UNUSABLE:
            penalty = self._costs.truncated * symbol.isupper()
            expected_role = EXPECTED_ROLE[state]
            if (state, symbol.lower()) in NEXT_STATE:
                yield "K ", NEXT_STATE[state, symbol.lower()], penalty
            yield f"R{expected_role}", NEXT_STATE[
                state, expected_role
            ], self._costs.rerole + penalty

    def _matrix(self, symbol: str, power: int) -> np.ndarray:
        if power:
            return product(*[self._matrix(symbol, power - 1)] * 2)
        step_costs = np.full_like(IDENTITY, np.inf)
        for state in STATES:
            for _, next_state, cost in self._choices(state, symbol):
                step_costs[state, next_state] = min(step_costs[state, next_state], cost)
        return product(self._insertions, step_costs)

    def _unrolled(
        self, symbol: str, power: int, state: int, cost_to_go: tuple[float, ...]
    ) -> tuple[str, int]:
        """Return the edit steps and the end state for one run from `_power_of_two_runs`."""
        if power:
            midpoint_costs = _before(self._matrix(symbol, power - 1), cost_to_go)
            first_half, state = self._unrolled(symbol, power - 1, state, midpoint_costs)
            second_half, state = self._unrolled(symbol, power - 1, state, cost_to_go)
            return first_half + second_half, state
        state_after_insert = NEXT_STATE[state, EXPECTED_ROLE[state]]
        cost_with_insert = (
            self._costs.insert
            + (self._matrix(symbol, 0)[state_after_insert] + cost_to_go).min()
        )
        candidates = [
            (cost + cost_to_go[next_state], step, next_state)
            for step, next_state, cost in self._choices(state, symbol)
        ]
        _, step, state = min(
            *candidates,
            (cost_with_insert, f"I{EXPECTED_ROLE[state]}", state_after_insert),
        )
        remaining_steps, state = (
            self._unrolled(symbol, 0, state, cost_to_go)
            if step[0] == "I"
            else ("", state)
        )
        return step + remaining_steps, state

    def _walk(
        self, symbols: str, state: int, suffix_product: np.ndarray
    ) -> tuple[str, int]:
        runs = list(_power_of_two_runs(symbols))
        cost_stack = [_before(suffix_product, self._closing)]
        steps = []
        for run in reversed(runs[1:]):
            cost_stack.append(_before(self._matrix(*run), cost_stack[-1]))
        for run in runs:
            run_steps, state = self._unrolled(*run, state, cost_stack.pop())
            steps.append(run_steps)
        return "".join(steps), state

    def transition(self, symbols: str) -> np.ndarray:
        """Return the minimum cost of consuming a chunk for each pair of start and end states."""
        return reduce(
            product,
            (self._matrix(*run) for run in _power_of_two_runs(symbols)),
            IDENTITY,
        )

    def passage(self, symbols: str, suffix_product: np.ndarray | None) -> np.ndarray:
        """Return a matrix that maps each start state only to the end state reached by the chunk's plan."""
        return IDENTITY[
            [
                self._walk(
                    symbols,
                    state,
                    IDENTITY if suffix_product is None else suffix_product,
                )[1]
                for state in STATES
            ]
        ]

    def plan(
        self,
        symbols: str,
        prefix_product: np.ndarray | None = None,
        suffix_product: np.ndarray | None = None,
    ) -> str:
        """Return the edit plan for a conversation or for one of its chunks.

        `prefix_product` combines earlier chunks' `passage` matrices, and `suffix_product` later chunks' `transition` matrices.
        """
        start_state = (
            START if prefix_product is None else int(prefix_product[START].argmin())
        )
        steps, state = self._walk(
            symbols, start_state, IDENTITY if suffix_product is None else suffix_product
        )
        while suffix_product is None and state not in FINAL_STATES:
            steps = f"{steps}I{EXPECTED_ROLE[state]}"
            state = NEXT_STATE[state, EXPECTED_ROLE[state]]
        return steps
