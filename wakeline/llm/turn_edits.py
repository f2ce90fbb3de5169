"""Minimum-cost edits that make a sequence of turns well formed, using the Viterbi recurrence within one chunk.

A well-formed conversation is either empty, or an optional system turn followed by one or more user/assistant
pairs. A *cost vector* holds, for each state of that grammar, the minimum cost of repairing the remaining
rows. Only relative costs affect the result, so vectors are normalized to a minimum of 0, and two vectors
that differ by a constant compare equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# For each state, the expected role and the state reached after a turn with that role.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# A chunk is encoded as two strings with one character per row: role initials and fault codes.
SOUND = "."
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
DELETE, INSERT, KEEP, REROLE = "DIKR"

CostVector = tuple[float, ...]
INITIAL_COST_VECTOR: CostVector = (0.0,) * len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for keeping a truncated turn. Keeping a valid turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if not all(isinstance(cost, int) and cost > 0 for cost in astuple(self)):
            raise ValueError("costs must be positive integers")

    @property
    def at_end(self) -> CostVector:
        """The cost vector after the last row of a conversation."""
        return tuple(
            float(self.insert * len(_missing_final_roles(state))) for state in STATES
        )


class Transition(NamedTuple):
    """A transition that consumes one row: its (edit code, assigned role) pairs, their cost, and the next state."""

    edits: tuple[tuple[str, str | None], ...]
    cost: int
    state: int


class Step(NamedTuple):
    """A row's best transition from each state, the cost vector before the row, and its normalization constant."""

    moves: tuple[Transition, ...]
    vector: CostVector
    constant: float


def _missing_final_roles(state: int) -> list[str]:
    """Return the roles needed to complete a conversation that ends in ``state``."""
    return (
        []
        if state in (START, AFTER_ASSISTANT)
        else [_EXPECTED_ROLE[state], *_missing_final_roles(_NEXT_STATE[state])]
    )


def _enumerate_transitions(
    state: int, initial: str, fault: str, costs: EditCosts
) -> list[Transition]:
    """List a row's candidate transitions. Stop at two insertions, as a third reaches the same state as the first."""
    transitions = []
    insertions = ()
    penalty = costs.truncated * (fault == TRUNCATED)
    for insertion_cost in range(0, 3 * costs.insert, costs.insert):
        transitions.append(
            Transition(
                (*insertions, (DELETE, None)), insertion_cost + costs.delete, state
            )
        )
        if fault not in (BLANK, DUPLICATE):
            transitions.append(
                Transition(
                    (*insertions, (REROLE, _EXPECTED_ROLE[state])),
                    insertion_cost + penalty + costs.rerole,
                    _NEXT_STATE[state],
                )
            )
            if initial == _EXPECTED_ROLE[state][0]:
                transitions.append(
                    Transition(
                        (*insertions, (KEEP, None)),
                        insertion_cost + penalty,
                        _NEXT_STATE[state],
                    )
                )
            if initial == "s" and state == START:
                transitions.append(
                    Transition(
                        (*insertions, (KEEP, None)),
                        insertion_cost + penalty,
                        AFTER_SYSTEM,
                    )
                )
        insertions = (*insertions, (INSERT, _EXPECTED_ROLE[state]))
        state = _NEXT_STATE[state]
    return transitions


@lru_cache(maxsize=1 << 16)
def step_back(after: CostVector, initial: str, fault: str, costs: EditCosts) -> Step:
    """Compute the cost vector before a row from the one after it. Break ties lexicographically by edit code."""

    def sort_key(transition: Transition) -> tuple[float, list[str]]:
        return transition.cost + after[transition.state], [
            edit_code for edit_code, _ in transition.edits
        ]

    best_transitions = tuple(
        min(_enumerate_transitions(state, initial, fault, costs), key=sort_key)
        for state in STATES
    )
    total_costs = [sort_key(transition)[0] for transition in best_transitions]
    return Step(
        best_transitions,
        tuple(cost - min(total_costs) for cost in total_costs),
        min(total_costs),
    )


def backward_pass(
    initials: str, faults: str, after: Sequence[float], costs: EditCosts
) -> list[Step]:
    """Compute the step for each row of a chunk, working backwards from the cost vector after its last row."""
    steps, vector = [], tuple(after)
    for initial, fault in zip(reversed(initials), reversed(faults)):
        steps.append(step := step_back(vector, initial, fault, costs))
        vector = step.vector
    return steps[::-1]


def fix_up_cost_vector(
    initials: str,
    faults: str,
    old_after: Sequence[float],
    new_after: Sequence[float],
    costs: EditCosts,
) -> CostVector | None:
    """Recompute the cost vector before a chunk from ``new_after``; return None once it converges with the ``old_after`` pass."""
    old, new = tuple(old_after), tuple(new_after)
    for initial, fault in zip(reversed(initials), reversed(faults)):
        old = step_back(old, initial, fault, costs).vector
        new = step_back(new, initial, fault, costs).vector
        if old == new:
            return None
    return new


def compute_transfer_matrix(
    initials: str, faults: str, costs: EditCosts
) -> list[list[float]]:
    """Compute the minimum cost of a chunk for each pair of entry and exit states."""
    columns = []
    for exit_state in STATES:
        steps = backward_pass(
            initials,
            faults,
            [0.0 if state == exit_state else math.inf for state in STATES],
            costs,
        )
        constant = sum(step.constant for step in steps)
        columns.append([cost + constant for cost in steps[0].vector])
    return [list(row) for row in zip(*columns)]


def find_exit_state(steps: Sequence[Step], state: int) -> int:
    """Follow the best transitions from the entry ``state`` and return the chunk's exit state."""
    for step in steps:
        state = step.moves[state].state
    return state


def trace_best_path(
    steps: Sequence[Step], state: int, is_last: bool, costs: EditCosts
) -> tuple[int, list[tuple]]:
    """Return the cost of the best path from ``state`` and its edits as (row offset, edit code, new role or None)."""
    total_cost, edits = 0, []
    for offset, step in enumerate(steps):
        row_edits, cost, state = step.moves[state]
        total_cost += cost
        edits += [(offset, *edit) for edit in row_edits]
    missing_roles = _missing_final_roles(state) if is_last else []
    return total_cost + costs.insert * len(missing_roles), edits + [
        (len(steps) - 1, INSERT, role) for role in missing_roles
    ]
