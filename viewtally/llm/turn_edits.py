"""Edit operations on a single conversation row, and their costs.

A well-formed conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. Roles are identified by their first letter, as are edits: Keep, Rerole (reassign the
role of) or Delete a row, or Insert an empty row before it or at the end of the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product
from math import inf
from typing import NamedTuple

import numpy as np

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Maps each state to its expected role and next state. Only a kept first row can be a system turn.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

# A row's symbol encodes its role initial ("?" for unknown roles) and its fault. The extra END symbol terminates
# a conversation and returns to START, so every complete conversation is a path from START to START.
ROLE_INITIALS = "?sua"
FAULTS = (None, "blank", "duplicate", "truncated")
ROW_KINDS = tuple(product(ROLE_INITIALS, FAULTS))
END = len(ROW_KINDS)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Edits(NamedTuple):
    """The edit sequence for one symbol, with the role that each edit assigns, if any."""

    cost: float
    audit: str
    roles: tuple[str | None, ...]

    def then(self, cost: int, edit: str, role: str | None = None) -> Edits:
        return Edits(self.cost + cost, self.audit + edit, (*self.roles, role))


def _iter_edit_options(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, Edits]]:
    """Yield the exit state and edit sequence for each way to consume ``symbol`` from ``state``.

    At most two insertions are tried, because a third would not reach a new state.
    """
    insertions = Edits(0, "", ())
    for _ in range(3):
        role, next_state = _EXPECTED_TRANSITIONS[state]
        if symbol != END:
            initial, fault = ROW_KINDS[symbol]
            yield state, insertions.then(costs.delete, "D")
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                yield next_state, insertions.then(costs.rerole + penalty, "R", role)
                if initial == role[0] or (initial, state) == ("s", START):
                    yield (
                        AFTER_SYSTEM if initial == "s" else next_state
                    ), insertions.then(penalty, "K")
        elif state in (START, AFTER_ASSISTANT):
            yield START, insertions
        state = next_state
        insertions = insertions.then(costs.insert, "I", role)


def compute_best_edits(costs: EditCosts) -> dict[tuple[int, int, int], Edits]:
    """Return the minimum-cost edits for each (symbol, entry state, exit state), breaking ties by audit string."""
    best_edits = dict.fromkeys(
        product(range(END + 1), STATES, STATES), Edits(inf, "", ())
    )
    for symbol, entry_state in product(range(END + 1), STATES):
        for exit_state, edits in _iter_edit_options(symbol, entry_state, costs):
            best_edits[symbol, entry_state, exit_state] = min(
                best_edits[symbol, entry_state, exit_state], edits
            )
    return best_edits


def build_terminal_matrices(
    best_edits: dict[tuple[int, int, int], Edits],
) -> np.ndarray:
    """Build each symbol's matrices of transition costs and of audit string ranks within each entry state."""
    matrices = np.empty((END + 1, 2, len(STATES), len(STATES)))
    for (symbol, entry_state, exit_state), edits in best_edits.items():
        rank = sum(
            best_edits[symbol, entry_state, other_state].audit < edits.audit
            for other_state in STATES
        )
        matrices[symbol, :, entry_state, exit_state] = edits.cost, rank
    return matrices
