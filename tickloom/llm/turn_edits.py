"""Find minimum-cost edits that make a conversation's roles alternate (Hirschberg's algorithm).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A
four-state automaton accepts these. Each row maps to a *passage*: the set of state transitions
(moves) that its edits allow. Consecutive rows can be composed into a single passage, so the same
search works on the rows of a block and on the blocks of a conversation.

The edits are Delete, Insert, Keep and Rerole. A repair's *audit* string lists their initials in
order. Ties on cost are broken by the lexicographically smallest audit string.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

from tickloom.errors import InvalidConfig

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A row's kind is the initial of its role, or OTHER_ROLE, uppercased if its text is truncated.
ROLE_INITIALS, OTHER_ROLE = "sua", "x"
# Special kinds: a row that must be deleted, and the end of a conversation, which resets to START.
UNUSABLE, END = "-", "$"

_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keep is free, but retaining a truncated row adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise InvalidConfig(
                "no cost may be negative, and an insertion cannot be free"
            )


class Move(NamedTuple):
    """A state transition with its cost, its edits and the role initial that each edit produces.

    In the output of ``summary``, ``audit`` only ranks moves with the same source state.
    """

    source: int
    target: int
    cost: int
    audit: str = ""
    roles: str = ""

    def then(self, edit: str, cost: int, role: str | None = None) -> "Move":
        """Extend this move with an edit that produces ``role``, by default the next expected."""
        role = role or ("a" if self.target == AFTER_USER else "u")
        target = self.target if role == UNUSABLE else _NEXT_STATE[self.target, role]
        return Move(
            self.source, target, self.cost + cost, self.audit + edit, self.roles + role
        )


BlockMoves = Sequence[Move]


@cache
def passage_of(kind: str, costs: EditCosts) -> BlockMoves:
    """Return the moves allowed for a row of this kind, including an optional preceding insertion.

    Two consecutive insertions only help at the end of a conversation. An insertion before a
    deletion is omitted because the reverse order has a smaller audit string.
    """
    noops = [Move(state, state, 0) for state in STATES]
    if kind == END:
        return [
            _complete_conversation(noop, costs)._replace(target=START) for noop in noops
        ]
    moves = [noop.then("D", costs.delete, UNUSABLE) for noop in noops]
    if kind != UNUSABLE:
        role = kind.lower()
        penalty = costs.truncated * kind.isupper()
        for prefix in [*noops, *(noop.then("I", costs.insert) for noop in noops)]:
            moves.append(prefix.then("R", costs.rerole + penalty))
            if (prefix.target, role) in _NEXT_STATE:
                moves.append(prefix.then("K", penalty, role))
    return moves


def cheapest_path(
    passages: Sequence[BlockMoves], entry: int, exit: int
) -> Iterator[Move]:
    """Yield one move per passage along the minimum-cost path, using linear space.

    Forward costs from ``entry`` and backward costs to ``exit`` determine the best state at the
    midpoint. Each half is then solved recursively.
    """
    if len(passages) == 1:
        yield min(move for move in passages[0] if move[:2] == (entry, exit))
        return
    left = passages[: len(passages) // 2]
    right = passages[len(passages) // 2 :]
    forward_costs = _forward(left, entry)
    backward_costs = _backward(right, exit)
    *_, mid_state = min(
        (cost + backward_costs[state], rank, state)
        for state, (cost, rank) in forward_costs.items()
        if state in backward_costs
    )
    yield from cheapest_path(left, entry, mid_state)
    yield from cheapest_path(right, mid_state, exit)


def summary(passages: Sequence[BlockMoves]) -> BlockMoves:
    """Compose consecutive passages into a single passage of at most sixteen moves."""
    return [
        Move(source, target, cost, str(rank))
        for source in STATES
        for target, (cost, rank) in _forward(passages, source).items()
    ]


def _complete_conversation(move: Move, costs: EditCosts) -> Move:
    while move.target in (AFTER_SYSTEM, AFTER_USER):
        move = move.then("I", costs.insert)
    return move


def _forward(passages: Sequence[BlockMoves], entry: int) -> dict[int, tuple[int, int]]:
    """Return the minimum cost to each reachable state and the rank of that path's audit string.

    The audit strings cover the same rows, so none is a prefix of another and appending to them
    preserves their order. Ranks can therefore replace the full strings.
    """
    forward_costs = {entry: (0, 0)}
    for moves in passages:
        best = {}
        for source, target, cost, audit, _ in moves:
            if source in forward_costs:
                candidate = (
                    forward_costs[source][0] + cost,
                    forward_costs[source][1],
                    audit,
                )
                best[target] = min(best.get(target, candidate), candidate)
        by_audit = sorted(best.items(), key=lambda item: item[1][1:])
        forward_costs = {
            state: (candidate[0], rank)
            for rank, (state, candidate) in enumerate(by_audit)
        }
    return forward_costs


def _backward(passages: Sequence[BlockMoves], exit: int) -> dict[int, int]:
    """Return the minimum cost from each state to ``exit``."""
    backward_costs = {exit: 0}
    for moves in reversed(passages):
        next_costs, backward_costs = backward_costs, {}
        for source, target, cost, _, _ in moves:
            if target in next_costs:
                candidate = cost + next_costs[target]
                backward_costs[source] = min(
                    backward_costs.get(source, candidate), candidate
                )
    return backward_costs
