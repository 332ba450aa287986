"""Reference conversation repair for the tests: a uniform-cost search over full audit strings."""

import hashlib
import heapq
import re

from tickloom.llm.turn_edits import EditCosts

SOUND = re.compile("(s?(ua)+)?")
MAY_BECOME_SOUND = re.compile("s?(ua)*u?")


def detect_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (_, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": messages[index] in messages[:index],
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
    return faults


def find_min_cost_repair(
    messages: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, list]:
    """Return the best repair as (cost, audit, repaired messages), ranking edit scripts by that tuple."""
    faults = detect_faults(messages)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not MAY_BECOME_SOUND.fullmatch(role_codes)
            or (index, role_codes[-1:]) in visited
        ):
            continue
        visited.add((index, role_codes[-1:]))
        if index == len(messages) and SOUND.fullmatch(role_codes):
            return cost, audit, repaired
        candidates = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if index < len(messages):
            candidates.append((costs.delete, "D", 1, []))
        if index < len(messages) and faults[index] in (None, "truncated"):
            penalty, text = costs.truncated * bool(faults[index]), messages[index][1]
            candidates.append((penalty, "K", 1, [messages[index]]))
            candidates += [
                (penalty + costs.rerole, "R", 1, [(r, text)])
                for r in ("user", "assistant")
            ]
        for edit_cost, edit, consumed, emitted in candidates:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, index + consumed, repaired + emitted),
            )


def sort_messages(rows: list[tuple]) -> list[tuple[str, str]]:
    """Sort (turn, role, text) rows, null turns first, and return their (role, text) pairs."""
    keyed = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(keyed)]


def reference_audit(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the expected ``audit_repairs`` row for one conversation, without its id."""
    messages = sort_messages(rows)
    turns = {row[0] for row in rows} - {None}
    role_pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
    cost, audit, repaired = find_min_cost_repair(messages, costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(detect_faults(messages).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
