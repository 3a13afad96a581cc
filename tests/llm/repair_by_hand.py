"""Row-by-row reference implementation of conversation repair, using full audit strings and no grammar compression."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((fault for fault, detected in checks.items() if detected), None)
        seen.add((role, text))


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def expand_with_insertions(repairs):
    for _ in range(3):
        yield from repairs
        roles = ("user", "assistant")
        repairs = [
            (cost + 3, audit + "I", (*turns, (role, "")))
            for cost, audit, turns in repairs
            for role in roles
        ]


def find_min_cost_repair(rows, exhaustive=False):
    """Return the minimum-cost repair as (cost, audit, turns).

    Unless ``exhaustive`` is set, a partial repair is pruned when a cheaper one ends in the same role.
    """
    repairs = [(0, "", ())]
    for (_, role, text), fault in zip(rows, detect_faults(rows)):
        candidates, truncation_cost = [], 3 * (fault == "truncated")
        for cost, audit, turns in expand_with_insertions(repairs):
            candidates.append((cost + 4, audit + "D", turns))
            if fault in (None, "truncated"):
                candidates.append(
                    (cost + truncation_cost, audit + "K", (*turns, (role, text)))
                )
                candidates += [
                    (
                        cost + truncation_cost + 3,
                        audit + "R",
                        (*turns, (new_role, text)),
                    )
                    for new_role in ("user", "assistant")
                ]
        repairs = [
            repair
            for repair in candidates
            if re.fullmatch("s?(ua)*u?", role_initials(repair[2]))
        ]
        if not exhaustive:
            repairs = {
                role_initials(repair[2][-1:]): repair
                for repair in sorted(repairs, reverse=True)
            }.values()
    return min(
        repair
        for repair in expand_with_insertions(repairs)
        if re.fullmatch("(s?(ua)+)?", role_initials(repair[2]))
    )


def group_sorted_turns(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn, role or "", text or ""))
    for rows in conversations.values():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def build_expected_report(rows):
    turn_numbers = {row[0] for row in rows} - {None}
    faults = list(detect_faults(rows))
    cost, audit, repaired = find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(role_initials(row[1:] for row in rows))
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
