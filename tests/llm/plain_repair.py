"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import re
from functools import cache
from itertools import pairwise, product

# Maps the previous role's initial to the allowed next initials; earlier roles do not matter.
ALLOWED_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def find_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        is_truncated = last_char not in ".!?"
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": is_truncated,
        }
        faults.append(
            next((name for name, has_fault in checks.items() if has_fault), None)
        )
        seen.add((role, text))
    return faults


def solve_recursively(rows, faults):
    """Return the minimum (cost, audit, turns) by memoised recursion on position and last role."""

    @cache
    def solve(position, last_role, inserts):
        candidates = (
            [(0, "", ())] if position == len(rows) and last_role in ("", "a") else []
        )

        def add_candidate(cost, edit, turn, *state):
            if suffix := solve(*state):
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], turn + suffix[2])
                )

        next_role = ALLOWED_TRANSITIONS[last_role][-1]
        if inserts < 3:
            add_candidate(
                5, "I", ((ROLES[next_role], ""),), position, next_role, inserts + 1
            )
        if position < len(rows):
            _, role, text = rows[position]
            add_candidate(2, "D", (), position + 1, last_role, 0)
            if faults[position] in (None, "truncated"):
                penalty = 5 if faults[position] else 0
                add_candidate(
                    1 + penalty,
                    "R",
                    ((ROLES[next_role], text),),
                    position + 1,
                    next_role,
                    0,
                )
                if role and role[0] in ALLOWED_TRANSITIONS[last_role]:
                    add_candidate(
                        penalty, "K", ((role, text),), position + 1, role[0], 0
                    )
        return min(candidates, default=None)

    for position, last_role in product(reversed(range(len(rows))), ALLOWED_TRANSITIONS):
        solve(position, last_role, 0)
    return solve(0, "", 0)


def solve_by_brute_force(symbols):
    """Return the minimum (cost, audit) over all edit scripts with at most one insert per gap."""
    gap_edits = [(0, "", ""), (5, "I", "u"), (5, "I", "a")]
    choices = [gap_edits]
    for symbol in symbols:
        penalty = 5 * symbol.isupper()
        retain_edits = [
            (penalty, "K", symbol.lower()),
            (1 + penalty, "R", "u"),
            (1 + penalty, "R", "a"),
        ]
        choices += [[(2, "D", ""), *(retain_edits if symbol != "-" else [])], gap_edits]
    scripts = (tuple(zip(*script)) for script in product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, initials in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(initials))
    )


def reference_repair(turns):
    """Map each conversation ID to (gaps, blank, duplicate, truncated, illegal, cost, audit, turns)."""
    conversations, repaired = {}, {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers = {turn for turn, _, _ in rows} - {None}
        faults = find_faults(rows)
        repaired[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            *solve_recursively(rows, faults),
        )
    return repaired
