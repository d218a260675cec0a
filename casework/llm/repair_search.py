"""The cheapest edits that bring a conversation's roles into order, by iterative-deepening A*.

A conversation is in order when its role initials read ``(s?(ua)+)?``: an
optional system turn, then user and assistant by turns. The search reads the
turns from first to last and tries, in this order,

=====================  ====  ===============================================
D  delete the turn     3     the only edit for turns that have to go
I  insert a turn       2     user or assistant, whichever comes next
K  keep the turn       0     where its initial fits
R  change its role     2     to user or assistant, whichever comes next
=====================  ====  ===============================================

A turn that stays although its text is cut off costs 1 more. The cost bound
rises by 1 until a path fits under it. As the edits are tried in ASCII order,
the first path found is the least of the cheapest ones.
"""

from __future__ import annotations

from functools import lru_cache

#: Last role so far: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Role that a turn with this initial leads to from each state; what is missing doesn't fit.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role of a turn that is inserted or changed.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_COMPLETE = (START, ASSISTANT)
_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Code of a turn that has to go. Others have their role's initial, or ``o`` for any other role; upper case: cut off.
GONE = "x"


def _least_costs(codes: str) -> list[list[int]]:
    """For each place and state, a cost that the rest can't go below.

    Turns that have to go cost 3, cut-off ones 1, and each of the disjoint pairs
    of neighbours that don't fit needs an edit of its own.
    """
    costs = [[0] * 4 for _ in range(len(codes) + 1)]
    costs[-1] = [0 if state in _COMPLETE else 2 for state in range(4)]
    fixed = 0
    after = [0 if state in _COMPLETE else 1 for state in range(4)]  # pairs from here on, by the state before
    free, later_free = 0, 0  # pairs among the turns from here on, and from the turn after the next that stays
    for at in range(len(codes) - 1, -1, -1):
        code = codes[at]
        if code == GONE:
            fixed += 3
        else:
            fixed += code.isupper()
            initial = code.lower()
            # With this turn's own role known, the pairs that follow it are those seen from its state.
            free_here = after[_STATE_OF[initial]] if initial in _STATE_OF else max(free, 1 + later_free)
            after = [max(free_here, free + ((state, initial) not in _KEPT)) for state in range(4)]
            free, later_free = free_here, free
        costs[at] = [fixed + 2 * pairs for pairs in after]
    return costs


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, edits) for a conversation given as one code per turn."""
    least, end = _least_costs(codes), len(codes)
    failed = [[-1] * 4 for _ in range(end + 1)]  # the largest budget known not to suffice
    bound = least[0][START]
    while True:
        # One frame per node of the current path: place, state, budget left, edits not tried yet.
        path: list[str] = []
        frames = [(0, START, bound, iter("DIKR"))]
        while frames:
            at, state, left, edits = frames[-1]
            if at == end and state in _COMPLETE:
                return bound - left, "".join(path)
            for edit in edits:
                code = codes[at] if at < end else ""
                if edit == "I":
                    place, then, cost = at, _NEXT[state], 2
                elif not code:
                    continue
                elif edit == "D":
                    place, then, cost = at + 1, state, 3
                elif code == GONE:
                    continue
                elif edit == "K":
                    place, then, cost = at + 1, _KEPT.get((state, code.lower())), int(code.isupper())
                else:
                    place, then, cost = at + 1, _NEXT[state], 2 + code.isupper()
                if then is None or left - cost < least[place][then] or left - cost <= failed[place][then]:
                    continue
                path.append(edit)
                frames.append((place, then, left - cost, iter("DIKR")))
                break
            else:
                failed[at][state] = max(failed[at][state], left)
                frames.pop()
                if path:
                    path.pop()
        bound += 1


def edited_turns(codes: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: (place of the turn before, new role), either of them None."""
    turns: list[tuple[int | None, str | None]] = []
    at, state = 0, START
    for edit in edits:
        if edit == "K":
            state = _KEPT[state, codes[at].lower()]
            turns.append((at, None))
        elif edit != "D":
            state = _NEXT[state]
            turns.append((None if edit == "I" else at, "user" if state == USER else "assistant"))
        at += edit != "I"
    return turns
