"""Which three-letter sequences every match of a regular expression contains.

The answer is a list of clauses, all of which hold.  A clause lists
alternatives, one of which holds, each a set of trigrams that all occur.  An
empty list means that matches need no particular trigram.  Letters are
compared in lower case.
"""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser as syntax

Clause = list[frozenset[str]]
MOST_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def mandatory(pattern: str) -> list[Clause]:
    clauses: list[Clause] = []
    _close(_walk(syntax.parse(pattern), {""}, clauses), clauses)
    return clauses


def _close(strings: set[str], clauses: list[Clause]) -> None:
    """End a stretch whose text is one of ``strings``."""
    alternatives = {trigrams(s) for s in strings}
    if all(alternatives):
        clauses.append([a for a in alternatives if not any(b < a for b in alternatives)])


def _options(op, value) -> set[str] | None:
    """The few strings that one element can match, or None for many."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}
    if op is ops.SUBPATTERN:
        return _all_of(value[3])
    if op is ops.BRANCH:
        found = [_all_of(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and value[1] is not ops.MAXREPEAT and value[1] <= 4:
        one = _all_of(value[2])
        return None if one is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)}
    return {""} if op is ops.AT else None


def _all_of(elements) -> set[str] | None:
    strings = {""}
    for op, value in elements:
        found = _options(op, value)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in found}
    return strings


def _walk(elements, strings: set[str], clauses: list[Clause]) -> set[str]:
    """Follow a sequence from texts that end in ``strings``; return how its
    texts can end, and add the clauses of stretches closed on the way."""
    for op, value in elements:
        found = _options(op, value)
        if found is not None and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in found}
            continue
        _close(strings, clauses)
        if op is ops.SUBPATTERN:
            strings = _walk(value[3], {""}, clauses)
        elif op is ops.MAX_REPEAT and value[0] > 0:
            _close(_walk(value[2], {""}, clauses), clauses)
            strings = {""}
        else:
            strings = found if found is not None else {""}
    return strings
