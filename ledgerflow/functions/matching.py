"""Keyword matching helper that runs inside Arrow-batched pandas UDFs.

For every text it finds the smallest rule priority whose keyword occurs in the
text as a literal substring, using one Aho-Corasick automaton per rule set, so
the cost per text is linear in its length however many keywords a set holds.
Automata are built once per Python worker and rule table.
"""

from __future__ import annotations

import pandas as pd

_CACHE: list[tuple[dict, dict[str, object]]] = []


class _SetMatcher:
    """Matcher for one rule set: keyword -> best (priority, category)."""

    def __init__(self, rules: list[tuple[int, str, str]]):
        import ahocorasick

        best: dict[str, tuple[int, str]] = {}
        self.empty: tuple[int, str] | None = None
        self.always: set[int] = set()  # priorities of the empty keyword, which every text holds
        # Every keyword keeps the smallest priority it is listed under; for
        # "all matches" queries each (keyword, priority) pair is kept too.
        self.pairs: dict[str, set[int]] = {}
        for priority, keyword, category in rules:
            if keyword == "":
                self.always.add(priority)
                if self.empty is None or priority < self.empty[0]:
                    self.empty = (priority, category)
                continue
            self.pairs.setdefault(keyword, set()).add(priority)
            if keyword not in best or priority < best[keyword][0]:
                best[keyword] = (priority, category)
        self.automaton = None
        if best:
            automaton = ahocorasick.Automaton()
            for keyword, value in best.items():
                automaton.add_word(keyword, (value[0], value[1], keyword))
            automaton.make_automaton()
            self.automaton = automaton

    def first(self, text: str) -> str | None:
        found = self.empty
        if self.automaton is not None:
            for _, (priority, category, _keyword) in self.automaton.iter(text):
                if found is None or priority < found[0]:
                    found = (priority, category)
                    if priority == 0:
                        break
        return None if found is None else found[1]

    def priorities(self, text: str) -> list[int]:
        """Distinct priorities of all keywords found in text, ascending."""
        found = set(self.always)
        if self.automaton is not None:
            for _, (_priority, _category, keyword) in self.automaton.iter(text):
                found.update(self.pairs[keyword])
        return sorted(found)


def _matchers(table: dict[str, list[tuple[int, str, str]]]) -> dict[str, object]:
    """Automata of a rule table; the last table is kept with them, so a new one is never taken for it."""
    if not _CACHE or _CACHE[0][0] is not table:
        _CACHE[:] = [(table, {rule_set: _SetMatcher(rules) for rule_set, rules in table.items()})]
    return _CACHE[0][1]


def first_match_by_set(
    table: dict[str, list[tuple[int, str, str]]], rule_set: pd.Series, text: pd.Series
) -> pd.Series:
    """Category of the highest-priority keyword found in each text, or None."""
    matchers = _matchers(table)
    out = []
    for rs, t in zip(rule_set, text):
        m = matchers.get(rs) if rs is not None else None
        out.append(None if m is None or t is None else m.first(t))
    return pd.Series(out, dtype=object)


def all_priorities_by_set(
    table: dict[str, list[tuple[int, str, str]]], rule_set: pd.Series, text: pd.Series
) -> pd.Series:
    """Distinct priorities of every keyword found in each text (empty list if none)."""
    matchers = _matchers(table)
    out = []
    for rs, t in zip(rule_set, text):
        m = matchers.get(rs) if rs is not None else None
        out.append([] if m is None or t is None else m.priorities(t))
    return pd.Series(out, dtype=object)
