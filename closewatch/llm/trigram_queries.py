"""Derive the trigrams that a text must contain to match a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary condition
on the lower-cased text. Unsupported constructs and non-ASCII characters are treated as wildcards,
so a query can produce false positives but never false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Limits on the alternatives enumerated before a subpattern is reduced to a trigram query.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 6


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


type Query = str | AllOf | AnyOf

# The result of analysing a subpattern: the exact set of strings it matches, or else a query.
type _Knowledge = set[str] | Query

MATCH_ALL = AllOf(frozenset())


def _combine(op: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, op) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else op(parts)


def _as_query(known: _Knowledge) -> Query:
    if not isinstance(known, set):
        return known
    clauses = (
        _combine(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )
    return _combine(AnyOf, clauses)


def _analyse_char_class(members: list[tuple]) -> _Knowledge:
    codes: set[int] = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL and value < 128:
            codes.add(value)
        elif opcode is syntax.RANGE and value[1] < 128:
            codes.update(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    chars = {chr(code).lower() for code in codes}
    return chars if len(chars) <= _MAX_CLASS_SIZE else MATCH_ALL


def _analyse_alternation(branches: list[_Knowledge]) -> _Knowledge:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine(AnyOf, map(_as_query, branches))


def _analyse_sequence(elements: Iterable[_Knowledge]) -> _Knowledge:
    required: list[Query] = []
    exact_set = {""}
    for element in elements:
        if (
            isinstance(element, set)
            and len(exact_set) * len(element) <= _MAX_EXACT_STRINGS
        ):
            exact_set = {prefix + suffix for prefix in exact_set for suffix in element}
        elif isinstance(element, set):
            required.append(_as_query(exact_set))
            exact_set = element
        else:
            required += [_as_query(exact_set), element]
            exact_set = {""}
    return _combine(AllOf, [*required, _as_query(exact_set)]) if required else exact_set


def _analyse_repetition(
    min_count: int, max_count: int, element: _Knowledge
) -> _Knowledge:
    if (min_count, max_count) == (0, 1):
        return _analyse_alternation([{""}, element])
    repeats = min(min_count, 3)
    return _analyse_sequence([element] * repeats + [MATCH_ALL] * (max_count > repeats))


def _analyse_pattern(pattern: syntax.SubPattern) -> _Knowledge:
    def analyse_node(opcode: object, value) -> _Knowledge:
        match opcode:
            case syntax.LITERAL:
                return _analyse_char_class([(opcode, value)])
            case syntax.IN:
                return _analyse_char_class(value)
            case syntax.SUBPATTERN:
                return _analyse_pattern(value[-1])
            case syntax.BRANCH:
                return _analyse_alternation(
                    [_analyse_pattern(branch) for branch in value[1]]
                )
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                return _analyse_repetition(
                    value[0], value[1], _analyse_pattern(value[2])
                )
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                return {""}
        return MATCH_ALL

    return _analyse_sequence(analyse_node(opcode, value) for opcode, value in pattern)


def build_trigram_query(pattern: str) -> Query:
    """Return a query that all matching texts satisfy, or `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyse_pattern(syntax.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )
