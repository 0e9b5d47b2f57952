"""Compile a regular expression into a trigram query that every matching text satisfies (based on Cox, 2012).

A trigram is three UTF-8 bytes, with ASCII letters lowercased, packed into one integer. A query may produce false
positives, which cost an extra verification, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Maximum number of alternative strings tracked per subpattern.
_MAX_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class TrigramQuery(NamedTuple):
    """Boolean query over trigrams and nested queries. Terms are combined with AND if `needs_all`, otherwise with OR."""

    needs_all: bool
    terms: tuple["int | Query", ...]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in (
                term.trigrams() if isinstance(term, TrigramQuery) else [term]
            )
        }


MATCH_ALL = TrigramQuery(True, ())


def trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query satisfied by every text containing a match. Return `MATCH_ALL` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "The index folds only A to Z, so patterns must be compiled with re.ASCII."
        )
    return _as_query(_analyse_sequence(_parser.parse(pattern.pattern, pattern.flags)))


def _all_of(terms: Iterable["int | Query"]) -> TrigramQuery:
    flat = (
        child
        for term in terms
        for child in (
            term.terms if isinstance(term, TrigramQuery) and term.needs_all else [term]
        )
    )
    return TrigramQuery(True, tuple(dict.fromkeys(flat)))


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else TrigramQuery(False, terms)


def _as_query(part: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in sorted(part)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the strings a node sequence matches if there are few enough, otherwise a query that all matches satisfy."""
    required_parts, strings = [], {b""}
    for part in (
        part for opcode, value in nodes for part in _analyse_node(opcode, value)
    ):
        if isinstance(part, TrigramQuery):
            required_parts += [strings, part]
            strings = {b""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required_parts.append(strings)
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return (
        _all_of(map(_as_query, [*required_parts, strings]))
        if required_parts
        else strings
    )


def _analyse_node(opcode: int, value) -> list[set[bytes] | TrigramQuery]:
    """Convert one regex parse node into a sequence of string sets and queries."""
    if opcode is syntax.LITERAL:
        return [{_to_lowercase_utf8(value)}]
    if opcode is syntax.IN:
        return [_expand_character_class(value)]
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return [_analyse_sequence(value[3])]
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return [set().union(*branches)]
        return [_any_of(map(_as_query, branches))]
    if opcode in _REPEATS:
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyse_sequence(value[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            return [body | {b""}]
        # Unrolling three repetitions at each end covers every trigram that overlaps an adjacent node.
        unrolled = [body] * min(min_repeats, 3)
        return (
            unrolled
            if len(unrolled) == max_repeats
            else [*unrolled, MATCH_ALL, *unrolled]
        )
    return [] if opcode in _ZERO_WIDTH else [MATCH_ALL]


def _expand_character_class(members: list[tuple]) -> set[bytes] | TrigramQuery:
    strings = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = value if opcode is syntax.RANGE else (value, value)
        if len(strings) + last - first >= _MAX_STRINGS // 2:
            return MATCH_ALL
        strings.update(map(_to_lowercase_utf8, range(first, last + 1)))
    return strings


def _to_lowercase_utf8(point: int) -> bytes:
    return chr(point).encode("utf-8", "surrogatepass").lower()
