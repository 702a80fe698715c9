"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Supported syntax: ASCII characters, character classes, ``.``, ``|``, groups, ``(?i:...)`` and the quantifiers
``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it safely delimits the texts in a batch.
SEPARATOR_BYTE = b"\xff"

_LANE_BYTES = 256
_MIN_LANES = 32
_MAX_STATES = 50_000
_MAX_PATTERNS = 63

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x\w\w|\\.|\{\d+(?:,\d*)?\}|\((?:\?i?:)?|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[$^]|\\[AbBZ1-9]")
_QUANTIFIER = re.compile(r"\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


class Automaton(NamedTuple):
    """A DFA with transitions ``table[state, byte_class[byte]]``. Bit ``n`` of ``accepts[state]`` is pattern ``n``."""

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    start: int

    def dead_ends(self) -> np.ndarray:
        """Return a mask of the dead state, if any, from which no accepting state is reachable."""
        return (self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (
            self.accepts == 0
        )

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that advance together in one vectorised operation, each speculatively from the
        start state. Each lane is then rerun from the previous lane's end state until it converges with its first pass.
        """
        transitions = self.table.ravel()
        num_classes = self.table.shape[1]
        classes = np.pad(self.byte_class.take(data), (0, -len(data) % _LANE_BYTES))
        inputs = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        lane_states = np.empty(inputs.shape, transitions.dtype)
        state = np.full(inputs.shape[1], self.start, transitions.dtype)
        for step, step_classes in enumerate(inputs):
            lane_states[step] = state = transitions.take(
                state * num_classes + step_classes
            )

        states = lane_states.T.ravel()
        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(positions) > _MIN_LANES:
            state = transitions.take(
                states[positions - 1] * num_classes + classes[positions]
            )
            is_mismatch = state != states[positions]
            states[positions] = state
            positions = positions[is_mismatch & (positions + 1 < len(data))] + 1
        # The last few lanes can take long to converge, and a scalar loop is faster for so few.
        transitions_view = transitions.data
        inputs = classes.data
        states_view = states.data
        for start in positions.tolist():
            for pos in range(start, len(data)):
                state = transitions_view[
                    states_view[pos - 1] * num_classes + inputs[pos]
                ]
                if state == states_view[pos]:
                    break
                states_view[pos] = state
        return states[: len(data)]


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile all ``patterns`` into a single DFA using subset construction and minimisation.

    With ``anywhere``, matches are unanchored and may start at any byte. With ``backwards``, the DFA matches in reverse.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {_MAX_PATTERNS} patterns")
    nfa = _PositionNFA(anywhere, backwards)
    accept_masks = [nfa.add(pattern) for pattern in patterns]
    return minimise(_determinise(nfa, accept_masks))


def minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent states by partition refinement, iterating until no block splits."""
    blocks, num_blocks = automaton.accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[automaton.table]])
        rows = signatures.view(f"V{signatures[0].nbytes}").ravel()
        _, representatives, blocks = np.unique(
            rows, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            table = blocks[automaton.table[representatives]].astype(np.int32)
            return Automaton(
                automaton.byte_class,
                table,
                automaton.accepts[representatives],
                int(blocks[automaton.start]),
            )
        num_blocks = len(representatives)


class _Fragment(NamedTuple):
    """A subexpression's first and last positions, as bitsets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionNFA:
    """A Glushkov NFA, with one state per character position in the patterns. State 0 is the start state."""

    def __init__(self, anywhere: bool, backwards: bool):
        self.backwards = backwards
        self.reads = [np.full(256, anywhere)]
        self.follow = [1]

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitset of its accepting positions."""
        tokens = deque(_TOKEN.findall(pattern))
        if not pattern.isascii() or any(map(_UNSUPPORTED.fullmatch, tokens)):
            raise ValueError(
                f"Anchors, back references and non-ASCII characters are not supported: {pattern}"
            )
        re.compile(pattern)
        root = self._choice(tokens, flags=0)
        self._link(1, root.first)
        return root.last | root.optional

    def _choice(self, tokens: deque[str], flags: int) -> _Fragment:
        branch = _Fragment()
        while tokens and tokens[0] not in ("|", ")"):
            fragment = self._repeat(tokens, flags)
            branch = (
                self._then(fragment, branch)
                if self.backwards
                else self._then(branch, fragment)
            )
        if tokens and tokens.popleft() == "|":
            return _Fragment(*map(or_, branch, self._choice(tokens, flags)))
        return branch

    def _repeat(self, tokens: deque[str], flags: int) -> _Fragment:
        saved_tokens = tokens.copy()
        copies = [self._atom(tokens, flags)]
        if not tokens or not (bounds := _parse_quantifier(tokens[0])):
            return copies[0]
        tokens.popleft()
        min_count, max_count = bounds
        copies += [
            self._atom(saved_tokens.copy(), flags)
            for _ in range((max_count or min_count) - 1)
        ]
        if max_count is None:
            self._link(copies[-1].last, copies[-1].first)
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_count:max_count]
        ]
        return reduce(self._then, copies[:min_count] + optional_copies, _Fragment())

    def _atom(self, tokens: deque[str], flags: int) -> _Fragment:
        token = tokens.popleft()
        if _parse_quantifier(token):
            raise ValueError("Lazy repeats and look-arounds are not supported")
        if token.startswith("("):
            return self._choice(tokens, re.IGNORECASE if "i" in token else flags)
        byte_mask = np.zeros(256, bool)
        byte_mask[
            [
                match.start()
                for match in re.finditer(
                    token.encode(), bytes(range(SEPARATOR_BYTE[0])), flags
                )
            ]
        ] = True
        position_bit = 1 << len(self.reads)
        self.reads.append(byte_mask)
        self.follow.append(0)
        return _Fragment(position_bit, position_bit, False)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self._link(left.last, right.first)
        first = left.first | (right.first if left.optional else 0)
        last = right.last | (left.last if right.optional else 0)
        return _Fragment(first, last, left.optional and right.optional)

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets


def _determinise(nfa: _PositionNFA, accept_masks: list[int]) -> Automaton:
    """Convert the NFA to a DFA by subset construction, grouping bytes into equivalence classes."""
    classes, byte_class = np.unique(np.array(nfa.reads).T, axis=0, return_inverse=True)
    class_masks = [
        sum(1 << position for position in np.flatnonzero(row).tolist())
        for row in classes
    ]
    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & class_mask for class_mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need over {_MAX_STATES} states; use fewer counted repeats"
            )
        table.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << index for index, mask in enumerate(accept_masks) if subset & mask)
        for subset in subsets
    ]
    return Automaton(
        byte_class.ravel().astype(np.uint8),
        np.array(table, np.int32),
        np.array(accepts, np.int64),
        0,
    )


def _parse_quantifier(token: str) -> tuple[int, int | None] | None:
    """Parse a quantifier into its minimum and maximum counts, or return None for any other token."""
    if not (match := _QUANTIFIER.fullmatch(_QUANTIFIER_SHORTHANDS.get(token, token))):
        return None
    min_count, comma, max_count = match.groups()
    return int(min_count), (
        None if comma and not max_count else int(max_count or min_count)
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
