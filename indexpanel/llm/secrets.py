"""Detect keys and passwords in texts, using a single automaton for all rules.

The automaton scans each byte once, regardless of the number of rules, and reports where each rule's matches end. Only
texts with a match are then rescanned backwards to find the start positions. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indexpanel.llm.arrays import list_array, sizes_to_offsets
from indexpanel.llm.automata import SEPARATOR_BYTE, Automaton, compile_patterns
from indexpanel.llm.texts import map_texts, utf8_bytes


class SecretRule(NamedTuple):
    """A rule that matches ``context`` followed by a ``secret`` of at least ``min_length`` characters.

    The reported span covers only the secret, or the context as well if ``whole_match`` is set.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules, plus credentials with well-known delimiters or prefixes. Rules that can be mid-match at the same time
# multiply the automaton's state count, so all service prefixes share one rule.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "service_token",
        r"(gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJhbGci)[\w.-]+",
        "",
        24,
    ),
    SecretRule("bearer", r"[\w.~+/=-]+", r"Authorization: Bearer ", 16),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in code points, with ``end`` exclusive.

    Each rule finds its non-overlapping leftmost-longest matches; those that are too short are dropped afterwards.
    Spans from different rules may overlap. They are sorted by start, then by position in ``rules``.

    A null or empty text yields an empty array, and texts are never truncated. Rows are scanned independently, so
    duplicates are preserved. Other columns pass through, but an existing ``secrets`` column is replaced.
    """
    spans = map_texts(
        SecretScanner(rules).scan,
        text,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return documents.withColumn("secrets", spans)


class SecretScanner:
    """Compiles a list of rules and scans batches of texts for matches."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.combined = compile_patterns(
            [_full_pattern(rule) for rule in rules], anywhere=True
        )
        if self.combined.accepts[self.combined.start]:
            raise ValueError("A rule must not match empty text")
        self.locators = [_MatchLocator(rule) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts, SEPARATOR_BYTE)
        states = self.combined.run(data)
        match_ends = np.flatnonzero((self.combined.accepts != 0).take(states))
        rule_masks = self.combined.accepts[states[match_ends]]
        matches = sorted(
            (start if rule.whole_match else secret_start, rule_index, secret_start, end)
            for rule_index, (rule, locator) in enumerate(zip(self.rules, self.locators))
            for start, secret_start, end in locator.matches(
                data, offsets, match_ends[(rule_masks >> rule_index) & 1 == 1]
            )
        )
        starts, rule_indices, secret_starts, ends = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )

        text_indices = np.searchsorted(offsets, starts, "right") - 1
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, secret_starts, ends = (
            pos - np.searchsorted(continuation_offsets, pos)
            for pos in (offsets[text_indices], starts, secret_starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], ["kind", "start", "end"]
        )
        meets_min_length = (
            ends - secret_starts
            >= np.array([rule.min_length for rule in self.rules])[rule_indices]
        )
        return list_array(
            np.searchsorted(text_indices[meets_min_length], np.arange(len(offsets))),
            spans.filter(meets_min_length),
        )


class _MatchLocator:
    """Resolves one rule's match end positions to ``(start, secret_start, end)`` byte offsets."""

    def __init__(self, rule: SecretRule):
        self.backward = compile_patterns(
            [_full_pattern(rule)], anywhere=True, backwards=True
        )
        self.whole, self.context = (
            _ScalarAutomaton(compile_patterns([pattern]))
            for pattern in (_full_pattern(rule), rule.context)
        )

    def matches(
        self, data: np.ndarray, offsets: np.ndarray, match_ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        if not len(match_ends):
            return
        starts = self._starts(data, offsets, match_ends)
        view = data.data
        end = 0
        while (next_index := starts.searchsorted(end)) < len(starts):
            start = int(starts[next_index])
            end = start + self.whole.longest(view[start:])
            yield start, start + self.context.longest(view[start : end - 1]), end

    def _starts(
        self, data: np.ndarray, offsets: np.ndarray, match_ends: np.ndarray
    ) -> np.ndarray:
        """Find all match start offsets in a single backward pass over the texts that contain a match."""
        text_indices = np.flatnonzero(np.diff(np.searchsorted(match_ends, offsets)))
        subset_data = np.concatenate(
            [data[offsets[i] : offsets[i + 1]] for i in text_indices]
        )
        starts = np.flatnonzero(
            self.backward.accepts.take(self.backward.run(subset_data[::-1]))[::-1]
        )
        subset_offsets = sizes_to_offsets(np.diff(offsets)[text_indices])
        return starts + np.repeat(
            offsets[text_indices] - subset_offsets[:-1],
            np.diff(np.searchsorted(starts, subset_offsets)),
        )


class _ScalarAutomaton:
    """An automaton backed by Python lists, which are faster than NumPy arrays for stepping through a single match."""

    def __init__(self, automaton: Automaton):
        self.start = automaton.start
        self.table = automaton.table[:, automaton.byte_class].tolist()
        self.accepts = automaton.accepts.tolist()
        self.is_dead = automaton.dead_ends().tolist()

    def longest(self, data: memoryview) -> int:
        """Return the length of the longest match anchored at the start of ``data``."""
        state = self.start
        length = 0
        table = self.table
        accepts = self.accepts
        is_dead = self.is_dead
        for bytes_read, byte in enumerate(data, 1):
            state = table[state][byte]
            if accepts[state]:
                length = bytes_read
            elif is_dead[state]:
                break
        return length


def _full_pattern(rule: SecretRule) -> str:
    return f"(?:{rule.context})(?:{rule.secret})"
