"""Tests that the secret scanner's automaton matches Python's regular expressions. All credentials here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexpanel.llm import queries
from indexpanel.llm.automata import compile_patterns
from indexpanel.llm.secrets import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
)
from tests.support.brute_force import read

PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ſecret",
    *" =:\"'\né😀.",
    "AKIA",
    "0123456789",
    "abcdef12",
    "ZZZZ",
    " " * 260,
]
SCANNER = SecretScanner(DEFAULT_RULES)


def find_secrets_by_regex(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(*texts: str, scanner: SecretScanner = SCANNER) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.scan(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_spans_match_regex(texts):
    assert scan(*texts) == [find_secrets_by_regex(text) for text in texts]


@pytest.mark.parametrize(
    "text",
    [
        "token=token : abcdefgh",
        "token=token=abcdef",
        ("x" * 250 + "secret" + " " * 900 + "= 'abcdef'") * 50,
        "f" * 2_000_000,
        "token=" + "x" * 300_000,
    ],
    ids=[
        "short match uses up the next",
        "nested",
        "across lanes",
        "long run",
        "long value",
    ],
)
def test_overlapping_and_long_spans_match_regex(text):
    assert scan(text) == [find_secrets_by_regex(text)]


def test_matches_do_not_cross_text_boundaries():
    assert scan("token =", "abcdefgh" + "a" * 12, "a" * 12) == [[], [], []]


@pytest.mark.parametrize(
    ("kind", "before", "secret"),
    [
        (
            "private_key",
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nMADE/UP+==\n-----END RSA PRIVATE KEY-----",
        ),
        ("service_token", "", "ghp_" + "Madeup" * 6),
        ("bearer", "Authorization: Bearer ", "madeup.madeup.madeup"),
    ],
)
def test_detects_additional_credential_types(kind, before, secret):
    assert scan(f"é {before}{secret} end") == [
        [(kind, 2 + len(before), 2 + len(before + secret))]
    ]


def test_whole_match_min_length_counts_only_secret_code_points():
    scanner = SecretScanner([SecretRule("pin", "[^ ]+", "pin=", 4, whole_match=True)])
    assert scan("é pin=éééé", "é pin=ééé", scanner=scanner) == [[("pin", 2, 10)], []]


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,3}(bc?){2,}", "(?i:a[^b])+|c{0}", "(|a)b{2}.", r"\w(a*)*"],
)
def test_automata_agree_with_regex_fullmatch(pattern):
    forward = compile_patterns([pattern])
    backward = compile_patterns([pattern], backwards=True)
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 8, 150):
        data = rng.choice(np.frombuffer(b"aabbcA", np.uint8), size)
        expected = bool(re.fullmatch(pattern.encode(), data.tobytes()))
        assert (
            forward.accepts[forward.run(data)[-1]]
            == backward.accepts[backward.run(data[::-1])[-1]]
            == expected
        )


def test_automata_are_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).table) == 4
    assert len(compile_patterns(["(a|b)*abb|(a|b)*a(bb|bb)"]).table) == 5


@pytest.mark.parametrize("pattern", ["a*", "^a", "a+?", "(?=a)b", r"(a)\1", "é"])
def test_unsupported_pattern_raises(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("bad", pattern)])


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "wörd " * 500_000 + "TOKEN: " + "0f" * 20]
    rows = [
        *enumerate(texts),
        (99, "passwd=madeup"),
        (99, "passwd=madeup"),
        (None, None),
    ]
    actual = records(
        find_secrets(
            add_conflicting_columns(make_df(spark, rows), "secrets", "start"),
            BASE_RULES,
        )
    )
    assert [[tuple(span.values()) for span in row["secrets"]] for row in actual] == [
        find_secrets_by_regex(text) for _, text in rows
    ]
    assert {row["start"] for row in actual} == {"extra"}
    assert records(find_secrets(make_corpus_df(spark, []))) == []


def test_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        ('😀 token = "' + "0f" * 12 + '"', [1, 0, 1], "assign:2:35,hex:11:35", ""),
        ("AKIA" + "Z" * 16 + "TOKEN=madeup", [1, 1, 0], "access:0:25,assign:20:32", ""),
        ("password=short Api_Key':madeup", [1, 0, 0], "assign:15:30", ""),
        (
            "secret=madeup Authorization: Bearer " + "madeup" * 3,
            [1, 0, 0],
            "assign:0:13",
            ",bearer:36:54",
        ),
        (None, [0, 0, 0], "", ""),
    ]
    make_corpus_df(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = records(queries.scan_secrets(spark, str(tmp_path)))
    for row, (_, counts, base_spans, extra_spans) in zip(actual, cases, strict=True):
        assert (row["spans"], row["base_sha256"]) == (
            base_spans + extra_spans,
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == counts


def test_matches_regex_on_sample_tables(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read(sample_dir, "documents")}
    actual = records(queries.scan_secrets(spark, sample_dir))
    assert len(actual) == len(texts) and any(row["spans"] for row in actual)
    for row in actual:
        spans = find_secrets_by_regex(texts[row["doc_id"]], group=0)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            serialised.count(kind) for kind in PATTERNS
        ]
