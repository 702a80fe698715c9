"""Tests that text metrics are exact and the rule cascade skips work without changing results.

The low-quality texts are synthetic.
"""

from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from indexpanel.llm import queries, text_measures
from indexpanel.llm.quality_rules import (
    DEFAULT_RULES,
    Estimate,
    Rule,
    drop_rejected,
    estimate_rules,
    apply_quality_rules,
    order_rules,
    run_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
    split_words,
)
from tests.support.brute_force import read

TEXT_GENERATOR = TextGenerator(0)
LOW_QUALITY_TEXTS = {
    "too_short": TEXT_GENERATOR.text(49),
    "repeated_phrases": "buy this now " * 30,
    "repeated_lines": "".join(
        f"\n{TEXT_GENERATOR.text(2)}\nadvertisement" for _ in range(30)
    ),
    "symbols": " | ".join(TEXT_GENERATOR.words(60)),
    "word_length": " ".join(word * 9 for word in TEXT_GENERATOR.words(60)),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": TEXT_GENERATOR.text(60).upper(),
}


def reference_metrics(text: str) -> dict[str, int]:
    words, lines = split_words(text), text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "dup_line_chars": sum(map(len, split_words(" ".join(duplicate_lines)))),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n", *"É😀#|\n\r\x0b\x1c\xa0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_metrics_match_reference(texts):
    expected = [reference_metrics(text) for text in texts]
    for name in expected[0]:
        actual = getattr(text_measures, name)(pa.array(["skipped", *texts])[1:])
        assert actual.tolist() == [row[name] for row in expected]


def test_each_rule_rejects_its_low_quality_text_regardless_of_order():
    texts = pa.array([*LOW_QUALITY_TEXTS.values(), TEXT_GENERATOR.text(50)])
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert run_cascade(rules, (), texts).field("rejected_by").to_pylist() == [
            *LOW_QUALITY_TEXTS,
            None,
        ]


def test_cascade_skips_rejected_rows_and_computes_each_metric_once():
    expensive_metric = Mock(side_effect=text_measures.n_letters)
    rules = [
        DEFAULT_RULES[0],
        *[
            Rule(name, (expensive_metric,), lambda n_letters: n_letters < 0)
            for name in "ab"
        ],
    ]
    run_cascade(rules, (), pa.array(["short", TEXT_GENERATOR.text(60), ""]))
    assert [len(call.args[0]) for call in expensive_metric.call_args_list] == [1]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rule_stats = {
        "costly": (0.5, 10.0),
        "idle": (0.0, 0.1),
        "cheap": (0.1, 1.0),
        "slow and idle": (0.0, 5.0),
    }
    ordered = order_rules(
        [Estimate(name, *stats) for name, stats in rule_stats.items()]
    )
    assert ordered == ["cheap", "costly", "idle", "slow and idle"]
    estimates = estimate_rules(
        make_corpus_df(
            spark, [LOW_QUALITY_TEXTS["shouting"], TEXT_GENERATOR.text(60)] * 20
        )
    )
    assert {
        estimate.rule.name: estimate.rejected
        for estimate in estimates
        if estimate.rejected
    } == {"shouting": 0.5}
    assert order_rules(estimates)[0].name == "shouting"


def test_handles_edge_case_rows(spark):
    valid_text = TEXT_GENERATOR.text(60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, TEXT_GENERATOR.text(300_000)),
        (21, valid_text),
        (21, valid_text),
        (None, valid_text),
    ]
    documents = add_conflicting_columns(make_df(spark, rows), "quality", "kept")
    results = [
        row["quality"]
        for row in records(
            apply_quality_rules(
                documents, report=[text_measures.n_words], sample_rows=3
            )
        )
    ]
    assert [(result["kept"], result["n_words"]) for result in results] == [
        (i >= len(EDGE_CASE_TEXTS), len(split_words(text)))
        for i, (_, text) in enumerate(rows)
    ]
    assert (
        records(drop_rejected(documents)) == records(documents)[len(EDGE_CASE_TEXTS) :]
    )
    assert records(apply_quality_rules(make_corpus_df(spark, []))) == []


def test_matches_reference_on_sample_tables(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read(sample_dir, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read(sample_dir, "labels")}
    actual = records(queries.check_quality_rules(spark, sample_dir))
    assert len(actual) == len(texts)
    for row in actual:
        doc_id = row.pop("doc_id")
        failed = row.pop("base_failed")
        kept = row.pop("kept")
        assert row.items() <= reference_metrics(texts[doc_id]).items()
        assert failed == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert kept == (not failed and labels.get(doc_id, kept) == 1)
