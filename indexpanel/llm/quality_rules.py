"""Filter low-quality texts with a short-circuiting cascade of rules: a rule only sees texts that passed earlier ones.

Each rule's cost and rejection rate are profiled on a sample, and the rule with the most rejections per second runs
first. The order affects the run time and which rule a rejection is attributed to, but never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexpanel.llm.text_measures import (
    Measure,
    dup_line_chars,
    n_capitals,
    n_letters,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from indexpanel.llm.texts import iter_chunks, map_texts, sanitise_text
from indexpanel.runtime import limit_arrow_batch_size

SAMPLE_ROWS = 2000


class Rule(NamedTuple):
    """A named filter. ``rejects`` takes one array per measure and returns a boolean mask of the failing texts."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


class Estimate(NamedTuple):
    """A rule's rejection rate and CPU time per text, measured on the sample."""

    rule: Rule
    rejected: float
    seconds: float


# These rules need no word list, so they work for any language with space-delimited words.
DEFAULT_RULES = (
    Rule("too_short", (n_words,), lambda words: words < 50),
    Rule(
        "repeated_phrases",
        (n_repeat_words, n_words),
        lambda repeated, words: 2 * repeated > words,
    ),
    Rule(
        "repeated_lines",
        (dup_line_chars, word_chars),
        lambda repeated, chars: 10 * repeated > 3 * chars,
    ),
    Rule("symbols", (n_symbols, n_words), lambda symbols, words: 10 * symbols > words),
    Rule(
        "word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 10 * letters < 4 * chars,
    ),
    Rule(
        "shouting",
        (n_capitals, n_letters),
        lambda capitals, letters: 2 * capitals > letters,
    ),
)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> list[Estimate]:
    """Profile each rule independently on about ``sample_rows`` random texts. An empty table yields zero estimates."""
    limit_arrow_batch_size(documents.sparkSession)
    sample_df = documents.sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    ).select(sanitise_text(text))
    profile_df = sample_df.mapInArrow(
        partial(_try_rules, rules),
        "rule bigint, texts bigint, rejected bigint, seconds double",
    )
    averages_df = profile_df.groupBy("rule").agg(
        *(F.sum(name) / F.sum("texts") for name in ("rejected", "seconds"))
    )
    stats_by_rule = {
        rule_index: (rejected, seconds)
        for rule_index, rejected, seconds in averages_df.collect()
    }
    return [
        Estimate(rule, *stats_by_rule.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[Estimate]) -> list[Rule]:
    """Sort rules by rejections per second, descending. Rules that reject nothing are ordered cheapest first."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected / max(estimate.seconds, 1e-12),
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Add a ``quality`` struct with ``kept``, ``rejected_by`` and one field per measure in ``report``.

    Reported measures are computed for every text. Others are computed only for texts that reach a rule needing them.

    A null text is treated as empty, which the default rules reject as too short. Texts are never truncated. Rows are
    evaluated independently, so duplicates are preserved. Other columns pass through, but an existing ``quality`` column
    is replaced.
    """
    ordered_rules = order_rules(
        estimate_rules(documents, rules, sample_rows=sample_rows, text=text)
    )
    return documents.withColumn(
        "quality", build_quality_column(ordered_rules, text, report)
    )


def drop_rejected(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` marks as kept, with all columns unchanged."""
    ordered_rules = order_rules(
        estimate_rules(documents, rules, sample_rows=sample_rows, text=text)
    )
    return documents.filter(build_quality_column(ordered_rules, text)["kept"])


def build_quality_column(
    rules: Sequence[Rule], text: str = "text", report: Sequence[Measure] = ()
) -> Column:
    """Build the struct that :func:`apply_quality_rules` adds, evaluating the rules in the given order.

    No sampling is needed, so this also works on streaming DataFrames.
    """
    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{measure.__name__} bigint" for measure in report),
    ]
    return map_texts(partial(run_cascade, rules, report), text, ", ".join(fields))


def run_cascade(
    rules: Sequence[Rule], report: Sequence[Measure], texts: pa.Array
) -> pa.StructArray:
    """Evaluate the rules on one batch, caching measures so that they are not recomputed."""
    reported = {measure: measure(texts) for measure in report}
    cache, remaining_indices = dict(reported), np.arange(len(texts))
    first_failed_rule = np.full(len(texts), len(rules))
    for rule_index, rule in enumerate(rules):
        if not len(remaining_indices):
            break
        cache |= {
            measure: measure(texts) for measure in rule.measures if measure not in cache
        }
        passed = ~rule.rejects(*(cache[measure] for measure in rule.measures))
        first_failed_rule[remaining_indices[~passed]] = rule_index
        remaining_indices, texts = remaining_indices[passed], texts.filter(passed)
        cache = {measure: values[passed] for measure, values in cache.items()}
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    return pa.StructArray.from_arrays(
        [
            first_failed_rule == len(rules),
            rule_names.take(first_failed_rule),
            *reported.values(),
        ],
        ["kept", "rejected_by", *(measure.__name__ for measure in reported)],
    )


def _try_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch[0]):
            texts = batch[0][chunk]
            for rule_index, rule in enumerate(rules):
                start_time = time.thread_time()
                n_rejected = int(
                    rule.rejects(*(measure(texts) for measure in rule.measures)).sum()
                )
                seconds = time.thread_time() - start_time
                stats = {
                    "rule": rule_index,
                    "texts": len(texts),
                    "rejected": n_rejected,
                    "seconds": seconds,
                }
                yield pa.RecordBatch.from_pylist([stats])
