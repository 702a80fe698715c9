"""Compute how many copies of each document to sample so that every source contributes its target word count.

With a sampling rate of 1.4, each document is included once, plus once more with probability 0.4. Sampling the extra
copies independently would add random error to the total. *Pivotal sampling* instead pairs documents and randomly
transfers mass (measured in words) between them, preserving expected values, until one is fully selected or rejected.
The other carries over to the next pair. Total mass is conserved, so a source misses its target by at most half the size
of the last undecided document.

Pairing runs as a tree aggregation: each small group resolves all but one member, and the undecided members form the
next level's groups. A very large source therefore causes no skew. Sampling uses only native Spark expressions, and all
random values come from hashes, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from indexpanel.functions.columns import collection_literal
from indexpanel.llm.rows import uniform, unique_column_name
from indexpanel.llm.texts import WORD_PATTERN
from indexpanel.operators.joins import adaptive_join, join_summary
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.runtime import materialise

# Mass is stored as integer millionths of a word, so the check for fully selected or rejected is exact.
_PARTS_PER_WORD = 1_000_000


@dataclass(frozen=True)
class Recipe:
    """Configuration for splitting a budget of ``total_share`` times the corpus word count across sources by weight.

    Each source is capped at ``max_repeats`` times its own size, and any excess is redistributed to the others by
    weight. ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence that is cycled
    over the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 2
    group_size: int = 64
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.total_share, self.max_repeats) < 0
            or self.group_size < 2
        ):
            raise ValueError(
                "A recipe needs weights, no negative numbers, and groups of at least two"
            )


def plan_mix(
    documents: DataFrame,
    config: Recipe,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row's ``key``, ``size`` in words, ``source_size``, source ``target`` and number of ``copies``.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled for the extra copy. Long
    texts are not truncated. Rows with the same source and key, including a null key, are all counted and get the same
    number of copies. Other columns are ignored, and empty input returns no rows.
    """
    plan_df = _build_mix_plan(documents, config, key, text, source)
    return plan_df.select(
        col("key").alias(key), "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    config: Recipe,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat each row the number of times computed by :func:`plan_mix` (possibly zero), preserving all columns."""
    unit_col = unique_column_name(documents, "unit")
    copies_col = unique_column_name(documents, "copies")
    plan_df = _build_mix_plan(documents, config, key, text, source).filter(
        col("copies") > 0
    )
    sampled_df = plan_df.select(
        struct("source", "unit").alias(unit_col), col("copies").alias(copies_col)
    ).distinct()
    # Checkpointing gives the join its own shuffle on both sides, which lets Spark split a skewed join key.
    joined_df = documents.join(
        materialise(sampled_df),
        struct(*_sampling_unit_columns(key, source, config.seed)) == col(unit_col),
    )
    return joined_df.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        unit_col, copies_col
    )


def _null_safe_source_key(source: Column) -> Column:
    """Encode the source as a non-null join key, with the null source sorting last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("null"))


def _sampling_unit_columns(key: str, source: str, seed: int) -> tuple[Column, Column]:
    return _null_safe_source_key(col(source)).alias("source"), xxhash64(
        lit(seed), key
    ).alias("unit")


def _build_mix_plan(
    documents: DataFrame, config: Recipe, key: str, text: str, source: str
) -> DataFrame:
    word_count = (
        coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    sizes_df = materialise(
        documents.select(
            col(key).alias("key"),
            *_sampling_unit_columns(key, source, config.seed),
            word_count,
        )
    )
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources_df = _with_source_targets(
        with_global_row_number(sources_df, ["source"]), config
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates_df = adaptive_join(
        sizes_df, sources_df.withColumn("rate", sampling_rate), ["source"]
    )

    max_source_rows = sources_df.agg(F.max("source_rows")).first()[0] or 0
    selected_df = _pivotal_sample(
        rates_df, config.group_size, max_source_rows
    ).withColumn("extra", lit(1))
    plan_df = join_summary(rates_df, selected_df, ["source", "unit"], "left")
    return plan_df.withColumn("copies", floor("rate") + coalesce("extra", lit(0)))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        pairs = [
            (_null_safe_source_key(lit(name)), lit(float(weight)))
            for name, weight in weights.items()
        ]
        weight_map = create_map(*(expr for pair in pairs for expr in pair))
        return coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return get(
        collection_literal(list(weights), "array<double>"),
        ((col("position") - 1) % len(weights)).cast("int"),
    )


def _with_source_targets(sources_df: DataFrame, config: Recipe) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    weight = _source_weight(config.weights)
    cap = col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (
                    total_words * config.total_share - capped_words
                )
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            ).drop("position")
        words_per_weight = next_words_per_weight


def _pivotal_sample(
    rates_df: DataFrame, group_size: int, max_source_rows: int
) -> DataFrame:
    """Return the ``(source, unit)`` pairs that get an extra copy. A unit is selected when ``mass`` reaches ``full``."""
    probability = col("rate") % 1
    num_groups = ceil(col("source_rows") / group_size)
    undecided_df = (
        rates_df.filter((probability > 0) & (col("size") > 0))
        .groupBy(
            "source",
            pmod("unit", num_groups).alias("group"),
            "unit",
            probability.alias("chance"),
        )
        .agg((F.sum("size") * _PARTS_PER_WORD).alias("full"))
        .withColumn("mass", F.round(col("full") * col("chance")).cast("bigint"))
    )
    selected_dfs = []
    for level in count(1):
        # Process long documents first, so the last undecided one is more likely to be short.
        member = struct(
            "full", "unit", "mass", uniform("source", "unit", lit(level)).alias("draw")
        )
        members = sort_array(collect_list(member), asc=False)
        empty_unit = struct(
            *(lit(0).cast("bigint").alias(name) for name in ("full", "unit", "mass"))
        )
        initial_state = struct(
            empty_unit.alias("left"), array().cast("array<bigint>").alias("chosen")
        )
        reduced_df = materialise(
            undecided_df.groupBy("source", "group").agg(
                aggregate(members, initial_state, _pivotal_step).alias("end")
            )
        )
        selected_dfs.append(
            reduced_df.select("source", explode("end.chosen").alias("unit"))
        )
        undecided_df = reduced_df.select(
            "source", floor(col("group") / group_size).alias("group"), "end.left.*"
        )
        if group_size**level >= max_source_rows:
            rounded_up_df = undecided_df.filter(2 * col("mass") >= col("full")).select(
                "source", "unit"
            )
            return reduce(DataFrame.union, selected_dfs, rounded_up_df)


def _pivotal_step(state: Column, second: Column) -> Column:
    """Move as much mass as possible to one of two units, chosen at random so that each one's expected mass is preserved."""
    first = state["left"]
    total_mass = first["mass"] + second["mass"]
    max_mass = least(first["full"], total_mass)
    min_mass = greatest(total_mass - second["full"], lit(0))
    new_first_mass = when(
        second["draw"] * (max_mass - min_mass) < first["mass"] - min_mass, max_mass
    ).otherwise(min_mass)

    def build_next_state(
        decided: Column, decided_mass: Column, undecided: Column
    ) -> Column:
        carry_over = struct(
            undecided["full"].alias("full"),
            undecided["unit"].alias("unit"),
            (total_mass - decided_mass).alias("mass"),
        )
        selected = when(
            decided_mass > 0, concat(state["chosen"], array(decided["unit"]))
        ).otherwise(state["chosen"])
        return struct(carry_over.alias("left"), selected.alias("chosen"))

    is_first_decided = (new_first_mass == 0) | (new_first_mass == first["full"])
    return when(
        is_first_decided, build_next_state(first, new_first_mass, second)
    ).otherwise(build_next_state(second, total_mass - new_first_mass, first))
