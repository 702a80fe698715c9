"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Null, empty and blank text, unusual whitespace, non-Latin scripts, and characters outside the Unicode BMP.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "one\xa0two three\x1cfour",
    "州 Νέα İ 😀 é",
    "\0 �",
    "12 ?!",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generate random words from the given letters. A few short words occur frequently."""

    def words(self, count: int, letters: str = "ghijklmnopqrstuvwxyzé") -> list[str]:
        return [
            "".join(self.choices(letters, k=self.choice([1, 3, 4, 5, 6, 7])))
            for _ in range(count)
        ]

    def text(self, count: int, **kwargs) -> str:
        return " ".join(self.words(count, **kwargs))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word substitutions, deletions or insertions."""
        words = text.split()
        for i in sorted(self.sample(range(len(words)), num_edits), reverse=True):
            new_word = f"edit{self.randrange(10**6)}"
            words[i : i + 1] = self.choice([[new_word], [], [new_word, words[i]]])
        return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need escaping or collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "count", "a.b", "_key_hash"))
    )


def records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def run_duckdb_query(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").lower())
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def brute_force_clusters(
    texts: Sequence[str | None], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    """Return ``(class_id, n_links)`` for each text, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, width) for text in texts]
    neighbors = [[] for _ in texts]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            intersection_size = len(left & right)
            if (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= threshold
            ):
                neighbors[i].append(j)
                neighbors[j].append(i)
    cluster_ids = {}
    for root in range(len(texts)):
        queue = [root]
        for node in queue:
            if node not in cluster_ids:
                cluster_ids[node] = root
                queue += neighbors[node]
    return [(cluster_ids[i], len(neighbors[i])) for i in range(len(texts))]
