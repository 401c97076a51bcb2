"""Helpers for small test corpora. All texts, languages and toxic terms are synthetic."""

import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratemill.llm import corpus
from tests.support import build_arrow_table

TABLES = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "labels": corpus.LABELS_SCHEMA,
    "benchmark": corpus.BENCHMARK_SCHEMA,
    "conversations": corpus.CONVERSATIONS_SCHEMA,
}
SYLLABLES = {
    "aa": "ta ne ri so lu ma ke di".split(),
    "bb": "sch ung ver ach ie ge ös ten".split(),
    "cc": "жа ло ми ру на ско ве ты".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "one",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u00a0\u2003x\x1cy\x85 😀 漢字 ٣½",
    "nul\x00inside",
    "a" * 20_000,
]


class TextGenerator:
    """Generate random text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, lang: str = "aa", seed: int = 0):
        self.random = random.Random(f"{lang}{seed}")
        self._words = [
            "".join(s) for n in (1, 2, 3) for s in product(SYLLABLES[lang], repeat=n)
        ]
        self._weights = [1 / rank for rank in range(5, len(self._words) + 5)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = f"x{self.random.randrange(10**6)}"
        return " ".join(words)


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def write_corpus(output_dir: Path, **tables) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with operator columns or need quoting, each holding its own name."""
    return df.select("*", *(lit(name).alias(name) for name in (*names, "row", "a.b")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def count_python_plan_nodes(df: DataFrame) -> int:
    """Count the Python evaluation nodes in the physical plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return sum(map(plan.count, ("Python", "Pandas", "InArrow")))
