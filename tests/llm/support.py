"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgeloom.sources.literals import create_dataframe
from tests.llm.brute_force import Document

DOCUMENT_SCHEMA = "doc_id bigint, text string"
COMMON_WORDS = "the of and to a in is that it for on was".split()
SYLLABLES = "ba de fi go lu ma ne pi ro su ta vé wi xo yü za".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï çödé 梦 😀 no break",
    "nul \x00 and control \x01\x1f bytes",
    "x" * 3000,
    "same line\nsame line\n\n\nsame line",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix common English words with synthetic ones."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(COMMON_WORDS, range(len(COMMON_WORDS), 0, -1))[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a copy of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None], first_id: int = 0) -> list[Document]:
    return list(enumerate(texts, first_id))


def create_documents_df(spark: SparkSession, docs: Iterable[Document]) -> DataFrame:
    return create_dataframe(spark, list(docs), DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, and one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(repr(tuple(row)) for row in df.collect()) == Counter(
        map(repr, expected)
    )
