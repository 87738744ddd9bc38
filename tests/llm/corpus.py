"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows, sample_data_dir

WORD = re.compile(r"[^\x20\x09-\x0d]+")
SYLLABLES = {
    "north": "sk ar en vik holm str and ø ing ud".split(),
    "south": "la mi co ra ció ta ne bo lu ña".split(),
    "east": "ко ва ни ст ра же ло ми ть да".split(),
}
# Edge-case (doc_id, text) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Two WORDS"),
    (
        9006,
        "İstanbul ΣΟΦΟΣ straße é 日本語 😀😀  no-break em \x00nul \x1c\x85 ﻿mark ▁ low▁line",
    ),
    (
        9007,
        "  leading,  double   and trailing spaces <s> </s> <unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> ",
    ),
    (
        9008,
        "the very same row, which is in the table twice\r\nwith a second line of it",
    ),
    (
        9008,
        "the very same row, which is in the table twice\r\nwith a second line of it",
    ),
    (9008, "another text under the same id as the row that is there twice"),
    (None, "a text that has no id but enough words to be taken seriously"),
    (None, None),
    (-5, "a text with a negative id and also enough words for any rule"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    content_hash line lines place places position root node bucket count col doc spans fingerprint keeper stays kept
    perplexity n_words n_tokens digest score rank ids held_out deleted block shard lot row _salt
""".split()


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, lang) tuples."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    records = [
        dict(zip(schema.names, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose name collisions and quoting bugs."""
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    } | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    return (
        spark.createDataFrame(make_documents_table(rows))
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def load_sample_rows(scale: str = "sf0.001") -> list[tuple]:
    """Load the sample corpus as (doc_id, text, lang) tuples."""
    table = pq.read_table(
        f"{sample_data_dir(scale)}/documents.parquet",
        columns=["doc_id", "text", "lang"],
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_duckdb(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result over ``documents`` and ``benchmark`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected, actual = connection.sql(sql).to_arrow_table(), actual.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component (a frozenset) using all-pairs comparison."""
    unvisited, components = set(nodes), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {node for node in unvisited if has_edge(member, node)}
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components
