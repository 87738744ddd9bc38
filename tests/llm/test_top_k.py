from __future__ import annotations

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows, sample_data_dir
from tillbook.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tillbook.llm.top_k import quantise, top_k_inner_products

INT64_MAX = 2**63 - 1


def make_embeddings_df(spark, rows, element_type="long"):
    extra_columns = {
        name: F.lit(name) for name in ("block", "shard", "score", "rank", "query_id")
    }
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).withColumns(extra_columns)


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        inner_products = (
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, INT64_MAX), -INT64_MAX), vec_id)
            for score, vec_id in inner_products
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def run_top_k_in_duckdb(table):
    return (
        duckdb.connect()
        .register("embeddings", table)
        .sql(NEAREST_EMBEDDINGS_SQL)
        .to_arrow_table()
    )


@pytest.mark.parametrize(
    ("count", "query_count", "values_per_task"),
    [(600, 30, 250), (40_000, 20, 10**6), (300, 300, 10**6)],
)
def test_breaks_ties_by_smallest_id_across_tiles_shards_and_merges(
    spark, count, query_count, values_per_task
):
    rng = random.Random(count)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=3))
        for vec_id in rng.sample(range(10**6), count)
    ]
    queries = rows[:query_count]
    actual = top_k_inner_products(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, rows),
        7,
        values_per_task=values_per_task,
        fan_in=3,
    )
    assert_rows_equal(actual, reference_top_k(queries, rows, 7))


@pytest.mark.parametrize("size", [2**29 + 1, 2**62])
def test_large_integers_are_multiplied_exactly(spark, size):
    rows = [
        (1, [size, 1]),
        (2, [size, 2]),
        (3, [size, 3]),
        (4, [-size, 1]),
        (5, [1, 1]),
        (6, []),
        (7, [0, 1, 9]),
        (7, [0, 1, 9]),
    ]
    assert_rows_equal(
        top_k_inner_products(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ),
        reference_top_k(rows[:-1], rows, 10),
    )


def test_float_vectors_with_self_matches_allowed(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [(1, [0.5, 0.0]), (2, [0.25, 1.0]), (None, [9.0, 9.0]), (3, [math.nan, 9.0])],
        "float",
    )
    assert_rows_equal(
        top_k_inner_products(embeddings_df, embeddings_df, 1, skip_own_id=False),
        [(1, 1, 1, 0.25), (2, 1, 2, 1.0625)],
    )


def test_nearest_embeddings_matches_reference_sql_on_sample_and_edge_case_vectors(
    spark, tmp_path
):
    sample_table = pq.read_table(
        f"{sample_data_dir('sf0.01')}/embeddings.parquet",
        columns=["vec_id", "embedding"],
    )
    edge_case_vectors = [
        None,
        [1.0, None] * 32,
        [math.inf] * 64,
        [math.nan] * 64,
        [0.0] * 64,
        [-0.0001] * 64,
        [],
        [7.0],
    ]
    edge_case_table = pa.table(
        {"vec_id": range(10_000, 10_800, 100), "embedding": edge_case_vectors},
        sample_table.schema,
    )
    pq.write_table(
        table := pa.concat_tables([sample_table, edge_case_table]),
        tmp_path / "embeddings.parquet",
    )
    actual = nearest_embeddings(spark, str(tmp_path)).toArrow()
    expected = run_top_k_in_duckdb(table)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert [
        top_k_inner_products(*inputs).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    components = [0.0, -0.0001, 0.9999, 1.0, -1.0, 2**-10, -3.75, 1e6]
    embeddings_df = make_embeddings_df(
        spark, [(1, components), (2, [1.0, math.inf]), (3, [None]), (4, None)], "double"
    )
    actual = (
        embeddings_df.orderBy("vec_id")
        .select(quantise(F.col("embedding"), 1024))
        .collect()
    )
    assert [vector for (vector,) in actual] == [
        [math.floor(1024 * x) for x in components],
        None,
        None,
        None,
    ]
