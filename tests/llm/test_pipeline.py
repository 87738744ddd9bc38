from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows
from tests.test_lost_executors import simulate_executor_loss
from tillbook.llm import queries, tasks

DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.n_best_segmentations,
    queries.packed_pieces,
    queries.secret_spans,
    queries.token_counts,
    queries.deduplicated_lines,
    queries.language_predictions,
    queries.simhash_groups,
    queries.language_model_scores,
    queries.minhash_groups,
    queries.infilling_examples,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(0)
    clean = [
        (n, "\n".join(generate_text(chance, 30) for _ in range(6)), "north")
        for n in range(40)
    ]
    # Deliberately spoilt or copied, and the password is made up for the test.
    planted = [
        (
            100,
            " ".join("".join(chance.choices("qwzxjyf", k=7)) for _ in range(30))
            + " ###",
            "north",
        ),
        (101, f"{generate_text(chance, 50)}\n{clean[1][1].splitlines()[0]}!", "north"),
        (102, clean[2][1].replace("\n", " "), "north"),
        (103, f"{generate_text(chance, 200)} password=correct-horse-battery", "north"),
        (104, clean[3][1], "north"),
        (
            105,
            "\n".join(generate_text(chance, 300, "south") for _ in range(400)),
            "south",
        ),
    ]
    return [*clean, *planted, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def outputs(spark, rows):
    frames = [make_documents_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        frames.append(tasks.stored(stage(spark, frames[-1], "unused")))
    return frames


def test_each_stage_makes_its_own_decision_and_leaves_clean_documents_alone(outputs):
    assert all(frame.dtypes == outputs[0].dtypes for frame in outputs[:-1])
    raw, sound, unrepeated, distinct, redacted = (
        dict(frame.select("doc_id", "text").collect()) for frame in outputs[:-1]
    )
    assert all(redacted[doc_id] == raw[doc_id] for doc_id in [*range(40), 105])
    assert sound.keys() & {100, 101, 102, 103, 104, 9001, 9004} == {101, 102, 103, 104}
    assert (unrepeated[101], unrepeated[102], unrepeated.get(104)) == (
        raw[101].splitlines()[0],
        raw[102],
        None,
    )
    assert unrepeated.keys() - distinct.keys() == {102}
    assert distinct[103] == raw[103] and redacted[103].endswith(" [SECRET]")
    assert {row.doc_id for row in outputs[-1].collect()} == redacted.keys()


def test_the_result_is_the_same_if_executors_lose_their_data_before_every_step(
    spark, rows, outputs, tmp_path, monkeypatch
):
    scratch_path = tasks.scratch_path

    def after_a_loss(*arguments):
        simulate_executor_loss(spark)
        return scratch_path(*arguments)

    monkeypatch.setattr(tasks, "scratch_path", after_a_loss)
    assert_rows_equal(
        corpus_pipeline.run(spark, write_documents(tmp_path, rows)),
        collect_rows(outputs[-1]),
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES, ids=lambda query: query.__name__)
def test_an_empty_table_gives_an_empty_result(spark, tmp_path, query):
    result = query(spark, write_documents(tmp_path, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


def max_chained_python_operators(plan, above: int = 0) -> int:
    """The most Python steps that one task of a physical plan runs at once."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return max_chained_python_operators(plan.executedPlan(), above)
    here = 0 if "Exchange" in name else above + ("Arrow" in name or "Python" in name)
    return max(
        [
            here,
            *(
                max_chained_python_operators(children.apply(place), here)
                for place in range(children.size())
            ),
        ]
    )


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.minhash_groups],
    ids=lambda query: query.__name__,
)
def test_no_task_needs_more_than_one_python_worker(
    spark, rows, tmp_path, monkeypatch, query
):
    append, workers = tasks.append, []

    def counting(frame, path):
        workers.append(
            max_chained_python_operators(frame._jdf.queryExecution().executedPlan())
        )
        append(frame, path)

    monkeypatch.setattr(tasks, "append", counting)
    tasks.stored(query(spark, write_documents(tmp_path, rows)))
    assert max(workers) == 1


def test_the_operators_leave_the_session_as_they_found_it(spark, outputs):
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
    assert not [
        name for name in spark.sparkContext.environment if name.startswith("MALLOC")
    ]
