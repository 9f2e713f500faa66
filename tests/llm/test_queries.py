"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from cartway.llm import queries, queries_sql
from cartway.llm.documents import stage
from tests.comparing import assert_same_table
from tests.llm.made_up import documents, generate_text


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["nearest_vectors", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'"
            )
        assert_same_table(query(spark, small_dir), connection.sql(sql).to_arrow_table())


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        n: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for n in range(100)
    }
    benchmark_text = generate_text(rng, 20)
    unique_line = generate_text(rng, 40)
    # The abusive text is synthetic test data.
    texts |= {100 + n: f"{generate_text(rng, 60)} idiot scum moron" for n in range(20)}
    texts |= {200: texts[0], 201: texts[1].split("\n")[0] + "\n" + unique_line}
    texts |= {
        300: texts[2].replace("\n", " "),
        400: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts |= {
        500: None,
        501: "",
        502: generate_text(rng, 30_000),
        None: generate_text(rng, 30),
    }
    docs = documents(spark, [*texts.items(), (3, texts[3])]).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (101, 1)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    removed_by_stage = {
        "toxicity": range(100, 120),
        "line_dedup": [200],
        "near_dedup": [3, 300, 501],
        "decontamination": [400],
    }
    expected_ids = Counter([*texts, 3])
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stage(run_stage(spark, docs, str(tmp_path)))
        expected_ids -= Counter(removed_by_stage[stage_name])
        assert docs.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids
    assert docs.filter("doc_id = 201").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        Counter(row.doc_id for row in pieces.filter("start = 0").collect())
        == expected_ids
    )


def test_pipeline_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        queries.read_table(spark, small_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
