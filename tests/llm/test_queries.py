"""End-to-end tests for the built-in queries and the pipeline on a full corpus."""

from dataclasses import replace
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import make_df, generate_text, replace_random_words
from wavegrade.llm import byte_bpe, queries, queries_sql
from wavegrade.llm.__main__ import main
from wavegrade.llm.corpus import Corpus, materialize, get_tokenizer_path
from wavegrade.llm.decontamination import find_benchmark_overlaps
from wavegrade.llm.filter_audit import audit_filters
from wavegrade.llm.filter_rules import flag_duplicates
from wavegrade.llm.near_duplicates import find_near_duplicate_classes
from wavegrade.llm.packing import pack_documents
from wavegrade.llm.quality import score_quality
from wavegrade.llm.source_divergence import audit_sources
from wavegrade.llm.tokenizer_json import read_tokenizer


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "nearest_embeddings",
        "filter_interactions",
        "source_divergences",
    ],
)
def test_query_matches_reference_sql(spark, fleet_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings", "labels"):
        connection.register(table, pq.read_table(f"{fleet_folder}/{table}.parquet"))
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, fleet_folder)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_quality_recall_on_held_out_labels(spark, fleet_folder):
    scored_df = queries.quality_scores(spark, fleet_folder).join(
        Corpus(spark, fleet_folder).labels(), "doc_id"
    )
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall = dict(
        scored_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert recall[0] >= 0.8 and recall[1] >= 0.97


def test_page_languages_match_url_segment_not_used_in_scoring(spark, fleet_folder):
    languages_df = queries.page_languages(spark, fleet_folder).join(
        Corpus(spark, fleet_folder).pages(), "page_id"
    )
    url_segment = F.split("url", "/")[3]
    assert (
        languages_df.agg(F.avg((F.col("lang") == url_segment).cast("int"))).first()[0]
        >= 0.98
    )


def test_corpus_languages_cover_both_tables_and_match_held_out_labels(
    spark, fleet_folder
):
    corpus = Corpus(spark, fleet_folder)
    languages_df = queries.corpus_languages(spark, fleet_folder)
    counts = languages_df.agg(
        F.count("doc_id"), F.count("page_id"), F.count("lang")
    ).first()
    assert counts[:2] == (
        corpus.documents().count(),
        corpus.pages().count(),
    ) and counts[2] == sum(counts[:2])
    held_out_df = (
        corpus.documents()
        .filter(queries.held_out(F.col("doc_id")))
        .select("doc_id", F.col("lang").alias("known"))
    )
    assert (
        languages_df.join(held_out_df, "doc_id")
        .agg(F.avg((F.col("lang") == F.col("known")).cast("int")))
        .first()[0]
        >= 0.95
    )


def test_line_deduplication_plan_has_no_python_udfs_or_cross_joins(spark, fleet_folder):
    status_store = spark._jsparkSession.sharedState().statusStore()
    initial_count = status_store.executionsCount()
    queries.deduplicated_lines(spark, fleet_folder).write.format("noop").mode(
        "overwrite"
    ).save()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    plans = [
        executions.apply(n).physicalPlanDescription()
        for n in range(min(initial_count, executions.size() - 5), executions.size())
    ]
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_each_stage_takes_effect_and_retains_clean_documents(spark, fleet_folder):
    corpus = Corpus(spark, fleet_folder)
    clean_df = corpus.documents().filter("n_chars BETWEEN 2000 AND 4000")
    clean_df = clean_df.join(corpus.labels().filter("quality = 1"), "doc_id")
    clean_df = clean_df.join(
        queries.benchmark_contamination(spark, fleet_folder).filter("NOT contaminated"),
        "doc_id",
    )
    first, second, third = (
        " ".join(row.text.split())
        for row in clean_df.orderBy("doc_id").limit(3).collect()
    )
    benchmark_text = corpus.benchmark().orderBy("item_id").first().text
    # The duplicates and junk text are synthetic.
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (3, replace_random_words(first, 3, 0)),
        (4, f"{second}\n{first[1:]}"),
    ]
    rows += [
        (5, f"{third} {benchmark_text}"),
        (6, "$$$ ".join(first.upper().split())),
        (7, None),
        (8, ""),
        (None, generate_text(1, 9)),
    ]
    conflicting_cols = ("row", "score", "order_id", "ids", "n_chars")
    docs = make_df(spark, rows).select(
        "*", *(F.lit(0).alias(name) for name in conflicting_cols)
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, fleet_folder), name)
        assert docs.columns == ["doc_id", "text", *conflicting_cols]
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id < 7").collect())
        )
    assert ids_by_stage == [[1, 1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 4, 5], [1, 4]]
    assert docs.filter("doc_id = 4").first()[1::5] == (second, len(second))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, fleet_folder).collect()
    assert len(encoded) == docs.count() and all(
        row.round_trips and row.n_tokens == len(row.ids) for row in encoded
    )


def test_each_stage_handles_edge_case_rows(spark, fleet_folder):
    page = "\n".join(generate_text(seed, 30) for seed in range(10, 30))
    rows = [
        (1, None),
        (2, ""),
        (3, page),
        (4, replace_random_words(page, 6, 0)),
        (5, generate_text(1, 60_000)),
        (None, generate_text(2, 80)),
    ]
    docs = make_df(spark, rows)
    stages = corpus_pipeline.STAGES
    ids_by_stage = {
        name: {row.doc_id for row in stage(spark, docs, fleet_folder).collect()}
        for name, stage in stages
    }
    scores = score_quality(
        docs, queries.train_quality_model(Corpus(spark, fleet_folder))
    )
    assert ids_by_stage.pop("quality") == {
        row.doc_id for row in scores.collect() if row.score >= queries.MIN_QUALITY
    }
    assert ids_by_stage.pop("near_dedup") == {1, 3, 5, None}
    assert all(ids == {1, 2, 3, 4, 5, None} for ids in ids_by_stage.values())


def test_edited_lines_of_near_duplicate_remain_unless_document_dedup_runs_first(
    spark, fleet_folder
):
    lines = [generate_text(seed, 30) for seed in range(10, 30)]
    edited_line = replace_random_words(lines[7], 3, 0)
    original = "\n".join(lines)
    near_duplicate = "\n".join([*lines[:7], edited_line, *lines[8:]])
    for stages, expected in (
        (corpus_pipeline.STAGES, [original, edited_line]),
        (corpus_pipeline.DOCUMENT_DEDUP_FIRST_STAGES, [original]),
    ):
        docs = make_df(spark, [(1, original), (2, near_duplicate)])
        for name, stage in stages[1:3]:
            docs = materialize(stage(spark, docs, fleet_folder), name)
        assert [row.text for row in docs.orderBy("doc_id").collect()] == expected


def test_pipeline_handles_empty_corpus(spark, fleet_folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{fleet_folder}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0


def test_cli_queries_write_expected_digests(spark, tmp_path):
    # The password is a dummy value.
    text = "é password: 0123456789abcdef"
    make_df(spark, [(1, text), (2, None), (3, "word " * 5000)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_query(query: str) -> list[tuple]:
        main([query, str(tmp_path), str(tmp_path / query)])
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / query)).collect()))

    def digest(content: str) -> str:
        return sha256(content.encode()).hexdigest()

    spans = "assign:2:28,hex:12:28"
    assert run_query("secret_spans")[:2] == [
        (1, 1, 0, 1, digest(spans), spans, 0),
        (2, 0, 0, 0, digest(""), "", 0),
    ]
    first_row, empty_row, long_row = run_query("byte_bpe_round_trip")
    assert first_row[3] == digest(text) and empty_row == (2, 0, digest(""), digest(""))
    assert long_row[1:3] == (5001, digest("4775 " + "1573 " * 4999 + "220"))
    assert run_query("document_token_counts")[1:] == [
        (2, 0, 0, False, 0),
        (3, 25000, 5001, True, 4096 * 5 - 1),
    ]


def _with_task_failure(documents):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is gone")

    return documents.mapInArrow(fail_on_first_attempt, documents.schema)


def test_packing_and_audits_tolerate_task_retries(spark):
    rows = [(n, generate_text(n % 20, 30), "en", f"site {n % 3}") for n in range(30)]
    documents = make_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    tokenizer = read_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER))

    def audit_duplicates(df):
        return audit_filters(
            flag_duplicates(df, F.col("text"), "copy"),
            {"copy": F.col("copy")},
            F.col("source"),
        )

    def pack_sequences(df):
        return pack_documents(df, tokenizer, 256, 0).select(
            "sequence_id", "n_tokens", F.length("ids")
        )

    for job in (audit_duplicates, pack_sequences, audit_sources):
        assert (
            sorted(job(_with_task_failure(documents)).collect())
            == sorted(job(documents).collect())
            != []
        )


def test_near_dedup_and_decontamination_tolerate_task_retries(spark):
    text = generate_text(1, 200)
    documents = make_df(
        spark,
        [(1, text), (2, replace_random_words(text, 2, 0)), (3, generate_text(2, 200))],
    )
    flaky_df = _with_task_failure(documents)
    assert sorted(
        row[:2] for row in find_near_duplicate_classes(flaky_df).collect()
    ) == [(1, 1), (2, 1), (3, 3)]
    benchmark_df = make_df(
        spark, [(7, generate_text(2, 200))], "item_id long, text string"
    )
    assert sorted(
        row[:3:2] for row in find_benchmark_overlaps(flaky_df, benchmark_df).collect()
    ) == [(1, 0), (2, 0), (3, 200)]


def test_pipeline_raises_when_token_ids_do_not_round_trip(spark, monkeypatch):
    vocabulary = byte_bpe.read_vocabulary(get_tokenizer_path(queries.BYTE_VOCABULARY))
    # Deliberately corrupt the vocabulary so that each ID decodes to the next token's bytes.
    monkeypatch.setattr(
        byte_bpe,
        "read_vocabulary",
        lambda _: replace(vocabulary, spellings=vocabulary.spellings[1:]),
    )
    with pytest.raises(SparkRuntimeException, match="ids of document 7 do not decode"):
        corpus_pipeline.encode(
            spark, make_df(spark, [(7, "some words")]), "unused"
        ).collect()
