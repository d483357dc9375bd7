"""End-to-end tests of the operators on corpus directories, individually and as a pipeline."""

import hashlib
import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

import corpus_pipeline
from pollferry.llm import queries
from pollferry.llm.__main__ import JOBS, main
from pollferry.llm.pii_patterns import KINDS, find_pattern_spans
from pollferry.session import PREFERRED_SETTINGS
from pollferry.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.jaccard_join, queries.JACCARD_JOIN_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    actual_df = query(spark, sample)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_dicts(actual_df), expected.to_pylist())


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [(queries.toxicity, "toxic", 5, 0, 0.5), (queries.quality, "quality", 4, 2, 0.7)],
)
def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample, tmp_path, query, label, folds, fold, threshold
):
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(query(spark, sample))}
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    label_rows = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    is_correct = [
        rows_by_id[row["doc_id"]]["predicted"] == row[label]
        for row in label_rows
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)

    texts = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    flipped_labels = [
        (row["doc_id"], *[row[label] ^ rows_by_id[row["doc_id"]]["held_out"]] * 2)
        for row in label_rows
    ]
    assert {
        row["doc_id"]: row
        for row in collect_dicts(
            query(spark, write_corpus(tmp_path, texts, flipped_labels, []))
        )
    } == rows_by_id


def test_pii_spans_are_counted_and_hashed(spark, sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = collect_dicts(queries.personal_data(spark, sample))
    assert len(rows) == len(texts)
    for row in rows:
        pattern_spans = [
            f"{KINDS[kind]}:{start}:{end}"
            for kind, start, end in find_pattern_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in KINDS
        ]
        assert set(pattern_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or any(map(str.isdigit, texts[row["doc_id"]]))


@pytest.mark.parametrize("query", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_dicts(query(spark, write_corpus(tmp_path, [], [], []))) == []


def test_cli_writes_output_and_refuses_to_overwrite(spark, configure, tmp_path, output):
    configure(dict.fromkeys(PREFERRED_SETTINGS))
    args = ["exact_dedup", write_corpus(tmp_path, [(1, "a"), (2, "a")], [], []), output]
    main(args)
    assert collect_sorted_tuples(spark.read.parquet(output), "doc_id", "kept") == [
        (1, False),
        (2, True),
    ]
    with pytest.raises(SystemExit):
        main(args)


def test_each_pipeline_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, rng.randint(80, 300)) for _ in range(60)]
    benchmark_item = generate_text(rng, 30)
    clean_texts[0] = " ".join(
        f"{generate_text(rng, 1)}{generate_text(rng, 1)} {generate_text(rng, 1)}"
        for _ in range(15_000)
    )
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(clean_texts)]
    # Deliberately corrupted to serve as low-quality examples.
    rows += [
        (n, generate_text(rng, 90).replace(" ", "$$$ "), "a") for n in range(100, 120)
    ] + [(120, None), (121, "")]
    rows += [
        (200, clean_texts[1], "a"),
        rows[2],
        (300, f"{clean_texts[3]} end", "b"),
        (400, f"{generate_text(rng, 99)} {benchmark_item}", "a"),
    ]
    rows += [(None, generate_text(rng, 150), "a")]
    labels = [(n, 1, 0) for n in range(60)] + [(n, 0, 0) for n in range(100, 120)]
    corpus_dir = write_corpus(tmp_path, rows, labels, [benchmark_item])

    docs_df = source_df = with_conflicting_columns(
        queries.read_table(spark, corpus_dir, "documents")
    )
    expected_ids = [row[0] for row in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 122), [1, 2], [300], [400]]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.columns == source_df.columns
        assert collect_sorted_tuples(docs_df, "doc_id") == sorted(
            ((doc_id,) for doc_id in expected_ids), key=repr
        )

    columns = ("doc_id", "text", "epoch", "words", "position")
    sampled_docs = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .select(*columns)
        .collect()
    )
    assert {doc.doc_id for doc in sampled_docs} <= set(expected_ids)
    assert [doc.position for doc in sampled_docs] == sorted(
        doc.position for doc in sampled_docs
    )
    total_words = sum(
        len(text.split()) for (text,) in collect_sorted_tuples(docs_df, "text")
    )
    assert sum(doc.words for doc in sampled_docs) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), *columns
    ) == sorted(map(tuple, sampled_docs), key=repr)
