"""Test all operators and pipeline stages on nulls, duplicates, long texts, column name conflicts and empty tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.fingerprints import add_fingerprint
from millrace.llm.licenses import add_licenses
from millrace.sources.datasets import from_records, load_table
from tests.llm.corpus import prose
from tests.support import collect_records, collect_sorted_tuples

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """key node root score start length offset partition count label target digest buckets n_words n_tokens
    class_id license dice fingerprint removed_spans kept_bytes held_out toxicity draw nearest_lang odd.name""".split()
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \n\0 ", "en", None, 4),
    (None, prose("unnamed", 60), "en", "web", None),
    (None, None, None, None, None),
    *[(4, prose("repeated", 80), "de", "web", 1)] * 3,
    (4, prose("same id", 80), None, "web", 1),
    (-5, prose("very long", 150_000), "de", "books", 1),
    (2**62, "x" * 100_000, "en", "web", 1),
]
ROW_WISE_QUERIES = [
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.repeat_removal,
    queries.language_model_scores,
    queries.license_scan,
    queries.near_duplicate_classes,
    queries.language_predictions,
    lambda spark, data_dir: add_fingerprint(
        load_table(spark, data_dir, "documents")
    ).select("doc_id", "fingerprint"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    tables = {
        "documents": (
            ROWS,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(1, 0), (2, None), (None, 1), (4, 0), (4, 0), (3, 0)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": (
            [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")],
            "item_id bigint, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        df = from_records(spark, rows if request.param == "odd" else [], schema)
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_queries_return_every_row_without_unexpected_nulls_or_nans(
    spark, folder, query
):
    result = collect_records(query(spark, folder))
    input_ids = [
        row["doc_id"]
        for row in collect_records(
            load_table(spark, folder, "documents").select("doc_id")
        )
    ]
    assert sorted(str(row["doc_id"]) for row in result) == sorted(map(str, input_ids))
    assert {
        name
        for row in result
        for name, value in row.items()
        if value is None or value != value
    } <= {
        "doc_id",
        "class_id",
        "license",
    }


def test_both_packing_strategies_preserve_token_count(spark, folder):
    chunks_df = queries.balanced_packing(spark, folder)
    sequences_df = queries.token_matrices(spark, folder)
    n_documents, n_tokens = (
        chunks_df.filter("start = 0").agg(count("*"), F.sum("doc_tokens")).first()
    )
    assert n_documents == load_table(spark, folder, "documents").count()
    assert (
        chunks_df.agg(F.sum("length")).first()[0]
        == sequences_df.agg(F.sum("n_tokens")).first()[0]
        == n_tokens
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.remove_toxic, [None, None, -5, 1, 2, 3, 4, 4, 4, 4, 2**62]),
        (corpus_pipeline.remove_near_duplicates, [None, -5, 1, 3, 4, 4, 2**62]),
        (corpus_pipeline.remove_repeated_passages, [None, None, -5, 1, 2, 3, 4]),
        (
            corpus_pipeline.remove_contaminated,
            [None, None, -5, 1, 2, 3, 4, 4, 4, 4, 2**62],
        ),
    ],
)
def test_stages_preserve_schema_and_keep_expected_rows(spark, folder, stage, kept):
    documents_df = load_table(spark, folder, "documents")
    result_df = stage(spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes
    expected = (
        []
        if documents_df.isEmpty()
        else [(doc_id, "extra", "extra") for doc_id in kept]
    )
    assert collect_sorted_tuples(result_df, "doc_id", "key", "score") == expected


def test_license_scan_and_packing_handle_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    documents_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(x'c328ff'), ' All rights reserved') AS text"
    )
    assert collect_sorted_tuples(add_licenses(documents_df), "dice") == [(1.0,)]
    assert corpus_pipeline.pack(spark, documents_df, "").count() == 1
