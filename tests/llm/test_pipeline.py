"""End-to-end pipeline tests on a corpus with injected test cases. The toxic content is synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm.frames import map_batches, materialize
from millrace.llm.queries import load_production_vocabulary
from millrace.sources.datasets import from_records
from tests.llm.corpus import replace_words, prose
from tests.support import collect_sorted_tuples


def test_pipeline_removes_injected_cases_and_preserves_clean_texts(spark, tmp_path):
    passage = prose("passage", 60)
    question = prose("question", 15)
    clean_docs = {number: prose(number, 120) for number in range(150)}
    injected_docs = {
        **{
            200 + number: f"{prose(-number, 50)} you stupid idiot, worthless trash"
            for number in range(1, 30)
        },
        300: clean_docs[0],
        301: replace_words(clean_docs[1], 1, 1),
        310: f"{prose('a', 90)}<{passage}>",
        311: f"[{passage}]{prose('b', 90)}",
        320: f"{prose('c', 50)} {question.replace(' ', ', ')} {prose('d', 50)}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_docs | injected_docs).items()
    ]
    tables = {
        "documents": (
            rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(doc_id, int(200 < doc_id < 300)) for doc_id, *_ in rows[::2]],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, question)], "item_id bigint, text string"),
    }
    for name, (records, schema) in tables.items():
        from_records(spark, records, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "token_ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(load_production_vocabulary().definition)
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean_docs | {
        310: f"{prose('a', 90)}<>",
        311: f"[]{prose('b', 90)}",
    }


@pytest.mark.parametrize(("own_size", "most_bytes"), [(None, 9 << 20), ("1m", 2 << 20)])
def test_packing_limits_arrow_batch_size_for_long_texts(
    spark, tmp_path, own_size, most_bytes
):
    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    texts = (
        session.range(400, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", repeat(lit("word "), 10_000))
    )
    docs = materialize(texts)
    corpus_pipeline.pack(session, docs, str(tmp_path))
    batch_sizes_df = map_batches(
        docs, lambda batches: ([[batch.nbytes]] for batch in batches), "bytes long"
    )
    sizes = [size for (size,) in collect_sorted_tuples(batch_sizes_df)]
    assert sum(sizes) >= 20_000_000 and max(sizes) < most_bytes
