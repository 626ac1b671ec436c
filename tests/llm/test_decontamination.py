"""Test benchmark overlap detection against brute-force and SQL reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries, sql
from millrace.llm.decontamination import (
    Benchmark,
    BenchmarkMatcher,
    add_overlap,
    drop_contaminated,
)
from millrace.sources.datasets import from_records
from tests.llm.corpus import collect_by_doc_id, make_documents, prose
from tests.support import assert_matches_sql, get_data_dir

TEXTS = st.lists(
    st.text(st.sampled_from("aAbé  ,\n"), max_size=30), min_size=1, max_size=5
)
SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "stop", "first_word", "n_words"], pa.int64())
)


def _tokenize(text):
    return re.findall(r"[^ ,\n]+", text.replace("A", "a"))


def _expected_overlap(text, items, ngram_size):
    words = _tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(_tokenize, items)):
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_overlap_matches_brute_force(texts, items, ngram_size):
    matcher = BenchmarkMatcher.build(
        [str(item_id) for item_id in range(len(items))], pa.array(items), ngram_size
    )
    empty_matches = (
        pa.array([[]] * len(texts), pa.list_(element_type))
        for element_type in (pa.string(), SPAN_TYPE)
    )
    n_words, n_hit, item_ids, _ = matcher.overlap(pa.array(texts), *empty_matches)
    assert list(zip(n_words, n_hit, item_ids)) == [
        _expected_overlap(text, items, ngram_size) for text in texts
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [
        (7, "What is the capital of Peru?", "Lima, of course"),
        (7, None, ""),
        (None, "anonymous item", None),
    ]
    items_df = from_records(spark, items, "item_id int, question string, answer string")
    benchmark = Benchmark(items_df, ["question", "answer"])
    texts = [
        "Été 😀 WHAT is\nthe  capital of PERU? It's LIMA - of course!",
        "Limaof course",
        "An anonymous item",
        None,
    ]
    actual = collect_by_doc_id(
        add_overlap(make_documents(spark, texts), benchmark), "item_ids", "hit_spans"
    )
    passages = [
        [text[span["start"] : span["stop"]] for span in spans]
        for text, (_, spans) in zip(texts, actual)
    ]
    assert [(ids, matches) for (ids, _), matches in zip(actual, passages)] == [
        (["7"], ["WHAT is\nthe  capital of PERU", "LIMA - of course"]),
        ([], []),
        ([], ["anonymous item"]),
        ([], []),
    ]
    assert collect_by_doc_id(
        drop_contaminated(make_documents(spark, texts), benchmark), "text"
    ) == ["Limaof course", None]


def test_sharding_preserves_matches_and_empty_benchmark_has_none(spark):
    words = prose("leaked", 60).split()
    items_df = from_records(
        spark,
        [(n, " ".join(words[n:][:12])) for n in range(0, 48, 8)],
        "item_id int, text string",
    )
    corpus_df = make_documents(spark, [" ".join(words), "clean"])
    sharded_benchmark = Benchmark(items_df, bytes_per_automaton=200)
    expected = collect_by_doc_id(
        add_overlap(corpus_df, Benchmark(items_df)), "n_hit", "item_ids", "hit_spans"
    )
    assert [n_hit for n_hit, _, _ in expected] == [52, 0] and len(
        list(sharded_benchmark.matchers())
    ) == 3
    assert (
        collect_by_doc_id(
            add_overlap(corpus_df, sharded_benchmark), "n_hit", "item_ids", "hit_spans"
        )
        == expected
    )
    assert collect_by_doc_id(
        add_overlap(corpus_df, Benchmark(items_df.limit(0))), "n_hit"
    ) == [0, 0]


def test_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), sql.BENCHMARK_OVERLAP, data_dir
    )
