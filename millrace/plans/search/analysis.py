"""Text analyzers that extract search terms. Products and queries use the same analyzer.

An analyzer takes a DataFrame with a key column and a ``text`` column. It returns one row per key and
``term``, with ``term_count`` (term frequency) and ``length`` (total number of terms in the document).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.stemming import with_stems
from millrace.session import materialise

Analyzer = Callable[[DataFrame, str], DataFrame]

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
# Stop words for the simple analyzer.
STOP_WORDS = ("a", "an", "and", "for", "in", "of", "on", "or", "the", "to", "with")
# Code points below this limit cover the Latin, Greek and Cyrillic letters.
ALPHABET_CODE_POINT_LIMIT = 0x2000
COMBINING_ACCENT_PATTERN = r"\p{InCombiningDiacriticalMarks}"


def _tokenize(text: Column, stop_words: Sequence[str]) -> Column:
    return F.filter(
        regexp_extract_all(text, lit(TOKEN_PATTERN), 0),
        lambda token: ~token.isin(*stop_words),
    )


def _count_term_frequencies(texts: DataFrame, key: str, terms: Column) -> DataFrame:
    """Count term frequencies without a shuffle by sorting and run-length encoding each row's term array."""
    sorted_terms_df = with_columns_evaluated_once(texts, {"terms": sort_array(terms)})
    terms = col("terms")
    run_starts = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i - 1)), i)
    )
    runs_df = with_columns_evaluated_once(
        sorted_terms_df, {"starts": array_compact(run_starts)}
    )
    run_end = coalesce(get("starts", col("run") + 1), size(terms))
    return runs_df.select("*", posexplode("starts").alias("run", "start")).select(
        get(terms, "start").alias("term"),
        key,
        (run_end - col("start")).cast("bigint").alias("term_count"),
        size(terms).alias("length"),
    )


def singular(token: Column) -> Column:
    """Strip the plural suffix from a token longer than three characters."""
    length = F.length(token)
    return (
        when(
            (length <= 3)
            | ~token.endswith("s")
            | token.endswith("ss")
            | token.endswith("us"),
            token,
        )
        .when(token.endswith("ies"), concat(left(token, length - 3), lit("y")))
        .otherwise(left(token, length - 1))
    )


def simple_terms(texts: DataFrame, key: str) -> DataFrame:
    """Extract terms by lowercasing, removing basic stop words and stripping plurals. Accents are preserved."""
    return _count_term_frequencies(
        texts, key, transform(_tokenize(lower("text"), STOP_WORDS), singular)
    )


def strip_accents(text: Column) -> Column:
    """Strip accents from lowercase text, handling both precomposed characters and combining marks."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(ALPHABET_CODE_POINT_LIMIT)
    }
    accent_map = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if len(parts) > 1 and letter.islower()
    }
    return regexp_replace(
        translate(text, "".join(accent_map), "".join(accent_map.values())),
        COMBINING_ACCENT_PATTERN,
        "",
    )


def english_terms(texts: DataFrame, key: str) -> DataFrame:
    """Extract terms by lowercasing, stripping accents, removing Spark's English stop words and stemming.

    Each distinct word is stemmed once and the stems are joined back.
    """
    tokens = _tokenize(
        strip_accents(lower("text")), StopWordsRemover.loadDefaultStopWords("english")
    )
    words = materialise(
        _count_term_frequencies(texts, key, tokens).withColumnRenamed("term", "word")
    )
    stems = materialise(with_stems(words.select("word").distinct(), "word", "term"))
    return (
        words.join(stems, "word")
        .groupBy("term", key, "length")
        .agg(F.sum("term_count").alias("term_count"))
    )
