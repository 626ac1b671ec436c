"""The Porter2 English stemmer (2001), implemented as a chain of Spark projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from millrace.operators.projection import with_columns_evaluated_once

# During stemming, a "y" that acts as a consonant is marked as "Y".
VOWEL, CONSONANT = "[aeiouy]", "[^aeiouy]"
SYLLABLE = f"{CONSONANT}*+{VOWEL}++{CONSONANT}"
SHORT_SYLLABLE = f"(?:^{VOWEL}{CONSONANT}|{CONSONANT}{VOWEL}[^aeiouywxY])"
# Match the prefixes before R1 and R2, the regions in which suffixes may be changed.
BEFORE_R1 = f"^(?>gener|commun|arsen|{SYLLABLE}|.*)"
BEFORE_R2 = f"{BEFORE_R1}(?>{SYLLABLE}|.*)"

# Lookup tables: irregular words, followed by the suffix replacements for each step.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{
        word: word
        for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    },
    **{
        word + plural: word
        for word in (
            "inning",
            "outing",
            "canning",
            "herring",
            "earring",
            "proceed",
            "exceed",
            "succeed",
        )
        for plural in ("", "s")
    },
}
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that only match when preceded by one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _strip_plural_suffix(word: Column) -> Column:
    return (
        when(word.rlike("(sses|..ie[sd])$"), left(word, length(word) - 2))
        .when(word.rlike(f"(ie[sd]|{VOWEL}.*[^su]s)$"), left(word, length(word) - 1))
        .otherwise(word)
    )


def _strip_tense_suffix(word: Column, r1: Column) -> Column:
    stem = regexp_replace(word, "(e?ed|ing)(ly)?$", "")
    is_short = (length(stem) == r1) & stem.rlike(f"{SHORT_SYLLABLE}$")
    return (
        when(
            word.rlike("eed(ly)?$"),
            when(length(stem) >= r1, concat(stem, lit("ee"))).otherwise(word),
        )
        .when((stem == word) | ~stem.rlike(VOWEL), word)
        .when(stem.rlike(r"([bdfgmnprt])\1$"), left(stem, length(stem) - 1))
        .when(stem.rlike("(at|bl|iz)$") | is_short, concat(stem, lit("e")))
        .otherwise(stem)
    )


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], region_start: Column
) -> Column:
    """Replace the longest suffix found in ``replacements`` if it starts at or after ``region_start``."""
    pattern = "|".join(
        (
            f"(?<=[{REQUIRED_PRECEDING_LETTERS[suffix]}]){suffix}"
            if suffix in REQUIRED_PRECEDING_LETTERS
            else suffix
        )
        for suffix in replacements
    )
    matched_suffix = regexp_extract(word, f"({pattern})$", 1)
    stem_length = length(word) - length(matched_suffix)
    replaced = concat(
        left(word, stem_length), _map_lookup(replacements, matched_suffix)
    )
    return when(
        (matched_suffix != "") & (stem_length >= region_start), replaced
    ).otherwise(word)


def _strip_silent_letter(word: Column, r1: Column, r2: Column) -> Column:
    stem_length = length(word) - 1
    has_silent_e = word.endswith("e") & (
        (stem_length >= r2) | ((stem_length >= r1) & ~word.rlike(f"{SHORT_SYLLABLE}e$"))
    )
    return when(
        has_silent_e | (word.endswith("ll") & (stem_length >= r2)),
        left(word, stem_length),
    ).otherwise(word)


def with_stems(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the stem of ``input_col`` as ``output_col``. Words must be lowercase and have no apostrophes."""
    word = col(output_col)
    r1 = col("_r1")
    r2 = col("_r2")
    marked_df = df.withColumn(
        output_col, regexp_replace(input_col, f"(^|{VOWEL})y", "$1Y")
    )
    stemmed_df = marked_df.withColumns(
        {
            "_r1": length(regexp_extract(word, BEFORE_R1, 0)),
            "_r2": length(regexp_extract(word, BEFORE_R2, 0)),
        }
    )
    steps = [
        _strip_plural_suffix(word),
        _strip_tense_suffix(word, r1),
        regexp_replace(word, f"(?<=.{CONSONANT})[yY]$", "i"),
        _replace_suffix(word, COMPOUND_SUFFIXES, r1),
        _replace_suffix(
            word, DERIVATIONAL_SUFFIXES, when(word.endswith("ative"), r2).otherwise(r1)
        ),
        _replace_suffix(word, RESIDUAL_SUFFIXES, r2),
        _strip_silent_letter(word, r1, r2),
        when(length(input_col) <= 2, col(input_col)).otherwise(
            coalesce(
                _map_lookup(IRREGULAR_STEMS, col(input_col)), translate(word, "Y", "y")
            )
        ),
    ]
    for step in steps:
        stemmed_df = with_columns_evaluated_once(stemmed_df, {output_col: step})
    return stemmed_df.drop("_r1", "_r2")
