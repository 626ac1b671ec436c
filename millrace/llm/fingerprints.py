"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

Each text is a term-frequency vector of its lower-cased words. For each sample and word,
hashing gives ``r, c ~ Gamma(2, 1)`` and ``b ~ Uniform(0, 1)``. With ``t = floor(ln(weight) / r + b)``,
the sample is the ``(word, t)`` that minimises ``ln a = ln c - r (t - b + 1)``. Two texts produce the
same sample with probability ``sum(min(x, y)) / sum(max(x, y))``, their generalised Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from millrace.llm.frames import join_on_row_key, row_key, text

SAMPLES = 32
SAMPLE_DIGITS = 4
_SAMPLE_BITS = 4 * SAMPLE_DIGITS
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
# Pruning threshold. A text's minimum `a` is exponentially distributed with rate equal to its total weight.
# It exceeds this multiple of its mean once in 500 million samples, and only then can pruning change a sample.
_REACH = 20.0


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Return a row per text and term: ``key``, the ``term`` hash, its count as ``weight`` and the text's ``total``.

    Terms are counted within each row by sorting their hashes and measuring run lengths. A text
    with no words is treated as a single term.
    """
    words = array_remove(split(lower(text()), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes, ends = col("hashes"), col("ends")
    df = texts.select(
        "key", transform(words, lambda word: xxhash64(word)).alias("hashes"), "text"
    )
    sorted_hashes = when(size(hashes) > 0, sort_array(hashes)).otherwise(
        array(xxhash64(text()))
    )
    run_ends = transform(
        hashes,
        lambda word_hash, i: when(word_hash == get(hashes, i + 1), -1).otherwise(i),
    )
    df = df.select("key", sorted_hashes.alias("hashes")).withColumn(
        "ends", array_remove(run_ends, -1)
    )
    return df.select("*", posexplode_outer(ends).alias("run", "end")).select(
        "key",
        coalesce(get(hashes, "end"), lit(0)).alias("term"),
        (col("end") - coalesce(get(ends, col("run") - 1), lit(-1))).alias("weight"),
        size(hashes).alias("total"),
    )


def _uniform_sql(bits: str, shift: int, width: int) -> str:
    """Build SQL that maps ``width`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}L) + 0.5D) * {2.0**-width}D"


def _ln_sql(value: str) -> str:
    # With an explicit base, Spark uses the JVM's intrinsic logarithm instead of the much slower StrictMath one.
    return f"log(e(), {value})"


def _sample_sql(sample_idx: int) -> str:
    """Build SQL for a term's draw in one sample: an integer ordered by ``ln a`` whose low bits hash ``(term, t)``."""
    first_hash = f"xxhash64(term ^ {sample_idx})"
    second_hash = f"xxhash64({first_hash})"
    exp_minus_r = (
        f"{_uniform_sql(first_hash, 0, 32)} * {_uniform_sql(first_hash, 32, 32)}"
    )
    exp_minus_c = (
        f"{_uniform_sql(second_hash, 0, 22)} * {_uniform_sql(second_hash, 22, 22)}"
    )
    r = f"-{_ln_sql(exp_minus_r)}"
    c = f"-{_ln_sql(exp_minus_c)}"
    b = _uniform_sql(second_hash, 44, 20)
    t = f"if(ln_weight > 0, floor(ln_weight / {r} + {b}), 0L)"
    ln_a = f"{_ln_sql(c)} - {r} * ({t} - {b} + 1)"
    draw = f"shiftleft(floor(({ln_a}) * {2**38}), {_SAMPLE_BITS}) | (xxhash64({t}, {first_hash}) & {_SAMPLE_MASK})"
    # a >= c / (weight * e^r) and c >= 1 - e^-c, so most terms can be pruned before computing any logarithm.
    return f"if((1 - {exp_minus_c}) * {exp_minus_r} <= reach, {draw}, NULL)"


def compute_fingerprints(
    texts: DataFrame, keys: Sequence[str], samples: int = SAMPLES
) -> DataFrame:
    """Return the ``keys`` columns that identify each ``text``, and its ``fingerprint`` of four hex digits per sample.

    Texts are aggregated map-side, so only their samples are shuffled.
    """
    terms = _compute_term_weights(texts.select(struct(*keys).alias("key"), "text"))
    terms = terms.withColumns(
        {
            "ln_weight": expr(_ln_sql("weight")),
            "reach": _REACH * col("weight") / col("total"),
        }
    )
    min_draws_sql = ", ".join(
        f"min({_sample_sql(sample_idx)})" for sample_idx in range(samples)
    )
    draws_df = terms.groupBy("key").agg(expr(f"array({min_draws_sql}) AS draws"))
    sample_hashes = transform(
        "draws", lambda draw: coalesce(draw, lit(0)).bitwiseAND(_SAMPLE_MASK)
    )
    hex_samples = transform(
        sample_hashes, lambda sample_hash: lpad(F.hex(sample_hash), SAMPLE_DIGITS, "0")
    )
    return draws_df.select(
        "key.*", lower(array_join(hex_samples, "")).alias("fingerprint")
    )


def add_fingerprint(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Add a ``fingerprint`` column. Identical texts get the same fingerprint, and null is treated as empty text."""
    texts = documents.select(row_key().alias("key"), "text")
    return join_on_row_key(documents, compute_fingerprints(texts, ["key"], samples))


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(fingerprint), lit(SAMPLE_DIGITS))
    fingerprint, other = fingerprint.cast("binary"), other.cast("binary")
    matches = F.filter(
        starts,
        lambda pos: substring(fingerprint, pos, SAMPLE_DIGITS)
        == substring(other, pos, SAMPLE_DIGITS),
    )
    return size(matches) / size(starts)
