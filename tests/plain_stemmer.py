"""Pure-Python Porter2 stemmer, used as a reference implementation for the Spark expressions."""

from millrace.operators.stemming import (
    COMPOUND_SUFFIXES,
    DERIVATIONAL_SUFFIXES,
    IRREGULAR_STEMS,
    REQUIRED_PRECEDING_LETTERS,
    RESIDUAL_SUFFIXES,
)

VOWELS = set("aeiouy")


def find_region_start(word: str, start: int) -> int:
    candidates = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i] not in VOWELS and word[i - 1] in VOWELS
    )
    return next(candidates, len(word))


def ends_with_short_syllable(word: str) -> bool:
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")


def split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def stem(original: str) -> str:
    if len(original) <= 2 or original in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(original, original)
    word = ""
    for letter in original:
        word += "Y" if letter == "y" and (not word or word[-1] in VOWELS) else letter
    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        find_region_start(word, 0),
    )
    r2 = find_region_start(word, r1)

    base, suffix = split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(base[:-1]):
        word = base

    base, suffix = split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and VOWELS & set(base):
        word = base
        if base[-2:] in ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"):
            word = base[:-1]
        elif base.endswith(("at", "bl", "iz")) or (
            len(base) <= r1 and ends_with_short_syllable(base)
        ):
            word += "e"

    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    for suffixes, region_start in [
        (COMPOUND_SUFFIXES, r1),
        (DERIVATIONAL_SUFFIXES, r1),
        (RESIDUAL_SUFFIXES, r2),
    ]:
        base, suffix = split_suffix(word, suffixes)
        if (
            suffix
            and len(base) >= (r2 if suffix == "ative" else region_start)
            and base[-1] in REQUIRED_PRECEDING_LETTERS.get(suffix, base)
        ):
            word = base + suffixes[suffix]

    base = word[:-1]
    if word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not ends_with_short_syllable(base))
    ):
        word = base
    elif word.endswith("ll") and len(base) >= r2:
        word = base
    return word.replace("Y", "y")
