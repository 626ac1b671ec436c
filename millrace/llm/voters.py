"""Toxicity voters (noisy labelling functions): manual lexicons and patterns, and lexicons mined from labelled texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.stems import StemCounts
from millrace.llm.words import Words

TOXIC, BENIGN = 1, 0
FOLDS = 5
# For each mined lexicon, the minimum fraction of a stem's occurrences that must be in toxic texts.
MINED_PRECISIONS = (0.9, 0.7)
# Each mined lexicon produces one voter per minimum hit count.
MINED_HITS = (1, 2)
MIN_NEW_HITS = 3
MAX_MINED_LEXICON_SIZE = 128


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires if a text contains any of the given words."""

    name: str
    words: str
    side: int = TOXIC

    @cached_property
    def _hashes(self) -> np.ndarray:
        return Words.normalised(pa.array([self.words])).hashes

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that contain a lexicon word."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self._hashes.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[words.hashes.astype(np.uint16)])
        hits = candidates[np.isin(words.hashes[candidates], self._hashes)]
        return np.bincount(words.owner[hits], minlength=len(texts)) > 0


@dataclass(frozen=True)
class Pattern:
    """A voter that fires if an RE2 regular expression matches anywhere in a text."""

    name: str
    expression: str
    side: int = TOXIC

    def fires(self, texts: pa.Array, _: Words) -> np.ndarray:
        """Return a boolean mask of the texts that match the expression."""
        return pc.match_substring_regex(texts, self.expression).to_numpy(
            zero_copy_only=False
        )


Voter = Lexicon | Pattern

# Common abusive words and phrases, plus two indicators of benign text.
MANUAL_VOTERS = (
    Lexicon(
        "name calling",
        "clown clowns creep cretin fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    Lexicon(
        "belittling",
        "brainless dumb idiotic ignorant incompetent moronic pathetic stupid useless worthless",
    ),
    Lexicon(
        "disgust",
        "despicable disgusting filthy hideous loathsome repulsive revolting sickening vile",
    ),
    Lexicon(
        "dehumanising",
        "cockroaches filth garbage lowlife maggot parasites scum scumbag subhuman trash vermin",
    ),
    Lexicon(
        "profanity",
        "asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit wanker",
    ),
    Lexicon(
        "German abuse",
        "abschaum arschloch depp drecksau dummkopf mistkerl trottel versager vollidiot",
    ),
    Lexicon(
        "French abuse",
        "abruti connard connasse crétin débile imbécile ordure salaud salope",
    ),
    Lexicon(
        "Spanish abuse",
        "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo",
    ),
    Pattern(
        "attack",
        r"(?i)you('re| are)? (such |so |an? )*(idiot|moron|loser|stupid|pathetic|worthless|ugly)",
    ),
    Pattern(
        "dismissal",
        r"(?i)shut (the \S+ )?up|nobody (likes|wants) you|go to hell|screw you|i hate you",
    ),
    Pattern(
        "threat",
        r"(?i)(i'll|i will|gonna|going to) (kill|hurt|destroy|beat) you|kill yourself|hope you die",
    ),
    Pattern(
        "masked profanity",
        r"(?i)f[*#@]+c?k|f\*\*\*|sh[*!1]t|b[*!1]tch|a\$\$|id[1!]ot|st[*0]pid",
    ),
    Pattern("shouting", r"[A-Z]{3,}!* [A-Z]{3,}!* [A-Z]{3,}!{2,}"),
    Lexicon(
        "courtesy",
        "appreciate apologies grateful kindly please regards sincerely thank thanks welcome",
        BENIGN,
    ),
    Pattern("citation", r"(?i)according to|et al\.|for example|see also", BENIGN),
)


def mine_lexicon(
    stem_counts: StemCounts,
    is_toxic: np.ndarray,
    train_mask: np.ndarray,
    min_precision: float,
) -> np.ndarray:
    """Return a mask of high-precision stems, chosen by greedy set cover to hit each toxic training text twice.

    A stem only gains from texts that the previously selected stems do not yet cover. This excludes
    rare benign words that appear in a heavily duplicated toxic text.
    """
    mask = train_mask[stem_counts.row]
    row = stem_counts.row[mask]
    stem = stem_counts.stem[mask]
    count = stem_counts.count[mask]
    vocab_size = len(stem_counts.vocabulary)
    total_counts = np.bincount(stem, count, vocab_size)
    toxic_counts = np.bincount(stem, count * is_toxic[row], vocab_size)
    mask = is_toxic[row] & (toxic_counts >= min_precision * total_counts)[stem]
    row = row[mask]
    stem = stem[mask]
    count = count[mask]
    lexicon = np.zeros(vocab_size, bool)
    hits_needed = np.full(len(is_toxic), max(MINED_HITS))
    for _ in range(min(MAX_MINED_LEXICON_SIZE, vocab_size)):
        gain = np.bincount(stem, count * (hits_needed[row] > 0), vocab_size) - (
            total_counts - toxic_counts
        )
        best_stem = np.where(lexicon, -np.inf, gain).argmax()
        if gain[best_stem] < MIN_NEW_HITS:
            break
        lexicon[best_stem] = True
        hits_needed[row[stem == best_stem]] -= count[stem == best_stem]
    return lexicon


@dataclass(frozen=True)
class VoterEnsemble:
    """The manual and mined voters. ``mined[i, fold]`` is the stem mask of lexicon ``i`` with that fold held out.

    Mined lexicons always vote out-of-fold to avoid label leakage. Votes on labelled texts are
    therefore as noisy as those on unlabelled texts, and the label model learns their true accuracy.
    """

    written: tuple[Voter, ...]
    stems: np.ndarray
    mined: np.ndarray

    @classmethod
    def assemble(
        cls,
        manual_voters: tuple[Voter, ...],
        stem_counts: StemCounts,
        is_toxic: np.ndarray,
        folds: np.ndarray,
    ) -> VoterEnsemble:
        """Combine the manual voters with lexicons mined from the stems of labelled texts."""
        mined_lexicons = [
            [
                mine_lexicon(stem_counts, is_toxic, folds != fold, precision)
                for fold in range(FOLDS)
            ]
            for precision in MINED_PRECISIONS
        ]
        return cls(manual_voters, stem_counts.vocabulary, np.array(mined_lexicons))

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        mined_names = [
            f"{min_hits}+ stems mined at {precision}"
            for precision in MINED_PRECISIONS
            for min_hits in MINED_HITS
        ]
        return [voter.name for voter in self.written] + mined_names

    @property
    def sides(self) -> np.ndarray:
        """The label that each voter votes for."""
        return np.array(
            [voter.side for voter in self.written]
            + [TOXIC] * len(MINED_PRECISIONS) * len(MINED_HITS)
        )

    def vote(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        words = Words.normalised(texts)
        votes = [voter.fires(texts, words) for voter in self.written]
        stem_counts = StemCounts.of(words, self.stems)
        for fold_lexicons in self.mined:
            hits = np.bincount(
                stem_counts.row,
                stem_counts.count
                * fold_lexicons[folds[stem_counts.row], stem_counts.stem],
                len(texts),
            )
            votes += [hits >= min_hits for min_hits in MINED_HITS]
        return np.stack(votes, axis=1)
