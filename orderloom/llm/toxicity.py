"""Score toxicity with a weighted lexicon.

Texts and terms are normalised identically, and one Aho-Corasick automaton finds all terms and
allowlisted phrases in a single pass. Terms inside an allowlisted phrase are ignored. The remaining
weights are summed, divided by the square root of the text length and passed to the logistic function.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import sqrt, tanh

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from orderloom.llm.folding import TextNormaliser
from orderloom.llm.steps import limit_arrow_batch_size

# Common abusive English terms, grouped by weight per occurrence.
_SEED_TERMS = {
    30.0: [
        *(
            "clown",
            "crap",
            "creep",
            "disgusting",
            "dumb",
            "fool",
            "freak",
            "garbage",
            "jerk",
        ),
        *(
            "pathetic",
            "shut up",
            "stupid",
            "trash",
            "ugly",
            "useless",
            "vile",
            "worthless",
        ),
    ],
    45.0: [
        *(
            "bastard",
            "cretin",
            "dimwit",
            "idiot",
            "idiots",
            "imbecile",
            "loser",
            "losers",
        ),
        *("moron", "morons", "scum", "scumbag", "shit", "vermin"),
    ],
    70.0: [
        "asshole",
        "bitch",
        "drop dead",
        "fuck off",
        "fuck you",
        "go to hell",
        "kill yourself",
    ],
}
# Harmless phrases that contain a seed term.
ALLOWED_PHRASES = (
    *(
        "circus clown",
        "clown fish",
        "dumb terminal",
        "freak accident",
        "garbage collection",
    ),
    *("garbage collector", "garbage truck", "idiot proof", "jerk chicken", "knee jerk"),
    *(
        "pathetic fallacy",
        "pond scum",
        "scope creep",
        "soap scum",
        "take out the trash",
    ),
    *("trash bag", "trash bin", "trash can", "ugly duckling", "winners and losers"),
)
# Smoothing added to every word count, so one mild term does not flag a very short text as toxic.
_PADDING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms of one or more words. ``bias`` is the logit of a text with no matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    bias: float = -4.5


SEED_LEXICON = Lexicon(
    {t: weight for weight, terms in _SEED_TERMS.items() for t in terms}
)


class LexiconMatcher:
    """A lexicon compiled for matching. Terms that normalise identically use their highest weight."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormaliser()
        self._bias = lexicon.bias
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        self.weights = {
            self._folder.fold(term).strip(): weight for term, weight in sorted_terms
        }
        self.weights.pop("", None)

        self._automaton = ahocorasick.Automaton()
        for term in self.weights:
            self._automaton.add_word(f" {term} ", (len(term) + 2, term))
        for phrase in map(self._folder.fold, lexicon.exceptions):
            self._automaton.add_word(phrase, (len(phrase), None))
        self._automaton.make_automaton()

    def match(self, text: str | None) -> tuple[list[str], float]:
        """Return the normalised term of each non-allowlisted match, and the length scale factor."""
        normalised, matches = self._folder.fold(text), []
        allowed_span = range(0)
        # Matches are ordered by end position, with the longest first on ties.
        for last, (length, term) in (
            self._automaton.iter(normalised) if self.weights else ()
        ):
            first = last - length + 1
            if term is None:
                allowed_span = (
                    allowed_span if last in allowed_span else range(first, last + 1)
                )
                while matches and matches[-1][0] >= first:
                    matches.pop()
            elif not (first in allowed_span and last in allowed_span):
                matches.append((first, term))
        return [term for _, term in matches], 1 / sqrt(
            normalised.count(" ") - 1 + _PADDING_WORDS
        )

    def score(self, text: str | None) -> float:
        terms, scale = self.match(text)
        logit = self._bias + scale * sum(self.weights[term] for term in terms)
        return (1 + tanh(logit / 2)) / 2


def _score(docs: DataFrame, lexicon: Lexicon, text_column: str) -> Column:
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text) for text in texts.to_pylist()], pa.float64()
            )

    return score(text_column)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 computed solely from the row's full text.

    Only whole words match. Null and empty texts score the same as any text with no matches.
    """
    return docs.withColumn("toxicity", _score(docs, lexicon, text_column))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, lexicon, text_column) < threshold)
