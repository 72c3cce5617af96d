"""Licence scans: names of licences in texts, and notices that stand there whole, in part or slightly changed.

Names and notices form one suffix automaton.  As a text's words pass through it, it tells after each one
the longest passage of a notice that ends there.  A name is found wherever it ends such a passage.
Passages of at least ``PASSAGE`` words that follow each other in a notice, with few other words between
them, are chained into one span, and the share of the notice that the span covers decides on its label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import with_outputs
from tessera.llm.licence_texts import NAMES, NOTICES
from tessera.llm.suffix_automaton import SuffixAutomaton

#: Lower-case ASCII letters, digits and everything beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

#: Words in the shortest passage that counts, and other words that may stand between two of them.
PASSAGE, GAP = 5, 12
#: Share of a notice that a span must cover.
SHARE = 0.5

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("names", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType())]))),
    T.StructField(
        "notices",
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
                    T.StructField("last_word", T.LongType()), T.StructField("share", T.DoubleType()),
                ]
            )
        ),
    ),
]


@dataclass
class Span:
    """A stretch of a text that follows a notice: words ``first`` to ``last``, up to the notice's word ``reached``."""

    first: int
    last: int
    reached: int
    covered: int


class Scanner:
    def __init__(self, names: dict[str, str] = NAMES, notices: dict[str, list[str]] = NOTICES):
        self.names = [(words_of(name), label) for name, label in names.items()]
        self.notices = [(words_of(text), label) for label, texts in notices.items() for text in texts]
        sequences = [words for words, _ in [*self.notices, *self.names]]
        self.known = {word for words in sequences for word in words}
        self.automaton = SuffixAutomaton(sequences)
        whole = [(state, number) for state, ends in enumerate(self.automaton.ends) for number, length in ends if length == len(sequences[number])]
        #: The names that every passage of a state may end with: (words, label).
        self.ending: list[list[tuple[int, str]]] = [[] for _ in self.automaton.ends]
        for state, number in whole:
            if number >= len(self.notices) and self.automaton.longest[state] == len(sequences[number]):
                self.ending[state].append((len(sequences[number]), self.names[number - len(self.notices)][1]))
        for state in sorted(range(1, len(self.ending)), key=self.automaton.longest.__getitem__):
            self.ending[state] = self.ending[state] + self.ending[self.automaton.shorter[state]]

    def __call__(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words; names; and notices that one span covers enough of."""
        words = words_of(text or "")
        names: list[dict] = []
        spans: list[Span | None] = [None] * len(self.notices)
        done: list[tuple[int, Span]] = []
        for first, run in self._known_runs(words):
            steps = list(self.automaton.matches(run))
            for at, (state, length) in enumerate(steps):
                for size, label in self.ending[state]:
                    if size <= length:
                        names.append({"label": label, "first_word": first + at + 1 - size})
                grows = at + 1 < len(steps) and steps[at + 1][1] > length
                if length >= PASSAGE and not grows:
                    self._chain(spans, done, state, length, first + at)
        done += [(number, span) for number, span in enumerate(spans) if span]
        notices = [
            {"label": label, "first_word": span.first, "last_word": span.last, "share": span.covered / len(notice)}
            for number, span in done
            for notice, label in [self.notices[number]]
            if span.covered >= SHARE * len(notice)
        ]
        return len(words), names, sorted(notices, key=lambda n: (n["first_word"], n["label"]))

    def _known_runs(self, words: list[str]) -> Iterator[tuple[int, list[str]]]:
        """Runs of words that names or notices hold, each with the place of its first word."""
        start = last = -1
        for at in [i for i, word in enumerate(words) if word in self.known]:
            if at != last + 1 or start < 0:
                if start >= 0:
                    yield start, words[start : last + 1]
                start = at
            last = at
        if start >= 0:
            yield start, words[start : last + 1]

    def _chain(self, spans: list[Span | None], done: list[tuple[int, Span]], state: int, length: int, at: int) -> None:
        """Add the passage that ends at word ``at`` to the span of each notice it continues, or start a new span."""
        for number, places in groupby(sorted(self.automaton.ends[state]), itemgetter(0)):
            if number >= len(self.notices):
                continue
            ends, span = [end for _, end in places], spans[number]
            further = [end for end in ends if span and end > span.reached and at - length - span.last < GAP]
            if span and further:
                span.covered += min(length, further[0] - span.reached, at - span.last)
                span.last, span.reached = at, further[0]
                continue
            if span:
                done.append((number, span))
            spans[number] = Span(at + 1 - length, at, ends[0], length)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


def find_licences(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Next to the columns of ``docs``, or those in ``keep``: ``n_words``, ``names`` and ``notices`` of each text.

    ``names`` gives every place where a licence is named, ``notices`` the spans that cover at least half of a licence's notice.
    A null text counts as empty: no words and two empty lists.  Columns named like an output are replaced.
    """
    return with_outputs(docs, [F.col(text)], Scanner, FIELDS, keep)
