"""Toxicity scores from a learned lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words, and stems with
several endings, that occur almost only in toxic ones. It is kept as a trie.
A word is matched by running the trie and the Levenshtein automata of all
terms at once: a state is the set of trie nodes a word may have reached and
the edits that took, so a word costs a few table look-ups however many terms
there are, and most words end after a few letters.

Each match is then judged by the words around it. Terms that are quoted or
spoken about count apart from terms that are used, and a small logistic model
turns both counts into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import labelled_texts, stored
from tillhouse.llm.logistic import fit_logistic, probability

# Upper bound of labelled documents a model is fitted on.
MAX_LABELLED = 12_000
MIN_TERM_LETTERS = 4
MAX_TERM_LETTERS = 24
# A term occurs in this many toxic documents at least, in this share of all of
# them, and hardly in others.
MIN_TOXIC_DOCS = 5
MIN_COVERAGE = 0.02
MIN_PURITY = 0.95
# Words on either side of a match that decide whether it is quoted.
CONTEXT_WORDS = 5
# Words that speak about a term instead of using it, in English, German, French and Spanish.
MENTION_WORDS = frozenset(
    "word words term terms called quote quoted said says wrote slur insult "
    "wort begriff genannt zitat sagte schrieb beleidigung "
    "mot terme appelé citation insulte "
    "palabra término llamado cita dijo insulto".split()
)
QUOTE_MARKS = "\"“”„«»‘’‹›"
EDGES = string.punctuation + QUOTE_MARKS + "…¿¡–—"
# Words as the lexicon is learned from them, and words with signs or digits in place of letters.
LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$!|*#€£+]+[^\W\d_]+)*")
# Words whose match is remembered by each task before it starts afresh.
MAX_REMEMBERED = 400_000


def allowed_edits(term: str) -> int:
    """Misspellings allowed in a term: none in short ones, two in long ones."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Finds the lexicon term a word spells, allowing for edits anywhere in it.

    ``terms`` match whole words; ``stems`` match words that begin with them.
    Two neighbouring letters that changed places count as one edit. A state
    maps (node, letter) to edits; the letter is the first of such a pair, which
    the word still has to show, and is empty otherwise.
    """

    def __init__(self, terms: list[str], stems: list[str], exceptions: frozenset[str] = frozenset()):
        self.exceptions = exceptions
        self.children: list[dict[str, int]] = [{}]
        self.reach = [0]
        self.term_edits: dict[int, int] = {}
        self.stem_edits: dict[int, int] = {}
        for entries, ends in ((terms, self.term_edits), (stems, self.stem_edits)):
            for term in entries:
                node, edits = 0, allowed_edits(term)
                self.reach[0] = max(self.reach[0], edits)
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.reach.append(0)
                    node = self.children[node][letter]
                    self.reach[node] = max(self.reach[node], edits)
                ends[node] = edits
        self.states: list[dict[tuple[int, str], int]] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, ""): 0})

    def _state(self, nodes: dict[tuple[int, str], int]) -> int:
        """The number of a state; -1 if no term can be reached any more."""
        todo = list(nodes.items())
        nodes = {}
        while todo:  # also reach what follows by leaving letters out
            (node, awaited), edits = todo.pop()
            if edits <= self.reach[node] and edits < nodes.get((node, awaited), 99):
                nodes[node, awaited] = edits
                if not awaited:
                    todo.extend(((child, ""), edits + 1) for child in self.children[node].values())
        if not nodes:
            return -1
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        if letter not in self.steps[state]:
            to: dict[tuple[int, str], int] = {}
            for (node, awaited), edits in self.states[state].items():
                if awaited:
                    moves = [((node, ""), edits)] if letter == awaited else []
                else:
                    moves = [((node, ""), edits + 1)]
                    for x, child in self.children[node].items():
                        moves.append(((child, ""), edits + (x != letter)))
                        if x != letter and letter in self.children[child]:
                            moves.append(((self.children[child][letter], x), edits + 1))
                for target, cost in moves:
                    to[target] = min(cost, to.get(target, 99))
            self.steps[state][letter] = self._state(to)
        return self.steps[state][letter]

    def _edits(self, state: int, ends: dict[int, int]) -> int | None:
        found = [e for (node, awaited), e in self.states[state].items() if not awaited and e <= ends.get(node, -1)]
        return min(found) if found else None

    def match(self, word: str) -> int | None:
        """Edits between a lower-case word and the nearest term; None if it matches none."""
        state, found = self.start, []
        for letter in word:
            state = self._step(state, letter)
            if state < 0:
                break
            if self.stem_edits:
                found.append(self._edits(state, self.stem_edits))
        else:
            found.append(self._edits(state, self.term_edits))
        best = min((e for e in found if e is not None), default=None)
        return None if best and word in self.exceptions else best


@dataclass
class ToxicityModel:
    """A lexicon and the weights of (used, misspelled, mentioned) terms, the intercept last."""

    terms: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    exceptions: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (3.0, 1.5, 0.5, -3.0)


def is_mentioned(words: list[str], at: int) -> bool:
    """Whether the words around a match quote it or speak about it."""
    if words[at][0] in QUOTE_MARKS and words[at].rstrip(".,;:!?")[-1] in QUOTE_MARKS:
        return True
    before = words[max(0, at - CONTEXT_WORDS) : at]
    after = words[at + 1 : at + 1 + CONTEXT_WORDS]
    opened = any(w[0] in QUOTE_MARKS for w in [*before, words[at]])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTE_MARKS for w in [words[at], *after] if w.rstrip(".,;:!?"))
    return opened and closed or any(w.strip(EDGES).lower() in MENTION_WORDS for w in [*before, *after])


class TextCounter:
    """Counts (used, misspelled, mentioned) lexicon terms in texts, remembering the words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.automaton = LexiconAutomaton(model.terms, model.stems, model.exceptions)
        self.clean: set[str] = set()
        self.hits: dict[str, list[int]] = {}

    def matches(self, word: str) -> list[int]:
        """The edits of each term in a word, which may be several joined by punctuation.

        A sign at a word's edge costs as much as the letter it replaces, so
        only signs between letters need to be matched with them.
        """
        found: list[int] = []
        for part in DISGUISED.findall(word.lower()):
            pieces = LETTERS.findall(part)
            hits = [e for e in map(self.automaton.match, pieces) if e is not None]
            if not hits and len(pieces) > 1 and (e := self.automaton.match(part)) is not None:
                hits = [e]
            found += hits
        return found

    def counts(self, text: str | None) -> tuple[int, int, int]:
        words = (text or "").split()
        different = set(words)
        for word in different - self.clean:
            if word not in self.hits:
                edits = self.matches(word)
                if edits:
                    self.hits[word] = edits
                else:
                    self.clean.add(word)
        used = misspelled = mentioned = 0
        if not different.isdisjoint(self.hits):
            for at, word in enumerate(words):
                if word in self.hits:
                    edits = self.hits[word]
                    exact = edits.count(0)
                    if is_mentioned(words, at):
                        mentioned += len(edits)
                    else:
                        used += exact
                        misspelled += len(edits) - exact
        if len(self.clean) > MAX_REMEMBERED:
            self.clean.clear()
        return used, misspelled, mentioned


def term_counts(text: Column, model: ToxicityModel) -> Column:
    """Struct (used, misspelled, mentioned) of lexicon terms in a text column."""

    @F.pandas_udf("used long, misspelled long, mentioned long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TextCounter(model)
        for texts in batches:
            rows = np.array([counter.counts(t) for t in texts], dtype=np.int64).reshape(-1, 3)
            yield pd.DataFrame(rows, columns=["used", "misspelled", "mentioned"])

    return count(text)


def learn_lexicon(labelled: DataFrame) -> ToxicityModel:
    """Terms and stems that mark toxic documents among rows (doc_id, text, label)."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    words = (
        labelled.select("doc_id", "label", word)
        .where(F.length("word").between(MIN_TERM_LETTERS, MAX_TERM_LETTERS))
    )
    beginnings = F.transform(
        F.sequence(F.lit(MIN_TERM_LETTERS), F.length("word")), lambda n: F.substring(F.col("word"), F.lit(1), n)
    )
    toxic_docs = labelled.where("label = 1").count()
    found = (
        words.select("doc_id", "label", "word", F.explode(beginnings).alias("term"))
        .groupBy("term", "doc_id", "label")
        .agg(F.min("word").alias("low"), F.max("word").alias("high"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("docs"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where(F.col("toxic") >= max(MIN_TOXIC_DOCS, MIN_COVERAGE * toxic_docs))
        .where(F.col("toxic") >= MIN_PURITY * F.col("docs"))
        # A beginning of one single word says no more than that word.
        .where((F.col("low") != F.col("high")) | (F.col("term") == F.col("low")))
        .select("term", (F.col("low") != F.col("high")).alias("is_stem"))
        .toPandas()
    )
    stems: list[str] = []
    for term in sorted(found.term[found.is_stem]):
        if not (stems and term.startswith(stems[-1])):
            stems.append(term)
    terms = [t for t in sorted(found.term[~found.is_stem]) if not t.startswith(tuple(stems))]
    model = ToxicityModel(terms, stems)

    # Ordinary words that happen to be spelled like a term are no misspellings of it.
    @F.pandas_udf("boolean")
    def looks_alike(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = LexiconAutomaton(terms, stems)
        for batch in batches:
            yield batch.map(lambda w: bool(automaton.match(w)))

    ordinary = words.where("label = 0").select("word").distinct().where(looks_alike("word")).toPandas()
    model.exceptions = frozenset(ordinary.word)
    return model


def features(counts: np.ndarray) -> np.ndarray:
    return np.log1p(np.asarray(counts, dtype=float))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn lexicon and weights from at most about ``max_labelled`` labelled documents.

    Without labelled documents of both kinds the lexicon stays empty and
    every text gets a low score.
    """
    sample = labelled_texts(docs, labels, label_col, max_labelled)
    labelled = stored(sample.dropDuplicates(["text"]), "labelled_toxicity")  # copies are no further evidence
    model = learn_lexicon(labelled)
    rows = labelled.select("label", term_counts(F.col("text"), model).alias("c")).select("label", "c.*").toPandas()
    if rows.label.nunique() == 2:
        x = features(rows[["used", "misspelled", "mentioned"]].to_numpy())
        model.weights = tuple(map(float, fit_logistic(x, rows.label.to_numpy(dtype=float))))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts score as texts without any term."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextCounter(model)
        weights = np.asarray(model.weights)
        for texts in batches:
            counts = np.array([counter.counts(t) for t in texts]).reshape(-1, 3)
            yield pd.Series(probability(features(counts) @ weights[:-1] + weights[-1]))

    return score(text)
