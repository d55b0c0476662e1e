"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon comes from labelled documents: words, and beginnings of words for
languages that inflect or compound them, that toxic documents use far more
often. Its whole words form a trie, which is intersected with the Levenshtein
automaton of one edit. Each other word of a text is walked through the result,
which finds misspelled terms without comparing the word to each term. Digits
and marks inside a word may stand for any letter of a term. A term between a pair
of quotation marks, or after a reporting verb in its sentence, counts as quoted,
one beside a form of address as aimed at somebody. A logistic model over these
counts gives the score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_LABEL = 4000  # at most so many toxic and so many clean rows are learned from
LEAST_TOXIC_SHARE = 0.75  # of a term's documents, were both labels equally frequent
LEAST_DOCUMENTS = 5
MOST_TERMS = 3000
STEM_LETTERS = range(5, 10)
LEAST_MISSPELT = 4  # letters of a term that may be misspelled
SHORT = 4  # many common words are one letter from terms this short, so these count apart
WINDOW = 8  # tokens on either side of a term

BREAKS = r"[.!?…]+(?=\s)|\n"  # ends of sentences and lines
TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
# Words as they are scored: also with digits and marks before or between their letters.
MASK = r"[^\s\w\"“”„«»'’]|[\d_]"
MASKED = re.compile(rf"[\d$@*#]?[^\W\d_]+(?:(?:{MASK}){{1,3}}[^\W\d_]+)*|[\"“”„«»]|{BREAKS}")
QUOTES = frozenset('"“”„«»')
# Verbs and nouns that introduce somebody else's words, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls wrote word term quote quoted sagte nannte schrieb wort zitat "
    "dit appelle écrit mot terme citation dijo llamó escribió palabra término cita".split()
)
# Forms of address in the same languages.
ADDRESS = frozenset("you your yours du dein deine ihr euch tu toi ton vous votre tú usted ustedes vosotros eres".split())
FEATURES = ["aimed", "plain", "quoted", "misspelt", "misspelt_short", "distinct", "density", "length"]


class _State(dict):
    """Where a word may stand in the trie after some of its letters: at one node
    without an edit, at several with one. Maps the next letter to the next state."""

    def __init__(self, exact: dict, edited: dict[int, dict]):
        super().__init__()
        self.exact, self.edited = exact, edited
        self.term = min((node[""] for node in (exact, *edited.values()) if "" in node), default=(0, None))[1]


class Trie:
    """Whole terms, letter by letter; ``""`` marks the end of one and gives its
    rank. Its product with the Levenshtein automaton is worked out state by
    state as words need it, so a common beginning is walked once."""

    def __init__(self, terms: list[str]):
        root: dict = {}
        for rank, term in enumerate(terms):
            node = root
            for letter in term:
                node = node.setdefault(letter, {})
            node.setdefault("", (rank, term))
        self.root = root
        self.states: dict[tuple, _State] = {}
        self.start = self._state(root, {})

    def _state(self, exact: dict, edited: dict[int, dict]) -> _State:
        for letter, below in exact.items():  # a letter that the word left out
            if letter:
                edited[id(below)] = below
        key = (id(exact) if exact else 0, frozenset(edited))
        if (state := self.states.get(key)) is None:
            state = self.states[key] = _State(exact, edited)
        return state

    def _next(self, state: _State, letter: str) -> _State:
        edited = {id(node[letter]): node[letter] for node in state.edited.values() if letter in node}
        if state.exact:  # a letter too many, or a wrong one
            edited[id(state.exact)] = state.exact
            edited |= {id(below): below for other, below in state.exact.items() if other}
        following = state[letter] = self._state(state.exact.get(letter, {}), edited)
        return following

    def one_edit_away(self, word: str) -> str | None:
        """The first term that ``word`` is, or becomes by inserting, deleting or
        replacing one letter, or ``None``."""
        state = self.start
        for letter in word:
            following = state.get(letter)
            state = self._next(state, letter) if following is None else following
            if not state.edited and not state.exact:
                return None
        return state.term

    def unmasked(self, word: str) -> str | None:
        """The first term that ``word`` is when each digit or mark in it stands
        for one letter or for none, or ``None``."""
        nodes = {id(self.root): self.root}
        for letter in word:
            if letter.isalpha():
                nodes = {id(node[letter]): node[letter] for node in nodes.values() if letter in node}
            else:
                nodes |= {id(below): below for node in nodes.values() for other, below in node.items() if other}
        return min((node[""] for node in nodes.values() if "" in node), default=(0, None))[1]


@dataclass
class Lexicon:
    """Terms with their log odds, the most telling first. Stems end in ``*``."""

    weights: dict[str, float]
    known: dict[str, tuple[float, str]] = field(default_factory=dict)

    def __post_init__(self):
        words = [t for t in self.weights if not t.endswith("*") and len(t) >= LEAST_MISSPELT]
        self.tries = {
            "misspelt": Trie([word for word in words if len(word) > SHORT]),
            "misspelt_short": Trie([word for word in words if len(word) <= SHORT]),
        }
        self.longest = max(map(len, words), default=0) + 1

    def __getstate__(self):
        return self.weights

    def __setstate__(self, weights):
        self.__init__(weights)

    def look_up(self, word: str) -> tuple[float, str]:
        """The weight of ``word`` (0: no term), and the feature it counts for if
        it is misspelled. A masked term counts as the term itself."""
        if (found := self.known.get(word)) is None:
            if len(self.known) > 300_000:
                self.known.clear()
            found = self.known[word] = self._find(word)
        return found

    def _find(self, word: str) -> tuple[float, str]:
        if word in self.weights:
            return self.weights[word], ""
        if not word.isalpha():
            letters = sum(map(str.isalpha, word))
            found = [trie.unmasked(word) for trie in self.tries.values()] if 2 * letters >= len(word) else []
            return next(((self.weights[term], "") for term in found if term), (0.0, ""))
        for letters in reversed(STEM_LETTERS):
            if len(word) >= letters and (weight := self.weights.get(word[:letters] + "*")):
                return weight, ""
        if LEAST_MISSPELT - 1 <= len(word) <= self.longest:
            for name, trie in self.tries.items():
                if term := trie.one_edit_away(word):
                    return self.weights[term], name
        return 0.0, ""

    def tokens(self, text: str) -> list[str]:
        """The words, quotation marks and ends of sentences and lines of a text in
        lower case. Words that digits or marks connect are apart, unless they are a
        masked term."""
        found = []
        for token in MASKED.findall(text.lower()):
            if token[0] in ".!?…\n":
                found.append(token)
                continue
            whole = token.isalpha() or token in QUOTES or len(token) < 2 * self.longest and self.look_up(token)[0]
            found += [token] if whole else TOKEN.findall(token)
        return found

    @staticmethod
    def places(tokens: list[str]) -> tuple[list[str], list[int], set[int]]:
        """The tokens without ends of sentences, the sentence of each, and which
        stand between quotation marks. A mark that isn't closed in its line
        quotes nothing."""
        kept, sentences, quoted = [], [], set()
        sentence, opened = 0, None
        for token in tokens:
            if token[0] in ".!?…\n":
                sentence += 1
                if token == "\n":
                    opened = None
                continue
            if token in QUOTES:
                if opened is not None:
                    quoted.update(range(opened, len(kept)))
                opened = len(kept) if opened is None else None
            kept.append(token)
            sentences.append(sentence)
        return kept, sentences, quoted

    def features(self, text: str | None) -> list[float]:
        """What :data:`FEATURES` names, for one whole text."""
        tokens, sentences, quoted = self.places(self.tokens(text or ""))
        sums, terms = dict.fromkeys(FEATURES, 0.0), set()
        for at, token in enumerate(tokens):
            weight, misspelt = self.look_up(token)
            if not weight or (token, "misspelt_short") in terms:
                continue
            before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
            told = tokens[bisect_left(sentences, sentences[at], at - len(before), at) : at]
            if at in quoted or not REPORTING.isdisjoint(told):
                if misspelt == "misspelt_short":
                    continue
                use = "quoted"
            elif misspelt:
                use = misspelt
            elif ADDRESS.isdisjoint(before) and ADDRESS.isdisjoint(after):
                use = "plain"
            else:
                use = "aimed"
            if (token, use) not in terms:  # a word repeated over and over says no more
                terms.add((token, use))
                sums[use] += weight
        hits = sums["aimed"] + sums["plain"] + sums["misspelt"]
        sums["density"] = 100 * hits / (len(tokens) + 20)
        sums["distinct"] = sum(use != "misspelt_short" for _, use in terms)
        sums["length"] = len(tokens)
        return [float(np.log1p(sums[name])) for name in FEATURES]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray  # one for each feature, then the intercept

    def score(self) -> Column:
        """A column function of the text: the probability that it is toxic."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            rows = np.array([self.lexicon.features(text) for text in texts]).reshape(-1, len(FEATURES))
            return pd.Series(1 / (1 + np.exp(-np.clip(rows @ self.coefficients[:-1] + self.coefficients[-1], -30, 30))))

        return scores


def held_out() -> Column:
    """Whether a row's ``doc_id`` is among the fifth of all ids that no model
    learns from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _terms(texts: pd.Series) -> pd.Series:
    """The distinct words of each text and their beginnings."""
    found = []
    for text in texts:
        words = set(TOKEN.findall((text or "").lower())) - QUOTES
        found.append([*words, *{w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) >= n}])
    return pd.Series(found)


def _fit(rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a penalty on all but
    the intercept."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.diag([penalty] * (rows.shape[1] - 1) + [1e-6])
    beta = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weights * (toxic - p)) - ridge @ beta
        step = np.linalg.solve((rows * (weights * p * (1 - p))[:, None]).T @ rows + ridge, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = ROWS_PER_LABEL, most_terms: int = MOST_TERMS) -> ToxicityModel:
    """Learns the lexicon and the model from labelled documents.

    Reads ``doc_id`` and ``toxic`` (0 or 1) of ``labels`` and the texts they
    name. At most ``per_label`` rows of each label are used, those with the
    least hash of their id; their shares among all labelled rows are kept by
    weighting. The lexicon holds the ``most_terms`` terms whose shares of toxic and
    of clean documents differ most. With no toxic rows, or no clean ones, every score is the share
    of toxic rows (0.0 without labels).
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(total) < 2:
        share = 0.0 if 0 in total or not total else 1.0
        return ToxicityModel(Lexicon({}), np.array([0.0] * len(FEATURES) + [60 * share - 30]))
    chosen = [labels.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_label rows
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").repartition(32, "doc_id").cache()
    try:
        counts = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
        n_clean, n_toxic = counts.get(0, 0) + 1, counts.get(1, 0) + 1
        toxic_rate, clean_rate = (F.col("n_toxic") + 0.5) / n_toxic, (F.col("n_clean") + 0.5) / n_clean
        terms = (
            sample.select("toxic", F.explode(F.pandas_udf(_terms, "array<string>")("text")).alias("term"))
            .groupBy("term")
            .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"))
            .where(F.col("n_toxic") >= LEAST_DOCUMENTS)
            .where(toxic_rate / (toxic_rate + clean_rate) >= LEAST_TOXIC_SHARE)
            .orderBy(F.desc(toxic_rate - clean_rate), "term")
            .limit(most_terms)
            .select("term", F.log(toxic_rate / clean_rate))
        )
        lexicon = Lexicon({term: float(weight) for term, weight in terms.collect()})

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            return pd.Series([lexicon.features(text) for text in texts])

        rows = sample.select("toxic", features("text")).collect()
    finally:
        sample.unpersist()
    toxic = np.array([row[0] for row in rows])
    weights = np.where(toxic == 1, total[1] / (n_toxic - 1 or 1), total[0] / (n_clean - 1 or 1))
    weights *= len(rows) / weights.sum()
    return ToxicityModel(lexicon, _fit(np.array([row[1] for row in rows]), toxic, weights))
