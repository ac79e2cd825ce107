"""Language of texts by word frequencies, backing off to character n-grams.

A known word counts with its log frequency in every language. A word that no
language knows is judged by its longest n-grams that any language knows. The
model is counted in Spark over a bounded sample of each language and is
small enough to ship to every task; every document is then scored whole in
one pass of Arrow batches, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")

# Documents of each language that the model is counted on at most, and words
# that it keeps per language, most frequent first.
SAMPLE_DOCUMENTS = 5_000
WORDS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 4

# Scores of unseen words remembered by a task before it starts afresh.
REMEMBERED_WORDS = 400_000

RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("familiar", T.DoubleType())])


@dataclass
class LanguageModel:
    """Log frequencies per language: ``words`` by word, ``grams`` by n and
    n-gram; each value is a list in the order of ``languages``. ``seen`` holds
    the words and longest n-grams (within spaces) of each language."""

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[int, dict[str, list[float]]]
    seen: list[tuple[set[str], set[str]]]

    def word_scores(self, word: str) -> list[float]:
        """Log frequencies of a lower-case word, or the mean over its longest
        known n-grams; zeros when not even a letter is known."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            grams = self.grams.get(n, {})
            found = [grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in grams]
            if found:
                return [sum(x) / len(found) for x in zip(*found)]
        return [0.0] * len(self.languages)

    def familiarity(self, word: str) -> list[float]:
        """Per language, 1 for a word that it has, else the share of the
        word's longest n-grams that it has."""
        padded = f" {word} "
        own = [padded[i:i + LONGEST_GRAM] for i in range(max(1, len(padded) - LONGEST_GRAM + 1))]
        return [1.0 if word in words else sum(g in grams for g in own) / len(own) for words, grams in self.seen]


class Judge:
    """Predicts languages with a model, remembering the scores of the words met."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows = _Rows(self.model)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Most likely language, its probability among the learned ones, and
        how familiar the text's words are in it on average (0 to 1), which is
        low for a language never learned; ``und`` and zeros for NULL, for texts
        without letters, and when no language was learned. Ties go to the first
        language by name."""
        counts = Counter(LETTERS.findall(text.lower())) if text else None
        if not counts or not self.model.languages or not any(c.isalpha() for word in counts for c in word):
            return UNDETERMINED, 0.0, 0.0
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        index = list(map(self.rows.__getitem__, counts))
        times = np.fromiter(counts.values(), float, len(counts))
        total = times @ self.rows.scores[index]
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        familiar = times @ self.rows.familiar[index, best] / times.sum()
        return self.model.languages[best], float(odds[best] / odds.sum()), float(familiar)


class _Rows(dict):
    """Row of each word in the arrays ``scores`` and ``familiar``; a new word is scored when asked for."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.scores = model, np.zeros((1024, len(model.languages)))
        self.familiar = np.zeros_like(self.scores)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.familiar = np.concatenate([self.familiar, np.zeros_like(self.familiar)])
        self.scores[row] = self.model.word_scores(word)
        self.familiar[row] = self.model.familiarity(word)
        return row


def _log_shares(counts: list, languages: list[str]) -> dict[str, list[float]]:
    """Log frequency of every item in every language, smoothed by one half."""
    totals, by_item = Counter(), defaultdict(dict)
    for item, lang, n in counts:
        totals[lang] += n
        by_item[item][lang] = n
    size = len(by_item)
    return {item: [math.log((own.get(x, 0) + 0.5) / (totals[x] + 0.5 * size)) for x in languages]
            for item, own in by_item.items()}


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Count a model on rows with a known language.

    About ``sample_documents`` rows of each language are taken by a hash of
    their text, all of them when there are fewer, so that rare languages are
    learned too. Their words are counted with an aggregate that
    combines map-side; each language's most frequent ones come to the driver,
    at most ``WORDS_PER_LANGUAGE``, and give the n-grams. Rows with a NULL
    text or language teach nothing.
    """
    known = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
             .where("text IS NOT NULL AND lang IS NOT NULL"))
    share = known.groupBy("lang").agg((sample_documents / F.count(F.lit(1))).alias("share"))
    sample = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = [(r.word, r.lang, r.n) for r in words.withColumn("place", F.row_number().over(frequent))
           .where(F.col("place") <= WORDS_PER_LANGUAGE).collect()]
    grams = {n: Counter() for n in range(1, LONGEST_GRAM + 1)}
    for word, lang, times in top:
        padded = f" {word} "
        for n, counts in grams.items():
            for i in range(len(padded) - n + 1):
                counts[padded[i:i + n], lang] += times
    languages = sorted({lang for _, lang, _ in top})
    seen = {lang: (set(), set()) for lang in languages}
    for word, lang, _ in top:
        seen[lang][0].add(word)
    for gram, lang in grams[LONGEST_GRAM]:
        seen[lang][1].add(gram)
    return LanguageModel(languages, _log_shares(top, languages),
                         {n: _log_shares([(g, lang, times) for (g, lang), times in counts.items() if g != " "], languages)
                          for n, counts in grams.items()}, list(seen.values()))


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """Column expression: struct of ``lang_pred``, ``score`` and
    ``familiar`` (0 to 1) of each whole text, by ``Judge.predict``."""
    shipped = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Judge(shipped.value)
        for texts in batches:
            yield pd.DataFrame([own.predict(x) for x in texts], columns=RESULT.names)

    return F.pandas_udf(predict, RESULT)(text)
