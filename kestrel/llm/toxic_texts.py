"""Toxicity by weak supervision.

Many weak voters judge a text: written lists of abusive words, stems that reviewers'
labels show to be typical of toxic texts, and patterns such as an insult aimed at
"you". A generative model estimates by expectation-maximisation how often each
voter fires on toxic and on harmless texts, and how far voters repeat each other:
correlated ones share one vote. Recorded labels may be wrong, so they only count
as one more witness with assumed errors. The posterior labels train a linear classifier on the words and beginnings of words,
which scores all texts, also those on which no voter fires.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import load

# Labelled texts that voters and classifier are fitted on, picked by hash of their id.
TRAINING_TEXTS = 10_000
DIMENSIONS = 1 << 20
# Beginnings of words count as stems, since many languages inflect and compound.
STEM_LETTERS = range(4, 9)
EDGES = ".,;:!?\"'()[]{}<>*#$%&|"
# Words whose weights a task remembers.
REMEMBERED = 500_000

# Abusive words, by what they do.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile fool idiota estúpido estúpida imbécil tonto idiote crétin stupide imbécile dumm dummkopf trottel blöd",
    "worthlessness": "worthless loser losers pathetic useless clown failure inútil perdedor patético payaso minable nul raté pathétique wertlos versager erbärmlich nutzlos",
    "filth": "trash scum garbage filth disgusting vermin basura escoria asqueroso ordure déchet dégoûtant vermine abschaum müll dreck ekelhaft",
    "hatred": "hate despise odio te-odio haine déteste hass hasse",
    "threats": "kill hurt die destroy matar morir tuer crever töten stirb",
}
# Assumed shares of toxic texts labelled harmless, and of harmless ones labelled toxic.
LABEL_ERRORS = (0.02, 0.01)
PATTERNS = ("aimed at you", "masked swearing", "shouting", "several abusive words")
YOU = {"you", "you're", "your", "u", "tú", "eres", "tu", "vous", "du", "bist"}
MASKED = re.compile(r"(?<!\w)[a-z]+\*{2,}[a-z]+(?!\w)", re.I)
ABUSIVE = {w for words in LEXICONS.values() for w in words.split()}
LISTED = sorted({zlib.crc32(w.encode()) % DIMENSIONS for w in ABUSIVE})


def _hashes(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    word = word.strip(EDGES).lower()
    return [zlib.crc32(w.encode("utf-8", "replace")) % DIMENSIONS for w in {word, *(word[:k] for k in STEM_LETTERS if k < len(word))} if w]


def _evidence(text: str | None, memory: dict) -> tuple[list[int], list[int]]:
    """Features of a text's distinct words, repeated if words share them, and the patterns that fire."""
    words = (text or "").split()
    found: list[int] = []
    for w in set(words):
        if w not in memory:
            memory[w] = _hashes(w)
        found += memory[w]
    plain = [w.strip(EDGES).lower() for w in words]
    abusive = [i for i, w in enumerate(plain) if w in ABUSIVE]
    fired = (
        any(YOU & set(plain[max(0, i - 3):i]) for i in abusive), bool(MASKED.search(text or "")),
        len(words) > 5 and 2 * sum(map(str.isupper, words)) > len(words), len({plain[i] for i in abusive}) > 1,
    )
    return found, [k for k, f in enumerate(fired) if f]


def posterior(votes: np.ndarray, label: np.ndarray, likely: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance that each text is toxic, from ``votes[text, voter]`` and its label.

    Labels are taken to err at the rates of LABEL_ERRORS, which keeps the two
    classes in place. Also returns each voter's estimated rates of firing
    ``[voter, (harmless, toxic)]`` and its weight: one over the number of voters
    that it moves with inside a class. The rates assumed at the start, ``likely``,
    go on counting as ten texts.

    The labels are the first guess, so that these weights hold from the first
    round on. Otherwise the many words of one language, all silent on texts in
    another, would outvote the label and the few words known there.
    """
    votes = votes.astype(float)
    missed, false = LABEL_ERRORS
    told = np.where(label, np.log((1 - missed) / false), np.log(missed / (1 - false)))
    rates, weight, chance = likely, np.ones(votes.shape[1]), np.where(label, 1 - false, missed)
    for done in range(rounds):
        share = np.column_stack([1 - chance, chance])
        prior = (chance.sum() + 1) / (len(chance) + 10)
        rates = np.clip((votes.T @ share + 10 * likely) / (share.sum(axis=0) + 10), 1e-4, 1 - 1e-4)
        if done % 10 == 0:
            # Residual correlation inside the classes, which their difference doesn't explain.
            together = np.zeros((len(weight), len(weight)))
            for y in (0, 1):
                rest = (votes - rates[:, y]) * np.sqrt(share[:, y:y + 1])
                together += rest.T @ rest
            spread = np.sqrt(np.diag(together)) + 1e-9
            alike = np.maximum(together / np.outer(spread, spread), 0)
            np.fill_diagonal(alike, 1)
            weight = 1 / np.where(alike > 0.1, alike, 0).sum(axis=1)
        fired, silent = np.log(rates[:, 1] / rates[:, 0]), np.log((1 - rates[:, 1]) / (1 - rates[:, 0]))
        odds = np.log(prior / (1 - prior)) + told + votes @ (weight * (fired - silent)) + (weight * silent).sum()
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance, rates, weight


def _telling(at: np.ndarray, row: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Which features have clearly more toxic texts than the average, and the
    listed words. Counted in parts, which bounds the memory for temporary arrays."""
    usual = (chance.sum() + 1) / (len(chance) + 10)
    seen, bad = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for a in range(0, len(at), 1 << 20):
        part = at[a:a + (1 << 20)]
        seen += np.bincount(part, minlength=DIMENSIONS)
        bad += np.bincount(part, chance[row[a:a + (1 << 20)]], DIMENSIONS)
    clear = (seen >= 4) & (bad - usual * seen > 2.5 * np.sqrt(seen * usual * (1 - usual)))
    clear[LISTED] = True
    return clear


def typical_stems(at: np.ndarray, row: np.ndarray, toxic: np.ndarray, most: int = 40, least_texts: int = 4) -> list[int]:
    """Features that nearly only toxic texts have, each adding texts to those before it."""
    at, row = np.divmod(np.unique(at.astype(np.int64) * len(toxic) + row), len(toxic))
    bad, good = np.bincount(at[toxic[row]], minlength=DIMENSIONS), np.bincount(at[~toxic[row]], minlength=DIMENSIONS)
    candidates = np.flatnonzero((bad >= least_texts) & (bad > 9 * good))
    # Distinct pairs are sorted by feature, so the texts of each stand together.
    starts = np.searchsorted(at, candidates)
    texts = {int(c): row[s:s + bad[c] + good[c]] for c, s in zip(candidates, starts)}
    open_, chosen = toxic.copy(), []
    while texts and len(chosen) < most:
        gain = {c: int(open_[t].sum()) for c, t in texts.items()}
        best = max(gain, key=lambda c: (gain[c], -c))
        if gain[best] < 2:
            break
        chosen.append(best)
        open_[texts.pop(best)] = False
        texts = {c: t for c, t in texts.items() if gain[c] > 1}
    return chosen


def _linear(at: np.ndarray, row: np.ndarray, chance: np.ndarray, rounds: int = 400) -> tuple[dict[int, float], float]:
    """Logistic regression on soft labels: weights by feature, and the constant.

    Only telling features take part. Written abusive words start from, and are drawn to, a weight of
    their own, so they count even where no training text has them.
    """
    n = max(len(chance), 1)
    clear = _telling(at, row, chance)
    columns = np.flatnonzero(clear)
    place = np.full(DIMENSIONS, -1)
    place[columns] = np.arange(len(columns))
    used = clear[at]
    x, r = place[at[used]], row[used]
    start = np.where(np.isin(columns, LISTED), 3.0, 0.0)
    weights, constant = start.copy(), float(np.log((chance.sum() + 1) / (n + 9 - chance.sum())))
    power, constant_power = np.full(len(columns), 1e-10), 1e-10
    for done in range(rounds):
        pace = 0.3 * (1 - done / rounds)
        wrong = 1 / (1 + np.exp(-np.clip(np.bincount(r, weights[x], len(chance)) + constant, -30, 30))) - chance
        slope = np.bincount(x, wrong[r], len(columns)) / n + 1e-5 * (weights - start)
        power, constant_power = 0.95 * power + 0.05 * slope**2, 0.95 * constant_power + 0.05 * (wrong.sum() / n) ** 2
        weights -= pace * slope / (np.sqrt(power) + 1e-5)
        constant -= pace * wrong.sum() / n / (np.sqrt(constant_power) + 1e-5)
    return dict(zip(columns.tolist(), weights.tolist())), constant


def label_chances(at: np.ndarray, row: np.ndarray, pattern: np.ndarray, pattern_row: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Posterior label of each training text from all voters."""
    voters = [{zlib.crc32(w.encode()) % DIMENSIONS for w in words.split()} for words in LEXICONS.values()]
    voters += [{s} for s in typical_stems(at, row, label)]
    votes = np.zeros((len(label), len(voters) + len(PATTERNS)), bool)
    for k, stems in enumerate(voters):
        votes[row[np.isin(at, list(stems))], k] = True
    votes[pattern_row, len(voters) + pattern] = True
    likely = np.array([[0.01, 0.1]] * len(voters) + [[0.02, 0.05]] * len(PATTERNS))
    return posterior(votes, label, likely)[0]


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> tuple[dict[int, float], float]:
    """Weights and constant of the classifier, from at most ``training_texts``
    labelled rows. Rows without a text or label are left out."""

    @F.pandas_udf("stems array<int>, patterns array<int>")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        memory: dict = {}
        return pd.DataFrame([_evidence(t, memory) for t in texts], columns=["stems", "patterns"])

    known = labelled.filter(F.col(f"`{text_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull())
    sample = known.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("int").alias("label"))
    rows = sample.orderBy(F.xxhash64("id"), "id").limit(training_texts).select("label", evidence("text").alias("e")).select("label", "e.*").toArrow().combine_chunks()
    n, label = rows.num_rows, rows["label"].to_numpy() == 1

    def flat(column: str) -> tuple[np.ndarray, np.ndarray]:
        """All entries of a column of lists, and the row of each."""
        lists = rows[column].combine_chunks()
        return lists.flatten().to_numpy(), np.repeat(np.arange(n, dtype=np.int32), lists.value_lengths().to_numpy())

    (at, row), (pattern, pattern_row) = flat("stems"), flat("patterns")
    telling = _telling(at, row, label.astype(float))[at]
    at, row = at[telling], row[telling]
    return _linear(at, row, label_chances(at, row, pattern, pattern_row, label))


def toxicity(model: tuple[dict[int, float], float], text: Column) -> Column:
    """Chance from 0 to 1 that a text is toxic. Null, empty and wordless texts get
    the chance of a text without any telling word."""
    weights, constant = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        memory: dict[str, float] = {}

        def of(text: str | None) -> float:
            if len(memory) > REMEMBERED:
                memory.clear()
            total = constant
            for w in set((text or "").split()):
                known = memory.get(w)
                if known is None:
                    known = memory[w] = sum(weights.get(h, 0.0) for h in _hashes(w))
                total += known
            return total

        return 1 / (1 + np.exp(-np.clip(pd.Series([of(t) for t in texts], dtype=float), -30, 30)))

    return score(text)


def toxicity_job(spark: SparkSession, tables_dir: str, least: float = 0.7) -> DataFrame:
    """Toxicity of every document. A third of the ids, by checksum, is held out:
    their labels are never read, so they can measure the scores."""
    docs, labels = load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = labels.filter(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    model = fit_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= least).cast("int"))
