"""Personal data by weak supervision.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers. For
what they miss, every token with a digit is a candidate, and several weak
labelers vote on it: its pattern, lists of known beginnings, the words before
it, its make-up. Nobody has labelled the candidates, so expectation-maximisation
estimates from the counts of vote patterns how reliable each labeler is. The
resulting probabilities train a span classifier on shape and context, whose
spans are added as kind ``other``. The exact ones always stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import settled
from kestrel.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int>>"
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|"

# Beginnings of credentials, and words that announce private or harmless values.
CREDENTIAL_STARTS = ("akia", "asia", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk-", "sk_live_", "eyj", "aiza")
PRIVATE_CUES = {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "pin", "ssn", "iban", "account", "passport", "phone", "tel", "mobile", "fax", "born", "login", "user"}
HARMLESS_CUES = {"version", "v", "page", "pages", "chapter", "section", "figure", "table", "vol", "no", "number", "year", "in", "cc", "by-nc", "by-sa", "by", "isbn", "license"}
LABELERS = 4
DIMENSIONS = 1 << 14
# Candidates that train the classifier.
TRAINING_SPANS = 20_000


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the four exact kinds, each leftmost first and
    without overlap in its kind. Every search is linear in the text's length."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _candidates(text: str, exact: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """Tokens with a digit outside the exact spans, and two words before each."""
    at = 0
    for m in CANDIDATE.finditer(text):
        token = m[0].strip(EDGES)
        if not token:
            continue
        start = m.start() + m[0].index(token)
        while at < len(exact) and max(e[2] for e in exact[at:at + 1]) <= start:
            at += 1
        if not any(s < start + len(token) and start < e for s, _, e in exact[max(0, at - 3):at + 4]):
            yield start, start + len(token), text[max(0, m.start() - 40):m.start()].lower().split()[-2:]


def _votes(token: str, before: list[str]) -> str:
    """Each labeler's vote: + private, - harmless, 0 no opinion."""
    name, given, value = token.partition("=")
    value, cues = (value if given and value else token).strip(EDGES), {w.strip(EDGES + "=") for w in [*before, name.lower() if given else ""]}
    mixed = sum(a.isdigit() != b.isdigit() for a, b in pairwise(value))
    pattern = "+" if re.fullmatch(r"[0-9a-fA-F]{16,}|[A-Z0-9]{16,}|[0-9]{3}-[0-9]{2}-[0-9]{4}", value) else "-" if re.fullmatch(r"v?[0-9]{1,4}([.,:/][0-9]{1,4})*[%a-z]{0,2}", value) else "0"
    known = "+" if value.lower().startswith(CREDENTIAL_STARTS) else "-" if len(value) < 6 else "0"
    context = "+" if cues & PRIVATE_CUES else "-" if cues & HARMLESS_CUES else "0"
    make_up = "+" if len(value) >= 12 and mixed >= 3 else "-" if len(value) < 8 or not any(map(str.isdigit, value)) else "0"
    return pattern + known + context + make_up


def _features(token: str, before: list[str]) -> list[int]:
    """Hashed shape, size, make-up and context of a span."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", token)))
    short, kinds = re.sub(r"(.)\1+", r"\1+", shape), "".join(sorted(set(shape)))
    named = [f"long {min(len(token), 40) // 4}", f"kinds {kinds}", f"head {short[:4]}", f"start {token[:4].lower()}", f"mixed {min(len(short), 24) // 3}", f"equals {'=' in token}"]
    return [zlib.crc32(x.encode("utf-8", "replace")) % DIMENSIONS for x in named + [f"before {w.strip(EDGES)}" for w in before]]


def _ballots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(_votes(text[s:e], before), _features(text[s:e], before)) for text in batch["text"] if text for s, e, before in _candidates(text, exact_spans(text))]
        yield pd.DataFrame(rows, columns=["votes", "features"])


def label_probabilities(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a candidate with each vote pattern is private, by
    expectation-maximisation over the labelers' hidden reliabilities."""
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    vote = np.array([[[c == v for v in "+-0"] for c in p] for p in patterns], float)
    # At the start a labeler is right four times out of five when it has an opinion.
    given = np.array([[[0.1, 0.4, 0.5]] * LABELERS, [[0.4, 0.1, 0.5]] * LABELERS])
    prior = np.array([0.5, 0.5])
    for _ in range(rounds):
        odds = np.log(prior) + np.einsum("plv,clv->pc", vote, np.log(given))
        each = np.exp(odds - odds.max(axis=1, keepdims=True))
        each /= each.sum(axis=1, keepdims=True)
        weight = each * n[:, None]
        prior = (weight.sum(axis=0) + 1) / (n.sum() + 2)
        # The assumed start counts as ten candidates, which keeps the classes' meaning when votes are few.
        given = np.einsum("pc,plv->clv", weight, vote) + 10 * np.array([[[0.1, 0.4, 0.5]] * LABELERS, [[0.4, 0.1, 0.5]] * LABELERS])
        given /= given.sum(axis=2, keepdims=True)
    return dict(zip(patterns, each[:, 1].tolist()))


def _classifier(features: list[list[int]], chance: list[float], rounds: int = 300) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant."""
    weights = np.zeros(DIMENSIONS + 1)
    if features:
        at = np.concatenate([[*f, DIMENSIONS] for f in features]).astype(np.int64)
        row = np.repeat(np.arange(len(features)), [len(f) + 1 for f in features])
        power = np.full(DIMENSIONS + 1, 1e-6)
        for _ in range(rounds):
            wrong = 1 / (1 + np.exp(-np.bincount(row, weights[at], len(features)))) - chance
            slope = np.bincount(at, wrong[row], DIMENSIONS + 1) / len(features) + 1e-5 * weights
            power += slope**2
            weights -= 0.3 * slope / np.sqrt(power)
    else:
        weights[-1] = -10
    return weights


def fit_span_classifier(docs: DataFrame, text_col: str = "text", training_spans: int = TRAINING_SPANS) -> np.ndarray:
    """Classifier weights. Reliabilities come from the votes on all candidates;
    the weights from at most ``training_spans`` of them, picked by hash."""
    ballots = settled(docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(_ballots, "votes string, features array<int>"))
    chance = label_probabilities({r[0]: r[1] for r in ballots.groupBy("votes").count().collect()})
    sample = ballots.groupBy("votes", "features").agg(F.count("*").alias("n")).orderBy(F.xxhash64("votes", "features"), "votes", "features").limit(training_spans).collect()
    return _classifier([r["features"] for r in sample], [chance[r["votes"]] for r in sample])


def private_spans(weights: np.ndarray, least: float = 0.9):
    """Column function: all private spans of a text, by start and kind."""

    def of(text: str | None) -> list[tuple[int, int, int]]:
        exact = exact_spans(text or "")
        added = [
            (s, len(KINDS), e) for s, e, before in _candidates(text or "", exact)
            if 1 / (1 + np.exp(-weights[_features(text[s:e], before)].sum() - weights[-1])) >= least
        ]
        return sorted(exact + added)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": s, "kind": k, "end": e} for s, k, e in of(t)], na_action=None)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def mask(text):
            parts, at = [], 0
            for s, k, e in of(text):
                if e > at:
                    parts += [text[at:max(s, at)], f"[{(*KINDS, 'other')[k].upper()}]" if s >= at else ""]
                    at = e
            return text if text is None else "".join([*parts, text[at:]])

        return texts.map(mask, na_action=None)

    return spans, masked


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, (*KINDS, "other")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each private span replaced by its kind in brackets. Null
    texts stay null; other columns are unchanged."""
    _, masked = private_spans(fit_span_classifier(docs, text_col))
    return docs.withColumn(text_col, masked(F.col(f"`{text_col}`")))


def private_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private spans of every document, with counts of the exact kinds and a
    digest of their places (code points, end exclusive)."""
    docs = load(spark, tables_dir, "documents")
    spans, _ = private_spans(fit_span_classifier(docs))
    found = docs.select("doc_id", spans("text").alias("found"))
    exact = F.filter("found", lambda s: s["kind"] < len(KINDS))
    return found.select(
        "doc_id",
        *[F.size(F.array_remove(F.transform("found", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
    )
