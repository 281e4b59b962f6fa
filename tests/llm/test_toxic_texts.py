import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import toxic_texts as toxic


def made_up(n, seed):
    """Invented texts in two languages; toxic ones hold an abusive word or an inflected stem that no list knows."""
    rng = random.Random(seed)
    usual = [["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)] for _ in range(2)]
    rows = []
    for i in range(n):
        label = i % 5 == 0
        words = [rng.choice(usual[i % 2]) for _ in range(rng.randrange(20, 300))]
        for _ in range(rng.randrange(1, 4) if label else 0):
            words[rng.randrange(len(words))] = rng.choice(["moron", "worthless"]) if i % 2 else "vrksh" + rng.choice(["o", "ane", "eti", "usm", "ol"])
        rows.append((i, " ".join(words), int(label) if i % 97 else 1 - int(label)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1600, 1)
    model = toxic.fit_toxicity(spark.createDataFrame(rows[:1100], "doc_id long, text string, toxic int"))
    found = spark.createDataFrame(rows[1100:], "doc_id long, text string, toxic int").select("doc_id", toxic.toxicity(model, F.col("text")).alias("score")).collect()
    right = sum((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in found)
    assert right >= 0.97 * len(found)


def test_label_model_shares_votes_of_correlated_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(5000) < 0.2
    fires = lambda missed, false: np.where(truth, rng.random(5000) > missed, rng.random(5000) < false)
    one, two, three = fires(0.3, 0.02), fires(0.4, 0.05), fires(0.5, 0.01)
    wrong = rng.random(5000) < 0.03
    chance, rates, weight = toxic.posterior(np.column_stack([one, one, two, three]), truth ^ wrong, np.array([[0.05, 0.5]] * 4))
    assert ((chance > 0.5) == truth).mean() >= 1 - wrong.mean()
    assert np.allclose(rates, [[0.02, 0.7], [0.02, 0.7], [0.05, 0.6], [0.01, 0.5]], atol=0.06)
    assert weight[:2].max() < 0.6 and weight[2:].min() > 0.9


def test_toxic_texts_in_rarer_languages_stay_toxic():
    rng = np.random.default_rng(1)
    label, language = rng.random(10_000) < 0.1, rng.choice(4, 10_000, p=[0.55, 0.15, 0.15, 0.15])
    # The usual language has many voters, each of the other three a single one that always fires.
    usual = (label & (language == 0))[:, None] & (rng.random((10_000, 11)) < [0.9] * 4 + [0.5] * 7)
    votes = np.column_stack([usual, *(label & (language == k) for k in (1, 2, 3))])
    chance, _, _ = toxic.posterior(votes, label, np.array([[0.01, 0.1]] * votes.shape[1]))
    assert ((chance > 0.5) == label).all()


def test_written_words_count_without_training(odd_docs, docs_of):
    model = toxic.fit_toxicity(odd_docs.withColumn("toxic", F.lit(0)).limit(0))
    found = docs_of([(1, "you are a worthless pathetic moron, you stupid loser"), (2, "a fine day")]).select("doc_id", toxic.toxicity(model, F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert found[0]["s"] > 0.7 > 0.3 > found[1]["s"]
    scores = [r["s"] for r in odd_docs.select(toxic.toxicity(toxic.fit_toxicity(odd_docs.withColumn("toxic", F.lit(0))), F.col("text")).alias("s")).collect()]
    assert len(scores) == 10 and all(0 <= s < 0.7 for s in scores)
    assert odd_docs.limit(0).select(toxic.toxicity(model, F.col("text"))).count() == 0
