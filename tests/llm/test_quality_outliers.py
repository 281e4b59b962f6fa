import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kestrel.llm import quality_outliers as q


def counts(text):
    """The same counts word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(docs_of, odd_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) + rng.choice(["\n a\n a", "#|é𝄞", "\x0b\x0c\r"]) for _ in range(150)]
    rows = q.quality_verdicts(odd_docs.unionByName(docs_of(list(enumerate(texts, 100))))).collect()
    text_of = {100 + i: t for i, t in enumerate(texts)} | {1: None, 2: "", 4: "word"}
    assert len(rows) == 160
    for r in rows:
        if r["doc_id"] in text_of:
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(text_of[r["doc_id"]])
            assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_rejects_outliers_and_keeps_the_bulk(docs_of):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("etaoins") for _ in range(rng.randrange(2, 9)))
    good = [(i, " ".join(word() for _ in range(rng.randrange(30, 300)))) for i in range(400)]
    junk = [(1000 + i, " ".join(word() + "###" for _ in range(100))) for i in range(80)]
    docs = docs_of(good + junk)
    kept = {r["doc_id"] for r in q.passing_documents(docs).collect()}
    assert kept == {i for i, _ in good}
    assert q.passing_documents(docs).columns == docs.columns


def test_distance_follows_correlation(spark):
    """A point off the common line is far out even if each value alone is usual."""
    rng = random.Random(3)
    line = [(x := rng.gauss(0, 1), x + rng.gauss(0, 0.1)) for _ in range(500)]
    rows = spark.createDataFrame([("en", "s", *p) for p in [*line, (1.5, -1.5), (1.5, 1.5)]], "_lang string, _source string, a double, b double")
    far = {(r["a"], r["b"]): r["distance2"] for r in q.robust_distances(rows, ["a", "b"], floor=0.01).collect()}
    assert far[(1.5, -1.5)] > 100 and far[(1.5, 1.5)] < 15


def test_small_sources_and_languages_are_judged(spark):
    rng = random.Random(5)
    groups = [("en", "large")] * 300 + [("en", "small")] * 50 + [("fi", "few")] * 5
    rows = [(*g, rng.gauss(5 if g[1] == "small" else 0, 1)) for g in groups] + [("en", "small", 40.0), ("fi", "few", 60.0)]
    found = q.robust_distances(spark.createDataFrame(rows, "_lang string, _source string, a double"), ["a"]).collect()
    assert len(found) == len(rows) and all(r["distance2"] is not None for r in found)
    assert {r["a"] for r in found if r["distance2"] > 50} == {40.0, 60.0}


def test_empty_table_and_small_groups(docs_of):
    assert q.quality_verdicts(docs_of([]).filter(F.lit(False))).count() == 0
    assert q.passing_documents(docs_of([(1, "a b c d e f g h i j k l m n o p q r s t u v")])).count() == 1
