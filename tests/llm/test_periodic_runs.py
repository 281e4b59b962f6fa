import random
import time

from pyspark.sql import functions as F

from kestrel.llm import periodic_runs as periods


def every_run(words, repeats, least_words):
    """All runs, by trying each period at each place."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length, part = i - start + p, words[start:i + p]
                shorter = any(part[q:] == part[:-q] for q in range(1, p))
                if length >= max(least_words, repeats * p) and not shorter:
                    found.append([start, length, p])
                start = None
    return sorted(found)


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            at, p = rng.randrange(len(words)), rng.randrange(1, 9)
            words[at:] = [words[min(at + i % p, len(words) - 1)] for i in range(len(words) - at)]
        repeats, least = rng.choice([(4, 6), (2, 2), (3, 7)])
        assert periods.runs_of_words(words, repeats, least).tolist() == every_run(words, repeats, least)


def test_long_loops_take_linear_time():
    began = time.process_time()
    assert periods.runs_of_words([i % 7000 for i in range(200_000)]).tolist() == [[0, 200_000, 7000]]
    assert periods.runs_of_words(["a"] * 200_000).tolist() == [[0, 200_000, 1]]
    assert time.process_time() - began < 60


def test_report_of_odd_rows(odd_docs):
    found = periods.run_report(odd_docs)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    by_id = {r["doc_id"]: r for r in rows}
    for i in (1, 2, 3):
        assert (by_id[i]["n_runs"], by_id[i]["start"], by_id[i]["runs_sha256"], by_id[i]["collapsed_sha256"]) == (0, None, empty, empty)
    assert (by_id[6]["n_runs"], by_id[6]["start"], by_id[6]["length"], by_id[6]["period"], by_id[6]["exponent_milli"]) == (1, 0, 40_000, 10, 4_000_000)
    assert periods.run_report(odd_docs.limit(0)).count() == 0


def test_collapsed_text_and_strongest_run(docs_of):
    docs = docs_of([(1, "so on and on and on and on and\ton it goes ha ha ha ha ha ha ha"), (2, "plain words  stay")])
    found = periods.with_periodic_runs(docs).withColumn("top", periods.strongest(F.col("periodic.runs")))
    one, two = found.orderBy("doc_id").collect()
    assert one["periodic"]["collapsed"] == "so on and it goes ha"
    assert [tuple(r) for r in one["periodic"]["runs"]] == [(1, 9, 2), (12, 7, 1)]
    assert tuple(one["top"]) == (12, 7, 1)
    assert (two["periodic"]["collapsed"], two["top"]) == ("plain words stay", None)
    assert set(docs.columns) <= set(found.columns)
