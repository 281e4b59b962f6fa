import random
import re

import numpy as np

from kestrel.llm import private_spans as p

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    """The same kinds by unoptimised patterns."""

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(x) <= 255 for x in found.split("."))
        if kind == 2:
            twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in twice) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, x in enumerate(PATTERNS) for m in re.finditer(x, text) if valid(k, m[0]))


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "_", ".", "@", "-", " ", "+", "(", "12", "4111111111111111", "1.2", "255", "x.y", "é"]) for _ in range(rng.randrange(25)))
        assert p.exact_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" + "(" * 300_000):
        p.exact_spans(text)
        list(p._candidates(text, []))


def test_votes_reveal_private_patterns():
    chance = p.label_probabilities({"++0+": 60, "0+++": 30, "--0-": 200, "0--0": 80, "+0++": 40})
    assert min(chance[x] for x in ("++0+", "0+++", "+0++")) > 0.9 > 0.1 > max(chance["--0-"], chance["0--0"])
    assert p.label_probabilities({}) == {}


def test_adds_credentials_and_leaves_versions(docs_of):
    rng = random.Random(2)
    # Made-up credentials for this test.
    key = lambda: "".join(rng.choice("0123abcdefabcdef") for _ in range(31)) + "7"
    rows = [(i, f"the password={key()} was set" if i % 3 == 0 else f"see version {i % 9}.{i % 7} of it" if i % 3 == 1 else "nothing here") for i in range(300)]
    docs = docs_of(rows)
    masked = {r["doc_id"]: r["text"] for r in p.masked_documents(docs).collect()}
    assert all(masked[i] == ("the [OTHER] was set" if i % 3 == 0 else t) for i, t in rows)


def test_odd_rows(odd_docs):
    masked = p.masked_documents(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_docs.collect()))
    assert p.masked_documents(odd_docs.limit(0)).count() == 0
    assert np.isfinite(p.fit_span_classifier(odd_docs)).all()
