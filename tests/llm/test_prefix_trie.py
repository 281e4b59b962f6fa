import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import prefix_trie as tries

TURNS = "conv_id long, turn long, role string, text string, head string, rest int"


def expected(talks):
    """Every prefix of every conversation, looked up in one dictionary."""
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        rows.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix)).encode()).hexdigest(),
        ))
    return rows


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("container", [10_000, 12])
def test_trie_equals_a_dictionary_of_all_prefixes(spark, container):
    # Invented chat turns.
    rng = random.Random(5)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("user", "tell me  more\nplease"), ("assistant", "hello there")]
    talks = {c: [said[min(rng.randrange(7), 4)] for _ in range(rng.randrange(5))] for c in range(-3, 120)}
    talks |= {c: [said[0]] * 3 for c in range(200, 260)}
    talks |= {5000: [said[1]] * 40, 5001: [said[1]] * 39 + [said[0]]}
    rows = [(c, None if t == 0 else t, *turn, "h", 1) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "h", 1)], TURNS)
    found = tries.trie_report(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"), container).select(COLUMNS).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(talks)


def test_odd_conversations(spark):
    # Null and empty roles and texts are the same turn; repeated rows are turns of their own.
    rows = [(1, 0, None, "", "h", 1), (2, None, "", None, "h", 1), (3, 0, "", "", "h", 1), (3, 0, "", "", "h", 1), (4, 0, "user", "word " * 200_000, "h", 1)]
    found = tries.trie_report(spark.createDataFrame(rows, TURNS)).select(COLUMNS).collect()
    assert set(map(tuple, found)) == expected({1: [("", "")], 2: [("", "")], 3: [("", "")] * 2, 4: [("user", "word " * 200_000)]})
    assert tries.trie_report(spark.createDataFrame([], TURNS)).count() == 0
