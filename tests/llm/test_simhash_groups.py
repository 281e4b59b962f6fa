import random

import numpy as np
import pytest

from kestrel.llm import simhash_groups as g
from kestrel.llm.components import connected_components


def roots(codes, distance):
    label = list(range(len(codes)))

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                label[max(x, y)] = min(x, y)
    return [find(a) for a in range(len(codes))]


def sample(rng, n):
    """Random codes, and chains and balls of close ones."""
    codes = {rng.getrandbits(64) for _ in range(n)} | {0, 15, 31, (1 << 64) - 1}
    for c in list(codes)[:20]:
        for _ in range(15):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                c ^= 1 << bit
            codes.add(c)
    return sorted(codes)


@pytest.mark.parametrize("node_rows", [20_000, 6])
def test_links_find_every_component(spark, node_rows):
    codes = sample(random.Random(node_rows), 300)
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "code long, id long")
    found = {r["node"]: r["root"] for r in connected_components(g.near_links(table, 4, node_rows)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == roots(codes, 4)


def test_node_search_equals_brute_force():
    codes = sample(random.Random(5), 200)
    label = g.linked(np.array(codes, np.uint64), 4)
    assert [min(i for i in range(len(codes)) if label[i] == x) for x in label] == roots(codes, 4)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100}


def test_odd_rows(odd_docs):
    rows = g.simhash_groups(odd_docs).collect()
    assert len(rows) == 10
    by = {r["doc_id"]: r for r in rows if r["doc_id"] != 5}
    assert [by[i]["code"] for i in (1, 2, 3)] == [0, 0, 0] and {by[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert by[None]["component_id"] is None and by[None]["code"] != 0
    assert {r["component_id"] for r in rows if r["doc_id"] == 5} == {5}
    kept = g.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 1, 4, 5, 6, 7]
    assert g.one_per_group(odd_docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    words = "A few Words make three shingles".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(3)]
    assert g.fingerprint(b"A few\tWords  make three shingles") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert g.fingerprint(b"two words") == xxhash.xxh64_intdigest("two words", 42)
