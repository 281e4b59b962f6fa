import random

from kestrel.llm import benchmark_leaks as b


def distance(item, text):
    """Fewest edits of ``item`` against any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, w in enumerate(item, 1):
        row, last = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (w != t)))
    return min(row)


def test_closest_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.choice("abcd") for _ in range(rng.randrange(1, 90))]
        text = [rng.choice("abcd") for _ in range(rng.randrange(0, 90))]
        assert b.closest(item, text)[0] == distance(item, text)


def test_finds_every_quote_within_the_budget(spark, docs_of):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(40)]
    rows, want = [], {}
    for n in range(300):
        k, item = n % 40, list(items[n % 40])
        for _ in range(rng.randrange(0, 12)):
            at, what = rng.randrange(len(item)), rng.randrange(3)
            item[at:at + 1] = [[], [word()], [item[at], word()]][what]
        text = [word() for _ in range(rng.randrange(50))] + item + [word() for _ in range(rng.randrange(50))]
        rows.append((n, "  ".join(text).upper()))
        edits = distance(items[k], text)
        if 5 * edits <= len(items[k]):
            want[n, k] = edits
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (0, " ".join(items[0]))], "item_id long, text string")
    for at_once in (1000, 7):
        found = {(r["doc_id"], r["item_id"]): r["edits"] for r in b.benchmark_leaks(docs_of(rows), benchmark, items_at_once=at_once).collect()}
        assert found == want
    assert {r["doc_id"] for r in b.clean_documents(docs_of(rows), benchmark).collect()} == set(range(300)) - {d for d, _ in want}


def test_ten_words_may_have_two_edits(spark, docs_of):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (2, "a b c d e f g")], "item_id long, text string")
    docs = docs_of([(1, "one two three X five six seven Y nine ten"), (2, "one two X four five Y seven eight Z ten"), (3, "a b c d X f g"), (4, "a b c d e f g")])
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in b.benchmark_leaks(docs, benchmark).collect()) == [(1, 1, 2), (4, 2, 0)]


def test_items_that_share_an_id_or_have_none(spark, docs_of):
    texts = ["one red fox ran over the old stone bridge", "two grey owls sat in the tall dark tree", "six blue fish swam under the small wooden boat"]
    benchmark = spark.createDataFrame([(2**60 + 1, texts[0]), (2**60 + 1, texts[1]), (None, texts[2])], "item_id long, text string")
    docs = docs_of([(i, f"before {t} after") for i, t in enumerate(texts)] + [(None, texts[2]), (9, "nothing of them")]).coalesce(1)
    found = {(r["doc_id"], r["item_id"]) for r in b.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 2**60 + 1), (1, 2**60 + 1), (2, None), (None, None)}
    assert [r["doc_id"] for r in b.clean_documents(docs, benchmark).collect()] == [9]


def test_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "said twice"), (2, "nine ten. one two three four five six seven")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in b.benchmark_leaks(odd_docs, benchmark).collect()) == [(5, 1), (5, 1), (6, 2)]
    clean = b.clean_documents(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() == 7
    assert b.benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0
