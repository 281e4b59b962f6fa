import random

import pytest

from kestrel.llm import piece_codec as c


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["", "a", " ", "  x   y ", "\n\t", "🎉ab", "x" * 500, "ab" * 300 + "the" * 100, "日本語 テスト", "    def f():\n        return 1"]
    return odd + ["".join(rng.choice(" aehtino.\n1é") for _ in range(rng.randrange(1, 200))) for _ in range(300)]


@pytest.fixture(scope="module")
def pairs():
    return c.load_model()


@pytest.fixture(scope="module")
def unigram(pairs):
    """The same vocabulary declared as a unigram model, whose ids follow the best path."""
    proto = type(pairs._proto).FromString(pairs.model)
    proto.trainer_spec.model_type = 1
    for p in proto.pieces:
        p.score = max(p.score, -40_000)  # the library adds scores in 32 bits
    return c.PieceModel(proto.SerializeToString())


@pytest.mark.parametrize("kind", ["pairs", "unigram"])
def test_ids_equal_the_library(kind, texts, request):
    model = request.getfixturevalue(kind)
    assert [ids.tolist() for ids in model.encode(texts)] == model._library.encode(texts)


def test_round_trip_in_spark(odd_docs, pairs):
    ids = c.encoded(odd_docs, pairs)
    assert ids.filter("not lossless").count() == 0 and ids.count() == 10
    back = {(r["doc_id"], r["text"]) for r in c.decoded(ids, pairs).collect()}
    assert back == {(r["doc_id"], r["text"] or "") for r in odd_docs.collect()}
    assert c.encoded(odd_docs.limit(0), pairs).count() == 0
