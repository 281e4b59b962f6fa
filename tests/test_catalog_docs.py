"""Promotion and localised dimension documents flattened with defaults."""

from __future__ import annotations

import json

from kestrel.operators.copy import copy_table
from kestrel.operators.tables import read_table
from kestrel.sources import catalog_docs


def test_promotion_defaults_and_lists(spark):
    # Made up for the test: a full document, a sparse one and an inactive one.
    docs = [
        {"promotionId": "p1", "name": "  Spring  ", "type": "DISCOUNT", "isActive": True, "countries": ["TR"],
         "codeCount": 5, "benefits": [{"discountPeriod": "1"}]},
        {"promotionId": "p2", "isActive": True},
        {"promotionId": "p3", "name": "Old", "isActive": False},
    ]
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "doc string")
    rows = {r.promotionId: r for r in catalog_docs.flatten_promotions(df).collect()}
    assert set(rows) == {"p1", "p2"}
    assert len(rows["p1"]) == 18
    assert rows["p1"].name == "Spring" and rows["p1"].countries == '["TR"]' and rows["p1"].codeCount == 5
    assert rows["p2"].name == "" and rows["p2"].assignedTo == "[]" and rows["p2"].usageCount == 0


def test_localized_dimension_trims_and_keeps_latest(spark):
    docs = [
        {"genreId": "g1", "name": "Crime", "text": {"tr-tr": " Suç ", "en-us": "Crime "}, "updatedAt": "2025-01-01T00:00:00Z"},
        {"genreId": "g1", "name": "Crime", "text": {"tr-tr": "Polisiye", "en-us": "Crime"}, "updatedAt": "2025-06-01T00:00:00Z"},
        {"genreId": "g2", "name": "Drama", "text": {"en-us": "Drama"}},
    ]
    df = spark.createDataFrame([(json.dumps(d, ensure_ascii=False),) for d in docs], "doc string")
    rows = {r.genre_id: r for r in catalog_docs.flatten_localized_dimension(df, "genre").collect()}
    assert rows["g1"].text_tr == "Polisiye" and rows["g2"].text_tr is None and rows["g2"].text_en == "Drama"


def test_copy_writes_bounded_files(spark, tmp_path):
    rows = spark.range(1234).toDF("id")
    version = copy_table(rows, str(tmp_path / "copy"), batch_rows=100)
    files = [f for f in (tmp_path / "copy" / version.rsplit("/", 1)[-1]).iterdir() if f.name.endswith(".parquet")]
    assert read_table(spark, str(tmp_path / "copy")).count() == 1234
    counts = [spark.read.parquet(str(f)).count() for f in files]
    assert max(counts) <= 100 and sum(counts) == 1234
