"""Winners of overlapping intervals, against a plain day-by-day choice. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kestrel.operators.core import winning_spans

DAY0 = dt.date(2025, 1, 1)


def test_spans_equal_the_choice_of_each_day(spark):
    rng = random.Random(5)
    rows = []
    for user in range(60):
        length = 5 if user % 2 else None  # equal lengths never nest, free ones do
        for _ in range(rng.randrange(1, 12)):
            start = rng.randrange(-10, 40)
            rows.append((user, len(rows), DAY0 + dt.timedelta(start), DAY0 + dt.timedelta(start + (length or rng.randrange(-2, 25)))))
    rows += [(60, len(rows), None, DAY0), (60, len(rows) + 1, DAY0, None)]
    df = spark.createDataFrame(rows, "u int, n int, a date, b date")
    got = winning_spans(df, "u", F.col("a"), F.col("b"), "2025-01-01", "2025-01-31", [F.col("a").desc(), F.col("n").desc()]).collect()

    want = {}
    for u, n, a, b in sorted((r for r in rows if r[2] and r[3]), key=lambda r: (r[2], r[1])):
        for d in range(31):
            if a <= DAY0 + dt.timedelta(d) <= b:
                want[u, d] = n
    days = [((r.u, (r.lo - DAY0).days + i), r.n) for r in got for i in range((r.hi - r.lo).days + 1)]
    assert len(days) == len(want) and dict(days) == want
    # Where nothing nests, each row gives at most one span.
    plain = [r.n for r in got if r.u % 2]
    assert len(plain) == len(set(plain))
