import os

from pyspark.sql import functions as F

from kestrel.operators.tables import read_table
from kestrel.sources.event_archive import load_event_archive


def test_loads_replace_their_own_days_only(spark, tmp_path):
    landing, archive, rejects = (str(tmp_path / n) for n in ("landing", "archive", "rejects"))

    def land(day, name, rows, columns):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{landing}/day={day}/{name}")

    land("20251201", "a", [("20251201", 5, "open", "u1")] * 2, "event_date string, event_timestamp long, event_name string, user_id string")
    land("20251201", "b", [("x", "play", 6, "20251201")], "new_column string, event_name string, event_timestamp long, event_date string")
    land("20251202", "a", [("20251202", 7, "open")], "event_date string, event_timestamp long, event_name string")
    land("unknown", "a", [("2025-12-01", 8, "open"), (None, 9, "open"), ("20251341", 9, "open")], "event_date string, event_timestamp long, event_name string")
    content = lambda df: sorted((str(r["event_day"]), r["event_timestamp"], r["event_name"], r["user_id"]) for r in df.collect())
    both = [("2025-12-01", 5, "open", "u1"), ("2025-12-01", 5, "open", "u1"), ("2025-12-01", 6, "play", None), ("2025-12-02", 7, "open", None)]
    first = load_event_archive(spark, landing, archive, rejects)
    assert content(first) == both and "new_column" not in first.columns
    assert read_table(spark, rejects).count() == 3
    files = lambda day: sorted(os.listdir(f"{archive}/event_day={day}"))
    kept = files("2025-12-01")
    assert content(load_event_archive(spark, landing, archive, rejects, "2025-12-02", "2025-12-02")) == both
    assert files("2025-12-01") == kept and read_table(spark, rejects).count() == 3
    # The next landing has no files for the second day.
    landing = str(tmp_path / "later")
    land("20251203", "a", [("20251203", 1, "open")], "event_date string, event_timestamp long, event_name string")
    for _ in range(2):
        found = load_event_archive(spark, landing, archive, rejects, "2025-12-02", "2025-12-03")
        assert content(found) == [*both[:3], ("2025-12-03", 1, "open", None)]
    assert files("2025-12-01") == kept and found.filter(F.col("event_day") == "2025-12-02").isEmpty()
