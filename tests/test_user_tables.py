from pyspark.sql import functions as F

from kestrel.operators.tables import read_table
from kestrel.plans import users
from kestrel.sources.bulletins import load_fx_bulletins


def rows(df):
    return sorted(map(repr, df.collect()))


def saved(docs, folder):
    docs.write.parquet(f"{folder}/user_docs.parquet")
    return str(folder)


def test_dimension_days_can_be_repeated_and_added(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/user_docs.parquet")
    days = [str(r[0]) for r in docs.select(F.to_date("etl_date")).distinct().orderBy(F.to_date("etl_date")).collect() if r[0]]
    missed, last = days[len(days) // 2], days[-1]
    all_days = saved(docs, tmp_path / "all")
    holes = saved(docs.filter(~F.to_date("etl_date").isin([F.lit(d).cast("date") for d in (missed, last)])), tmp_path / "holes")
    want = rows(users.user_dimension_history(docs))
    table = str(tmp_path / "dim")
    without = rows(users.user_dimension_history_job(spark, holes, table=table))
    assert without != want
    assert rows(users.user_dimension_history_job(spark, holes, days[3], table)) == without
    # The last day alone, then everything since the missed day, then that again.
    assert rows(users.user_dimension_history_job(spark, all_days, last, table)) != want
    for _ in range(2):
        assert rows(users.user_dimension_history_job(spark, all_days, missed, table)) == want


def test_older_documents_do_not_replace_newer_profile_checks(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/user_docs.parquet")
    old = saved(docs.filter(F.col("etl_date") < "2025-09-01"), tmp_path / "old")
    table = str(tmp_path / "kids")
    new = rows(users.kids_profile_state_job(spark, sf0001, table))
    assert rows(users.kids_profile_state_job(spark, old, table)) == new
    assert rows(users.kids_profile_state_job(spark, old)) != new


def test_malformed_bulletins_are_reported(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.xml").write_text('<Tarih_Date Date="01/02/2025"><Currency CurrencyCode="USD"><Unit>1</Unit><ForexBuying>35.1</ForexBuying></Currency></Tarih_Date>')
    (landing / "b.xml").write_text("<Tarih_Date Date=")
    found = load_fx_bulletins(spark, [str(landing)], str(tmp_path / "fx"), "2025-01-01", "2025-01-31").collect()
    assert [(r["currency_code"], r["forex_buying"]) for r in found] == [("USD", 35.1)]
    assert [r["file_path"].rsplit("/", 1)[1] for r in read_table(spark, str(tmp_path / "fx" / "rejects")).collect()] == ["b.xml"]
