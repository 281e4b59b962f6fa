"""Exchange-rate bulletins in XML: one file per bulletin day.

The root element carries the bulletin date (``MM/dd/yyyy``) as attribute
``Date`` and holds one ``Currency`` element per currency with attribute
``CurrencyCode`` and the unit and rates as children. Files are read whole
with their path and parsed with a declared schema (no inference); a file
that does not parse yields no rates and one reject row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENCY = T.StructType(
    [
        T.StructField("_CurrencyCode", T.StringType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("ForexBuying", T.StringType()),
        T.StructField("ForexSelling", T.StringType()),
        T.StructField("BanknoteBuying", T.StringType()),
        T.StructField("BanknoteSelling", T.StringType()),
    ]
)
BULLETIN = T.StructType([T.StructField("_Date", T.StringType()), T.StructField("Currency", T.ArrayType(CURRENCY))])

RATE_COLUMNS = ["rate_date", "currency_code", "unit", "forex_buying", "forex_selling", "banknote_buying", "banknote_selling"]


def scan_fx_bulletins(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rates (one row per Currency element) and rejected files."""
    files = (
        spark.read.option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", True)
        .text(paths, wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("file_path"))
    )
    parsed = files.select("file_path", F.from_xml("value", BULLETIN, {"mode": "PERMISSIVE"}).alias("b")).withColumn(
        "rate_date", F.try_to_date(F.col("b._Date"), "MM/dd/yyyy")
    )
    ok = parsed["b"].isNotNull() & parsed["rate_date"].isNotNull() & parsed["b.Currency"].isNotNull()
    rejects = parsed.filter(~F.coalesce(ok, F.lit(False))).select("file_path", F.lit("malformed bulletin").alias("reason"))

    def num(c):
        return F.nullif(F.trim(c), F.lit("")).try_cast("double")

    rates = (
        parsed.filter(ok)
        .select("rate_date", F.explode("b.Currency").alias("c"))
        .select(
            "rate_date",
            F.col("c._CurrencyCode").alias("currency_code"),
            F.nullif(F.trim("c.Unit"), F.lit("")).try_cast("long").alias("unit"),
            num(F.col("c.ForexBuying")).alias("forex_buying"),
            num(F.col("c.ForexSelling")).alias("forex_selling"),
            num(F.col("c.BanknoteBuying")).alias("banknote_buying"),
            num(F.col("c.BanknoteSelling")).alias("banknote_selling"),
        )
    )
    return rates, rejects


def reload_rate_range(spark: SparkSession, table_root: str, rates: DataFrame, start: str, end: str) -> str:
    """Replace the bulletin days ``[start, end]`` in the rate table."""
    from kestrel.operators.tables import commit, read_table

    cur = read_table(spark, table_root, rates.schema)
    in_range = F.col("rate_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    kept = cur.filter(~in_range)
    return commit(kept.unionByName(rates.filter(in_range).select(*cur.columns)), table_root)


def load_fx_bulletins(spark: SparkSession, paths: list[str], root: str, start: str, end: str) -> DataFrame:
    """Load the bulletin days ``[start, end]`` and return all rates.

    Below ``root`` lie the tables ``rates`` and ``rejects``. The latter reports the
    files of this load that could not be read, and is empty if all were fine.
    """
    from kestrel.operators.tables import commit, read_table

    rates, rejects = scan_fx_bulletins(spark, paths)
    reload_rate_range(spark, f"{root}/rates", rates, start, end)
    commit(rejects, f"{root}/rejects")
    return read_table(spark, f"{root}/rates")
