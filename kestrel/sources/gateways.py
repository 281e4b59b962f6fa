"""Payment gateway payloads as landed: settlement XML, virtual POS replies
and carrier billing pages, normalised into typed ledgers.

Every payload file is one API reply (a bounded page), so files are read
whole, one row per file, and unpacked with Spark's XML and JSON functions.
Lenient parsing matches the gateways' formats: amounts such as ``1.234,56``
or ``12,5``, day-first times, ``yyyyMMdd`` value dates; a value that does
not parse becomes null instead of failing the load, and an empty reply
gives no rows. The original record is kept as JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_IN_NAME = r"([0-9]{4}-?[0-9]{2}-?[0-9]{2})[^/]*$"

# Settlement detail fields of the second acquirer's reconciliation service,
# as named in its replies.
SETTLEMENT_FIELDS = (
    "PROVIZYON_NO", "SIPARIS_NO", "ISLEM_TARIHI", "VALOR_TARIHI", "GUNSONU_TARIHI", "TRANSACTION_TIPI",
    "PROVIZYON_TUTARI", "KOMISYON_TUTARI", "KOMISYON_ORANI", "NET_TUTAR", "TAKSIT_SIRASI", "TAKSIT_SAYISI",
    "KART_NO", "ANA_KART_TIPI", "ALT_KART_TIPI",
)
SETTLEMENT_ROW_TAG = "DT_Mutabakat_Detay"


def _blank_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", None).otherwise(t)


def dotted_decimal_comma(c: Column) -> Column:
    """``1.234,56`` -> 1234.56; null when it does not parse."""
    return F.regexp_replace(F.regexp_replace(F.trim(c), r"\.", ""), ",", ".").try_cast("double")


def decimal_comma(c: Column) -> Column:
    """``12,5`` -> 12.5; null when it does not parse."""
    return F.regexp_replace(F.trim(c), ",", ".").try_cast("double")


def day_first_ts(c: Column) -> Column:
    t = _blank_null(c)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("dd.MM.yyyy HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("dd.MM.yyyy")),
        F.try_to_timestamp(t, F.lit("dd/MM/yyyy")),
    )


def _file_day(path: Column) -> Column:
    d = F.regexp_replace(F.regexp_extract(path, DAY_IN_NAME, 1), "-", "")
    return F.try_to_date(d, "yyyyMMdd")


def read_settlement_xml(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Settlement detail nodes of SOAP replies to gross, commission and net
    rows in TRY; the source date comes from the file name."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in SETTLEMENT_FIELDS])
    raw = (
        spark.read.format("xml").option("rowTag", SETTLEMENT_ROW_TAG).option("ignoreNamespace", True)
        .schema(schema).load(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    c = F.col
    return raw.select(
        _blank_null(c("PROVIZYON_NO")).alias("transaction_id"),
        _blank_null(c("SIPARIS_NO")).alias("order_id"),
        day_first_ts(c("ISLEM_TARIHI")).alias("transaction_ts"),
        F.coalesce(day_first_ts(c("VALOR_TARIHI")).cast("date"), F.try_to_date(_blank_null(c("VALOR_TARIHI")))).alias("settlement_date"),
        day_first_ts(c("GUNSONU_TARIHI")).alias("batch_close_ts"),
        _blank_null(c("TRANSACTION_TIPI")).alias("transaction_type"),
        F.lit("TRY").alias("currency"),
        dotted_decimal_comma(c("PROVIZYON_TUTARI")).alias("gross_amount"),
        dotted_decimal_comma(c("KOMISYON_TUTARI")).alias("commission_amount"),
        dotted_decimal_comma(c("KOMISYON_ORANI")).alias("commission_rate"),
        dotted_decimal_comma(c("NET_TUTAR")).alias("net_amount"),
        _blank_null(c("TAKSIT_SIRASI")).alias("installment_index"),
        _blank_null(c("TAKSIT_SAYISI")).alias("installment_count"),
        _blank_null(c("KART_NO")).alias("card_masked"),
        _file_day(c("_file")).alias("source_date"),
        F.to_json(F.struct(*[c(f) for f in SETTLEMENT_FIELDS])).alias("raw_json"),
    )


def _whole_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths, wholetext=True).select("value", F.col("_metadata.file_path").alias("file_path"))


RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def _records_at(text: Column, path: str) -> Column:
    """The array of records at a JSON path, or null when absent or not an array."""
    return F.from_json(F.get_json_object(text, path), RECORDS)


def read_virtual_pos_replies(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Virtual POS transaction-list replies to a typed ledger.

    ``result`` is an object or JSON inside a string, holding ``LIST`` or
    ``RESPONSE_DATA``; otherwise a top-level list under one of the usual
    keys is used.
    """
    files = _whole_files(spark, paths)
    result = F.get_json_object("value", "$.result")
    recs = F.coalesce(
        _records_at(result, "$.LIST"), _records_at(result, "$.RESPONSE_DATA"),
        *[_records_at(F.col("value"), f"$.{k}") for k in
          ("LIST", "list", "data", "Data", "transactions", "Transactions", "paymentList", "PaymentList")],
    )
    rows = files.select("file_path", F.explode(recs).alias("t"))
    t = F.col("t")

    def s(k):
        return _blank_null(t[k])

    trx = day_first_ts(t["TRX_DATE"])
    valor = F.try_to_date(s("VALOR_DATE"), "yyyyMMdd")
    return rows.select(
        s("OID").alias("transaction_id"),
        s("REFERENCE_CODE").alias("reference_code"),
        s("CLIENT_REFERENCE_CODE").alias("client_reference_code"),
        s("AUTH_CODE").alias("auth_code"),
        trx.alias("transaction_ts"),
        valor.alias("valor_date"),
        s("TRANSACTION_TYPE").alias("transaction_type"),
        s("STATUS").alias("status"),
        s("DESCRIPTION").alias("description"),
        decimal_comma(t["TRANSACTION_AMOUNT"]).alias("transaction_amount"),
        decimal_comma(t["AUTHORIZATION_AMOUNT"]).alias("authorization_amount"),
        decimal_comma(t["COMMISION"]).alias("commission_amount"),
        decimal_comma(t["MERCHANT_COMMISSION_AMOUNT"]).alias("merchant_commission_amount"),
        F.lit("TRY").alias("currency"),
        s("CARD_NUMBER").alias("card_number_masked"),
        s("CARD_HOLDER_NAME").alias("card_holder_name"),
        s("CARD_BANK_CODE").alias("card_bank_code"),
        s("CARD_BANK_NAME").alias("card_bank_name"),
        s("POS_TYPE").alias("pos_type"),
        s("TERMINAL_NAME").alias("terminal_name"),
        s("IS_3D").try_cast("boolean").alias("is_3d"),
        s("INSTALLMENT_COUNT").alias("installment_count"),
        s("USER_EMAIL").alias("user_email"),
        s("MERCHANT_CUSTOMER_NO").alias("merchant_customer_no"),
        s("BANK_RESULT").alias("bank_result"),
        F.coalesce(trx.cast("date"), valor).alias("source_date"),
        F.to_json(t).alias("raw_json"),
    )


CARRIER_ENVELOPE_KEYS = ("transactions", "transactionList", "data", "items", "results")
CARRIER_NESTED_KEYS = ("transactions", "items", "results")


def read_carrier_pages(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Carrier billing pages to an 18-column ledger.

    Records sit under one of five envelope keys, or under ``data`` one level
    down. Ids, dates and amounts take the first present alias; currency
    defaults to TRY; the source date is the modified date, else the
    transaction date, else the page's period start (from the file name).
    """
    files = _whole_files(spark, paths)
    recs = F.coalesce(
        *[_records_at(F.col("value"), f"$.{k}") for k in CARRIER_ENVELOPE_KEYS],
        *[_records_at(F.col("value"), f"$.data.{k}") for k in CARRIER_NESTED_KEYS],
    )
    rows = files.select("file_path", F.explode(recs).alias("t"))
    t = F.col("t")

    def first(*keys):
        return F.coalesce(*[_blank_null(t[k]) for k in keys])

    tx_date = first("transactionDate", "createDate", "createdDate")
    mod_date = first("modifiedDate", "updateDate", "updatedDate")
    return rows.select(
        first("id", "transactionId").alias("transaction_id"),
        first("service", "serviceId").alias("service_id"),
        first("merchant", "merchantId").alias("merchant_id"),
        F.try_to_timestamp(tx_date).alias("transaction_ts"),
        F.try_to_timestamp(mod_date).alias("modified_ts"),
        first("amount", "price").try_cast("double").alias("amount"),
        F.coalesce(F.upper(first("currency")), F.lit("TRY")).alias("currency"),
        first("status").try_cast("int").alias("status"),
        first("statusText", "statusDescription").alias("status_text"),
        first("error").alias("error"),
        first("errorDetail").alias("error_detail"),
        first("operator").alias("operator"),
        first("msisdn").alias("msisdn"),
        first("referenceCode").alias("reference_code"),
        first("subscriptionId", "subscription").alias("subscription_id"),
        F.coalesce(
            F.to_date(F.try_to_timestamp(mod_date)), F.to_date(F.try_to_timestamp(tx_date)), _file_day(F.col("file_path"))
        ).alias("source_date"),
        F.col("file_path").alias("source_file"),
        F.to_json(t).alias("raw_json"),
    )
