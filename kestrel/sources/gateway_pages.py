"""Card gateway reply pages loaded into one typed transaction table.

A page is one reply of a report date. Its records stand under
``transactions`` or ``data.transactions``, and name the same field
differently from one interface version to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.tables import read_table, replace_range

# Table columns in order: name, type, and the gateway's field names by
# precedence. Identifiers, type and status are '' when missing, others null.
PAGE_COLUMNS = (
    ("transaction_id", "string", ("transactionId", "paymentTransactionId", "iyziTransactionId")),
    ("payment_tx_id", "string", ("paymentTxId",)),
    ("payment_id", "string", ("paymentId",)),
    ("conversation_id", "string", ("conversationId",)),
    ("basket_id", "string", ("basketId",)),
    ("transaction_date", "string", ("transactionDate", "createdDate")),
    ("report_date", "date", ()),
    ("transaction_type", "string", ("transactionType", "type")),
    ("transaction_status", "string", ("transactionStatus", "paymentStatus", "status")),
    ("payment_phase", "string", ("paymentPhase",)),
    ("after_settlement", "string", ("afterSettlement",)),
    ("price", "double", ("price",)),
    ("paid_price", "double", ("paidPrice",)),
    ("amount", "double", ("paidPrice", "price", "amount", "paymentAmount")),
    ("transaction_currency", "string", ("transactionCurrency",)),
    ("settlement_currency", "string", ("settlementCurrency",)),
    ("currency", "string", ("transactionCurrency", "currency", "currencyCode", "paidCurrency", "settlementCurrency")),
    ("installment", "bigint", ("installment",)),
    ("three_ds", "string", ("threeDS",)),
    ("commission", "double", ("iyzicoCommission",)),
    ("fee", "double", ("iyzicoFee",)),
    ("merchant_payout_amount", "double", ("merchantPayoutAmount",)),
    ("sub_merchant_payout_amount", "double", ("subMerchantPayoutAmount",)),
    ("parity", "double", ("parity",)),
    ("conversion_amount", "double", ("iyzicoConversionAmount",)),
    ("connector_type", "string", ("connectorType", "connector")),
    ("pos_order_id", "string", ("posOrderId",)),
    ("auth_code", "string", ("authCode",)),
    ("host_reference", "string", ("hostReference",)),
)
EMPTY_WHEN_MISSING = (
    "transaction_id", "payment_tx_id", "payment_id", "conversation_id", "basket_id", "transaction_type", "transaction_status",
)


def _field(record: Column, names: tuple[str, ...]) -> Column:
    """The first of ``names`` that holds a value; with one name, its value as it is."""
    values = [record.getItem(n) for n in names]
    if len(values) == 1:
        return values[0]
    return F.coalesce(*[F.when(~v.isin("", "0", "0.0"), v) for v in values])


def page_transactions(pages: DataFrame) -> DataFrame:
    """Typed rows of ``pages`` (``report_date``, ``body`` as JSON text), one per record.

    Repeated records stay. A page that is no JSON object, or holds neither
    list, gives no rows; a number that cannot be read is null.
    """
    listed = F.coalesce(F.get_json_object("body", "$.transactions"), F.get_json_object("body", "$.data.transactions"))
    records = pages.select("report_date", F.explode(F.from_json(listed, "array<string>")).alias("raw_json")).filter(
        F.col("raw_json").startswith("{")
    )
    # Fields are picked by name, so Spark parses each record once and only for these.
    names = sorted({n for _, _, aliases in PAGE_COLUMNS for n in aliases})
    parsed = records.withColumn("record", F.from_json("raw_json", ", ".join(f"`{n}` string" for n in names)))
    columns = []
    for name, kind, aliases in PAGE_COLUMNS:
        if not aliases:
            columns.append(F.col(name))
            continue
        value = _field(F.col("record"), aliases)
        if name in EMPTY_WHEN_MISSING:
            value = F.coalesce(value, F.lit(""))
        elif name == "transaction_date":
            value = F.coalesce(value, F.col("report_date").cast("string"))
        columns.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return parsed.select(*columns, "raw_json", F.current_timestamp().alias("etl_loaded_at"))


def load_pages(spark: SparkSession, table: str, pages: DataFrame) -> DataFrame:
    """Replace the pages' report dates in ``table`` and return the table.

    A report date whose pages hold no records ends up empty. The list of dates
    is bounded by the calendar.
    """
    dates = [r[0] for r in pages.select("report_date").distinct().collect()]
    replace_range(spark, table, page_transactions(pages), "report_date", dates)
    return read_table(spark, table)
