"""Back-office documents flattened into dimension tables: promotions and
localised dimensions (artists, directors, genres).

Documents arrive as JSON text, one document per row. They are parsed with
a declared schema, so absent fields are null and receive the table's
defaults; list fields are kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROMOTION_DOC = T.StructType(
    [
        T.StructField("promotionId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("isActive", T.BooleanType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("paymentOptions", T.ArrayType(T.StringType())),
        T.StructField("campaignStartDate", T.StringType()),
        T.StructField("campaignEndDate", T.StringType()),
        T.StructField("codeCount", T.LongType()),
        T.StructField("maxUsageCount", T.LongType()),
        T.StructField("usageCount", T.LongType()),
        T.StructField("createdBy", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("benefits", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("generatedCodeCount", T.LongType()),
        T.StructField("promotionCompany", T.StringType()),
        T.StructField("promotionDescription", T.StringType()),
        T.StructField("assignedTo", T.ArrayType(T.StringType())),
    ]
)
PROMOTION_LISTS = ("countries", "paymentOptions", "benefits", "assignedTo")
PROMOTION_COUNTS = ("codeCount", "maxUsageCount", "usageCount", "generatedCodeCount")


def flatten_promotions(docs: DataFrame, doc_col: str = "doc", active_only: bool = True) -> DataFrame:
    """Promotion documents to the 18-column promotion table.

    Text defaults to ``''`` (names trimmed), flags to false, counts to 0;
    the four list fields become JSON text (``[]`` when absent). Only active
    promotions are kept unless ``active_only`` is false.
    """
    p = F.from_json(F.col(doc_col), PROMOTION_DOC).alias("p")
    rows = docs.select(p)
    cols: list[Column] = []
    for f in PROMOTION_DOC.fields:
        c = F.col(f"p.{f.name}")
        if f.name in PROMOTION_LISTS:
            v = F.coalesce(F.to_json(c), F.lit("[]"))
        elif f.name in PROMOTION_COUNTS:
            v = F.coalesce(c, F.lit(0).cast("long"))
        elif f.name == "isActive":
            v = F.coalesce(c, F.lit(False))
        elif f.name == "name":
            v = F.coalesce(F.trim(c), F.lit(""))
        else:
            v = F.coalesce(c, F.lit(""))
        cols.append(v.alias(f.name))
    out = rows.select(*cols).filter(F.col("promotionId") != "")
    return out.filter(F.col("isActive")) if active_only else out


LOCALIZED_DOC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("text", T.MapType(T.StringType(), T.StringType())),
        T.StructField("createdAt", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
    ]
)


def _trim_blank(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", None).otherwise(t)


def flatten_localized_dimension(docs: DataFrame, kind: str, doc_col: str = "doc") -> DataFrame:
    """Artist, director or genre documents to ``<kind>_id``, name and the
    trimmed Turkish and English texts, one row per id (latest update wins)."""
    id_field = f"{kind}Id"
    schema = T.StructType([T.StructField(id_field, T.StringType())] + LOCALIZED_DOC.fields[1:])
    d = docs.select(F.from_json(F.col(doc_col), schema).alias("d"))
    rows = d.select(
        _trim_blank(F.col(f"d.{id_field}")).alias(f"{kind}_id"),
        _trim_blank(F.col("d.name")).alias("name"),
        _trim_blank(F.col("d.text").getItem("tr-tr")).alias("text_tr"),
        _trim_blank(F.col("d.text").getItem("en-us")).alias("text_en"),
        F.try_to_timestamp(F.col("d.createdAt")).alias("created_at"),
        F.try_to_timestamp(F.col("d.updatedAt")).alias("updated_at"),
    ).filter(F.col(f"{kind}_id").isNotNull())
    latest = rows.groupBy(f"{kind}_id").agg(
        F.max(F.struct(F.col("updated_at"), F.col("name"), F.col("text_tr"), F.col("text_en"), F.col("created_at"))).alias("l")
    )
    return latest.select(f"{kind}_id", "l.name", "l.text_tr", "l.text_en", "l.created_at", "l.updated_at")
