"""User documents: rosters, lookups, profile counts, extracts, type-2 history
and CRM payloads.

Documents are extracted daily, so the same user appears once per extract.
"Latest document" means the newest ``etl_date``, then ``updatedAt``, with a
content digest as the final tie-break so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, local_date
from kestrel.operators.core import latest_per_key
from kestrel.operators.tables import commit, output_table, read_table, replace_where
from kestrel.session import prepare
from kestrel.settings import DEFAULT
from kestrel.sources.tables import Tables

DOC_SCALARS = [
    "userId", "customerId", "email", "fullName", "status", "verificationStatus", "createdAt", "updatedAt",
    "verificationAt", "freeTrialStartDate", "freeTrialEndDate", "birthDate", "gender", "city", "district",
    "address", "countryCode", "preferredCulture", "missingPersonalInfoReminderCount",
]
DOC_NESTED = ["profiles", "agreements", "communicationConsent", "promotionCodes", "subscription", "cardDetails"]


def parse_iso(c: str | Column) -> Column:
    """ISO-8601 text to an instant; unparseable text (or the word null) is null."""
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c)


def doc_digest(df: DataFrame, exclude: tuple[str, ...] = ("etl_date",)) -> Column:
    cols = [c for c in df.columns if c not in exclude]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def latest_docs(docs: DataFrame) -> DataFrame:
    """Newest document per ``userId`` (etl_date, then updatedAt, then digest)."""
    d = docs.filter(F.col("userId").isNotNull()).withColumn("_dg", doc_digest(docs))
    return latest_per_key(
        d, ["userId"], [F.col("etl_date").desc(), F.col("updatedAt").desc(), F.col("_dg").desc()]
    ).drop("_dg")


def dd_mm_yyyy_local(c: Column) -> Column:
    return F.date_format(local_date(parse_iso(c)), "dd/MM/yyyy")


def active_subscriber_roster(docs: DataFrame) -> DataFrame:
    """Non-deleted active subscribers with day-first local dates and a
    Turkish-formatted amount (1.499,00)."""
    d = latest_docs(docs).filter(
        ~F.col("status").eqNullSafe(F.lit("DELETED")) & (F.col("subscription.status") == "ACTIVE")
    )
    amount = F.translate(F.format_number(F.col("subscription.amount") / 100.0, 2), ",.", ".,")
    return d.select(
        F.col("userId").alias("user_id"),
        F.col("fullName").alias("full_name"),
        F.trim("email").alias("email"),
        F.col("subscription.paymentOption").alias("payment_option"),
        dd_mm_yyyy_local(F.col("createdAt")).alias("created_date"),
        dd_mm_yyyy_local(F.col("subscription.validUntil")).alias("valid_until_date"),
        dd_mm_yyyy_local(F.col("updatedAt")).alias("updated_date"),
        F.when(F.col("subscription.amount").isNotNull(), amount).alias("amount_text"),
    )


def payment_instrument_lookup(
    docs: DataFrame, last4: str = "1234", option: str | None = None, start: str = "2024-10-01", end: str = "2026-01-31"
) -> DataFrame:
    """Accounts created in the period whose saved or subscription card ends in ``last4``."""
    d = latest_docs(docs).filter(F.to_date(parse_iso("createdAt")).between(lit_date(start), lit_date(end)))
    if option is not None:
        d = d.filter(F.col("subscription.paymentOption") == option)
    saved = F.coalesce(F.exists(F.col("cardDetails"), lambda c: c["lastFourDigits"] == F.lit(last4)), F.lit(False))
    sub = F.coalesce(F.col("subscription.cardNumber").endswith(F.lit(last4)), F.lit(False))
    return d.filter(saved | sub).select(
        F.col("userId").alias("user_id"),
        "email",
        F.col("createdAt").alias("created_at"),
        F.col("subscription.paymentOption").alias("payment_option"),
        F.when(saved & sub, "both").when(saved, "saved_card").otherwise("subscription_card").alias("matched_on"),
    )


def profile_counts(docs: DataFrame, as_of: str = "2026-01-31") -> DataFrame:
    """Accounts with a plan valid in the last 90 days and their profile counts."""
    d = latest_docs(docs).filter(
        F.col("subscription").isNotNull()
        & ~F.col("subscription.status").eqNullSafe(F.lit("EXPIRED"))
        & (F.to_date(parse_iso("subscription.validUntil")) >= F.date_sub(lit_date(as_of), 90))
    )
    n = F.size(F.array_distinct(F.filter(F.transform(F.coalesce("profiles", F.array()), lambda p: p["id"]), lambda i: i.isNotNull())))
    per = d.select(n.alias("n"))
    return per.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_profiles"),
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1)).cast("double")).alias("mean_profiles"),
        F.count(F.when(F.col("n") == 1, 1)).alias("single_profile_accounts"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("multi_profile_accounts"),
    )


def kids_profile_state(docs: DataFrame) -> DataFrame:
    """Per user: profiles, child profiles and subscription status of the latest document."""
    d = latest_docs(docs)
    profiles = F.coalesce("profiles", F.array())
    kid = F.size(
        F.filter(
            profiles,
            lambda p: (F.upper(F.trim(p["profileType"])) == "KID") | F.coalesce(p["isKidProfile"], F.lit(False)),
        )
    )
    return d.select(
        F.col("userId").alias("user_id"),
        F.col("subscription.status").alias("subscription_status"),
        (kid > 0).alias("has_kid_profile"),
        F.size(profiles).cast("long").alias("total_profiles"),
        kid.cast("long").alias("kid_profile_count"),
        F.col("etl_date").alias("checked_at"),
    )


def upsert_profile_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a newer batch into the state table by user; the latest check wins."""
    return latest_per_key(
        state.unionByName(batch),
        ["user_id"],
        [F.col("checked_at").desc(), F.col("total_profiles").desc(), F.col("kid_profile_count").desc()],
    )


def kids_profile_totals(state: DataFrame) -> DataFrame:
    s = state.filter(F.col("subscription_status").isin("ACTIVE", "CANCELED"))
    return s.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("has_kid_profile"), 1)).alias("accounts_with_kids"),
        F.coalesce(F.sum("kid_profile_count"), F.lit(0)).cast("long").alias("kid_profiles"),
        F.coalesce(F.sum("total_profiles"), F.lit(0)).cast("long").alias("total_profiles"),
    ).withColumn(
        "kids_share", F.try_divide(F.col("accounts_with_kids").cast("double"), F.col("accounts").cast("double"))
    )


def user_extract_daily(docs: DataFrame, day: str = "2026-01-15", run_at: str | None = None) -> DataFrame:
    """Documents updated on the UTC ``day``, deduplicated, stamped ``etl_date = run_at``."""
    import datetime as dt

    if run_at is None:
        run_at = (dt.datetime.fromisoformat(day) + dt.timedelta(days=1, hours=2)).isoformat(sep=" ")
    cols = DOC_SCALARS + DOC_NESTED
    return (
        docs.filter(F.to_date(parse_iso("updatedAt")) == lit_date(day))
        .select(*cols)
        .distinct()
        .withColumn("etl_date", F.to_timestamp(F.lit(run_at)))
    )


def user_dimension_history(docs: DataFrame, open_end: str = DEFAULT.open_end) -> DataFrame:
    """Type-2 history of user documents over all extracts in one pass.

    Per user and extract the newest document is kept; a version opens when it
    differs (null-safely, nested fields included) from the user's previous
    extract, which is always equal to the current version. Each user's
    extracts are at most one per day, so the per-user window is bounded.
    """
    tracked = [c for c in docs.columns if c != "etl_date"]
    d = docs.filter(F.col("userId").isNotNull()).withColumn("_dg", doc_digest(docs))
    per_extract = latest_per_key(d, ["userId", "etl_date"], [F.col("updatedAt").desc(), F.col("_dg").desc()])
    w = Window.partitionBy("userId").orderBy("etl_date")
    doc = F.struct(*tracked)
    changed = per_extract.withColumn("_doc", doc).withColumn("_prev", F.lag("_doc").over(w))
    versions = changed.filter(F.col("_prev").isNull() | ~F.col("_doc").eqNullSafe(F.col("_prev")))
    nxt = F.lead("etl_date").over(w)
    return versions.select(
        *docs.columns,
        F.col("etl_date").alias("effective_start"),
        F.coalesce(nxt, F.to_timestamp(F.lit(open_end))).alias("effective_end"),
        nxt.isNull().alias("is_current"),
    )


def reload_dimension(dim: DataFrame, docs: DataFrame, start: str | None = None) -> DataFrame:
    """The dimension with all extracts from the UTC day ``start`` on read again.

    A version depends on the extracts before it, so versions opened since are
    dropped and those they had closed are open again; the extracts then follow in
    one pass, however many days they are. A daily load names its own day, a
    repeated one changes nothing, and a missed day is added by starting there.
    Without ``start`` all extracts are read.
    """
    if start is None:
        return user_dimension_history(docs)
    since = F.to_timestamp(F.lit(start))
    earlier = dim.filter(F.col("effective_start") < since)
    open_then = earlier.filter(F.col("effective_end") >= since).select(docs.columns)
    followed = user_dimension_history(open_then.unionByName(docs.filter(F.col("etl_date") >= since)))
    return earlier.filter(F.col("effective_end") < since).unionByName(followed)


def scd2_apply(dim: DataFrame, batch: DataFrame, key: str, at_col: str = "etl_date", open_end: str = DEFAULT.open_end) -> DataFrame:
    """One daily step of type-2 history: returns the new dimension.

    Batch rows (one per key) that are new or differ from the key's current
    version close it at the batch instant and open a new version; unchanged
    rows change nothing, so a rerun of the same batch is a no-op.
    """
    tracked = [c for c in batch.columns if c != at_col]
    cur = dim.filter("is_current").select(key, F.struct(*tracked).alias("_cur"))
    staged = (
        batch.join(cur, key, "left")
        .filter(F.col("_cur").isNull() | ~F.struct(*tracked).eqNullSafe(F.col("_cur")))
        .drop("_cur")
    )
    opened = staged.select(
        *batch.columns,
        F.col(at_col).alias("effective_start"),
        F.to_timestamp(F.lit(open_end)).alias("effective_end"),
        F.lit(True).alias("is_current"),
    )
    closing = staged.select(key, F.col(at_col).alias("_close"))
    closed = dim.join(closing, key, "left").select(
        *[c for c in dim.columns if c not in ("effective_end", "is_current")],
        F.when(F.col("is_current") & F.col("_close").isNotNull(), F.col("_close")).otherwise(F.col("effective_end")).alias("effective_end"),
        (F.col("is_current") & F.col("_close").isNull()).alias("is_current"),
    )
    return closed.unionByName(opened)


def crm_custom_attributes(docs: DataFrame) -> DataFrame:
    """Stand-in CRM rows: the latest document's subscription fields per user."""
    d = latest_docs(docs).filter(
        ~((F.col("userId").isNull() | (F.col("userId") == "")) & (F.col("email").isNull() | (F.col("email") == "")))
    )
    valid = F.date_format(parse_iso("subscription.validUntil"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return d.select(
        F.col("userId").alias("uuid"),
        "email",
        F.col("subscription.status").alias("subscription_status"),
        F.col("subscription.paymentOption").alias("payment_option"),
        valid.alias("valid_until"),
        F.col("communicationConsent.isEmailPermitted").alias("email_permitted"),
    )


CRM_CUSTOM_DEFAULT = ("subscription_status", "payment_option", "valid_until", "email_permitted")


def crm_payload_batches(
    attrs: DataFrame, batch_size: int = 500, bucket_rows: int = 5000, custom: tuple[str, ...] = CRM_CUSTOM_DEFAULT
) -> DataFrame:
    """CRM upsert payloads: JSON arrays of at most ``batch_size`` users.

    Users are hashed into buckets of about ``bucket_rows`` (one row per user,
    so buckets are even), numbered inside their bucket, and cut into batches;
    no batch holds more than ``batch_size`` objects and no task more than a
    bucket. Nulls are written as JSON null.
    """
    obj = F.to_json(
        F.struct(
            F.struct(F.col("uuid"), F.col("email")).alias("identifiers"),
            F.struct(
                F.struct(*custom).alias("custom")
            ).alias("attributes"),
        ),
        {"ignoreNullFields": "false"},
    )
    n = attrs.count()
    buckets = max(1, -(-n // bucket_rows))
    b = F.pmod(F.xxhash64("uuid", "email"), F.lit(buckets))
    w = Window.partitionBy("_b").orderBy("uuid", "email")
    rows = attrs.withColumn("_b", b).withColumn("_o", obj).withColumn("_rn", F.row_number().over(w) - 1)
    batch_id = (F.col("_b") * F.lit(1_000_000) + F.floor(F.col("_rn") / batch_size)).cast("long")
    return (
        rows.groupBy(batch_id.alias("batch_id"))
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "_o"))).alias("items"))
        .select(
            "batch_id",
            F.size("items").cast("long").alias("users"),
            F.concat(F.lit("["), F.array_join(F.transform("items", lambda i: i["_o"]), ","), F.lit("]")).alias("payload"),
        )
    )


# ---------------------------------------------------------------- jobs


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Tables(spark, tables_dir).user_docs


def active_subscriber_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_subscriber_roster(_docs(spark, tables_dir))


def payment_instrument_lookup_job(spark: SparkSession, tables_dir: str, last4: str = "1234", option: str | None = None) -> DataFrame:
    return payment_instrument_lookup(_docs(spark, tables_dir), last4, option)


def profile_counts_job(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-31") -> DataFrame:
    return profile_counts(_docs(spark, tables_dir), as_of)


def kids_profile_state_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every user's latest state into the state table and return the table.
    Documents older than a user's last check change nothing."""
    root = output_table(spark, table, "kids-profiles")
    batch = kids_profile_state(_docs(spark, tables_dir))
    commit(upsert_profile_state(read_table(spark, root, batch.schema), batch), root)
    return read_table(spark, root)


def kids_profile_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kids_profile_totals(kids_profile_state(_docs(spark, tables_dir)))


def user_extract_daily_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-15", table: str | None = None) -> DataFrame:
    """Replace the documents updated on ``day`` in the raw extract table."""
    rows = user_extract_daily(_docs(spark, tables_dir), day)
    return replace_where(rows, output_table(spark, table, "user-extract"), F.to_date(parse_iso("updatedAt")) == lit_date(day))


def user_dimension_history_job(spark: SparkSession, tables_dir: str, start: str | None = None, table: str | None = None) -> DataFrame:
    """Bring the dimension table up to date with the extracts from ``start`` on,
    written as a new version, and return it."""
    docs, root = _docs(spark, tables_dir), output_table(spark, table, "user-dimension")
    dim = read_table(spark, root, user_dimension_history(docs).schema)
    commit(reload_dimension(dim, docs, start), root)
    return read_table(spark, root)


def crm_payload_batches_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the batches to the outbox table. They hold every user's current
    attributes, so they take the place of batches not sent yet."""
    batches = crm_payload_batches(crm_custom_attributes(_docs(spark, tables_dir)))
    return replace_where(batches, output_table(spark, table, "crm-outbox"), F.lit(True))


_LATEST_DOCS_SQL = """
WITH ld AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY etl_date DESC, updatedAt DESC) AS rn
  FROM user_docs WHERE userId IS NOT NULL) WHERE rn = 1)
"""

KIDS_PROFILE_STATE_SQL = _LATEST_DOCS_SQL + """
SELECT userId AS user_id, subscription.status AS subscription_status,
       len(list_filter(coalesce(profiles, []), lambda p: upper(trim(p.profileType)) = 'KID' OR coalesce(p.isKidProfile, false))) > 0 AS has_kid_profile,
       CAST(len(coalesce(profiles, [])) AS BIGINT) AS total_profiles,
       CAST(len(list_filter(coalesce(profiles, []), lambda p: upper(trim(p.profileType)) = 'KID' OR coalesce(p.isKidProfile, false))) AS BIGINT) AS kid_profile_count,
       etl_date AS checked_at
FROM ld
"""

KIDS_PROFILE_TOTALS_SQL = "WITH ks AS (" + KIDS_PROFILE_STATE_SQL.replace("WITH ld AS", ", ld AS", 0) + ")" + """
SELECT count(*) AS accounts, count(*) FILTER (WHERE has_kid_profile) AS accounts_with_kids,
       CAST(coalesce(sum(kid_profile_count), 0) AS BIGINT) AS kid_profiles, CAST(coalesce(sum(total_profiles), 0) AS BIGINT) AS total_profiles,
       count(*) FILTER (WHERE has_kid_profile) / nullif(count(*), 0) AS kids_share
FROM ks WHERE subscription_status IN ('ACTIVE', 'CANCELED')
"""

PROFILE_COUNTS_SQL = _LATEST_DOCS_SQL + """
, a AS (SELECT len(list_distinct(list_filter(list_transform(coalesce(profiles, []), lambda p: p.id), lambda i: i IS NOT NULL))) AS n
        FROM ld WHERE subscription IS NOT NULL AND subscription.status IS DISTINCT FROM 'EXPIRED'
          AND CAST(TRY_CAST(subscription.validUntil AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-01-31' - INTERVAL 90 DAY)
SELECT count(*) AS accounts, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_profiles, sum(n) / nullif(count(*), 0) AS mean_profiles,
       count(*) FILTER (WHERE n = 1) AS single_profile_accounts, count(*) FILTER (WHERE n >= 2) AS multi_profile_accounts
FROM a
"""

PAYMENT_INSTRUMENT_LOOKUP_SQL = _LATEST_DOCS_SQL + """
, m AS (SELECT *, coalesce(len(list_filter(cardDetails, lambda c: c.lastFourDigits = '1234')) > 0, false) AS saved,
               coalesce(ends_with(subscription.cardNumber, '1234'), false) AS sub
        FROM ld WHERE CAST(TRY_CAST(createdAt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2026-01-31')
SELECT userId AS user_id, email, createdAt AS created_at, subscription.paymentOption AS payment_option,
       CASE WHEN saved AND sub THEN 'both' WHEN saved THEN 'saved_card' ELSE 'subscription_card' END AS matched_on
FROM m WHERE saved OR sub
"""


def profile_usage_daily(counters: DataFrame, snapshots: DataFrame, start: str, end: str) -> DataFrame:
    """Daily profile usage over ``[start, end]``.

    ``counters`` holds profile scan runs (``run_date``, ``scanned_accounts``,
    ``total_profiles``, ``single_profile_accounts``,
    ``multi_profile_accounts``), several per day allowed: each day keeps the
    maxima. ``snapshots`` holds kids profile snapshots (``snapshot_ts``,
    ``active_total``, ``kids_total``): each local day keeps its last one.
    Days present on either side appear; every rate divides by the day's
    scanned accounts.
    """
    s, e = lit_date(start), lit_date(end)
    m = counters.filter(F.col("run_date").between(s, e)).groupBy(F.col("run_date").alias("date")).agg(
        F.max("scanned_accounts").alias("scanned_accounts"),
        F.max("total_profiles").alias("total_profiles"),
        F.max("single_profile_accounts").alias("single_profile_accounts"),
        F.max("multi_profile_accounts").alias("multi_profile_accounts"),
    )
    k = (
        snapshots.withColumn("date", local_date("snapshot_ts"))
        .filter(F.col("date").between(s, e))
        .groupBy("date")
        .agg(F.max(F.struct("snapshot_ts", "active_total", "kids_total")).alias("k"))
        .select("date", "k.snapshot_ts", "k.active_total", "k.kids_total")
    )
    j = m.join(k, "date", "full")

    def rate(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("scanned_accounts").cast("double"))

    return j.select(
        "date", "scanned_accounts", "total_profiles",
        F.try_divide(F.col("total_profiles").cast("double"), F.col("scanned_accounts").cast("double")).alias("avg_profiles_per_account"),
        "multi_profile_accounts", rate("multi_profile_accounts").alias("multi_profile_rate"),
        F.round(rate("multi_profile_accounts") * 100, 2).alias("multi_profile_pct"),
        "single_profile_accounts", rate("single_profile_accounts").alias("single_profile_rate"),
        F.round(rate("single_profile_accounts") * 100, 2).alias("single_profile_pct"),
        "snapshot_ts", "active_total", "kids_total",
        rate("kids_total").alias("kids_profile_rate"), F.round(rate("kids_total") * 100, 2).alias("kids_profile_pct"),
    )
