"""Each report equals its DuckDB statement over the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from sql_comparison import assert_same

CASES = [
    ("payments", "payments_in_base_currency_job", "PAYMENTS_IN_BASE_CURRENCY_SQL"),
    ("payments", "payment_events_job", "PAYMENT_EVENTS_SQL"),
    ("revenue", "payment_method_mix_job", "PAYMENT_METHOD_MIX_SQL"),
    ("revenue", "entitlement_days_job", "ENTITLEMENT_DAYS_SQL"),
    ("revenue", "unit_economics_daily_job", "UNIT_ECONOMICS_DAILY_SQL"),
    ("revenue", "collections_summary_job", "COLLECTIONS_SUMMARY_SQL"),
    ("revenue", "mrr_snapshots_job", "MRR_SNAPSHOTS_SQL"),
    ("revenue", "unit_economics_by_option_job", "UNIT_ECONOMICS_BY_OPTION_SQL"),
    ("revenue", "transaction_summary_job", "TRANSACTION_SUMMARY_SQL"),
    ("revenue", "payment_refund_breakdown_job", "PAYMENT_REFUND_BREAKDOWN_SQL"),
    ("revenue", "renewal_date_alignment_job", "RENEWAL_DATE_ALIGNMENT_SQL"),
    ("subscribers", "current_user_status_job", "CURRENT_USER_STATUS_SQL"),
    ("subscribers", "premium_users_job", "PREMIUM_USERS_SQL"),
    ("subscribers", "prepaid_users_job", "PREPAID_USERS_SQL"),
    ("subscribers", "trial_day_distribution_job", "TRIAL_DAY_DISTRIBUTION_SQL"),
    ("subscribers", "daily_subscription_kpis_job", "DAILY_SUBSCRIPTION_KPIS_SQL"),
    ("subscribers", "load_audit_job", "LOAD_AUDIT_SQL"),
    ("ltv", "first_paid_cohorts_job", "FIRST_PAID_COHORTS_SQL"),
    ("ltv", "acquisition_promotion_job", "ACQUISITION_PROMOTION_SQL"),
    ("acquisition", "touch_channel_classification_job", "TOUCH_CHANNEL_CLASSIFICATION_SQL"),
    ("acquisition", "last_touch_attribution_job", "LAST_TOUCH_ATTRIBUTION_SQL"),
    ("acquisition", "ad_spend_unified_merge_job", "AD_SPEND_UNIFIED_MERGE_SQL"),
    ("content", "content_attributes_job", "CONTENT_ATTRIBUTES_SQL"),
    ("content", "watch_facts_from_events_job", "WATCH_FACTS_FROM_EVENTS_SQL"),
    ("content", "content_daily_views_job", "CONTENT_DAILY_VIEWS_SQL"),
    ("content", "content_trends_job", "CONTENT_TRENDS_SQL"),
    ("content", "top_content_job", "TOP_CONTENT_SQL"),
    ("content", "episode_views_job", "EPISODE_VIEWS_SQL"),
    ("content", "first_watch_conversion_job", "FIRST_WATCH_CONVERSION_SQL"),
    ("content", "last_watch_before_expiry_job", "LAST_WATCH_BEFORE_EXPIRY_SQL"),
    ("content", "genre_retention_job", "GENRE_RETENTION_SQL"),
    ("content", "dominant_platform_daily_job", "DOMINANT_PLATFORM_DAILY_SQL"),
    ("content", "watcher_segments_job", "WATCHER_SEGMENTS_SQL"),
    ("content", "payment_watch_dropoff_job", "PAYMENT_WATCH_DROPOFF_SQL"),
    ("viewer_value", "first_content_ltv_job", "FIRST_CONTENT_LTV_SQL"),
    ("users", "profile_counts_job", "PROFILE_COUNTS_SQL"),
    ("users", "kids_profile_state_job", "KIDS_PROFILE_STATE_SQL"),
    ("users", "kids_profile_totals_job", "KIDS_PROFILE_TOTALS_SQL"),
    ("quality", "hourly_event_volume_check_job", "HOURLY_EVENT_VOLUME_CHECK_SQL"),
    ("card_gateway", "card_gateway_ledger_load_job", "CARD_GATEWAY_LEDGER_LOAD_SQL"),
    ("card_gateway", "card_gateway_net_ledger_job", "CARD_GATEWAY_NET_LEDGER_SQL"),
    ("card_gateway", "payment_cancel_pairs_job", "PAYMENT_CANCEL_PAIRS_SQL"),
    ("card_gateway", "latest_partition_fallback_job", "LATEST_PARTITION_FALLBACK_SQL"),
    ("promotions", "promo_to_paid_monthly_job", "PROMO_TO_PAID_MONTHLY_SQL"),
    ("promotions", "promotion_code_usage_job", "PROMOTION_CODE_USAGE_SQL"),
    ("health", "payment_retry_outcomes_job", "PAYMENT_RETRY_OUTCOMES_SQL"),
    ("health", "subscription_health_daily_job", "SUBSCRIPTION_HEALTH_DAILY_SQL"),
    ("watch_facts", "watch_facts_unified_job", "WATCH_FACTS_UNIFIED_SQL"),
    ("identity", "anonymous_event_attribution_job", "ANONYMOUS_EVENT_ATTRIBUTION_SQL"),
]

# These reports are legitimately empty at this scale with their default
# parameters; they are compared at sf0.1 where the load day has documents.
SPARSE = [
    ("users", "payment_instrument_lookup_job", "PAYMENT_INSTRUMENT_LOOKUP_SQL"),
    ("quality", "user_core_check_job", "USER_CORE_CHECK_SQL"),
    ("quality", "user_date_check_job", "USER_DATE_CHECK_SQL"),
    ("quality", "missing_load_dates_job", "MISSING_LOAD_DATES_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, module, job, sql):
    m = importlib.import_module(f"kestrel.plans.{module}")
    assert_same(getattr(m, job)(spark, sf001), sf001, getattr(m, sql))


@pytest.mark.parametrize("module,job,sql", SPARSE, ids=[c[1] for c in SPARSE])
def test_sparse_reports_match(spark, sf01, module, job, sql):
    m = importlib.import_module(f"kestrel.plans.{module}")
    assert_same(getattr(m, job)(spark, sf01), sf01, getattr(m, sql), allow_empty=True)
