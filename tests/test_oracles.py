"""Every query that SQL can state is compared with DuckDB over the same tables."""

import pytest

from strata.plans import bucket, crawls, current, history, snapshots, roster, jobs
from tests.helpers import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("gold_publish_counts", jobs.gold_publish_counts, current.GOLD_PUBLISH_COUNTS_SQL, True),
    ("latest_batch_rows", current.latest_batch_rows, current.LATEST_BATCH_ROWS_SQL, False),
    ("dedup_latest_batch", current.dedup_latest_batch, current.CURRENT_LISTINGS_SQL, False),
    ("gold_rollup", current.gold_rollup, current.GOLD_ROLLUP_SQL, False),
    ("type_share_by_state", current.type_share_by_state, current.TYPE_SHARE_BY_STATE_SQL, False),
    ("gold_by_country_type", current.gold_by_country_type, current.GOLD_BY_COUNTRY_TYPE_SQL, True),
    ("top_cities_per_country", current.top_cities_per_country, current.TOP_CITIES_PER_COUNTRY_SQL, False),
    ("gold_day_over_day", current.gold_day_over_day, current.GOLD_DAY_OVER_DAY_SQL, False),
    ("cross_country_city_merge", current.cross_country_city_merge, current.CROSS_COUNTRY_CITY_MERGE_SQL, False),
    ("postal_code_formats", current.postal_code_formats, current.POSTAL_CODE_FORMATS_SQL, False),
    ("case_variant_groups", current.case_variant_groups, current.CASE_VARIANT_GROUPS_SQL, False),
    ("phone_normalization", current.phone_normalization, current.PHONE_NORMALIZATION_SQL, False),
    ("geo_bounds_by_state", current.geo_bounds_by_state, current.GEO_BOUNDS_BY_STATE_SQL, False),
    ("geo_grid_density", current.geo_grid_density, current.GEO_GRID_DENSITY_SQL, False),
    ("nearby_listing_pairs", current.nearby_listing_pairs, current.NEARBY_LISTING_PAIRS_SQL, False),
    ("website_domain_counts", current.website_domain_counts, current.WEBSITE_DOMAIN_COUNTS_SQL, False),
    ("name_suffix_profile", current.name_suffix_profile, current.NAME_SUFFIX_PROFILE_SQL, False),
    ("normalized_gold_counts", current.normalized_gold_counts, current.NORMALIZED_GOLD_COUNTS_SQL, True),
    ("geo_outliers", current.geo_outliers, current.GEO_OUTLIERS_SQL, False),
    ("impute_missing_coordinates", current.impute_missing_coordinates, current.IMPUTE_MISSING_COORDINATES_SQL, False),
    ("gold_as_of", current.gold_as_of, current.GOLD_AS_OF_SQL, True),
    ("crew_envelope_parse", roster.crew_envelope_parse, roster.CREW_ENVELOPE_PARSE_SQL, False),
    ("crew_count_mismatch", roster.crew_count_mismatch, roster.CREW_COUNT_MISMATCH_SQL, False),
    ("roster_outages", roster.roster_outages, roster.ROSTER_OUTAGES_SQL, False),
    ("crew_by_craft_daily", roster.crew_by_craft_daily, roster.CREW_BY_CRAFT_DAILY_SQL, False),
    ("crew_membership_intervals", roster.crew_membership_intervals, roster.CREW_MEMBERSHIP_INTERVALS_SQL, False),
    ("crew_people_latest", roster.crew_people_latest, roster.CREW_PEOPLE_LATEST_SQL, False),
    ("crew_roster_messages", roster.crew_roster_messages, roster.CREW_ROSTER_MESSAGES_SQL, False),
    ("snapshot_order_conflicts", bucket.snapshot_order_conflicts, bucket.SNAPSHOT_ORDER_CONFLICTS_SQL, False),
    ("history_batches", history.history_batches, history.HISTORY_BATCHES_SQL, True),
    ("duplicate_ids_in_batch", history.duplicate_ids_in_batch, history.DUPLICATE_IDS_IN_BATCH_SQL, False),
    ("record_lifetime", history.record_lifetime, history.RECORD_LIFETIME_SQL, False),
    ("type_trend_by_batch", history.type_trend_by_batch, history.TYPE_TREND_BY_BATCH_SQL, False),
    ("gold_history_all_batches", jobs.gold_history_all_batches, history.GOLD_HISTORY_ALL_BATCHES_SQL, False),
    ("anomalous_batch_sizes", history.anomalous_batch_sizes, history.ANOMALOUS_BATCH_SIZES_SQL, False),
    ("batch_churn", history.batch_churn, history.BATCH_CHURN_SQL, False),
    ("closures_timeline", history.closures_timeline, history.CLOSURES_TIMELINE_SQL, False),
    ("gold_export_by_country", jobs.gold_export_by_country, history.GOLD_EXPORT_BY_COUNTRY_SQL, False),
    ("history_compaction", jobs.history_compaction, history.HISTORY_COMPACTION_SQL, False),
    ("name_change_log", history.name_change_log, history.NAME_CHANGE_LOG_SQL, False),
    ("dq_null_rates", history.dq_null_rates, history.DQ_NULL_RATES_SQL, False),
    ("snapshot_record_counts", snapshots.snapshot_record_counts, snapshots.SNAPSHOT_RECORD_COUNTS_SQL, False),
    ("quarantine_malformed_records", jobs.quarantine_malformed_records,
     snapshots.QUARANTINE_MALFORMED_RECORDS_SQL, False),
    ("id_format_check", snapshots.id_format_check, snapshots.ID_FORMAT_CHECK_SQL, False),
    ("snapshot_parse", snapshots.snapshot_parse, snapshots.SNAPSHOT_PARSE_SQL, False),
    ("schema_drift_by_snapshot", snapshots.schema_drift_by_snapshot, snapshots.SCHEMA_DRIFT_BY_SNAPSHOT_SQL, False),
    ("stamp_formats", crawls.stamp_formats, crawls.STAMP_FORMATS_SQL, False),
    ("page_retry_audit", crawls.page_retry_audit, crawls.PAGE_RETRY_AUDIT_SQL, False),
    ("crew_fallback_rate_daily", roster.crew_fallback_rate_daily, roster.CREW_FALLBACK_RATE_DAILY_SQL, False),
    ("gold_publish_counts_by_batch_window", history.gold_publish_counts_by_batch_window,
     history.GOLD_PUBLISH_COUNTS_BY_BATCH_WINDOW_SQL, False),
    ("history_gap_repair", jobs.history_gap_repair, history.HISTORY_GAP_REPAIR_SQL, False),
    ("latest_snapshot_key", bucket.latest_snapshot_key, bucket.LATEST_SNAPSHOT_KEY_SQL, False),
    ("lake_storage_by_layer", bucket.lake_storage_by_layer, bucket.LAKE_STORAGE_BY_LAYER_SQL, False),
    ("unpromoted_snapshots", bucket.unpromoted_snapshots, bucket.UNPROMOTED_SNAPSHOTS_SQL, False),
    ("silver_partition_inventory", bucket.silver_partition_inventory, bucket.SILVER_PARTITION_INVENTORY_SQL, False),
    ("promotion_log_reconcile", bucket.promotion_log_reconcile, bucket.PROMOTION_LOG_RECONCILE_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, fn, sql, ordered):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = spark_rows(fn(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same(got, want, ordered=ordered)
