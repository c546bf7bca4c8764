"""Each job against the SQL statement of what it returns, on the shared tables."""

import os

import pytest

import tracefold.jobs as jobs
import tracefold.landed_jobs as landed
import tracefold.sql as sql
import tracefold.upkeep_jobs as upkeep

CASES = {
    "reduce_broker_to_tables": (jobs.reduce_broker_to_tables, sql.STORE_FROM_BROKER_RECORDS),
    "reduce_broker_to_kv_store": (jobs.reduce_broker_to_kv_store, sql.STORE_FROM_BROKER_RECORDS),
    "reduce_files_to_store": (landed.reduce_files_to_store, sql.STORE_FROM_LANDED_FILES),
    "resume_stream": (landed.resume_stream, sql.STORE_FROM_LANDED_FILES),
    "compact_store": (landed.compact_store, sql.STORE_FROM_LANDED_FILES),
    "write_batch": (landed.write_batch, sql.BATCH_ROWS_BY_FILE),
    "read_directory": (landed.read_directory, sql.LANDED_DIRECTORY_ROWS),
    "dictionary_churn": (landed.dictionary_churn, sql.DICTIONARY_CHURN_BY_FILE_BATCH),
    "continuous_reduction": (upkeep.continuous_reduction, sql.STORE_FROM_BROKER_RECORDS),
    "report_live_store": (upkeep.report_live_store, sql.PRINTED_STORE),
    "seed_store_from_snapshot": (upkeep.seed_store_from_snapshot, sql.SEEDED_STORE),
    "alert_new_errors": (upkeep.alert_new_errors, sql.FIRST_MESSAGES_OF_NEW_ERRORS),
    "expire_store": (upkeep.expire_store, sql.UNEXPIRED_KEYS),
    "lossless_archive": (upkeep.lossless_archive, sql.ARCHIVED_BODIES),
    "event_time_timeline": (jobs.event_time_timeline, sql.EVENT_TIMES),
    "code_location_counts": (jobs.code_location_counts, sql.CODE_LOCATIONS),
    "backfill_reduce": (jobs.backfill_reduce, sql.STORE_FROM_LANDED_FILES),
    "export_store_to_kv": (jobs.export_store_to_kv, sql.STORE_FROM_LANDED_FILES),
    "to_kv": (jobs.to_kv, sql.STORE_FROM_LANDED_FILES),
    "reduce_event_messages": (jobs.reduce_event_messages, sql.STORE_FROM_EVENTS),
    "distinct_errors_timeline": (jobs.distinct_errors_timeline, sql.TIMELINE_OF_LANDED_FILES),
    "dictionary_report": (jobs.dictionary_report, sql.DICTIONARY_REPORT_OF_SNAPSHOT),
    "timeline_report": (jobs.timeline_report, sql.TIMELINE_OF_SNAPSHOT),
    "import_kv_store": (jobs.import_kv_store, sql.IMPORTED_LOG_KEYS),
    "select_collection": (jobs.select_collection, sql.LOG_COLLECTION_ROWS),
    "parse_times": (jobs.parse_times, sql.PARSED_TIMES_12H),
    "parse_times_24h": (jobs.parse_times_24h, sql.PARSED_TIMES_24H),
    "drop_unparsed": (jobs.drop_unparsed, sql.PARSED_TIMES_KEPT),
    "lookup_fingerprints": (jobs.lookup_fingerprints, sql.LOOKED_UP_FINGERPRINTS),
    "sort_timeline": (jobs.sort_timeline, sql.SORTED_TIMELINE),
    "timeline_misses": (jobs.timeline_misses, sql.TIMELINE_MISSES_OF_SNAPSHOT),
    "key_space_summary": (jobs.key_space_summary, sql.KEY_SPACE_SUMMARY),
    "dangling_occurrences": (jobs.dangling_occurrences, sql.DANGLING_OCCURRENCES),
    "dictionary_hash_check": (jobs.dictionary_hash_check, sql.DICTIONARY_HASH_MISMATCHES),
    "write_kv": (jobs.write_kv, sql.SNAPSHOT_ROWS_WRITTEN),
    "publish_raised_errors": (jobs.publish_raised_errors, sql.PUBLISHED_ERROR_RECORDS),
    "publish_messages": (jobs.publish_messages, sql.PUBLISHED_MESSAGE_RECORDS),
    "render_messages": (jobs.render_messages, sql.RENDERED_ERRORS_12H),
    "render_messages_24h": (jobs.render_messages_24h, sql.RENDERED_ERRORS_24H),
    "read_topics": (jobs.read_topics, sql.DECODED_LOG_TOPICS),
    "to_messages": (jobs.to_messages, sql.ALL_RECORD_MESSAGES),
    "split_messages": (jobs.split_messages, sql.SPLIT_LANDED_MESSAGES),
    "quarantine_malformed": (jobs.quarantine_malformed, sql.QUARANTINED_LANDED_MESSAGES),
    "fingerprint_bodies": (jobs.fingerprint_bodies, sql.FINGERPRINTED_LANDED_MESSAGES),
    "fingerprint_documents": (jobs.fingerprint_documents, sql.FINGERPRINTED_DOCUMENTS),
    "build_dictionary": (jobs.build_dictionary, sql.DICTIONARY_FROM_LANDED_FILES),
    "build_occurrences": (jobs.build_occurrences, sql.OCCURRENCES_FROM_LANDED_FILES),
    "window_counts": (jobs.window_counts, sql.WINDOW_COUNTS_30S_EVERY_10S),
    "window_distinct_fingerprints": (jobs.window_distinct_fingerprints, sql.WINDOW_DISTINCT_30S_EVERY_10S),
    "hourly_fingerprint_counts": (jobs.hourly_fingerprint_counts, sql.HOURLY_FINGERPRINT_COUNTS),
    "new_fingerprints_per_day": (jobs.new_fingerprints_per_day, sql.NEW_FINGERPRINTS_PER_DAY),
    "redelivery_report": (jobs.redelivery_report, sql.REDELIVERIES_PER_PARTITION),
    "exception_class_counts": (jobs.exception_class_counts, sql.EXCEPTION_CLASS_COUNTS),
    "resent_files": (jobs.resent_files, sql.RESENT_FILES),
    "restore_messages": (jobs.restore_messages, sql.RESTORED_MESSAGES),
    "collision_audit": (jobs.collision_audit, sql.COLLIDING_FINGERPRINTS),
    "overwrite_audit": (jobs.overwrite_audit, sql.SHARED_DATE_TEXTS),
    "reduction_ratio": (jobs.reduction_ratio, sql.STORED_AGAINST_INPUT_BYTES),
    "orphan_bodies": (jobs.orphan_bodies, sql.ORPHAN_DICTIONARY_BODIES),
    "fingerprint_counts": (jobs.fingerprint_counts, sql.FINGERPRINT_COUNTS),
    "fingerprint_first_last_seen": (jobs.fingerprint_first_last_seen, sql.FINGERPRINT_FIRST_LAST_SEEN),
    "top_traces": (jobs.top_traces, sql.TOP_TEN_TRACES),
    "store_growth_per_day": (jobs.store_growth_per_day, sql.STORE_GROWTH_PER_DAY),
    "trace_lifetimes": (jobs.trace_lifetimes, sql.TRACE_LIFETIMES),
    "occurrence_loss_by_hour": (jobs.occurrence_loss_by_hour, sql.OCCURRENCE_LOSS_BY_HOUR),
    "quarantine_summary": (jobs.quarantine_summary, sql.QUARANTINE_PER_FILE_AND_REASON),
    "last_day_timeline": (upkeep.last_day_timeline, sql.LAST_DAY_OF_LANDED_FILES),
    "daily_error_report": (upkeep.daily_error_report, sql.ERRORS_PER_DAY),
    "expire_table_store": (upkeep.expire_table_store, sql.UNEXPIRED_ENTRIES),
    "continuous_kv_reduction": (upkeep.continuous_kv_reduction, sql.SNAPSHOT_REPLACED_BY_BROKER_RECORDS),
    "error_incidents": (upkeep.error_incidents, sql.INCIDENTS_OF_ERRORS),
    "rolling_store": (upkeep.rolling_store, sql.STORE_OF_SEVEN_DAYS),
    "triage_raised_errors": (upkeep.triage_raised_errors, sql.ERRORS_KNOWN_BEFORE),
}

FOLDERS = ["sf0.01", "odd"]


def test_sorted_outputs_are_in_time_order(spark, sf001):
    for job in (jobs.timeline_report, jobs.sort_timeline, jobs.distinct_errors_timeline):
        times = [r["ts"] for r in job(spark, sf001).collect()]
        assert times == sorted(times)


def test_top_traces_rank_order(spark, sf001):
    rows = jobs.top_traces(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
