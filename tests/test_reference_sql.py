"""Each query with reference SQL against DuckDB running that SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from starload.jobs import history_jobs, load_jobs, report_jobs, staging_jobs

TABLES = ["listing_pages", "movie_details", "person_details", "dw_movie", "dw_director", "dw_fact", "dw_date"]

CASES = [
    (staging_jobs.decode_payloads, staging_jobs.DECODED_RESPONSES_SQL),
    (staging_jobs.source_paged_listing, staging_jobs.CHOSEN_LISTING_PAGES_SQL),
    (staging_jobs.unnest_listing, staging_jobs.LISTING_SLOTS_SQL),
    (staging_jobs.first_n_listed, staging_jobs.FIRST_15_SLOTS_SQL),
    (staging_jobs.release_year, staging_jobs.SLOT_RELEASE_YEARS_SQL),
    (staging_jobs.first_row_per_key, staging_jobs.FIRST_SLOT_PER_MOVIE_SQL),
    (staging_jobs.pages_for_limit, staging_jobs.PAGES_FOR_15_SQL),
    (staging_jobs.dim_date, staging_jobs.RUN_DATES_SQL),
    (load_jobs.new_dates, load_jobs.UNSTORED_RUN_DATES_SQL),
    (load_jobs.scan_existing_keys, load_jobs.STORED_KEYS_SQL),
    (load_jobs.stored_key_audit, load_jobs.REPEATED_STORED_KEYS_SQL),
    (load_jobs.orphan_facts, load_jobs.ORPHAN_FACTS_SQL),
    (report_jobs.movie_first_last_seen, report_jobs.MOVIE_LISTING_SPAN_SQL),
    (report_jobs.listing_rank_history, report_jobs.DAILY_RANK_MOVES_SQL),
    (report_jobs.page_coverage, report_jobs.LISTING_PAGE_COVERAGE_SQL),
    (report_jobs.fetch_health_report, report_jobs.LANDING_HEALTH_SQL),
    (staging_jobs.fetch_retry_list, report_jobs.UNSERVED_REQUESTS_SQL),
    (report_jobs.duplicate_landings, report_jobs.REPEATED_LANDINGS_SQL),
    (report_jobs.late_landings, report_jobs.LATE_LANDINGS_SQL),
    (staging_jobs.source_movie_details, staging_jobs.CHOSEN_DETAILS_SQL),
    (staging_jobs.absent_field_defaults, staging_jobs.ABSENT_MEASURES_SQL),
    (staging_jobs.first_director, staging_jobs.FIRST_DIRECTORS_SQL),
    (staging_jobs.first_language, staging_jobs.FIRST_LANGUAGES_SQL),
    (staging_jobs.source_people, staging_jobs.CHOSEN_PEOPLE_SQL),
    (staging_jobs.birth_country, staging_jobs.BIRTH_COUNTRIES_SQL),
    (staging_jobs.rejected_rows, staging_jobs.REJECTED_SLOTS_SQL),
    (staging_jobs.enriched_movies, staging_jobs.ACCEPTED_SLOTS_SQL),
    (staging_jobs.dim_movie, staging_jobs.STAGED_MOVIES_SQL),
    (staging_jobs.dim_director, staging_jobs.STAGED_DIRECTORS_SQL),
    (staging_jobs.fact_snapshot, staging_jobs.STAGED_FACTS_SQL),
    (staging_jobs.join_movie_details, staging_jobs.SLOT_DETAILS_SQL),
    (load_jobs.new_movies, load_jobs.UNSTORED_MOVIES_SQL),
    (load_jobs.new_directors, load_jobs.UNSTORED_DIRECTORS_SQL),
    (load_jobs.new_facts, load_jobs.UNSTORED_FACTS_SQL),
    (load_jobs.load_reconciliation, load_jobs.FACT_RECONCILIATION_SQL),
    (load_jobs.join_match_marker, load_jobs.STAGED_KEY_MARKS_SQL),
    (report_jobs.top_movies_by_popularity, report_jobs.TOP_TEN_POPULAR_SQL),
    (report_jobs.director_filmography_counts, report_jobs.DIRECTOR_FILMOGRAPHY_SQL),
    (report_jobs.movies_by_language, report_jobs.MOVIES_PER_LANGUAGE_SQL),
    (report_jobs.directors_by_country, report_jobs.DIRECTORS_PER_COUNTRY_SQL),
    (report_jobs.release_year_histogram, report_jobs.MOVIES_PER_YEAR_SQL),
    (report_jobs.rejected_reason_summary, report_jobs.REJECTIONS_PER_REASON_SQL),
    (report_jobs.listing_detail_rating_gap, report_jobs.RATING_GAPS_SQL),
    (report_jobs.listing_churn, report_jobs.LISTING_CHURN_SQL),
    (staging_jobs.join_director_person, staging_jobs.SLOT_DIRECTORS_SQL),
    (staging_jobs.star_build, staging_jobs.STAR_ROWS_SQL),
    (staging_jobs.key_violations, staging_jobs.KEY_VIOLATIONS_SQL),
    (load_jobs.movie_measure_deltas, load_jobs.MEASURE_CHANGES_SQL),
    (load_jobs.latest_movie_snapshot, load_jobs.LATEST_SNAPSHOTS_SQL),
    (load_jobs.warehouse_after_backfill, load_jobs.FACTS_AFTER_BACKFILL_SQL),
    (load_jobs.resume_interrupted_load, load_jobs.RESUMED_FACTS_SQL),
    (report_jobs.title_drift, report_jobs.TITLE_DRIFT_SQL),
    (report_jobs.birthplace_drift, report_jobs.BIRTHPLACE_DRIFT_SQL),
    (load_jobs.daily_snapshot_run, load_jobs.DAILY_RUN_REPORT_SQL),
    (load_jobs.incremental_load, load_jobs.INCREMENTAL_SIZES_SQL),
    (load_jobs.bucketed_incremental_load, load_jobs.INCREMENTAL_SIZES_SQL),
    (load_jobs.snapshot_history_backfill, load_jobs.BACKFILL_ADDITIONS_SQL),
    (load_jobs.snapshot_two_days, load_jobs.TWO_DAY_ADDITIONS_SQL),
    (staging_jobs.conform_types, staging_jobs.CONFORMED_SLOTS_SQL),
    (load_jobs.load_report, load_jobs.LOAD_REPORT_SQL),
    (load_jobs.sink_append_roundtrip, load_jobs.ROUNDTRIP_SQL),
    (report_jobs.load_latency, report_jobs.LOAD_LATENCY_SQL),
    (report_jobs.director_rejection_share, report_jobs.DIRECTOR_LOSSES_SQL),
    (report_jobs.movie_dimension_history, report_jobs.MOVIE_VERSIONS_SQL),
    (load_jobs.monthly_warehouse_summary, load_jobs.MONTHLY_SUMMARY_SQL),
    (history_jobs.movie_credits, history_jobs.MOVIE_CREDITS_SQL),
    (history_jobs.stale_stored_facts, history_jobs.STALE_FACTS_SQL),
    (history_jobs.compact_landings, history_jobs.KEPT_RESPONSES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == expected
