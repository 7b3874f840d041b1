"""Each job with a DuckDB statement of its result must agree with it, on
the regular tables and on the small table copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import os

import pytest

from feedlake.plans import activity
from feedlake.plans import stored_comments as sc
from feedlake.plans import stored_posts as sp

from compare import diff, duck, rows_of_spark, rows_of_sql

CASES = {
    "normalize_text": (sc.normalize_text, sc.NORMALIZE_TEXT_SQL),
    "drop_bot_mentions": (sc.drop_bot_mentions, sc.DROP_BOT_MENTIONS_SQL),
    "drop_empty_text": (sc.drop_empty_text, sc.DROP_EMPTY_TEXT_SQL),
    "drop_filler": (sc.drop_filler, sc.DROP_FILLER_SQL),
    "split_by_location": (sc.split_by_location, sc.SPLIT_BY_LOCATION_SQL),
    "attach_region": (sc.attach_region, sc.ATTACH_REGION_SQL),
    "tag_ads": (sc.tag_ads, sc.TAG_ADS_SQL),
    "dedupe_content": (sc.dedupe_content, sc.DEDUPE_CONTENT_SQL),
    "clean_report": (sc.clean_report, sc.CLEAN_REPORT_SQL),
    "region_distribution": (sc.region_distribution, sc.REGION_DISTRIBUTION_SQL),
    "ad_report": (sc.ad_report, sc.AD_REPORT_SQL),
    "top_ad_signals": (sc.top_ad_signals, sc.TOP_AD_SIGNALS_SQL),
    "find_records": (sp.find_records, sp.FIND_CAMPING_GEAR_POSTS_SQL),
    "published_between": (sp.published_between, sp.PUBLISHED_MARCH_5_TO_6_SQL),
    "published_within": (sp.published_within, sp.PUBLISHED_WEEK_BEFORE_APRIL_15_SQL),
    "parse_counts": (sp.parse_counts, sp.PARSE_COUNTS_SQL),
    "preview": (sp.preview, sp.PREVIEW_SQL),
    "comments_of_posts": (sp.comments_of_posts, sp.COMMENTS_OF_CAMPING_GEAR_POSTS_SQL),
    "format_epochs": (sp.format_epochs, sp.COMMENT_DATES_SQL),
    "unify_platforms": (sp.unify_platforms, sp.UNIFIED_COMMENTS_SQL),
    "conform_table": (sp.conform_table, sp.CONFORMED_POSTS_SQL),
    "html_to_text": (sp.html_to_text, sp.PAGE_TEXT_SQL),
    "run_log_summary": (activity.run_log_summary, activity.RUN_LOG_SUMMARY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, con, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(con, sql)
    assert got == want, diff(got, want)
