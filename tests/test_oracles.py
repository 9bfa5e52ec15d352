"""Each job against its reference SQL over the dirty copy of the tables and sf0.01."""

import pytest

from compare import assert_same, duck

from kestrel.plans import fairness, fairness_sql, followers, followers_sql, grid, grid_sql
from kestrel.plans import links, links_sql, text, text_sql, upserts

CASES = [
    (followers.follow_edges_ingest, followers_sql.FOLLOW_EDGES_INGEST),
    (followers.follower_counts, followers_sql.FOLLOWER_COUNTS),
    (followers.mean_followers, followers_sql.MEAN_FOLLOWERS),
    (followers.follower_histogram, followers_sql.FOLLOWER_HISTOGRAM),
    (followers.most_followed_users, followers_sql.MOST_FOLLOWED_USERS),
    (followers.follower_counts_text_export, followers_sql.FOLLOWER_COUNTS),
    (followers.followee_counts, followers_sql.FOLLOWEE_COUNTS),
    (followers.distinct_follower_counts, followers_sql.DISTINCT_FOLLOWER_COUNTS),
    (followers.daily_follows_late, followers_sql.DAILY_FOLLOWS_LATE),
    (followers.two_hop_reach, followers_sql.TWO_HOP_REACH),
    (followers.mutual_follow_pairs, followers_sql.MUTUAL_FOLLOW_PAIRS),
    (text.wiki_pages_load, text_sql.WIKI_PAGES_LOAD),
    (text.wiki_document_count, text_sql.WIKI_DOCUMENT_COUNT),
    (text.page_tokens, text_sql.PAGE_TOKENS),
    (text.document_terms, text_sql.DOCUMENT_TERMS),
    (text.term_frequency, text_sql.TERM_FREQUENCY),
    (text.term_frequency_tokens, text_sql.TERM_FREQUENCY_TOKENS),
    (text.stop_terms, text_sql.STOP_TERMS),
    (text.word_document_frequency, text_sql.WORD_DOCUMENT_FREQUENCY),
    (text.top_postings_per_word, text_sql.TOP_POSTINGS_PER_WORD),
    (text.inverted_index_text, text_sql.INVERTED_INDEX_TEXT),
    (text.title_search, text_sql.TITLE_SEARCH),
    (text.document_length_stats, text_sql.DOCUMENT_LENGTH_STATS),
    (links.pages_latest, links_sql.PAGES_LATEST),
    (links.extract_links, links_sql.EXTRACT_LINKS),
    (links.resolve_links, links_sql.RESOLVE_LINKS),
    (links.dead_links_report, links_sql.DEAD_LINKS_REPORT),
    (links.in_link_counts, links_sql.IN_LINK_COUNTS),
    (links.link_reach, links_sql.LINK_REACH),
    (links.link_reach_levels, links_sql.LINK_REACH_LEVELS),
    (grid.cells_clean, grid_sql.CELLS_CLEAN),
    (grid.grid_neighbor_count, grid_sql.GRID_NEIGHBOR_COUNT),
    (grid.neighbor_histogram, grid_sql.NEIGHBOR_HISTOGRAM),
    (grid.board_density, grid_sql.BOARD_DENSITY),
    (fairness.meal_events_clean, fairness_sql.MEAL_EVENTS_CLEAN),
    (fairness.diner_activity, fairness_sql.DINER_ACTIVITY),
    (fairness.fairness_summary, fairness_sql.FAIRNESS_SUMMARY),
    (fairness.table_fairness, fairness_sql.TABLE_FAIRNESS),
    (fairness.hourly_meals_late, fairness_sql.HOURLY_MEALS_LATE),
    (upserts.diner_activity_upsert, fairness_sql.DINER_ACTIVITY_WITH_LAST_RECORD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_dirty_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (followers.follower_counts, followers_sql.FOLLOWER_COUNTS),
        (text.tfidf_postings, text_sql.TFIDF_POSTINGS),
        (links.link_reach, links_sql.LINK_REACH),
        (grid.grid_neighbor_count, grid_sql.GRID_NEIGHBOR_COUNT),
    ],
    ids=["follower_counts", "tfidf_postings", "link_reach", "grid_neighbor_count"],
)
def test_job_matches_reference_sql_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
