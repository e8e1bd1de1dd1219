"""Landing is at least once: every job gives the same rows when each record is landed twice."""

from __future__ import annotations

import pytest
from row_checks import rows_of

from keyloom import session
from keyloom.plans import colors, health, posts, profiles, transactions, words
from keyloom.sources import landing

ONE_TOPIC = [
    ("bank_transactions", transactions.account_balance),
    ("bank_transactions", transactions.running_aggregate),
    ("bank_transactions", transactions.out_of_order_transactions),
    ("bank_transactions", transactions.transaction_rejects),
    ("text_lines", words.word_count),
    ("text_lines", words.line_tokens),
    ("color_votes", colors.favourite_color_count),
    ("color_votes", colors.stream_count),
    ("color_votes", colors.user_color_history),
    ("color_votes", colors.color_count_history),
    ("user_profiles", profiles.changelog_table),
    ("user_profiles", profiles.profile_validity),
    ("user_profiles", profiles.deleted_users),
    ("user_profiles", profiles.table_count),
    ("post_feed", posts.post_rejects),
    ("post_feed", posts.repeated_posts),
    ("post_feed", posts.json_to_map),
    ("post_feed", health.offset_gaps),
    ("post_feed", health.late_records),
]


@pytest.mark.parametrize("table,job", ONE_TOPIC, ids=[f"{t}-{j.__name__}" for t, j in ONE_TOPIC])
def test_landing_twice_changes_nothing(spark, sf001, table, job):
    session.ensure_conf(spark)
    src = landing.topic_table(spark, sf001, table)
    assert rows_of(job(src.unionByName(src).repartition(5))) == rows_of(job(src))


def test_enrichment_ignores_repeated_landing(spark, sf001):
    pur = landing.topic_table(spark, sf001, "user_purchases")
    prof = landing.topic_table(spark, sf001, "user_profiles")
    twice = profiles.purchase_enrichment_left(pur.unionByName(pur), prof.unionByName(prof))
    assert rows_of(twice) == rows_of(profiles.purchase_enrichment_left(pur, prof))
