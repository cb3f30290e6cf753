"""Reach from daily summaries, against exact counts over the click log."""

import math

import pytest
from pyspark.sql import functions as F

from clicklens.plans import common, reach
from clicklens.sources.click_store import enriched


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_lie_within_their_error(spark, scale):
    from tests.conftest import data_dir

    periods = [(1, 7), (5, 30), (1, 91), (40, 40), (200, 300)]
    got = {(r.first_day, r.last_day, r.advertiser_id): r
           for r in reach.advertiser_reach_by_period(spark, data_dir(scale), periods).collect()}
    rows = enriched(common.inputs(spark, data_dir(scale)).user_clicks).where("advertiser_id is not null")
    pairs = rows.groupBy("advertiser_id", "time", "user_id").count().collect()
    want = {}
    for r in pairs:
        for first, last in periods:
            if first <= r.time <= last:
                users, often = want.setdefault((first, last, r.advertiser_id), (set(), []))
                users.add(r.user_id)
                often.append(r["count"])
    assert got.keys() == want.keys()
    for key, (users, often) in want.items():
        row = got[key]
        assert abs(row.users_estimate - len(users)) <= max(2, 0.1 * len(users))
        often.sort()
        assert row.records_median == often[math.ceil(0.5 * len(often)) - 1]
        assert row.records_p90 == often[math.ceil(0.9 * len(often) - 1e-9) - 1]


def test_periods_read_only_the_summaries(spark, sf001):
    frame = reach.advertiser_reach_by_period(spark, sf001)
    assert frame.inputFiles() and not any("ad_clicks" in f or "user_clicks" in f for f in frame.inputFiles())
    assert frame.select("first_day", "last_day").distinct().count() == 14


def test_empty_log(spark, sf001):
    rows = enriched(common.inputs(spark, sf001).user_clicks).where(F.lit(False))
    assert reach.reach(reach.daily_summaries(rows), [(1, 91)]).count() == 0
