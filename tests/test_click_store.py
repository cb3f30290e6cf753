"""The click store: additions in any order, earlier states, and per-user jobs that move no clicks."""

import pytest
from pyspark.sql import functions as F

from clicklens.functions import joins
from clicklens.plans import common, features, sequences
from clicklens.sources import click_store
from clicklens.sources.store import new_location, published


def contents(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return common.inputs(spark, sf0001)


def test_additions_equal_one_build(spark, inputs):
    """Releases added in two orders, one of them twice, give what one build of all rows gives."""
    whole = contents(click_store.enriched(inputs.user_clicks))
    for order in (["test", "round1", "round2", "round1"], ["round2", "test", "round1"]):
        name = new_location(spark, "store-test").split("/clicklens/")[1]
        for release in order:
            stored = click_store.add_clicks(spark, name, inputs.clicks.where(F.col("release") == release), inputs.catalog)
        assert contents(click_store.enriched(stored)) == whole


def test_earlier_state_stays_readable(spark, inputs):
    name = new_location(spark, "store-test").split("/clicklens/")[1]
    first = click_store.add_clicks(spark, name, inputs.clicks.where("time > 40"), inputs.catalog)
    before, location = contents(first), published(spark, name)[0]
    second = click_store.add_clicks(spark, name, inputs.clicks.where("time <= 40"), inputs.catalog)
    assert contents(first) == before and second.count() > first.count()
    # A new session knows nothing of the table and finds its buckets again.
    again = click_store.open_clicks(spark.newSession(), location)
    assert contents(again) == before


def test_user_jobs_move_no_clicks(spark, sf0001):
    for job in (features.user_features_frame, sequences.attention_masks, sequences.click_probabilities,
                sequences.weighted_sequence_augmentation):
        frame = job(spark, sf0001)
        frame.collect()
        assert "Exchange" not in frame._jdf.queryExecution().executedPlan().toString(), job.__name__


def test_empty_log(spark, inputs):
    name = new_location(spark, "store-test").split("/clicklens/")[1]
    assert click_store.add_clicks(spark, name, inputs.clicks.limit(0), inputs.catalog).count() == 0


def test_buckets_stay_small_as_the_log_grows():
    for rows in (0, 1_000_000, 40_000_000, 250_000_000):
        assert rows / click_store.buckets_needed(rows) <= 250_000


def test_repeats_are_dropped_inside_the_buckets(spark, inputs):
    """Clicks need no grouping before they reach their bucket: the store itself keeps each content once."""
    name = new_location(spark, "store-test").split("/clicklens/")[1]
    clicks = inputs.clicks.where("user_id % 10 = 1")
    stored = click_store.write_clicks(spark, name, clicks.union(clicks), inputs.catalog)
    content = stored.select("time", "user_id", "creative_id", "click_times")
    assert contents(content) == contents(clicks.select(*content.columns).distinct())


def test_clicks_meet_a_large_catalog_unsorted(spark, inputs, monkeypatch):
    """A task's memory must not grow with the clicks it joins to their ads."""
    few = contents(click_store.with_ads(inputs.clicks, inputs.catalog))
    monkeypatch.setattr(joins, "ROWS_FOR_EVERY_TASK", 0)
    many = click_store.with_ads(inputs.clicks, inputs.catalog)
    assert contents(many) == few
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [creative_id" in plan
