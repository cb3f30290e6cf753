"""Per-epoch resampling of click positions: sizes, draws and alignment with the sequence."""

import pytest

from clicklens.plans import sequences

from tests.helpers import duck_rows


@pytest.fixture(scope="module")
def weighted(spark, sf0001):
    return sequences.weighted_sequence_augmentation(spark, sf0001, epochs=2, seed=11).toPandas()


@pytest.fixture(scope="module")
def probs(spark, sf0001):
    pdf = sequences.click_probabilities(spark, sf0001).toPandas()
    return {r.user_id: list(r.click_times_prob)[: r.length] for r in pdf.itertuples()}


def test_one_row_per_user_and_epoch(weighted, probs):
    assert len(weighted) == 2 * len(probs)
    assert set(weighted["epoch"]) == {0, 1}


def test_sample_size_and_distinct_positions(weighted):
    for r in weighted.itertuples():
        lo = (2 * r.len) // 3
        assert (r.k == 0) if r.len == 1 else (lo <= r.k <= r.len - 1)
        pos = list(r.positions)
        assert len(pos) == r.k == len(r.creative_id)
        assert len(set(pos)) == len(pos) and all(0 <= p < r.len for p in pos)


def test_zero_weight_positions_come_after_all_positive_ones(weighted, probs):
    for r in weighted.itertuples():
        w = probs[r.user_id]
        positive = sum(1 for x in w if x > 0)
        drawn = [w[p] for p in r.positions]
        first_zero = next((i for i, x in enumerate(drawn) if x <= 0), None)
        if first_zero is not None:
            assert first_zero >= positive


KEPT_SQL = """
WITH r AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
           WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
     k AS (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn FROM r)
SELECT user_id, list(creative_id ORDER BY time, creative_id, click_times NULLS FIRST) AS seq
FROM k WHERE rn <= 80 GROUP BY user_id
"""


def test_creatives_follow_positions(sf0001, weighted):
    kept = {r.user_id: list(r.seq) for r in duck_rows(KEPT_SQL, sf0001).itertuples()}
    for r in weighted.itertuples():
        seq = kept[r.user_id]
        assert r.len == len(seq)
        assert list(r.creative_id) == [seq[p] for p in r.positions]


def test_same_seed_same_rows_whatever_the_partitioning(spark, sf0001, weighted):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sequences.weighted_sequence_augmentation(spark, sf0001, epochs=2, seed=11).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["user_id", "epoch"]
    a = weighted.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert [list(x) for x in a.positions] == [list(x) for x in b.positions]
