"""User features on made-up rows where one user holds a third of all rows, against brute force."""

import random

import numpy as np
import pandas as pd
import pytest

from clicklens.operators import features as feat


def _rows():
    # Made-up enriched click rows: user 1 is heavy; nulls in counts and attributes are included.
    rnd = random.Random(5)
    out = []
    for u, n in [(1, 3000), *[(u, rnd.randint(1, 60)) for u in range(2, 120)]]:
        for _ in range(n):
            c = rnd.randint(1, 400)
            out.append((
                rnd.randint(1, 91), u, c,
                None if rnd.random() < 0.02 else rnd.choice([1, 1, 1, 2, 5, 0, -1]),
                None if c % 17 == 0 else c % 23,
                c % 7 + 1,
                None if c % 29 == 0 else c % 11,
            ))
    return out


def _brute(pdf: pd.DataFrame) -> dict:
    got = {}
    for u, g in pdf.groupby("user_id"):
        days = sorted(set(g["time"]))
        gaps = np.diff(days)
        run = best = 1
        for d in gaps:
            run = run + 1 if d == 1 else 1
            best = max(best, run)
        sums = g.dropna(subset=["advertiser_id"]).groupby("advertiser_id")["click_times"].sum(min_count=1).dropna()
        got[u] = {
            "len_active_days": len(days),
            "longest_consecutive_active_days": best,
            "active_days_gap_max": int(gaps.max()) if len(gaps) else None,
            "active_days_gap_std": float(gaps.std()) if len(gaps) else None,
            "num_unique_industry": g["industry"].nunique() + int(g["industry"].isna().any()),
            "advertiser_id_click_times_mean": float(sums.mean()) if len(sums) else None,
            "advertiser_id_click_times_std": float(sums.std(ddof=0)) if len(sums) else None,
        }
    return got


def test_features_with_a_heavy_user_match_brute_force(spark):
    schema = ("time int, user_id long, creative_id long, click_times int, advertiser_id long, "
              "product_category long, industry long")
    rows = _rows()
    df = spark.createDataFrame(rows, schema).repartition(7).distinct()
    got = {r["user_id"]: r.asDict() for r in feat.user_features(df).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).drop_duplicates()
    want = _brute(pdf)
    assert set(got) == set(want)
    for u, w in want.items():
        for k, v in w.items():
            if v is None:
                assert got[u][k] is None, (u, k)
            else:
                assert got[u][k] == pytest.approx(v), (u, k)
