"""Sequences of vocabulary indices: the same whether dimension tables go to every task or are dealt by key."""

from clicklens.functions import joins
from clicklens.operators import sequences as seq


def test_indices_are_looked_up_once_per_ad(spark, monkeypatch):
    """Invented clicks: 30 users, the last 3 clicks kept, one creative outside the vocabulary."""
    clicks = [(user, day, (user * day) % 7, day % 3 or None) for user in range(30) for day in range(1, 2 + user % 5)]
    rows = spark.createDataFrame(clicks, "user_id long, time int, creative_id long, click_times int")
    ads = spark.createDataFrame([(c, c % 2) for c in range(7)], "creative_id long, industry long")
    fields = ["creative_id", "industry", "click_times", "time"]
    tokens = seq.token_columns(rows.join(ads, "creative_id"), fields)
    vocab = seq.build_vocabulary(seq.tokens_long(tokens, fields)).where("not (field = 'creative_id' and token = '3')")
    index = {(r.field, r.token): r.idx for r in vocab.collect()}
    vocab = spark.createDataFrame([(*k, v) for k, v in index.items()], "field string, token string, idx int")

    text = lambda value: "un" if value is None else str(value)
    expected = {}
    for user in range(30):
        kept = sorted(c for c in clicks if c[0] == user)[-3:]
        values = [{"creative_id": c, "industry": c % 2, "click_times": n, "time": day} for _, day, c, n in kept]
        expected[user] = [[index.get((f, text(v[f])), 0) for v in values] + [0] * (3 - len(kept)) for f in fields] + [len(kept)]
    for rows_for_every_task in (joins.ROWS_FOR_EVERY_TASK, 0):
        monkeypatch.setattr(joins, "ROWS_FOR_EVERY_TASK", rows_for_every_task)
        encoded = seq.encode_sequences(tokens, seq.token_columns(ads, fields[:2]), vocab, fields, 3)
        assert {r.user_id: list(r)[1:] for r in encoded.collect()} == expected
        # Clicks are not multiplied by their fields: only ads are.
        wide = encoded._jdf.queryExecution().optimizedPlan().toString()
        assert wide.count("Generate explode") == 1
