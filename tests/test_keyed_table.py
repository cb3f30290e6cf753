"""The keyed table that micro-batches merge into: latest version wins, replays are idempotent."""

import tempfile

from clicklens.streaming import keyed_table


def _batch(spark, rows):
    return spark.createDataFrame(rows, "k long, day int, n long")


def test_latest_version_per_key_and_replay(spark):
    path = tempfile.mkdtemp(prefix="clicklens-keyed-") + "/t"
    assert keyed_table.current(spark, path, ["k", "day"], ["n"]) is None
    keyed_table.merge_batch(_batch(spark, [(1, 1, 5), (2, 1, 1)]), 0, path)
    keyed_table.merge_batch(_batch(spark, [(1, 1, 7), (3, 2, 2)]), 1, path)
    # Batch 1 replayed after a failure, with the same content: nothing doubles.
    keyed_table.merge_batch(_batch(spark, [(1, 1, 7), (3, 2, 2)]), 1, path)
    got = {(r.k, r.day): r.n for r in keyed_table.current(spark, path, ["k", "day"], ["n"]).collect()}
    assert got == {(1, 1): 7, (2, 1): 1, (3, 2): 2}


def test_compact_keeps_current_content(spark):
    root = tempfile.mkdtemp(prefix="clicklens-keyed-")
    keyed_table.merge_batch(_batch(spark, [(1, 1, 1)]), 0, f"{root}/t")
    keyed_table.merge_batch(_batch(spark, [(1, 1, 2), (2, 2, 3)]), 1, f"{root}/t")
    out = keyed_table.compact(spark, f"{root}/t", ["k", "day"], ["n"], f"{root}/compact")
    assert sorted((r.k, r.day, r.n) for r in out.collect()) == [(1, 1, 2), (2, 2, 3)]
