import os

import pytest
from msglog.streaming.positions import PositionStoreError, queue_positions, read_positions, record_position


def test_seek_matches_brute_force(spark):
    from msglog.operators.seek import batch_end_after

    offsets = [0, 1, 2, 5, 9, 10, 11, 40, 41, 100]
    pts = spark.createDataFrame([("q", o) for o in offsets], "stream string, offset long")
    starts = spark.createDataFrame(
        [(i, "q", s, n) for i, (s, n) in enumerate([(-1, 3), (2, 2), (9, 4), (11, None), (100, 2), (38, 50)])],
        "id int, stream string, start_after long, n long",
    )
    got = {r.id: (r.end_offset, r.n_messages)
           for r in batch_end_after(pts, starts, "id", width=4).collect()}
    for r in starts.collect():
        above = [o for o in offsets if o > r.start_after]
        take = above if r.n is None else above[: r.n]
        assert got[r.id] == ((take[-1] if take else None), len(take)), r


def test_missing_table_is_empty_but_bad_table_fails(spark, tmp_path):
    missing = str(tmp_path / "none")
    assert read_positions(spark, missing).count() == 0
    with pytest.raises(PositionStoreError):
        read_positions(spark, missing, must_exist=True)
    bad = tmp_path / "bad"
    bad.mkdir()
    # Made-up bytes for the test: a file that is not Parquet.
    (bad / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        read_positions(spark, str(bad)).count()
    wrong = str(tmp_path / "wrong")
    spark.createDataFrame([(1,)], "x int").write.parquet(wrong)
    with pytest.raises(PositionStoreError, match="no column consumer"):
        read_positions(spark, wrong)


def test_position_written_then_read(spark, tmp_path):
    path = str(tmp_path / "positions")
    record_position(spark, path, "c1", "ck", 0, {"orders": 41, "audit": 7})
    record_position(spark, path, "c1", "ck", 1, {"orders": 99})
    record_position(spark, path, "c2", "ck2", 5, {"orders": 500})
    rows = read_positions(spark, path).where("consumer = 'c1'").orderBy("batch_id", "end_offset").collect()
    assert [(r.batch_id, r.end_offset) for r in rows] == [(0, 7), (0, 41), (1, 99)]
    assert queue_positions(spark, path, "c1") == {"orders": 99, "audit": 7}
    assert queue_positions(spark, str(tmp_path / "none"), "c1") == {}


def test_unwritable_position_table_fails(spark, tmp_path):
    blocker = tmp_path / "file"
    blocker.write_text("x")
    with pytest.raises(PositionStoreError):
        record_position(spark, os.path.join(str(blocker), "positions"), "c", "k", 0, {"orders": 1})
