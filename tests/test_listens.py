"""Listening log: distinct listeners, invalid records, approximate counts."""

import pytest

from linemill.plans import listens
from tests.conftest import make_lines

LOG = ["7|50|0|1|0", "007|50|1|0|0", "8|50|0|0|0|", "9|50|0|1|", "9|60|0|1|0|1", "9|6|0|0|0"]


@pytest.mark.parametrize("partitions", [1, 3])
def test_unique_listeners_and_invalid_count(spark, partitions):
    lines = make_lines(spark, LOG, partitions=partitions)
    assert sorted(tuple(r) for r in listens.unique_listeners(lines).collect()) == [(6, 1), (50, 2)]
    assert listens.listen_invalid_count(lines).first().invalid_records == 2


def test_per_file_and_per_pair_counts(spark):
    lines = make_lines(spark, LOG + ["7|50|1|1|1"])
    assert [tuple(r) for r in listens.invalid_listens_by_file(lines).collect()] == [("f1.txt", 7, 2)]
    plays = {(r.user_id, r.track_id): r.plays for r in listens.user_track_plays(lines).collect()}
    assert plays == {(7, 50): 3, (8, 50): 1, (9, 6): 1}
    assert {tuple(r) for r in listens.track_play_counts(lines).collect()} == {(50, 4, 2), (6, 1, 1)}
    assert {tuple(r) for r in listens.tracks_per_user(lines).collect()} == {(7, 3, 1), (8, 1, 1), (9, 1, 1)}


@pytest.mark.parametrize("bad", ["", "x|50|0|0|0", "7", "7|5a|0|0"])
def test_bad_ids_fail_even_on_invalid_lines(spark, bad):
    with pytest.raises(Exception, match="listen record"):
        listens.unique_listeners(make_lines(spark, LOG + [bad])).collect()


def test_approximate_counts_within_bounds(spark, data_dir):
    from linemill.plans.tables import line_table

    lines = line_table(spark, f"{data_dir}/sf0.01", listens.TABLE)
    exact = dict(listens.unique_listeners(lines).collect())
    approx = dict(listens.approx_unique_listeners(lines).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_u = {r.user_id: r.tracks for r in listens.tracks_per_user(lines).collect()}
    approx_u = dict(listens.approx_tracks_per_user(lines).collect())
    assert set(exact_u) == set(approx_u)
    assert all(abs(approx_u[k] - exact_u[k]) <= 0.05 * exact_u[k] for k in exact_u)
