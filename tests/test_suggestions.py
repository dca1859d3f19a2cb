"""Suggested tracks: none that a user has heard, and all rows of a user in one shuffle."""

from linemill.plans.suggestions import recommended_tracks
from tests.conftest import make_lines


def test_unheard_tracks_only(spark):
    heard = {1: [1, 2, 3], 2: [1, 2, 3, 4], 3: [1, 2, 4], 4: [1], 5: [9]}
    lines = make_lines(spark, [f"{user}|{track}|0|1|0" for user, tracks in heard.items() for track in tracks * 2], partitions=3)
    got = recommended_tracks(lines)
    assert "LeftAnti" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.user_id, r.rank, r.track_id) for r in got.collect()) == [(1, 1, 4), (3, 1, 3), (4, 1, 2), (4, 2, 3), (4, 3, 4)]
