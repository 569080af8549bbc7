"""Releases of favourite artists are reported once, however their records land."""

from __future__ import annotations

import random

import pytest

from vinylgraph.streaming import releases as rs

FAVOURITES = [(1,), (2,), (2,)]
KNOWN = [(10,), (10,), (99,)]


def _release(number: int, main: list[int], *tracks: tuple[list[int], list[tuple[int, str]]]) -> str:
    artist = lambda i, role="": f"<artist><id>{i}</id>{role and f'<role>{role}</role>'}</artist>"
    listed = "".join(
        f"<track><title>t</title><artists>{''.join(map(artist, own))}</artists><extraartists>{''.join(artist(*e) for e in extra)}</extraartists></track>"
        for own, extra in tracks
    )
    return f'<release id="{number}"><title>x</title><artists>{"".join(map(artist, main))}</artists><tracklist>{listed}</tracklist></release>'


RECORDS = [
    _release(10, [1], ([], [])),  # known
    _release(11, [1], ([], []), ([], [])),  # inherited artist, twice
    _release(11, [3], ([3], [])),  # a later version without the favourite
    _release(12, [1], ([3], [(2, "Remix"), (1, "Producer")])),  # only the remixer counts
    _release(13, [1, 2], ([2, 1, 2], [])),
    _release(14, [1]),  # no tracks
    _release(15, [1], ([], []))[:-5],  # malformed
    _release(11, [1], ([], [])),  # sent again
]
EXPECTED = {(11, 1), (12, 2), (13, 1), (13, 2)}


@pytest.mark.parametrize("seed", [0, 1])
def test_each_pair_once_in_any_order_and_over_restarts(spark, tmp_path, seed):
    r = random.Random(seed)
    rows = [(k, "f", record, None) for k, record in enumerate(RECORDS)]
    r.shuffle(rows)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    favourites, known = spark.createDataFrame(FAVOURITES, "artist_id long"), spark.createDataFrame(KNOWN, "release_id long")
    for part in (rows[:3], rows[3:4], rows[4:], []):  # a restart after each part, the last with nothing new
        if part:
            spark.createDataFrame(part, rs.RELEASE_DUMP_SCHEMA).coalesce(1 + seed).write.mode("append").parquet(landing)
        rs.await_all(rs.start_favorite_releases(spark, landing, favourites, known, out, checkpoint, {"availableNow": True}, 1))
    got = [tuple(row) for row in rs.favorite_releases(spark, out).collect()]
    assert len(got) == len(EXPECTED) and set(got) == EXPECTED
