"""Ingest of small invented dumps, in one run and in several."""

from __future__ import annotations

import pytest

from vinylgraph.plans import dumps
from vinylgraph.plans.ingest import TABLES, commits, read_ingested

ARTISTS = [("a1", "<artist><id>1</id><name>Anna, The</name></artist>"), ("a1", "<artist><id>2</id><name/></artist>"), ("a2", "<artist><id>3</id><name>x</name>")]
MASTERS = [("m", '<master id="7"><main_release>10</main_release><artists><artist><id>1</id></artist></artists></master>')]
_RELEASE = '<release id="{}"><master_id>7</master_id><title>T</title><artists><artist><id>1</id></artist></artists><tracklist>{}</tracklist></release>'
_TRACK = "<track><title>Song</title><extraartists><artist><id>5</id><role>Remix</role></artist></extraartists></track>"
RELEASES = [("r1", _RELEASE.format(10, _TRACK)), ("r1", _RELEASE.format(10, _TRACK)), ("r2", _RELEASE.format(11, _TRACK * 2)), ("r3", _RELEASE.format("x", _TRACK))]

EXPECTED = {
    "artists": [(1, "Anna, The"), (194, "Various")],
    "masters": [(7, 10, [1])],
    "releases": [(10, 7, "T", [1]), (10, 7, "T", [1]), (11, 7, "T", [1])],
    "raw_tracks": [(0, 0, 10, [1], "Song", [5]), (1, 0, 10, [1], "Song", [5]), (2, 0, 11, [1], "Song", [5]), (2, 1, 11, [1], "Song", [5])],
    "malformed": [("artist", 2, ARTISTS[2][1]), ("release", 3, RELEASES[3][1])],
}


def _write(spark, folder, **tables) -> str:
    for kind, rows in tables.items():
        frame = spark.createDataFrame([(k, *row, None) for k, row in enumerate(rows)], "pos long, source_file string, record string, fetched_at timestamp")
        frame.write.parquet(f"{folder}/{kind}_dump.parquet")
    return str(folder)


def _check(spark, out, counts):
    assert {r.table: r.rows for r in counts.collect()} == {name: len(rows) for name, rows in EXPECTED.items()}
    for name in TABLES:
        assert sorted(tuple(r) for r in read_ingested(spark, out, name).collect()) == EXPECTED[name]


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_tables_and_counts(spark, tmp_path, files_at_once):
    root, out = _write(spark, tmp_path / "in", artist=ARTISTS, master=MASTERS, release=RELEASES), str(tmp_path / "out")
    _check(spark, out, dumps.ingest_catalog(spark, root, out, files_at_once))
    assert len(commits(spark, out)) == (4 if files_at_once is None else 7)


def test_a_restart_reads_unfinished_files_only(spark, tmp_path, monkeypatch):
    root, out = _write(spark, tmp_path / "in", artist=ARTISTS, master=MASTERS, release=RELEASES), str(tmp_path / "out")
    parse, read = dumps.xml_dump.parse_records, []

    def stop_at_second_release_file(records, kind):
        read.append((kind, sorted({r.source_file for r in records.select("source_file").collect()})))
        if read[-1] == ("release", ["r2"]) and read.count(read[-1]) == 1:
            raise KeyboardInterrupt
        return parse(records, kind)

    monkeypatch.setattr(dumps.xml_dump, "parse_records", stop_at_second_release_file)
    with pytest.raises(KeyboardInterrupt):
        dumps.ingest_catalog(spark, root, out, 1)
    read.clear()
    read.append(("release", ["r2"]))  # let it pass this time
    for _ in range(2):
        _check(spark, out, dumps.ingest_catalog(spark, root, out, 1))
    assert read[1:] == [("release", ["r2"]), ("release", ["r3"])]
