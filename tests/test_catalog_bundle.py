"""The whole catalogue's import files, from a small invented catalogue."""

from __future__ import annotations

import os

import pytest

from vinylgraph.plans import previous_files as pf
from vinylgraph.sources.plain_files import write_plain_files

ARTISTS = ["1\tOld Name", "2\tDuo, The (2)", "1\tAnna B", "x\tbad", ""]
RELEASES = ["10\t\tFirst\t1,2", "11\t7\tSecond\t2", "12\t\tNo artist\t", "10\t\tFirst Again\t1,1"]
TRACKS = ["10\t1\tSong\t2", "11\t1\tSONG\t2", "11\t2,9\tOther\t"]


@pytest.fixture
def catalogue(spark, tmp_path):
    for name, lines in (("artist_lines", ARTISTS), ("release_lines", RELEASES), ("track_lines", TRACKS)):
        rows = [(10 * k, "f", line) for k, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_no long, source_file string, line string").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


EXPECTED = {
    "artist_nodes.tsv": (
        "i:id\texternal_id:int\tname:string\tnormalized:string\tl:label",
        ["1\t1\tAnna B\tannab\tArtist", "2\t2\tThe Duo (2)\ttheduo(2)\tArtist"],
    ),
    "tracklist_nodes.tsv": (
        "i:id\texternal_id:int\ttitle:string\tnormalized:string\tl:label",
        ["12\t10\tFirst Again\tfirstagain\tTracklist", "13\t11\tSecond\tsecond\tTracklist"],
    ),
    "track_nodes.tsv": (
        "i:id\texternal_id:int\ttitle:string\tnormalized:string\tl:label",
        ["14\t0\tSong\tsong\tTrack", "16\t2\tOther\tother\tTrack"],
    ),
    "relationships.tsv": (
        "start\tend\ttype",
        [
            "1\t12\tHAS_TRACKLIST", "1\t12\tHAS_TRACKLIST", "2\t13\tHAS_TRACKLIST", "12\t14\tHAS_TRACK", "13\t14\tHAS_TRACK", "13\t16\tHAS_TRACK",
            "1\t14\tHAS_TRACK", "2\t16\tHAS_TRACK", "2\t14\tHAS_REMIX",
        ],
    ),
}


def test_four_plain_files(spark, catalogue, tmp_path):
    out = tmp_path / "import"
    for _ in range(2):  # the second run replaces the files of the first
        rows = pf.export_catalog_bundle(spark, catalogue, str(out)).collect()
        assert sorted(name for name in os.listdir(out) if not name.startswith(".")) == sorted(EXPECTED)
        for name, (header, lines) in EXPECTED.items():
            first, *rest = (out / name).read_text().splitlines()
            assert first == header and sorted(rest) == sorted(lines)
            assert [r.line for r in rows if r.file == name and r.header] == [header]
            assert sorted(r.line for r in rows if r.file == name and not r.header) == sorted(lines)


def test_a_stopped_run_leaves_the_old_files(spark, tmp_path):
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    write_plain_files(spark, str(tmp_path), {"one": ("head", lines), "two": ("head", lines.limit(0))})
    (tmp_path / "other").write_text("left alone")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|zero"):
        write_plain_files(spark, str(tmp_path), {"one": ("new", lines), "two": ("new", lines.selectExpr("string(1 / (length(line) - 1))"))})
    assert (tmp_path / "one").read_text().splitlines() == ["head", "a", "b"]
    assert [(tmp_path / name).read_text() for name in ("two", "other")] == ["head\n", "left alone"]
