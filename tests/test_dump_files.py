"""Dump files and text files, read in one part and in many."""

from __future__ import annotations

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from vinylgraph.sources import tsv, xml_dump, xml_files
from vinylgraph.sources.text_files import read_numbered_lines
from vinylgraph.sources.xml_files import STATES, effects, markup, markup_table, read_xml_records

RECORDS = [
    '<artist><id>1</id><name>A &amp; B</name></artist>',
    '<artist>\n  <id>2</id>\n  <name>\r\nTwo\n</name>\n</artist>',
    '<artist><id>3</id><name><![CDATA[</artist>\n<artist>\n]]></name></artist>',
    '<artist note="a > b\n</artist>" other=\'"\n>\'><id>4</id><name>x</name></artist>',
    '<artist><!-- </artist>\n <artist> " -->\n<id>5</id><name>é日本</name></artist >',
    '<artist id="6"/>',
    '<artist><id>7</id><artist><id>8</id></artist><b/>\n</artist>',
]


@pytest.fixture
def cut_at(spark):
    """Have files read in parts of so many bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}

    def cut(size: int) -> None:
        spark.conf.set(names[0], str(size))
        spark.conf.set(names[1], "0")

    yield cut
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [13, 60, 1 << 27])
@pytest.mark.parametrize("line_end", ["\n", ">"])
def test_records_of_a_file_in_parts(spark, tmp_path, cut_at, size, line_end):
    head = '<?xml version="1.0"?>\n<!DOCTYPE artists>\n<!-- <artists><artist> -->\n<artists count="9">\n'
    text = head + "\n".join(RECORDS) + "\n<!-- the\nend --></artists>\n"
    (tmp_path / "artists 1.xml").write_bytes(text.encode())
    (tmp_path / "artists 2.xml").write_bytes(f"<artists>{RECORDS[5]}{RECORDS[0]}\n{RECORDS[0]}</artists>".encode())
    cut_at(size)
    rows = read_xml_records(spark, str(tmp_path), line_end).orderBy("source_file", "position").collect()
    assert [r.record for r in rows if r.source_file == "artists 1.xml"] == RECORDS
    assert [r.record for r in rows if r.source_file == "artists 2.xml"] == [RECORDS[5], RECORDS[0], RECORDS[0]]
    assert all(text.encode()[r.position :].startswith(r.record.encode()) for r in rows if r.source_file == "artists 1.xml")


def test_a_truncated_file_loses_its_last_record_only(spark, tmp_path, cut_at):
    (tmp_path / "a.xml").write_text("<artists>\n" + "\n".join(RECORDS)[:-20])
    (tmp_path / "b.xml").write_text("")
    cut_at(40)
    assert [r.record for r in read_xml_records(spark, str(tmp_path)).orderBy("position").collect()] == RECORDS[:-1]


def test_effects_equal_reading_on_from_each_state():
    r = random.Random(3)
    marks = ["<a>", "</a>", "<b/>", "<!--", "-->", "<![CDATA[", "]]>", "<?", "?>", "<!", '"', "'", "<a b=", ">", "x", "\n", "/"]
    for _ in range(3000):
        text = "".join(r.choice(marks) for _ in range(r.randint(0, 14))).encode()
        for state, effect in enumerate(effects(text)):
            found = list(markup(text, state))
            assert effect == (found[-1][4] if found else state, sum(f[3] for f in found)), (text, STATES[state])


def test_tags_read_at_once_equal_those_read_one_by_one():
    r = random.Random(4)
    marks = ["<a>", "</a>", "<b/>", "<b x='1>2'>", '<b y="<">', "<b z=\"it's\">", "<!-- <a> -->", "<![CDATA[</a>]]>", "<?x?>", "'", '"', "<", ">", "x", "\n"]
    for _ in range(2000):
        text = "".join(r.choices(marks, [9, 9, 9, *[1] * 12], k=r.randint(0, 14))).encode()
        for state in range(len(STATES)):
            assert [tuple(row) for row in markup_table(text, state).tolist()] == list(markup(text, state)), (text, STATES[state])


def test_records_feed_the_extractors(spark, tmp_path):
    release = '<release id="5"><title>T</title><artists><artist><id>1</id></artist></artists><tracklist><track><title>a</title></track></tracklist></release>'
    (tmp_path / "releases.xml").write_text(f"<releases>\n{release}\n{release.replace('5', '6')}\n</releases>")
    rows = read_xml_records(spark, str(tmp_path)).withColumnRenamed("position", "pos")
    parsed = xml_dump.parse_records(rows, "release")
    assert sorted(r.release_id for r in xml_dump.releases_from_parsed(parsed).collect()) == [5, 6]
    assert xml_dump.tracks_from_parsed(parsed).count() == 2


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1 << 27])
def test_numbered_lines(spark, tmp_path, cut_at, size):
    (tmp_path / "a +b.txt").write_bytes("one\ttwo \t\r\n\r\n\nfour\rfive é\r\rseven\n".encode())
    (tmp_path / "c.txt").write_bytes(b"same\nsame\nno end")
    (tmp_path / "empty.txt").write_bytes(b"")
    cut_at(size)
    rows = read_numbered_lines(spark, str(tmp_path)).orderBy("source_file", "line_no").collect()
    want = {"a +b.txt": ["one\ttwo \t", "", "", "four", "five é", "", "seven"], "c.txt": ["same", "same", "no end"]}
    assert [tuple(r) for r in rows] == [(name, k, line) for name, lines in want.items() for k, line in enumerate(lines)]


def test_lines_feed_the_readers(spark, tmp_path):
    (tmp_path / "tracks").write_text("1\t5\tA\t\nbad\n2\t5\tB\t7\n")
    lines = read_numbered_lines(spark, str(tmp_path / "tracks"))
    got = tsv.read_tracks_tsv(lines).orderBy("track_id").collect()
    assert [(r.track_id, r.release_ids, r.title, r.remixer_ids) for r in got] == [(0, [1], "A", []), (1, [2], "B", [7])]
