"""XML record validation and extraction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from sorted_rows import rows

from vinylgraph.sources import xml_dump

# Records made up for the test, in the shape of the catalogue dumps.
ARTISTS = [
    "<artist><id>41</id><name>Mara Lindqvist</name><aliases><name id=\"9\">Alias</name></aliases>"
    "<groups><name>Group</name></groups><members><id>4</id><name>Member</name></members></artist>",
    "<artist>\n  <id>502</id>\n  <name>Café Ōra</name>\n  <profile>multi\nline</profile>\n</artist>",
    "<artist><id>7310</id><name>Salt, Smoke &amp; Co</name></artist>",
    "<artist><id>5</id><name/></artist>",
    "<artist><id>6</id><name>   </name></artist>",
    "<artist><id>7</id><name>Trunc",
    "<artist><id>8x</id><name>Bad Id</name></artist>",
    "<artist><id>9</id><name>One</name></artist><artist>",
    "<master id=\"1\"><main_release>2</main_release></master>",
]

MASTERS = [
    "<master id=\"610\"><main_release>6102</main_release><artists><artist><id>44</id><name>A</name></artist></artists>"
    "<title>T</title><videos><video><title>V</title></video></videos></master>",
    "<master id=\"611\"><main_release>6113</main_release><artists><artist><id>52</id></artist>"
    "<artist><id>51</id></artist><artist><id>53</id></artist></artists></master>",
    "<master id=\"3\"><main_release></main_release><artists><artist><id>1</id></artist></artists></master>",
    "<master id=\"4\"><main_release>9</main_release><artists/></master>",
]

RELEASES = [
    "<release id=\"21\" status=\"Draft\"><artists><artist><id>31</id></artist></artists><title>Harbour Lights</title>"
    "<extraartists><artist><id>50</id><role>Remix</role></artist></extraartists>"
    "<master_id>610</master_id><notes>line one\nline two</notes><tracklist>"
    "<track><position>A</position><title>Überfahrt</title></track>"
    "<track><title>Own</title><artists><artist><id>7</id></artist></artists><extraartists>"
    "<artist><id>8</id><role>Remix</role></artist><artist><id>9</id><role>Remix </role></artist>"
    "<artist><id>10</id><role>remix</role></artist><artist><id>11</id><role>Remix, Producer</role></artist>"
    "<artist><id>12</id><role>Presenter</role></artist></extraartists>"
    "<sub_tracks><track><title>Sub</title></track></sub_tracks></track>"
    "<track><position>C</position></track></tracklist>"
    "<videos><video><title>Video</title></video></videos><companies><company><id>77</id></company></companies></release>",
    "<release id=\"2\"><title>Tab\there</title><tracklist/></release>",
    "<release id=\"3\"><artists/><tracklist><track><title>x</title></track></tracklist></release>",
    "<release id=\"4\"><title>Cut",
]


def dump(spark, records, with_fetch=False):
    if with_fetch:
        t = dt.datetime(2014, 10, 1, tzinfo=dt.timezone.utc)
        data = [(i, "r.xml", r, t) for i, r in enumerate(records)]
        return spark.createDataFrame(data, "pos bigint, source_file string, record string, fetched_at timestamp")
    return spark.createDataFrame([(i, "a.xml", r) for i, r in enumerate(records)], "pos bigint, source_file string, record string")


def test_record_scan_flags_malformed_and_foreign_records(spark):
    got = rows(xml_dump.record_scan({"artist": dump(spark, ARTISTS)}), "pos", "ok")
    assert got == [(0, True), (1, True), (2, True), (3, True), (4, True), (5, False), (6, False), (7, False), (8, False)]


def test_artists_ignore_nested_names_and_keep_spaces(spark):
    parsed = xml_dump.parse_records(dump(spark, ARTISTS), "artist")
    got = rows(xml_dump.artists_from_parsed(parsed), "artist_id", "name")
    assert got == [(6, "   "), (41, "Mara Lindqvist"), (502, "Café Ōra"), (7310, "Salt, Smoke & Co")]


def test_masters_keep_artist_order_and_drop_incomplete(spark):
    parsed = xml_dump.parse_records(dump(spark, MASTERS), "master")
    got = rows(xml_dump.masters_from_parsed(parsed), "master_id", "main_release_id", "artist_ids")
    assert got == [(610, 6102, (44,)), (611, 6113, (52, 51, 53))]


def test_releases_and_tracks(spark):
    parsed = xml_dump.parse_records(dump(spark, RELEASES, with_fetch=True), "release")
    rel = rows(xml_dump.releases_from_parsed(parsed), "release_id", "master_id", "title", "artist_ids")
    assert rel == [(2, None, "Tab\there", ()), (3, None, "", ()), (21, 610, "Harbour Lights", (31,))]
    trk = rows(xml_dump.tracks_from_parsed(parsed), "release_id", "position", "artist_ids", "title", "remixer_ids")
    assert trk == [
        (3, 0, (), "x", ()),
        (21, 0, (31,), "Überfahrt", ()),
        (21, 1, (7,), "Own", (8,)),
        (21, 2, (31,), "", ()),
    ]


def test_record_closed_in_its_own_tag(spark):
    records = ['<release id="6"/>', ' <release id="7" status="a>b" /> ', "<release/>", '<release id="8"/><release id="9"/>']
    got = rows(xml_dump.record_scan({"release": dump(spark, records)}), "pos", "ok")
    assert got == [(0, True), (1, True), (2, False), (3, False)]


def test_extra_markup_around_a_record(spark):
    """Made-up records: tags in CDATA or comments are text, content after the element is not allowed."""
    records = [
        ('<release id="1"><title>a</title></release>', True),
        ('<release id="2"><title><![CDATA[<release x></release>]]></title></release>', True),
        ('<release id="3"><!-- </release> --><title>a</title></release>', True),
        ('<release id="4"/>', True),
        ('<release id="5"></release></release>', False),
        ('<release id="6"></release><foo></release>', False),
        ('<release id="7"></release><foo/>', False),
    ]
    dump = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(records)], "pos bigint, record string")
    found = {r.pos: r.ok for r in xml_dump.record_scan({"release": dump}).collect()}
    assert found == {n: ok for n, (_, ok) in enumerate(records)}


def test_record_shape(spark):
    # Made-up records for the test: each opens its tag once and closes it at most once, at the end, or fails.
    good = ["<a>x</a>", " <a b='1'>\n<ab>x</ab></a >\n", "<a/>", "<a b='1'/> ", "<a><!-- <a> --></a>", "<a><![CDATA[</a>]]></a>"]
    bad = ["", "<ab></ab>", "<a>", "x<a></a>", "<a></a>x", "<a></a></a>", "<a><a></a>", "<a/><a/>", "<a></a><!-- ", "<!-- <a></a> -->"]
    rows = spark.createDataFrame([(r,) for r in good + bad], "record string")
    assert {r.record for r in rows.where(xml_dump.record_shape_ok(F.col("record"), "a")).collect()} == set(good)
