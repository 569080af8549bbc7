"""Readers of the tab-separated files: field rules, title repair, numbering."""

from __future__ import annotations

from pyspark.sql import functions as F
from sorted_rows import rows, sort_key

from vinylgraph.sources import tsv
from vinylgraph.sources.sinks import tsv_line


def lines(spark, texts, start=0, step=1):
    data = [(start + i * step, "f.tsv", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "line_no bigint, source_file string, line string")


def test_artists_reader_drops_bad_lines_and_inverts_names(spark):
    df = lines(spark, ["1\tPersuader, The (6)", "", "12x\tBad", "3", "4\tName \t", "5\tA\tB"])
    assert rows(tsv.read_artists_tsv(df)) == [(1, "The Persuader (6)"), (4, "Name"), (5, "A")]


def test_releases_reader_field_rules(spark):
    df = lines(spark, ["1\t\tT\t5", "1\t9\tT\t", "1\t9\tA\tB\t5", "2\t7\tT\t3,3,4", "x\t7\tT\t3", "3\t7\tT\t3,?"])
    assert rows(tsv.read_releases_tsv(df)) == [(1, None, "T", (5,)), (2, 7, "T", (3, 3, 4))]


def test_tracks_reader_repairs_titles(spark):
    texts = [
        "1\t2\tT\t",
        "1\t2\t\t",
        "1\t2\t\t8",
        "1\t2\tA\tB\t8",
        "1\t2\tA\t7\t8",
        "1\t2\tT\t8,x",
        "1\t2\tT\t8,",
        "1\t2,?\tT\t",
        "1\t5,5\tT\t",
    ]
    got = rows(tsv.read_tracks_tsv(lines(spark, texts)))
    assert got == sorted(
        [
            (0, (1,), (2,), "T", ()),
            (1, (1,), (2,), "", (8,)),
            (2, (1,), (2,), "A B 8", ()),
            (3, (1,), (2,), "A", (7,)),
            (4, (1,), (2,), "T 8,x", ()),
            (5, (1,), (2,), "T", (8,)),
            (7, (1,), (5, 5), "T", ()),
        ],
        key=sort_key,
    )


def test_track_numbering_is_dense_in_file_order_across_splits(spark):
    texts = [f"{i}\t{i % 7}\tTitle {i}\t" if i % 5 else "bad" for i in range(3000)]
    df = lines(spark, texts, start=10, step=3).repartition(13)
    got = tsv.read_tracks_tsv(df).orderBy("track_id").collect()
    titles = [t for t in texts if t != "bad"]
    assert [r.track_id for r in got] == list(range(len(titles)))
    assert [r.title for r in got] == [t.split("\t")[2] for t in titles]


def test_many_tasks_number_the_rows(spark):
    """100,000 records with two rows each are numbered without gaps, and not by one task."""
    from vinylgraph.operators.numbering import number_rows

    rows = spark.range(200_000).select(F.shiftright("id", 1).alias("pos"), (F.col("id") % 2).alias("place"))
    got = number_rows(rows, "pos", "n", then_by=("place",)).withColumn("task", F.spark_partition_id())
    wrong = F.count_if(F.col("n") != 2 * F.col("pos") + F.col("place"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # Spark would merge the tasks of so few rows
    try:
        tasks = got.groupBy("task").agg(F.count("*").alias("rows"), wrong.alias("wrong")).collect()
    finally:
        spark.conf.set(merging, before)
    assert sum(t.rows for t in tasks) == 200_000 and not any(t.wrong for t in tasks)
    assert len(tasks) > 1


def test_numbering_with_small_ranges_matches(spark):
    from vinylgraph.operators.numbering import number_rows

    df = spark.createDataFrame([(p,) for p in [5, 1, 900, 77, 3, 1000000]], "pos bigint")
    got = number_rows(df, "pos", "n", range_bits=2).orderBy("pos").collect()
    assert [(r.pos, r.n) for r in got] == [(1, 0), (3, 1), (5, 2), (77, 3), (900, 4), (1000000, 5)]


def test_quarantine_reasons(spark):
    a = lines(spark, ["1\tA", "x\tB", "", "7"])
    r = lines(spark, ["1\t\tT\t5", "1\t9\tT\t", "z\t9\tT\t4"])
    t = lines(spark, ["1\t2\tT\t", "1\t2", "1\tq\tT\t"])
    got = rows(tsv.tsv_quarantine(a, r, t))
    assert got == sorted(
        [
            ("artist_lines", 1, "bad_id"),
            ("artist_lines", 2, "fields"),
            ("artist_lines", 3, "fields"),
            ("release_lines", 1, "fields"),
            ("release_lines", 2, "bad_id"),
            ("track_lines", 1, "fields"),
            ("track_lines", 2, "bad_id"),
        ],
        key=sort_key,
    )


def test_dedup_line_layout_and_read_back(spark):
    df = spark.createDataFrame(
        [(31, [6, 2], [14], "Low Tide", []), (32, [9], [14, 15], "High\tTide", [16, 17])],
        "track_id bigint, release_ids array<bigint>, artist_ids array<bigint>, title string, remixer_ids array<bigint>",
    )
    written = df.select(tsv_line(df, df.columns).alias("line"))
    assert sorted(r.line for r in written.collect()) == ["31\t6,2\t14\tLow Tide\t", "32\t9\t14,15\tHigh Tide\t16,17"]
    back = tsv.read_dedup_tracks_tsv(written)
    assert rows(back) == [(31, (6, 2), (14,), "Low Tide", ()), (32, (9,), (14, 15), "High Tide", (16, 17))]
