"""Column functions: normalization, display names, lookup keys, id lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinylgraph.functions import display_name, lookup_key, normalize_text, parse_id_list, split_fields


def one(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = df.select("i", expr_fn(F.col("v")).alias("o")).orderBy("i").collect()
    return [r.o for r in out]


def test_normalize_text_cases(spark):
    values = ["TEST", "Rüter", " This is a\tTest ", "wait!(late night mix?)", "Øß Łódź", "Война", "a\nb", "K"]
    expected = ["test", "ruter", "thisisatest", "wait!(latenightmix?)", "odz", "", "a\nb", "k"]
    assert one(spark, normalize_text, values) == expected


def test_normalize_text_is_idempotent_ascii_and_case_free(spark):
    values = ["Ünïcödé Strîng", "ÀÉÎÕÜ àéîõü", "Ça va", "Mötley Crüe", "naïve café"]
    once = one(spark, normalize_text, values)
    twice = one(spark, normalize_text, once)
    upper = one(spark, normalize_text, [v.upper() for v in values])
    assert once == twice == upper
    assert all(all(ord(c) < 128 for c in s) for s in once)


def test_display_name_cases(spark):
    values = ["Persuader, The (6)", "Something", "Earth, Wind & Fire", "A (1), B (2)", "A,", "A,,B", "(3)", ""]
    expected = ["The Persuader (6)", "Something", "Wind & Fire Earth", "B A (2)", "A", "B  A", " (3)", ""]
    assert one(spark, display_name, values) == expected


def test_display_name_keeps_case_and_accents(spark):
    assert one(spark, display_name, ["Dahlbäck, Jesper", "ÉLAN (12)"]) == ["Jesper Dahlbäck", "ÉLAN (12)"]


def test_lookup_key_keeps_accents_and_inner_spaces(spark):
    values = ["  Rüter  ", "Ruter", "The  X", "\tA B\n", ""]
    assert one(spark, lookup_key, values) == ["rüter", "ruter", "the  x", "a b", ""]


@pytest.mark.parametrize(
    "text, expected",
    [("1,2,3", [1, 2, 3]), ("5,5", [5, 5]), ("8,", [8]), ("", []), ("5,?", None), ("+7", [7]), (" 1", None), ("1,,2", None)],
)
def test_parse_id_list(spark, text, expected):
    assert one(spark, parse_id_list, [text]) == [expected]


def test_split_fields_drops_trailing_empty_fields(spark):
    out = one(spark, lambda c: split_fields(c), ["a\tb\t", "a\t\tb", "", "\t\t"])
    assert out == [["a", "b"], ["a", "", "b"], [""], [""]]
