"""Dump statement parsing: quotes, escapes, NULLs, field counts and typing."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tidemark.operators import dumps
from tidemark.operators.contract import ContractViolation
from tidemark.plans.staging import dump_to_table, parse_dump, read_staged_dump

LINES = [
    "-- a comment",
    "INSERT INTO `other_table` VALUES (1,2);",
    "INSERT INTO `market_history` VALUES (1,5,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6),"
    "(2,5,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6);",
    "INSERT INTO `market_history` VALUES (3,6,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6),"
    "(4,NULL,90,'ITEM_2',1004,2,'2020-01-01 07:00:00',1);",
    "INSERT INTO `market_history_archive` VALUES (5,6,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6);",
    " INSERT INTO `market_history` VALUES (6,6,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6);",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


def test_statement_filter_is_exact(spark):
    kept = dumps.statement_filter(lines_df(spark, LINES)).collect()
    assert [r.line_id for r in kept] == [2, 3]


def test_four_rows_three_six_hour_two_distinct(spark):
    typed = parse_dump(lines_df(spark, LINES)).drop("line_id", "tuple_no")
    assert typed.count() == 4
    six = dumps.granularity_filter(typed)
    assert six.count() == 3
    assert dumps.distinct_observations(six).count() == 2


def test_quoted_fields_and_escapes(spark):
    # Made-up item ids holding the characters a naive splitter breaks on.
    line = (
        "INSERT INTO `market_history` VALUES "
        "(1,1,1,'a,b),(c',1,1,'2020-01-01 00:00:00',6),"
        "(2,1,1,'it\\'s',1,1,'2020-01-01 00:00:00',6),"
        "(3,1,1,'',1,1,'2020-01-01 00:00:00',6),"
        "(4,1,1,NULL,1,1,'2020-01-01 00:00:00',6),"
        "(5,1,1,'NULL',1,1,'2020-01-01 00:00:00',6),"
        "(6,1,1,'back\\\\slash',1,1,'0000-00-00 00:00:00',6);"
    )
    rows = dumps.explode_rows(lines_df(spark, [line])).orderBy("tuple_no").collect()
    assert [r.fields[3] for r in rows] == ["a,b),(c", "it's", "", None, "NULL", "back\\slash"]
    assert [r.tuple_no for r in rows] == [1, 2, 3, 4, 5, 6]
    typed = parse_dump(lines_df(spark, [line])).orderBy("tuple_no").collect()
    assert typed[0].timestamp == dt.datetime(2020, 1, 1)
    assert typed[5].timestamp is None


def test_bad_numbers_become_null(spark):
    line = "INSERT INTO `market_history` VALUES (1.5,x,99999999999999999999,'I',3000000000,1,'2020-01-01 00:00:00',6);"
    row = parse_dump(lines_df(spark, [line])).first()
    assert row.id is None and row.item_amount is None and row.silver_amount is None and row.location is None


def test_wrong_field_count_fails_and_writes_nothing(spark, scratch):
    line = "INSERT INTO `market_history` VALUES (1,2,3);"
    with pytest.raises(ContractViolation):
        dump_to_table(spark, lines_df(spark, [line]), f"{scratch}/dump")
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_dump(lines_df(spark, [line])).collect()
    import os

    assert not os.path.exists(f"{scratch}/dump")


def test_dump_to_table_replaces_destination(spark, scratch):
    dst = f"{scratch}/dump"
    dump_to_table(spark, lines_df(spark, LINES), dst)
    dump_to_table(spark, lines_df(spark, LINES), dst)
    assert read_staged_dump(spark, dst).count() == 4


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


ITEM_TEXT = st.text(alphabet=st.sampled_from(list("AB,()'\\ xé_@")), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(st.one_of(st.none(), ITEM_TEXT), min_size=1, max_size=6))
def test_render_then_parse_round_trip(spark, items):
    tuples = ",".join(
        f"({i},{i},{i * 10},{'NULL' if v is None else _quote(v)},1003,1,'2020-01-01 06:00:00',6)"
        for i, v in enumerate(items)
    )
    line = f"INSERT INTO `market_history` VALUES {tuples};"
    rows = parse_dump(lines_df(spark, [line])).orderBy("tuple_no").collect()
    assert [r.item_id for r in rows] == items
    assert [r.id for r in rows] == list(range(len(items)))


def test_line_cut_inside_a_tuple_fails(spark, scratch):
    # Made-up statement truncated in the middle of its second tuple.
    line = "INSERT INTO `market_history` VALUES (1,5,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6),(2,5,500,'IT"
    with pytest.raises(ContractViolation):
        dump_to_table(spark, lines_df(spark, [line]), f"{scratch}/dump")
    spaced = "INSERT INTO `market_history` VALUES (1,5,500,'A',1003,1,'2020-01-01 06:00:00',6), (2,5,500,'B',1003,1,'2020-01-01 06:00:00',6) ;"
    dump_to_table(spark, lines_df(spark, [spaced]), f"{scratch}/dump2")
    assert read_staged_dump(spark, f"{scratch}/dump2").count() == 2


def test_spacing_case_comments_and_empty_fields(spark):
    line = (
        "INSERT INTO `market_history` (`id`, `values`) values (1, 2, 3, 'a, b', 5, 6, '2020-01-01 00:00:00', 6) , "
        "(2,,3,'',5,6, NULL ,6); -- made-up (trailing) comment"
    )
    rows = dumps.explode_rows(lines_df(spark, [line])).orderBy("tuple_no").collect()
    assert [r.fields for r in rows] == [
        ["1", "2", "3", "a, b", "5", "6", "2020-01-01 00:00:00", "6"],
        ["2", "", "3", "", "5", "6", None, "6"],
    ]


def test_cut_line_fails_every_reader_and_keeps_the_old_table(spark, scratch):
    dump_to_table(spark, lines_df(spark, LINES), f"{scratch}/dump")
    # Made-up statement that ends inside its second tuple.
    cut = "INSERT INTO `market_history` VALUES (1,5,500,'I',1003,1,'2020-01-01 06:00:00',6),(2,5,50"
    with pytest.raises(ContractViolation):
        dump_to_table(spark, lines_df(spark, [cut]), f"{scratch}/dump")
    assert read_staged_dump(spark, f"{scratch}/dump").count() == 4
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_dump(lines_df(spark, [cut])).collect()
