import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import codes, dates, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,want", [
    ("123 NE 5TH ST", "123 Ne 5th St"), ("mcDONALD", "mcdonald"), ("CAÑON", "CaÑon"),
    ("O'BRIEN-SMITH", "O'brien-smith"), ("", ""), (None, None), ("A  B", "A  B"),
])
def test_proper_case(spark, value, want):
    assert one(spark, text.proper_case, value) == want


@pytest.mark.parametrize("value,want", [
    ("123 NE 5TH ST", "123 NE 5th St"), ("MAIN ST SW", "Main St SW"), ("P.O. BOX 9", "P.O. Box 9"),
    ("PO BOX 12", "PO Box 12"), ("NE", "Ne"), ("1 AT&T WAY", "1 AT&T Way"), ("NE MAIN ST", "NE Main St"),
    ("7996 Sw Ridge Ave", "7996 SW Ridge Ave"), ("5 sw RD", "5 sw Rd"), ("P.o. BOX 9", "P.O. Box 9"), ("AT&T", "AT&T"),
])
def test_address_case(spark, value, want):
    assert one(spark, text.address_case, value) == want


@pytest.mark.parametrize("value", ["O'BRIEN-SMITH", "MCDONALD", "  ana maría", "3RD ST", "renée o'neil", "ÉLISE", ""])
def test_title_case_matches_python(spark, value):
    assert one(spark, text.title_case, value) == value.title()


def test_strip_ws_matches_python(spark):
    value = "  Ana\t\n "
    assert one(spark, text.strip_ws, value) == value.strip()


@pytest.mark.parametrize("value,want", [("MARY ANN LEE", ("MARY ANN", "LEE")), ("SAM", ("SAM", None))])
def test_split_last_space(spark, value, want):
    row = spark.createDataFrame([(value,)], "v string").select(*text.split_last_space("v")).first()
    assert tuple(row) == want


@pytest.mark.parametrize("value,want", [
    ("501", "00501"), ("501.0", "00501"), ("123456789", "123456789"), ("80202-1234", None), (None, None),
    ("00000", "00000"), ("0501", "00501"),
])
def test_pad_zip(spark, value, want):
    assert one(spark, text.pad_zip, value) == want


def test_strip_tags_and_escape(spark):
    assert one(spark, text.strip_tags, "<b>A &amp; B</b>") == "A &amp; B"
    assert one(spark, text.strip_tags, "a <> b") == "a <> b"
    import html
    raw = "Tom & \"Jerry\" <x> 'y'"
    assert one(spark, text.escape_html, raw) == html.escape(raw)


@pytest.mark.parametrize("value,union,local", [("UCW L07019 WEST", "UCW", "07019"), ("UCW LOCAL 7019", "UCW", None)])
def test_roster_local(spark, value, union, local):
    row = spark.createDataFrame([(value,)], "v string").select(codes.union_of("v"), codes.roster_local("v")).first()
    assert tuple(row) == (union, local)


@pytest.mark.parametrize("value,want", [("UCW 07019", "7019"), ("000", ""), ("NONE", None)])
def test_dues_local(spark, value, want):
    assert one(spark, codes.dues_local, value) == want


@pytest.mark.parametrize("value,want", [("13000", "D2-13"), ("13001", "D1"), ("5000", None), ("7019", "D7"), (None, None)])
def test_local_district(spark, value, want):
    assert one(spark, codes.local_district, value) == want


@pytest.mark.parametrize("value,head,cls", [
    ("Non Member - Active - X", "Non Member", "Non-Member"), ("Member - Retired", "Member", None),
    ("Member - Active", "Member", None), ("member - on leave - military", "member", "Member"),
    ("Agency Fee Payer - On Leave - Unpaid", "Agency Fee Payer", "AFP"),
])
def test_member_class(spark, value, head, cls):
    row = spark.createDataFrame([(value,)], "v string").select(codes.status_head("v"), codes.member_class("v")).first()
    assert tuple(row) == (head, cls)


@pytest.mark.parametrize("value,want", [
    ("2021-03-04 12:00:00", dt.date(2021, 3, 4)), ("2021-03-04 12:00:01", dt.date(2021, 3, 5)),
    ("2021-03-05 12:00:00", dt.date(2021, 3, 6)), ("2021-03-05 11:59:59", dt.date(2021, 3, 5)), ("junk", None),
])
def test_round_to_day(spark, value, want):
    assert one(spark, lambda c: dates.round_to_day(dates.parse_wall_clock(c)), value) == want


@pytest.mark.parametrize("value,want", [("2301_barg.xlsx", dt.date(2023, 1, 1)), ("barg.xlsx", None), ("2213_barg.xlsx", None)])
def test_period_from_file(spark, value, want):
    assert one(spark, dates.period_from_file, value) == want


def test_state_code(spark):
    assert one(spark, codes.state_code, "NORTH DAKOTA") == "ND"
    assert one(spark, codes.state_code, "COLORDO") is None


def test_no_python_in_scalar_plans(spark):
    df = spark.createDataFrame([("123 NE 5TH ST",)], "v string").select(
        text.address_case("v"), text.title_case("v"), text.pad_zip("v"), dates.round_to_day(dates.parse_wall_clock("v"))
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("value", ["12345\n", "12345.0\n", "1\r\n"])
def test_numbers_with_a_trailing_line_end_are_rejected(spark, value):
    # A value must be a number up to its very end, line terminators included.
    assert one(spark, text.is_whole_number, value) is False
    assert one(spark, text.pad_zip, value) is None


def test_wall_clock_with_a_trailing_line_end_is_not_parsed(spark):
    assert one(spark, dates.parse_wall_clock, "2021-03-04 05:06:07\n") is None
    assert one(spark, dates.parse_wall_clock, "2021-03-04 05:06:07") == dt.datetime(2021, 3, 4, 5, 6, 7)
