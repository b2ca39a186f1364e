import datetime as dt

import pytest

from sondeo.functions import ( sentence_case,
                               strip_accents, to_int,
                              to_number, trim_ws)
from sondeo.functions.stats import mean_half_even
from sondeo.sources.sheet import type_poll_rows


def test_trim_ws_strips_tabs_and_no_break_spaces(spark):
    rows = [(" a ",), ("\tb ",), ("c  d",), (None,), (" ",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(trim_ws("s")).collect()]
    assert out == ["a", "b", "c  d", None, ""]


def test_number_parsing(spark):
    rows = [("1200",), ("1,200",), ("1200.0",), ("1200.7",), ("-0.5",), ("NE",), (None,),
            ("",), ("99999999999",), ("1e3",), ("+7",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(to_int("s")).collect()]
    assert got == [1200, None, 1200, 1200, 0, None, None, None, None, None, 7]
    got = [r[0] for r in df.select(to_number("s")).collect()]
    assert got[:5] == [1200.0, None, 1200.0, 1200.7, -0.5]


def test_margin_rounds_half_even_on_the_typed_text(spark):
    from sondeo.sources.sheet import RAW_SHEET_SCHEMA
    texts = ["2.45", "2.35", "2.25", "2.83", "NE", None]
    raw = spark.createDataFrame([(None,) * 3 + (t,) + (None,) * 13 for t in texts],
                                RAW_SHEET_SCHEMA)
    got = [r.margin_of_error for r in type_poll_rows(raw).collect()]
    assert got == [2.4, 2.4, 2.2, 2.8, None, None]


def test_method_is_sentence_cased_without_accents(spark):
    df = spark.createDataFrame([("  TELEFÓNICA ",), ("en línea",), ("Cara a CARA",), (None,),
                                ("Viviendá",)], "m string")
    got = [r[0] for r in df.select(strip_accents(sentence_case(trim_ws("m")))).collect()]
    assert got == ["Telefonica", "En linea", "Cara a cara", None, "Vivienda"]


@pytest.mark.parametrize("values,expected", [
    ([12.2, 12.3], 12.2), ([12.3, 12.2, 12.25, 12.25], 12.2), ([0.05, 0.1], 0.1),
    ([45.35], 45.4), ([None, None], None), ([0.0, 0.0], 0.0)])
def test_mean_half_even_is_exact(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert df.agg(mean_half_even("v", 1)).first()[0] == expected
