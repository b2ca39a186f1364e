"""A hand-made race with every preparation rule exercised once.

Made up for the tests: one race 'f1', contenders A and B, 'None' and
'Indep' counted as Other and 'DK' as Undecided, fieldwork in March 2024.
"""

import datetime as dt

from sondeo.operators.config import RaceSettings
from sondeo.sources.sheet import RAW_SHEET_SCHEMA, ingest_poll_sheet

QUESTION = "Intención de voto por candidato-alianza"
HORIZON = dt.date(2024, 3, 13)

# source_id, start, end, sample size, choice, pct
POLLS = [
    ("p1", "2024-03-02", "2024-03-02", "1000", "A", 45.0),
    ("p1", "2024-03-02", "2024-03-02", "1000", "B", 35.0),
    ("p1", "2024-03-02", "2024-03-02", "1000", "None", 6.0),
    ("p1", "2024-03-02", "2024-03-02", "1000", "Indep", 4.0),
    ("p1", "2024-03-02", "2024-03-02", "1000", "DK", 10.0),
    ("p2", "2024-03-03", "2024-03-07", "800", "A", 48.0),
    ("p2", "2024-03-03", "2024-03-07", "800", "B", 40.0),
    ("p2", "2024-03-03", "2024-03-07", "800", "None", 0.0),
    ("p2", "2024-03-03", "2024-03-07", "800", "DK", 12.0),
    ("p3", "2024-03-07", "2024-03-09", None, "A", 44.0),
    ("p3", "2024-03-07", "2024-03-09", None, "B", 41.0),
    ("p3", "2024-03-07", "2024-03-09", None, "DK", 10.0),
    ("p4", "2024-03-04", "2024-03-06", "600", "A", 60.0),
    ("p4", "2024-03-04", "2024-03-06", "600", "DK", 40.0),
    ("p5", "2024-03-08", "2024-03-05", "700", "A", 50.0),
    ("p5", "2024-03-08", "2024-03-05", "700", "B", 50.0),
    (None, "2024-03-01", "2024-03-02", "500", "A", 99.0),
]


def sheet(spark):
    d = dt.date.fromisoformat
    rows = [(sid, "Casa Uno", n, "3.0", "Vivienda", d(s), d(s), d(e), QUESTION, None, c, "NA",
             None, pct, c, "f1", dt.datetime(2024, 3, 20))
            for sid, s, e, n, c, pct in POLLS]
    return ingest_poll_sheet(spark.createDataFrame(rows, RAW_SHEET_SCHEMA))


def settings(spark):
    cfg = spark.createDataFrame(
        [("f1", QUESTION, None, True, True, True, "A", "B", True, HORIZON)],
        "race string, question string, start_cutoff date, cutoff_inclusive boolean, "
        "key_with_source boolean, zero_fill boolean, lead string, rival string, "
        "win_probability boolean, election_date date")
    rules = spark.createDataFrame(
        [("f1", 1, "required", "A", None), ("f1", 2, "required", "B", None),
         ("f1", 3, "other", "None", "Otro"), ("f1", 4, "other", "Indep", "Otro"),
         ("f1", 5, "undecided", "DK", "Ns/Nc")],
        "race string, rule_no int, kind string, pattern string, target string")
    excl = spark.createDataFrame([], "race string, field string, value string")
    colors = spark.createDataFrame([("A", "#111111"), ("Otro", "#8C8C8C")],
                                   "party_name string, color_hex string")
    return RaceSettings.of(cfg, rules, excl, colors)
