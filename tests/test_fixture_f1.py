import datetime as dt

import numpy as np
import pytest
from sondeo.operators import inputs as I
from sondeo.operators.prepare import prepare_race_polls
from sondeo.operators.quality import poll_totals
from tests import fixture_f1 as F1


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_race_polls(F1.sheet(spark), F1.settings(spark)).cache()


def test_preparation_keeps_three_polls_in_eleven_rows(prepared):
    rows = prepared.collect()
    assert len(rows) == 11
    by_poll = {}
    for r in rows:
        by_poll.setdefault(r.source_id, {})[r.choice] = r
    assert sorted(by_poll) == ["p1", "p2", "p3"]
    assert by_poll["p1"]["Otro"].pct == 10.0
    assert by_poll["p1"]["A"].start_date == dt.date(2024, 3, 1)
    assert by_poll["p1"]["A"].duration == 1
    assert by_poll["p2"]["Otro"].pct == 0.0
    assert by_poll["p1"]["A"].color == "#111111" and by_poll["p1"]["B"].color is None


def test_only_p3_total_is_flagged(prepared):
    bad = poll_totals(prepared, only_bad=True).collect()
    assert [(r.source_id, r.total) for r in bad] == [("p3", 95.0)]


def test_model_inputs(spark, prepared):
    s = F1.settings(spark)
    rows = I.model_inputs(prepared, s, F1.HORIZON).collect()
    got = {(r.poll_id, r.choice): r for r in rows}
    polls = {r.poll_id: r for r in rows}
    assert {r.t0 for r in rows} == {dt.date(2024, 3, 1)} and {r.t_days for r in rows} == {12}
    assert sorted((r.end_day, r.duration, r.sample_size) for r in polls.values()) == [
        (4, 1, 1000), (7, 4, 800), (9, 2, 900)]
    p2 = [p for p, r in polls.items() if r.end_day == 7][0]
    p3 = [p for p, r in polls.items() if r.end_day == 9][0]
    assert got[(p2, "Otro")].pct == 0.1
    assert got[(p3, "Otro")].pct == 5.0
