import math
from sondeo.operators.inputs import poll_evidence


def test_negative_share_counts_as_a_tenth_and_gaps_drop_the_poll(spark):
    inputs = spark.createDataFrame(
        [("r", 1, 5, 2, 500, "a", 59.9), ("r", 1, 5, 2, 500, "b", -0.4), ("r", 1, 5, 2, 500, "c", 40.0),
         ("r", 2, 5, 2, 500, "a", 50.0), ("r", 2, 5, 2, 500, "b", 25.0), ("r", 2, 5, 2, 500, "c", 25.0),
         ("r", 3, 5, 2, 500, "a", None), ("r", 4, 5, 2, None, "a", 50.0)],
        "race string, poll_id int, end_day int, duration int, sample_size int, choice string, pct double")
    got = {row.choice: (row.polls, row.sum_log_share) for row in poll_evidence(inputs).collect()}
    assert {choice: polls for choice, (polls, _) in got.items()} == {"a": 2, "b": 2, "c": 2}
    for choice, shares in {"a": (0.599, 0.5), "b": (0.001, 0.25), "c": (0.4, 0.25)}.items():
        assert math.isclose(got[choice][1], sum(map(math.log, shares)))
