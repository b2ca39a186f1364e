import datetime as dt
import os

from sondeo.plans import modelling


def test_sparse_race_agrees_with_a_long_sampler(spark, data_root):
    """Means on day 45 from long Markov chains over the same model."""
    shares = modelling.estimate_daily_shares(spark, os.path.join(data_root, "sf0.01"))
    got = {row.choice: row.mean for row in shares.where(
        "race = 'laguna000016_diputacion' AND day = 45").collect()}
    expected = {"Amaranta Ibargüen": 0.080, "Ns/Nc": 0.195, "Otro": 0.091, "Renata Anaya-Prieto": 0.634}
    assert got.keys() == expected.keys()
    assert all(abs(got[choice] - mean) <= 0.005 for choice, mean in expected.items())
