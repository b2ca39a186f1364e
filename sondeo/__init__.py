"""Poll aggregation on Spark.

Cleans and harmonises published opinion polls for many races at once, checks
their quality, estimates each contender's daily support with a Bayesian
random-walk model, and derives credible intervals, win probabilities and
report tables. Every step is a Spark DataFrame job keyed by ``race``; the
per-race settings are themselves small tables joined on ``race``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
