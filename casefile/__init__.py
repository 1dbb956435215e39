"""casefile: analyses of fatal police shooting records against city census figures, on Spark.

The package loads dirty raw tables into typed, validated DataFrames, computes ranked
counts, grouped means, per-capita rates, cohort breakdowns, distributions and sketches,
trains a one-vs-rest race classifier, and keeps curated tables up to date from streams
and daily deliveries. Every operation returns a lazy DataFrame so that Catalyst plans
the whole query.
"""

__all__ = ["session", "jobs"]
