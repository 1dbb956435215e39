"""Fixed code tables of the analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classifier labels per race code: W 0, B 1, H 2, A 3, N 4.
RACE_LABELS = {"W": 0.0, "B": 1.0, "H": 2.0, "A": 3.0, "N": 4.0}
MAJOR_RACES = list(RACE_LABELS)

# Race codes spelled out for charts.
RACE_NAMES = {"W": "White", "B": "Black", "H": "Hispanic", "A": "Asian",
              "N": "Native American", "O": "Other"}

# Gender codes spelled out for charts.
GENDER_NAMES = {"M": "Male", "F": "Female"}

# National populations per race code used for per-capita rates.
RACE_POPULATIONS = {"B": 38929319, "W": 223553265, "H": 50477594, "A": 14674252, "N": 2932248}


def lookup(mapping: dict, c: Column | str) -> Column:
    """Map a code through a literal map; unknown codes and null give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)


def race_label(c: Column | str) -> Column:
    """The classifier's numeric label of a race code."""
    return lookup(RACE_LABELS, c).cast("double")


def label_race(c: Column | str) -> Column:
    """The race code of a classifier label."""
    label = F.col(c) if isinstance(c, str) else c
    return lookup({v: k for k, v in RACE_LABELS.items()}, label.cast("double"))
