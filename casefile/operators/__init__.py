"""Generic, reusable DataFrame operators: grouped counts and means, shares, ranking,
distributions, sketches and ordinal positions."""
