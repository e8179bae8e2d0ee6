"""cohortrank: explainable cohort rankings from periodic filings, built on Spark DataFrames.

Filings are landed into period-partitioned tables, turned into per-entity features
(sums, distinct counts, value-weighted shares, concentration indices), standardised
as z-scores within each cohort and combined into weighted, densely ranked profile
scores.  Every step is a ``DataFrame -> DataFrame`` function; keys, cohort columns,
features, scores and profiles are parameters, described by a manifest.
"""

__version__ = "0.1.0"
