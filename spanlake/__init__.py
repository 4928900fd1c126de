"""spanlake: a Spark-native lake for versioned parent/child records with month intervals.

A person (the entity) is exported many times as versions (parent rows); each version carries
periods of participation (child rows) that run over whole months. The library turns raw
exports into

* Bronze: delivered CSV files stored as checked, all-text Parquet with lineage columns,
* Silver: the current version of each person, its valid cleaned periods, and a quarantine of
  every other period with one reason,
* Gold: a month spine and exact participation KPIs by month, year and employer,

plus data-quality audits between the layers, refreshes from later extracts and streaming
variants. Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst plans, prunes and pushes down the whole chain.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
