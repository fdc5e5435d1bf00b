"""Feature engineering, sampling, model fitting and evaluation on large tables, as Spark jobs.

The package turns sparse per-stay hourly panels, short categorical sequences, numeric regression
tables, pictures and item embeddings into model-ready features; splits and samples them
reproducibly; fits linear and non-linear models from distributed aggregates; and scores the
results with exact metrics. Every function takes and returns DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
