"""Structured Streaming jobs: the continuous forms of the batch operators.

Sources are file streams over the raw or processed table; sinks are
checkpointed Parquet folders.  Stateless operators (enrichment, alerts) are
the batch expressions applied to each micro-batch.  Rollups and live status
are streaming aggregations whose changed rows are upserted into a versioned
report folder.  Order-dependent operators (rolling z-scores, transitions,
hysteresis) keep a small per-device state with ``applyInPandasWithState``.
"""
