"""awardlens: find unusual public contract awards with Spark.

The package decodes, validates and lands award records (batch or Structured
Streaming), keeps them in raw, processed and curated layers, scores every award
on three anomaly rules and reports on the results. Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own DataFrame operators,
so Catalyst plans, prunes and parallelises the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
