"""Overage audit: recompute metered-usage overage charges, label them and
report how much of the billed money comes back as credits, on Spark.

The package is a set of DataFrame -> DataFrame transforms (``operators``),
column expressions (``functions``), readers and writers (``sources``),
multi-step jobs that persist their results (``plans``) and Structured
Streaming jobs (``streaming``).
"""

__all__ = ["config", "schemas"]
