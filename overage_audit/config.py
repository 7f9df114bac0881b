"""Constants of the audit rules and helpers for job locations.

The rule constants are the business values every job shares: the price of
one started GB and the label vocabulary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Dollars billed per started GB over the allowance.
RATE = 15

# Labels of the audit, in the order the usage rule tests them.
INVALID = "INVALID"
OVERCHARGE = "OVERCHARGE"
VALID = "VALID"
LABELS = (INVALID, OVERCHARGE, VALID)

# Dispute statuses (after upper-casing and removing trailing spaces).
PENDING = "PENDING"
NOT_STARTED = "NOT STARTED"
IN_PROGRESS = "IN PROGRESS"
COMPLETED = "COMPLETED"
DENIED = "DENIED"

# Column widths of the stored tables (characters).
KEY_WIDTH = 10
SHORT_TEXT_WIDTH = 50
NOTES_WIDTH = 500

# A feed change is late when it reaches the feed more than this many hours
# after the analyst made it.
LATE_AFTER_HOURS = 72


# Optional session setting that separates the state of independent runs
# (for example benchmark runs) under the same checkpoint folder.
NAMESPACE_CONF = "spark.overage_audit.namespace"

# Version of the on-storage layout of snapshots and stream state; a change
# of layout gets a new folder, so state in an older layout is never misread.
STATE_LAYOUT = "layout-9"


def job_root(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's durable outputs (snapshots, stream checkpoints).

    Lives under the shared folder the cluster names in ``spark.checkpoint.dir``
    so that every executor sees it and the job survives losing one. The
    setting is required: a machine-local fallback would break on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    namespace = spark.conf.get(NAMESPACE_CONF, "") or ""
    prefix = [base.rstrip("/"), "overage_audit", STATE_LAYOUT] + ([namespace] if namespace else [])
    return "/".join([*prefix, *parts])


def input_tag(*paths: str) -> str:
    """Short stable tag of the input paths, so reruns over the same inputs
    resume the same checkpoint and different inputs never share one."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]
