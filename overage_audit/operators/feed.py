"""The dispute change feed: deduplicate it, split off late and orphan
changes, and merge it into the stored disputes.

The feed is at-least-once: the same change (same ``update_id``) can arrive
several times as an identical row. The merge picks, per dispute and per
column, the latest change by ``(updated_at, update_id)`` with a ``max`` over
a struct. That aggregate is idempotent and order-free, so repeated
deliveries count once, arrival order does not matter, and Spark combines it
map-side before the shuffle, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.config import COMPLETED, IN_PROGRESS, LATE_AFTER_HOURS, NOT_STARTED, PENDING
from overage_audit.functions.text import normalized

MICROS_PER_SECOND = 1_000_000


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct update_id (repeated deliveries are identical)."""
    return updates.dropDuplicates(["update_id"])


def delay_seconds(updated_at: Column, received_at: Column) -> Column:
    """Whole seconds from the analyst's change to its arrival, rounded down."""
    micros = F.unix_micros(received_at) - F.unix_micros(updated_at)
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def is_late(updated_at: Column, received_at: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """True when the change reached the feed more than ``hours`` after it was made."""
    return (F.unix_micros(received_at) - F.unix_micros(updated_at)) > F.lit(hours * 3600 * MICROS_PER_SECOND)


def latest_per_dispute(updates: DataFrame, *also: Column) -> DataFrame:
    """Per overage_id (and any other grouping given), the latest non-NULL status and credit with the
    ``(updated_at, update_id)`` position each came from."""
    pos = [F.col("updated_at"), F.col("update_id")]
    status = F.when(F.col("status_type").isNotNull(), F.struct(*pos, F.col("status_type").alias("v")))
    cred = F.when(F.col("negotiated_cred").isNotNull(), F.struct(*pos, F.col("negotiated_cred").alias("v")))
    return updates.groupBy("overage_id", *also).agg(F.max(status).alias("status_latest"), F.max(cred).alias("cred_latest"))


def apply_latest(credits: DataFrame, latest: DataFrame) -> DataFrame:
    """Disputes with status and obtained credit taken from their latest
    changes; disputes without such changes keep their values, and changes for
    unknown disputes change nothing (left join from the disputes)."""
    j = credits.join(latest, on="overage_id", how="left")
    return j.withColumn("status_type", F.coalesce(F.col("status_latest.v"), F.col("status_type"))).withColumn(
        "negotiated_cred", F.coalesce(F.col("cred_latest.v"), F.col("negotiated_cred"))
    ).select(*credits.columns)


def merge_updates(credits: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change feed into the disputes: each dispute carries the
    status and credit of its latest change that states them."""
    return apply_latest(credits, latest_per_dispute(updates))


def orphan_updates(updates: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct changes naming a dispute that is not stored."""
    orphans = updates.join(credits.select("overage_id"), on="overage_id", how="left_anti")
    return dedupe_updates(orphans).select("update_id", "overage_id", "updated_at", "received_at")


def late_updates(updates: DataFrame, hours: int = LATE_AFTER_HOURS, deduplicated: bool = False) -> DataFrame:
    """Distinct changes that arrived more than ``hours`` after they were made.
    Pass ``deduplicated=True`` when the feed already holds one row per id."""
    late = updates.where(is_late(F.col("updated_at"), F.col("received_at"), hours))
    if not deduplicated:
        late = dedupe_updates(late)
    return late.select(
        "update_id",
        "overage_id",
        "updated_at",
        "received_at",
        delay_seconds(F.col("updated_at"), F.col("received_at")).alias("delay_seconds"),
    )


def daily_activity(kept: DataFrame) -> DataFrame:
    """Per UTC day of updated_at over deduplicated (one row per update_id),
    on-time changes: changes,
    disputes touched, completions and credit stated."""
    completed = normalized(F.col("status_type")) == COMPLETED
    return kept.groupBy(utc_day(F.col("updated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("overage_id").alias("disputes"),
        F.count_if(completed).alias("completed"),
        F.sum("negotiated_cred").alias("credit_stated"),
    )


def resolution_time(updates: DataFrame, credits: DataFrame) -> DataFrame:
    """Per stored dispute that reached completion: first change, first
    completed change and the hours between them. min() is unaffected by
    repeated deliveries, so the feed needs no dedup here."""
    u = updates.join(credits.select("overage_id"), on="overage_id", how="left_semi")
    completed = normalized(F.col("status_type")) == COMPLETED
    per = u.groupBy("overage_id").agg(
        F.min("updated_at").alias("first_change_at"),
        F.min(F.when(completed, F.col("updated_at"))).alias("completed_at"),
    )
    hours = (F.unix_micros("completed_at") - F.unix_micros("first_change_at")) / F.lit(3600.0 * MICROS_PER_SECOND)
    return per.where(F.col("completed_at").isNotNull()).withColumn("hours_to_complete", hours)


OPEN_STATUSES = (PENDING, NOT_STARTED, IN_PROGRESS)
STALE_AFTER_DAYS = 30


def stale_open_disputes(credits: DataFrame, updates: DataFrame, as_of=None,
                        days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Open disputes (current status pending, not started or in progress, after
    the feed is merged) with no change in the last ``days`` days before
    ``as_of`` or no change at all, so none is forgotten.

    ``as_of`` defaults to the feed's latest arrival. That is one scalar,
    computed by a global aggregate and used as a literal, so no row is
    joined against it.
    """
    if as_of is None:
        as_of = updates.agg(F.max("received_at")).first()[0]
    merged = merge_updates(credits, updates)
    last = updates.groupBy("overage_id").agg(F.max("updated_at").alias("last_change_at"))
    now = F.lit(as_of).cast("timestamp")
    idle_micros = F.unix_micros(now) - F.unix_micros(F.col("last_change_at"))
    j = merged.where(normalized(F.col("status_type")).isin(*OPEN_STATUSES)).join(last, "overage_id", "left")
    return j.where(F.col("last_change_at").isNull() | (idle_micros > F.lit(days * 86_400 * MICROS_PER_SECOND))).select(
        "overage_id",
        "status_type",
        "last_change_at",
        F.floor(idle_micros / F.lit(86_400 * MICROS_PER_SECOND)).cast("bigint").alias("days_idle"),
    )
