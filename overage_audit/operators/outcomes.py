"""What became of disputes: negotiation attempts, the words that go with won
credits, credits that reached an invoice, and the recovery report as it stood
at each month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.config import COMPLETED
from overage_audit.functions.money import rate_text
from overage_audit.functions.text import normalized
from overage_audit.operators.classify import with_measures
from overage_audit.operators.feed import dedupe_updates, latest_per_dispute, utc_day
from overage_audit.operators.reports import is_settled

CLOSED = (COMPLETED, "DENIED")
# A word: letters, combining marks and decimal digits of any script.
NOTE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def negotiation_attempts(updates: DataFrame) -> DataFrame:
    """Each dispute's changes split into attempts: a change that reopens a
    closed dispute begins the next one.

    A change without a status keeps the status before it. ``outcome`` is the
    closing status, NULL while the attempt is open; ``credit`` is the latest
    credit stated during the attempt.
    """
    order = Window.partitionBy("overage_id").orderBy("updated_at", "update_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = F.coalesce(F.col("status").isin(*CLOSED), F.lit(False))
    at = lambda value: F.struct("updated_at", "update_id", value.alias("v"))
    changes = (
        dedupe_updates(updates)
        .withColumn("status", F.last(normalized(F.col("status_type")), ignorenulls=True).over(so_far))
        .withColumn("closed", closed)
        .withColumn("reopens", F.lag("closed", 1, False).over(order) & ~F.col("closed"))
        .withColumn("attempt", (F.count_if("reopens").over(so_far) + 1).cast("int"))
    )
    return changes.groupBy("overage_id", "attempt").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("updated_at").alias("started_at"),
        F.max("updated_at").alias("last_change_at"),
        F.max(at(F.when(F.col("closed"), F.col("status"))))["v"].alias("outcome"),
        F.max(F.when(F.col("negotiated_cred").isNotNull(), at(F.col("negotiated_cred"))))["v"].alias("credit"),
    )


def note_word_outcomes(credits: DataFrame) -> DataFrame:
    """Per word of the notes of closed disputes: how many hold it, how many of
    these won a credit, and the share won with and without the word."""
    rows = credits.where(normalized(F.col("status_type")).isin(*CLOSED)).select(
        "notes", F.coalesce(F.col("negotiated_cred") > 0, F.lit(False)).alias("is_won"))
    # Two numbers, used as literals.
    total, total_won = rows.agg(F.count(F.lit(1)), F.count_if("is_won")).first()
    words = F.array_distinct(F.transform(F.regexp_extract_all("notes", F.lit(NOTE_WORD), F.lit(0)), F.lower))
    others = F.lit(total) - F.col("disputes")
    return (
        rows.select(F.explode(words).alias("word"), "is_won")
        .groupBy("word").agg(F.count(F.lit(1)).alias("disputes"), F.count_if("is_won").alias("won"))
        .withColumn("win_rate", F.col("won") / F.col("disputes"))
        .withColumn("win_rate_without", F.when(others > 0, (F.lit(total_won) - F.col("won")) / F.nullif(others, F.lit(0))))
    )


def posted_credit_reconciliation(credits: DataFrame, postings: DataFrame) -> DataFrame:
    """Every credit negotiated or posted: what was agreed, what later invoices
    carry, and what the difference means. Postings that name no charge are
    summed in one row without a key."""
    posted = postings.groupBy("overage_id").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("posted"), F.max("invoice_date").alias("last_invoice_date"))
    agreed = credits.select("overage_id", "negotiated_cred", F.lit(True).alias("disputed"))
    difference = F.col("difference")
    return (
        posted.join(agreed, "overage_id", "full")
        .where("postings IS NOT NULL OR negotiated_cred <> 0")
        .select(
            "overage_id",
            F.expr("CAST(coalesce(negotiated_cred, 0) AS DECIMAL(10,2))").alias("negotiated"),
            F.expr("coalesce(postings, 0L)").alias("postings"),
            F.expr("CAST(coalesce(posted, 0) AS DECIMAL(20,2))").alias("posted"),
            "last_invoice_date", "disputed")
        .withColumn("difference", F.col("posted") - F.col("negotiated"))
        .select(
            "overage_id", "negotiated", "postings", "posted", "difference", "last_invoice_date",
            F.when(F.col("disputed").isNull(), "no_dispute").when(F.col("postings") == 0, "not_posted")
            .when(difference < 0, "short").when(difference > 0, "over").otherwise("matched").alias("finding"))
    )


def _month(day: Column) -> Column:
    """Months since year 0, so that neighbours differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def recovery_by_month_end(charges: DataFrame, credits: DataFrame, updates: DataFrame) -> DataFrame:
    """The recovery report per usage label as known at the end of each month
    in which the feed ran, months without changes included.

    A dispute's state holds from the month its change was received to the
    month of the next one. It is counted once when it begins and taken back
    when it ends, and the months' running totals are the reports; no dispute
    is repeated for every month.
    """
    arrived = _month(utc_day(F.col("received_at")))
    first, last = updates.agg(F.min(arrived), F.max(arrived)).first()
    first, last = F.lit(first).cast("int"), F.lit(last).cast("int")

    by_month = Window.partitionBy("overage_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = latest_per_dispute(updates, arrived.alias("month"))
    stored = credits.select("overage_id", first.alias("month"))
    states = (
        known.unionByName(stored, allowMissingColumns=True)
        .groupBy("overage_id", "month").agg(F.max("status_latest").alias("s"), F.max("cred_latest").alias("c"))
        .select("overage_id", "month", F.lead("month").over(by_month).alias("until"),
                F.max("s").over(so_far)["v"].alias("new_status"), F.max("c").over(so_far)["v"].alias("new_cred"))
    )
    labelled = with_measures(charges).select(
        "overage_id", F.col("usage_category").alias("label"), "data_overage", _month(F.col("bill_cycle")).alias("billed"))
    settled = (
        states.join(credits.select("overage_id", "status_type", "negotiated_cred"), "overage_id")
        .join(labelled, "overage_id")
        .withColumn("status_type", F.coalesce("new_status", "status_type"))
        .withColumn("credit", F.coalesce("new_cred", "negotiated_cred"))
        .withColumn("month", F.greatest("month", "billed"))
        .where(is_settled() & (F.col("until").isNull() | (F.col("month") < F.col("until"))))
    )
    turns = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = (
        settled.select("label", "data_overage", "credit", F.explode(turns).alias("turn"))
        .select("label", "data_overage", "credit", "turn.month", "turn.sign").where(F.col("month") <= last)
        .groupBy("label", "month").agg(
            F.sum("sign").alias("rows"),
            F.sum(F.col("data_overage") * F.col("sign")).alias("overages"),
            F.sum(F.when(F.col("data_overage").isNotNull(), F.col("sign"))).alias("n_overages"),
            F.sum(F.col("credit") * F.col("sign")).alias("credits"),
            F.sum(F.when(F.col("credit").isNotNull(), F.col("sign"))).alias("n_credits"))
    )
    # At most one row per label and month from here on.
    by_label = Window.partitionBy("label").orderBy("month")
    running = by_label.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "label", "month", (F.lead("month").over(by_label) - 1).alias("to"),
        *[F.sum(c).over(running).alias(c) for c in ("rows", "overages", "n_overages", "credits", "n_credits")])
    return (
        totals.where("rows > 0")
        .withColumn("month", F.explode(F.sequence(F.col("month"), F.coalesce(F.col("to"), last))))
        .select(
            F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"),
            F.col("label").alias("category"),
            F.when(F.col("n_overages") > 0, F.col("overages")).cast("decimal(20,2)").alias("overages_by_cat"),
            F.when(F.col("n_credits") > 0, F.col("credits")).cast("decimal(20,2)").alias("credits_by_cat"))
        .withColumn("success_rate_by_cat", rate_text(F.col("credits_by_cat"), F.col("overages_by_cat")))
    )
