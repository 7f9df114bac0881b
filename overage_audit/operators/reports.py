"""Reports over labelled disputes: how much was billed and recovered per
label, and which charges to pursue first.

Every report aggregates with ``groupBy().agg()``, which Spark splits into a
map-side partial aggregate and a final one, so a label or account that holds
a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.config import INVALID, NOT_STARTED, OVERCHARGE, PENDING, RATE
from overage_audit.functions.money import rate_text
from overage_audit.functions.text import normalized
from overage_audit.operators.classify import join_credits, labelled, with_measures
from overage_audit.functions import rules

DISPUTABLE = (INVALID, OVERCHARGE)


def is_settled(status: str = "status_type"):
    """A dispute counts toward recovery unless it is pending: a NULL status or
    one that reads 'PENDING' ignoring case and trailing spaces is excluded
    ('Not Started' stays)."""
    s = normalized(F.col(status))
    # The plain NULL test is the part Parquet can evaluate at the scan.
    return F.col(status).isNotNull() & (s != PENDING)


def settled(df: DataFrame) -> DataFrame:
    return df.where(is_settled())


def category_totals(charges: DataFrame, labelled_credits: DataFrame) -> DataFrame:
    """Per stored label over settled disputes: dollars billed and credits won
    (the sums behind the success rate)."""
    j = settled(join_credits(charges.select("overage_id", "data_overage"), labelled_credits))
    return j.groupBy("category").agg(
        F.sum("data_overage").alias("overages_by_cat"),
        F.sum("negotiated_cred").alias("credits_by_cat"),
    )


def overall_totals(charges: DataFrame, credits: DataFrame) -> DataFrame:
    """Dollars billed and credits won over all settled disputes; one row."""
    j = settled(join_credits(charges.select("overage_id", "data_overage"), credits))
    return j.agg(
        F.sum("data_overage").alias("total_overage_charges"),
        F.sum("negotiated_cred").alias("total_credits_received"),
    )


def success_rate_by_category(charges: DataFrame, labelled_credits: DataFrame) -> DataFrame:
    """Per stored label: dollars billed, credits won and the share recovered,
    over settled disputes. Expects ``labelled_credits`` to be the disputes
    table after the write-back, so the stored category is the usage label.
    Credits are compared with dollars billed, not dollars asked."""
    return category_totals(charges, labelled_credits).withColumn(
        "success_rate_by_cat", rate_text(F.col("credits_by_cat"), F.col("overages_by_cat"))
    )


def received_by_category(charges: DataFrame, labelled_credits: DataFrame, postings: DataFrame) -> DataFrame:
    """The success rate per stored label, and beside it the dollars that
    invoices carried for the same charges and their share of those billed.
    Postings are summed per charge first, so one with several counts once in
    the other sums."""
    posted = postings.groupBy("overage_id").agg(F.sum("amount").alias("received"))
    j = settled(join_credits(charges.select("overage_id", "data_overage"), labelled_credits)).join(posted, "overage_id", "left")
    sums = j.groupBy("category").agg(
        F.sum("data_overage").alias("overages_by_cat"),
        F.sum("negotiated_cred").alias("credits_by_cat"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(20,2)").alias("received_by_cat"),
    )
    share = lambda dollars: rate_text(F.col(dollars), F.col("overages_by_cat"))
    return sums.select("category", "overages_by_cat", "credits_by_cat", share("credits_by_cat").alias("success_rate_by_cat"),
                       "received_by_cat", share("received_by_cat").alias("received_rate_by_cat"))


def success_rate_overall(charges: DataFrame, credits: DataFrame) -> DataFrame:
    """Totals and overall recovery rate over settled disputes; a global
    aggregate, so exactly one row even when nothing qualifies."""
    return overall_totals(charges, credits).withColumn(
        "total_success_rate", rate_text(F.col("total_credits_received"), F.col("total_overage_charges"))
    )


def recovery_summary(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Dashboard table: per usage label over settled disputes plus one total
    row (``is_total`` true, category NULL) that is present even when empty.

    The total is a global aggregate over the (at most four) per-label rows,
    so the joined data is aggregated once; Spark reuses that exchange for
    both branches of the union.
    """
    j = settled(labelled(charges, credits, rate))
    per_label = j.groupBy(F.col("usage_category").alias("category")).agg(
        F.sum("data_overage").alias("overages"), F.sum("negotiated_cred").alias("credits")
    )
    total = per_label.agg(
        F.sum("overages").cast("decimal(20,2)").alias("overages"),
        F.sum("credits").cast("decimal(20,2)").alias("credits"),
    ).select(F.lit(None).cast("string").alias("category"), F.lit(True).alias("is_total"), "overages", "credits")
    rows = per_label.select("category", F.lit(False).alias("is_total"), "overages", "credits").unionByName(total)
    return rows.withColumn("success_rate", rate_text(F.col("credits"), F.col("overages")))


def category_counts(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Rows per freshly computed usage label over all joined charges (pending
    included, NULL label its own group); the stored category is ignored."""
    return (
        labelled(charges.select("overage_id", "data_overage", "allowance", "true_usage"),
                 credits.select("overage_id"), rate)
        .groupBy(F.col("usage_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("category_count"))
    )


def claim_category_counts(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Labels per claim-rule label, counting labels rather than rows, so the
    unlabelled group reports 0."""
    j = join_credits(charges, credits)
    cat = rules.claim_label(F.col("allowance"), F.col("true_usage"), F.col("data_overage"), F.col("asking_cred"), rate)
    return j.select(cat.alias("category")).groupBy("category").agg(F.count("category").alias("category_count"))


def category_share(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Each usage label's share of all joined charges by count and by billed
    dollars. The totals are a window over the (at most four) aggregated rows."""
    per = (
        labelled(charges, credits.select("overage_id"), rate)
        .groupBy(F.col("usage_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("charge_count"), F.sum("data_overage").alias("amount"))
    )
    everything = Window.partitionBy()
    total_n = F.sum("charge_count").over(everything)
    total_amount = F.sum("amount").over(everything)
    return per.select(
        "category",
        "charge_count",
        (F.col("charge_count") * 100.0 / total_n).alias("count_pct"),
        "amount",
        F.when(total_amount != 0, F.col("amount").cast("double") * 100.0 / total_amount.cast("double")).alias(
            "amount_pct"
        ),
    )


def recovery_worklist(charges: DataFrame, credits: DataFrame, k: int = 100, rate: int = RATE) -> DataFrame:
    """The k disputed charges most worth pursuing: INVALID before OVERCHARGE,
    then dollars overbilled descending (NULL last), then key.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move; the rank is numbered on those k rows.
    """
    cand = labelled(charges, credits.select("overage_id"), rate).where(F.col("usage_category").isin(*DISPUTABLE))
    order = [
        F.when(F.col("usage_category") == INVALID, 0).otherwise(1).asc(),
        F.desc_nulls_last("charge_difference"),
        F.asc("overage_id"),
    ]
    top = cand.select(
        "overage_id",
        "account_num",
        F.col("usage_category").alias("category"),
        "data_overage",
        "charge_difference",
    ).orderBy(*order).limit(k)
    rank_order = [
        F.when(F.col("category") == INVALID, 0).otherwise(1).asc(),
        F.desc_nulls_last("charge_difference"),
        F.asc("overage_id"),
    ]
    return top.select(
        F.row_number().over(Window.orderBy(*rank_order)).cast("int").alias("rank"),
        "overage_id",
        "account_num",
        "category",
        "data_overage",
        "charge_difference",
    )


def credit_shortfall_by_category(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Per usage label over settled disputes: credit asked against obtained and
    how many claims recovered in full."""
    j = settled(labelled(charges, credits, rate))
    return (
        j.groupBy(F.col("usage_category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("asking_cred").alias("asked"),
            F.sum("negotiated_cred").alias("obtained"),
            F.count_if((F.col("asking_cred") > 0) & (F.col("negotiated_cred") >= F.col("asking_cred"))).alias(
                "full_recoveries"
            ),
        )
        .select("category", "claims", "asked", "obtained",
                (F.col("asked") - F.col("obtained")).alias("shortfall"), "full_recoveries")
    )


def status_breakdown(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Disputes, dollars billed and credits won per normalized status and label."""
    j = labelled(charges, credits, rate)
    return j.groupBy(
        normalized(F.col("status_type")).alias("status"), F.col("usage_category").alias("category")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("data_overage").alias("overages"),
        F.sum("negotiated_cred").alias("credits"),
    )


def monthly_recovery_trend(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Recovery per bill cycle and usage label over settled disputes."""
    j = settled(labelled(charges, credits, rate))
    return (
        j.groupBy("bill_cycle", F.col("usage_category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("data_overage").alias("overages"),
            F.sum("negotiated_cred").alias("credits"),
        )
        .withColumn("success_rate", rate_text(F.col("credits"), F.col("overages")))
    )


def pending_backlog(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Open disputes ('PENDING' or 'NOT STARTED') per usage label and bill
    cycle, with the dollars at stake."""
    j = labelled(charges, credits, rate).where(normalized(F.col("status_type")).isin(PENDING, NOT_STARTED))
    return j.groupBy(F.col("usage_category").alias("category"), "bill_cycle").agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.sum("data_overage").alias("billed"),
        F.sum("asking_cred").alias("asked"),
    )


def overbilled_by_category(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Dollars billed beyond, and short of, the recomputed charge per usage label."""
    j = labelled(charges, credits.select("overage_id"), rate)
    d = F.col("charge_difference")
    zero = F.lit(0).cast("decimal(22,2)")
    return j.groupBy(F.col("usage_category").alias("category")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.coalesce(F.sum(F.when(d > 0, d)), zero).alias("overbilled"),
        F.coalesce(F.sum(F.when(d < 0, -d)), zero).alias("underbilled"),
    )


def null_label_diagnostics(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Why a disputed charge has no usage label: the first missing input."""
    j = labelled(charges, credits.select("overage_id"), rate).where(F.col("usage_category").isNull())
    reason = (
        F.when(F.col("allowance").isNull(), "no_allowance")
        .when(F.col("true_usage").isNull(), "no_true_usage")
        .when(F.col("data_overage").isNull(), "no_charge")
        .otherwise("other")
    )
    return j.select("overage_id", reason.alias("reason"))


def stale_category_changes(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Stored labels a write-back would change (compared ignoring case and
    trailing spaces; NULL equals NULL)."""
    j = labelled(charges, credits.select("overage_id", "category"), rate)
    return j.where(~normalized(F.col("category")).eqNullSafe(F.col("usage_category"))).select(
        "overage_id", F.col("category").alias("stored_category"), F.col("usage_category").alias("new_category")
    )


def classifier_disagreement(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Joined charges on which the usage rule and the claim rule disagree."""
    j = join_credits(charges, credits.select("overage_id", "asking_cred"))
    usage = rules.usage_label(F.col("allowance"), F.col("true_usage"), F.col("data_overage"), rate)
    claim = rules.claim_label(F.col("allowance"), F.col("true_usage"), F.col("data_overage"), F.col("asking_cred"), rate)
    return (
        j.select("overage_id", usage.alias("usage_category"), claim.alias("claim_category"))
        .where(~F.col("usage_category").eqNullSafe(F.col("claim_category")))
    )


def unclaimed_disputable_charges(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Charges labelled INVALID or OVERCHARGE with no credit request: no
    dispute row at all, or one asking for NULL or $0."""
    m = with_measures(charges, rate).where(F.col("usage_category").isin(*DISPUTABLE))
    c = credits.select("overage_id", "asking_cred", F.lit(True).alias("_has_claim"))
    j = m.join(c, on="overage_id", how="left")
    has_claim = F.coalesce(F.col("_has_claim"), F.lit(False))
    unclaimed = ~has_claim | F.col("asking_cred").isNull() | (F.col("asking_cred") == 0)
    return j.where(unclaimed).select(
        "overage_id",
        "account_num",
        F.col("usage_category").alias("category"),
        "data_overage",
        "charge_difference",
        has_claim.alias("has_claim"),
    )
