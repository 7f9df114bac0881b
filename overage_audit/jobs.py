"""Jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``overage_export``, ``overage_charges``, ``credit_claims``,
``dispute_updates`` as ``<name>.parquet``), reads what it needs and returns
the result as a DataFrame. Jobs that persist results (loads, write-backs,
merges, streams) live in :mod:`overage_audit.plans` and
:mod:`overage_audit.streaming` and are re-exported here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from overage_audit.config import input_tag, job_root
from overage_audit.operators import accounts, approx, classify, feed, ingest, matching, model, outcomes, quality, reports, trends
from overage_audit.plans import audit, load, periods
from overage_audit.sources import catalog, tables
from overage_audit.streaming import feed_stream


# Charges and labels -------------------------------------------------------

def charge_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored charge: whole GB billed, GB that should have been billed, dollars that should have been charged."""
    return classify.charge_measures(tables.charges(spark, folder))


def claim_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per disputed charge: the earlier claim-based true GB and true charge (zero when fully claimed back)."""
    return classify.claim_measures(tables.charges(spark, folder), tables.claims(spark, folder))


def charge_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored charge: dollars billed minus the recomputed charge (positive = overbilled)."""
    return classify.charge_difference(tables.charges(spark, folder))


def usage_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored charge: GB the carrier billed minus GB the analyst counted."""
    return classify.usage_difference(tables.charges(spark, folder))


def classify_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of every disputed charge with its usage label (INVALID, OVERCHARGE, VALID or NULL)."""
    return classify.classify_charges(tables.charges(spark, folder), tables.claims(spark, folder))


def classify_by_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of every disputed charge with the earlier claim-rule label."""
    return classify.classify_charges(tables.charges(spark, folder), tables.claims(spark, folder), basis="claim")


def classify_cte(spark: SparkSession, folder: str) -> DataFrame:
    """Disputed charges per usage label, by the rule written in SQL over the two tables."""
    return spark.sql(classify.CLASSIFY_SQL, overages=tables.charges(spark, folder), credits=tables.claims(spark, folder))


def flag_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """First-pass listing: INVALID when the allowance covers the analyst's usage, else NULL."""
    return classify.flag_invalid(tables.charges(spark, folder), tables.claims(spark, folder))


def listing_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The usage-label listing ordered by label (unlabelled first), then key."""
    return classify.sort_category_asc(classify_charges(spark, folder))


def invalid_listing_desc(spark: SparkSession, folder: str) -> DataFrame:
    """The first-pass INVALID listing with flagged charges first."""
    return classify.sort_category_desc(flag_invalid(spark, folder))


def written_back_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The disputes table as the write-back leaves it (lazy, not persisted)."""
    return classify.write_back_category(tables.charges(spark, folder), tables.claims(spark, folder))


# Reports -------------------------------------------------------------------

def success_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: labels are written back and committed first, then the
    report reads the written-back category of each settled dispute."""
    charges = tables.charges(spark, folder)
    root = _root(spark, "success_rate_by_category", folder)
    return reports.success_rate_by_category(
        charges, audit.write_back(spark, charges, tables.claims(spark, folder), root))


def join_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored charge joined to its dispute (charges without one drop out)."""
    return classify.join_credits(tables.charges(spark, folder), tables.claims(spark, folder))


def exclude_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Joined charges whose dispute is settled (neither NULL nor pending)."""
    return reports.settled(join_credits(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars billed and credits won per written-back label over settled disputes."""
    return reports.category_totals(tables.charges(spark, folder), written_back_credits(spark, folder))


def overall_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars billed and credits won over all settled disputes (one row)."""
    return reports.overall_totals(tables.charges(spark, folder), tables.claims(spark, folder))


def success_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Total billed, total credits won and the recovery rate over settled disputes (one row)."""
    return reports.success_rate_overall(tables.charges(spark, folder), tables.claims(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Disputed charges per freshly computed usage label, pending included."""
    return reports.category_counts(tables.charges(spark, folder), tables.claims(spark, folder))


def claim_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL claim-rule labels per label; the unlabelled group counts 0."""
    return reports.claim_category_counts(tables.charges(spark, folder), tables.claims(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each usage label's share of disputed charges by count and by billed dollars."""
    return reports.category_share(tables.charges(spark, folder), tables.claims(spark, folder))


def recovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table: billed, credited and recovery rate per label plus a total row."""
    return reports.recovery_summary(tables.charges(spark, folder), tables.claims(spark, folder))


def recovery_worklist(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k disputed charges most worth pursuing: INVALID first, then most overbilled."""
    return reports.recovery_worklist(tables.charges(spark, folder), tables.claims(spark, folder), k)


def credit_shortfall_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per usage label on settled disputes: credit asked against obtained, full recoveries."""
    return reports.credit_shortfall_by_category(tables.charges(spark, folder), tables.claims(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Disputes, billed dollars and credits per normalized status and usage label."""
    return reports.status_breakdown(tables.charges(spark, folder), tables.claims(spark, folder))


def monthly_recovery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery per bill cycle and usage label over settled disputes."""
    return reports.monthly_recovery_trend(tables.charges(spark, folder), tables.claims(spark, folder))


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open disputes (pending or not started) per usage label and bill cycle, with dollars at stake."""
    return reports.pending_backlog(tables.charges(spark, folder), tables.claims(spark, folder))


def overbilled_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars billed beyond and short of the recomputed charge per usage label."""
    return reports.overbilled_by_category(tables.charges(spark, folder), tables.claims(spark, folder))


def null_label_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Disputed charges without a usage label and the missing input that caused it."""
    return reports.null_label_diagnostics(tables.charges(spark, folder), tables.claims(spark, folder))


def stale_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored labels that a write-back would change."""
    return reports.stale_category_changes(tables.charges(spark, folder), tables.claims(spark, folder))


def classifier_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Disputed charges on which the usage rule and the claim rule disagree."""
    return reports.classifier_disagreement(tables.charges(spark, folder), tables.claims(spark, folder))


def unclaimed_disputable_charges(spark: SparkSession, folder: str) -> DataFrame:
    """INVALID or OVERCHARGE charges with no credit request yet."""
    return reports.unclaimed_disputable_charges(tables.charges(spark, folder), tables.claims(spark, folder))


def account_recovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account over settled disputes: billed, credits, rate, invalid and overcharged counts."""
    return accounts.account_recovery_summary(tables.charges(spark, folder), tables.claims(spark, folder))


def account_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: disputed charges under each usage label side by side."""
    return accounts.account_category_matrix(tables.charges(spark, folder), tables.claims(spark, folder))


def account_cycle_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and bill cycle: billed against recomputed dollars and the overbilled part."""
    return accounts.account_cycle_overbilling(tables.charges(spark, folder))


def carrier_overbilling_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill cycle: charges, disputable charges and their share, billed and overbilled dollars."""
    return accounts.carrier_overbilling_trend(tables.charges(spark, folder))


def repeat_offender_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts overbilled in at least three consecutive bill cycles, with their longest run."""
    return accounts.repeat_offender_accounts(tables.charges(spark, folder))


def usage_discrepancy_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: carrier GB against analyst GB, and how often the carrier reported more."""
    return accounts.usage_discrepancy_by_account(tables.charges(spark, folder))


def worklist_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: its five most overbilled disputable charges."""
    return accounts.worklist_per_account(tables.charges(spark, folder), tables.claims(spark, folder))


def approx_distinct_accounts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per usage label (HyperLogLog++)."""
    return approx.approx_distinct_accounts_by_category(tables.charges(spark, folder), tables.claims(spark, folder))


def approx_charge_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the charge difference per label."""
    return approx.approx_charge_difference_quantiles(tables.charges(spark, folder), tables.claims(spark, folder))


def approx_top_overcharged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts most overbilled on disputable charges."""
    return approx.top_overcharged_accounts(tables.charges(spark, folder), tables.claims(spark, folder))


# Checks on the export and the stored tables --------------------------------

def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every export cell that breaks its type, width or precision rule, with the reason."""
    return quality.check_column_types(tables.export(spark, folder))


def check_category(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose label is neither empty nor an allowed label."""
    return quality.check_category(tables.export(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Export keys held by several rows (with counts), plus the count of rows without a key."""
    return quality.check_primary_key(tables.export(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored disputes that point at no stored charge."""
    return quality.check_foreign_key(tables.claims(spark, folder), tables.charges(spark, folder))


def integer_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Export keys that would not convert to a 32-bit integer key."""
    return quality.integer_key_check(tables.export(spark, folder))


def money_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The three currency cells of every export row as exact amounts, and how many are not money."""
    return quality.money_text_parse(tables.export(spark, folder))


def export_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of keys in several export rows: rows, files, distinct versions, time span."""
    return quality.export_duplicate_keys(tables.export(spark, folder))


def stored_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose key is already stored."""
    return quality.stored_key_conflicts(tables.export(spark, folder), tables.charges(spark, folder))


def stored_charge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """For re-exported stored charges, which charge fields the new export changes."""
    return quality.stored_charge_corrections(tables.export(spark, folder), tables.charges(spark, folder))


def load_overages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed charge rows of every export row with clean charge cells (no dedup)."""
    return ingest.load_overages(tables.export(spark, folder))


def load_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dispute rows of every export row with clean dispute cells (no dedup)."""
    return ingest.load_credits(tables.export(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected export rows per file and reason."""
    return ingest.quarantine_summary(ingest.assess(tables.export(spark, folder)))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals per export file: rows read, accepted, rejected, dollars accepted."""
    return ingest.load_reconciliation(ingest.assess(tables.export(spark, folder)))


def accepted_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What a full load would store, without writing it."""
    return ingest.accepted_rows(ingest.assess(tables.export(spark, folder)))


# Change feed (batch views) ---------------------------------------------------

def orphan_dispute_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed changes naming a dispute that is not stored."""
    return feed.orphan_updates(tables.updates(spark, folder), tables.claims(spark, folder))


def dispute_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per completed dispute: first change, completion and hours between them."""
    return feed.resolution_time(tables.updates(spark, folder), tables.claims(spark, folder))


def stale_open_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Open disputes with no feed change in the 30 days before the feed's latest arrival."""
    return feed.stale_open_disputes(tables.claims(spark, folder), tables.updates(spark, folder))


def negotiation_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Each dispute's change history split into negotiation attempts, with outcome and credit."""
    return outcomes.negotiation_attempts(tables.updates(spark, folder))


def note_word_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per word in the notes of closed disputes: how often a credit was won with and without it."""
    return outcomes.note_word_outcomes(tables.claims(spark, folder))


def posted_credit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Negotiated credits against the credits posted on later invoices, to find money not received."""
    return outcomes.posted_credit_reconciliation(tables.claims(spark, folder), tables.postings(spark, folder))


def recovery_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """The recovery report as it stood at each month end, from what was known then."""
    return outcomes.recovery_by_month_end(
        tables.charges(spark, folder), tables.claims(spark, folder), tables.updates(spark, folder))


def over_reporting_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: the bill cycle from which on the carrier's usage differs most from before."""
    return trends.over_reporting_onset(tables.charges(spark, folder))


def dispute_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per usage label and day: the share of disputes not yet completed, open ones counted too."""
    return trends.dispute_time_curve(tables.charges(spark, folder), tables.claims(spark, folder), tables.updates(spark, folder))


def mistyped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored charges that exported or fed keys without a charge may mean, at most one typo away."""
    return matching.mistyped_keys(tables.export(spark, folder), tables.updates(spark, folder), tables.charges(spark, folder))


def decision_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Each dispute change with the charge as it read then, and its label then and now."""
    return matching.decision_basis(tables.updates(spark, folder), tables.charges(spark, folder), tables.export(spark, folder))


def attempt_credits_received(spark: SparkSession, folder: str) -> DataFrame:
    """Per negotiation attempt: credit gained, how much of it invoices carried, and since when."""
    return matching.attempt_credits_received(tables.updates(spark, folder), tables.postings(spark, folder))


def merged_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Disputes with the change feed applied (lazy, not persisted)."""
    return feed.merge_updates(tables.claims(spark, folder), tables.updates(spark, folder))


# Jobs that persist results -------------------------------------------------
# Each keeps its committed tables under the shared checkpoint folder, in a
# place derived from the job and its input folder, so reruns over the same
# input find their earlier state.

def _root(spark: SparkSession, job: str, folder: str) -> str:
    return job_root(spark, job, input_tag(folder))


def _loaded(store) -> DataFrame:
    return store.read(load.OVERAGES).join(store.read(load.CREDITS), on="overage_id", how="inner")


def export_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Full load, with rejected rows set aside unless ``strict``; returns the
    loaded rows (charge columns then dispute columns)."""
    store = load.full_load(spark, tables.export(spark, folder), _root(spark, "export_load", folder), strict)
    return _loaded(store)


def csv_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Load a folder of export CSV files into the two tables; returns the
    loaded rows with their files. With ``strict``, one rejected row fails the
    load and nothing is written."""
    return load.loaded_with_files(load.csv_load(spark, folder, _root(spark, "csv_load", folder), strict))


def csv_whole_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of export CSV files in order of arrival; one bad row or a
    key already stored refuses its whole file. Returns the loaded rows."""
    return _loaded(load.whole_file_load(spark, folder, _root(spark, "csv_whole_file_load", folder)))


def export_reload(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rebuild both tables from the full export, replacing any earlier load."""
    store = load.reload(spark, tables.export(spark, folder), _root(spark, "export_reload", folder), strict)
    return _loaded(store)


def export_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export to the stored tables; returns overages with is_new."""
    store = load.append_load(
        spark,
        tables.export(spark, folder),
        _root(spark, "export_append_load", folder),
        tables.charges(spark, folder),
        tables.claims(spark, folder),
    )
    return load.overages_with_is_new(store)


def export_upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Correct and extend the stored tables by the newest valid exports; returns every charge and how it changed."""
    store = load.upsert_load(
        spark,
        tables.export(spark, folder),
        _root(spark, "export_upsert_load", folder),
        tables.charges(spark, folder),
        tables.claims(spark, folder),
    )
    return load.upserted_charges(store)


def daily_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run: update charges and disputes from exports and feed, relabel them, and report dollars billed, agreed and received."""
    return audit.daily_audit(
        spark,
        tables.export(spark, folder),
        tables.updates(spark, folder),
        tables.postings(spark, folder),
        tables.charges(spark, folder),
        tables.claims(spark, folder),
        _root(spark, "daily_audit", folder),
    )


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish charges and disputes as the SQL tables overages and credits; returns their columns with types and counts."""
    catalog.publish_tables(
        spark, tables.charges(spark, folder), tables.claims(spark, folder), _root(spark, "create_tables", folder))
    return catalog.described_tables(spark)


def overbilling_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Overbilled accounts and dollars for every span of bill cycles, from stored summaries that new cycles only add to."""
    root = job_root(spark, "overbilling_by_period", input_tag(folder, tables.modified_at(spark, folder, tables.CHARGES)))
    return periods.overbilling_by_period(spark, tables.charges(spark, folder), root)


def category_write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write usage labels back to the disputes as a new snapshot."""
    return audit.write_back(
        spark, tables.charges(spark, folder), tables.claims(spark, folder), _root(spark, "category_write_back", folder)
    )


def dispute_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the disputes; returns the merged snapshot."""
    store = audit.merge_feed(
        spark, tables.claims(spark, folder), tables.updates(spark, folder), _root(spark, "dispute_updates_merge", folder)
    )
    return store.read(load.CREDITS)


def current_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery rate per label after merging the change feed and writing labels back."""
    return audit.current_success_rate(
        spark,
        tables.charges(spark, folder),
        tables.claims(spark, folder),
        tables.updates(spark, folder),
        _root(spark, "current_success_rate", folder),
    )


def end_to_end_audit(spark: SparkSession, folder: str) -> DataFrame:
    """From raw export rows to the recovery rate per label: load, write back, report."""
    return audit.end_to_end_audit(spark, tables.export(spark, folder), _root(spark, "end_to_end_audit", folder))


# Streaming jobs ---------------------------------------------------------------
# The feed is read as a stream. Its path is written as a glob, which file
# streams need, but matches the feed's exact name only.

def _feed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{tables.UPDATES}.parque[t]"


def _feed_root(spark: SparkSession, job: str, folder: str, *names: str) -> str:
    """The job's state for the present files of the feed and of ``names``;
    once one is replaced, the stream starts afresh."""
    return job_root(spark, job, input_tag(folder, tables.modified_at(spark, folder, tables.UPDATES, *names)))


def dispute_update_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed as an exactly-once stream (one row per change)."""
    return feed_stream.deduplicated_feed(spark, _feed_path(folder), _feed_root(spark, "feed_intake", folder))


def late_dispute_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed changes that arrived more than 72 hours after they were made."""
    return feed_stream.late_feed_changes(spark, _feed_path(folder), _feed_root(spark, "feed_intake", folder))


def daily_dispute_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the feed: changes, disputes touched, completions and credit stated."""
    return feed_stream.daily_feed_activity(spark, _feed_path(folder), _feed_root(spark, "feed_intake", folder))


def dispute_updates_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The disputes kept current by the change feed read as a stream."""
    return feed_stream.merged_disputes(
        spark, tables.charges(spark, folder), tables.claims(spark, folder), _feed_path(folder),
        _feed_root(spark, "feed_merge", folder, tables.CHARGES, tables.CLAIMS),
    )


def streaming_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The per-label recovery report kept current while changes stream in."""
    return feed_stream.streaming_recovery_report(
        spark, tables.charges(spark, folder), tables.claims(spark, folder), _feed_path(folder),
        _feed_root(spark, "feed_merge", folder, tables.CHARGES, tables.CLAIMS),
    )


def credit_recovery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on settled disputes, report held-out ROC AUC, score open ones.
    The fitted model and its metrics are saved under the job's folder."""
    run = f"{_root(spark, 'credit_recovery_model', folder)}/runs/{uuid.uuid4().hex[:12]}"
    feats = model.prepare(model.features(tables.charges(spark, folder), tables.claims(spark, folder)), f"{run}/features")
    fitted = model.train(feats)
    fitted.model.write().save(f"{run}/model")
    spark.createDataFrame([(float(fitted.holdout_auc),)], "holdout_auc double").write.json(f"{run}/metrics")
    return model.score_open(fitted.model, feats)


def dispute_priority_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Open disputes ordered by expected recovery (win chance times dollars overbilled)."""
    charges = tables.charges(spark, folder)
    run = f"{_root(spark, 'dispute_priority_queue', folder)}/runs/{uuid.uuid4().hex[:12]}"
    feats = model.prepare(model.features(charges, tables.claims(spark, folder)), f"{run}/features")
    fitted = model.train(feats)
    return model.priority_queue(model.score_open(fitted.model, feats), charges)
