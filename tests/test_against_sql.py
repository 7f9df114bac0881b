"""Every job with an exact answer agrees with its SQL statement, on the
regular tables and on the small copy full of NULLs, repeats and odd text."""

from __future__ import annotations

import pytest

from overage_audit import jobs
from overage_audit.operators import duckdb_sql as sql

from .conftest import assert_same_rows, data_dir, duck_for

PAIRS = {
    "charge_measures": (jobs.charge_measures, sql.CHARGE_MEASURES_SQL),
    "claim_measures": (jobs.claim_measures, sql.CLAIM_MEASURES_SQL),
    "charge_difference": (jobs.charge_difference, sql.CHARGE_DIFFERENCE_SQL),
    "usage_difference": (jobs.usage_difference, sql.USAGE_DIFFERENCE_SQL),
    "classify_charges": (jobs.classify_charges, sql.CLASSIFY_CHARGES_SQL),
    "classify_by_claim": (jobs.classify_by_claim, sql.CLASSIFY_BY_CLAIM_SQL),
    "classify_cte": (jobs.classify_cte, sql.CATEGORY_COUNTS_SQL),
    "flag_invalid": (jobs.flag_invalid, sql.FLAG_INVALID_SQL),
    "category_counts": (jobs.category_counts, sql.CATEGORY_COUNTS_SQL),
    "claim_category_counts": (jobs.claim_category_counts, sql.CLAIM_CATEGORY_COUNTS_SQL),
    "success_rate_by_category": (jobs.success_rate_by_category, sql.SUCCESS_RATE_BY_CATEGORY_SQL),
    "success_rate_overall": (jobs.success_rate_overall, sql.SUCCESS_RATE_OVERALL_SQL),
    "join_credits": (jobs.join_credits, sql.JOIN_CREDITS_SQL),
    "exclude_pending": (jobs.exclude_pending, sql.EXCLUDE_PENDING_SQL),
    "category_totals": (jobs.category_totals, sql.CATEGORY_TOTALS_SQL),
    "overall_totals": (jobs.overall_totals, sql.OVERALL_TOTALS_SQL),
    "category_share": (jobs.category_share, sql.CATEGORY_SHARE_SQL),
    "recovery_summary": (jobs.recovery_summary, sql.RECOVERY_SUMMARY_SQL),
    "recovery_worklist": (jobs.recovery_worklist, sql.RECOVERY_WORKLIST_SQL),
    "credit_shortfall_by_category": (jobs.credit_shortfall_by_category, sql.CREDIT_SHORTFALL_BY_CATEGORY_SQL),
    "status_breakdown": (jobs.status_breakdown, sql.STATUS_BREAKDOWN_SQL),
    "monthly_recovery_trend": (jobs.monthly_recovery_trend, sql.MONTHLY_RECOVERY_TREND_SQL),
    "pending_backlog": (jobs.pending_backlog, sql.PENDING_BACKLOG_SQL),
    "overbilled_by_category": (jobs.overbilled_by_category, sql.OVERBILLED_BY_CATEGORY_SQL),
    "null_label_diagnostics": (jobs.null_label_diagnostics, sql.NULL_LABEL_DIAGNOSTICS_SQL),
    "stale_category_changes": (jobs.stale_category_changes, sql.STALE_CATEGORY_CHANGES_SQL),
    "classifier_disagreement": (jobs.classifier_disagreement, sql.CLASSIFIER_DISAGREEMENT_SQL),
    "unclaimed_disputable_charges": (jobs.unclaimed_disputable_charges, sql.UNCLAIMED_DISPUTABLE_CHARGES_SQL),
    "account_recovery_summary": (jobs.account_recovery_summary, sql.ACCOUNT_RECOVERY_SUMMARY_SQL),
    "account_category_matrix": (jobs.account_category_matrix, sql.ACCOUNT_CATEGORY_MATRIX_SQL),
    "account_cycle_overbilling": (jobs.account_cycle_overbilling, sql.ACCOUNT_CYCLE_OVERBILLING_SQL),
    "usage_discrepancy_by_account": (jobs.usage_discrepancy_by_account, sql.USAGE_DISCREPANCY_BY_ACCOUNT_SQL),
    "carrier_overbilling_trend": (jobs.carrier_overbilling_trend, sql.CARRIER_OVERBILLING_TREND_SQL),
    "repeat_offender_accounts": (jobs.repeat_offender_accounts, sql.REPEAT_OFFENDER_ACCOUNTS_SQL),
    "worklist_per_account": (jobs.worklist_per_account, sql.WORKLIST_PER_ACCOUNT_SQL),
    "check_foreign_key": (jobs.check_foreign_key, sql.CHECK_FOREIGN_KEY_SQL),
    "check_primary_key": (jobs.check_primary_key, sql.CHECK_PRIMARY_KEY_SQL),
    "check_category": (jobs.check_category, sql.CHECK_CATEGORY_SQL),
    "check_column_types": (jobs.check_column_types, sql.CHECK_COLUMN_TYPES_SQL),
    "money_text_parse": (jobs.money_text_parse, sql.MONEY_TEXT_PARSE_SQL),
    "integer_key_check": (jobs.integer_key_check, sql.INTEGER_KEY_CHECK_SQL),
    "export_duplicate_keys": (jobs.export_duplicate_keys, sql.EXPORT_DUPLICATE_KEYS_SQL),
    "stored_key_conflicts": (jobs.stored_key_conflicts, sql.STORED_KEY_CONFLICTS_SQL),
    "stored_charge_corrections": (jobs.stored_charge_corrections, sql.STORED_CHARGE_CORRECTIONS_SQL),
    "load_overages": (jobs.load_overages, sql.LOAD_OVERAGES_SQL),
    "load_credits": (jobs.load_credits, sql.LOAD_CREDITS_SQL),
    "accepted_export_rows": (jobs.accepted_export_rows, sql.EXPORT_LOAD_SQL),
    "quarantine_summary": (jobs.quarantine_summary, sql.QUARANTINE_SUMMARY_SQL),
    "load_reconciliation": (jobs.load_reconciliation, sql.LOAD_RECONCILIATION_SQL),
    "written_back_credits": (jobs.written_back_credits, sql.CATEGORY_WRITE_BACK_SQL),
    "merged_credits": (jobs.merged_credits, sql.DISPUTE_UPDATES_MERGE_SQL),
    "orphan_dispute_updates": (jobs.orphan_dispute_updates, sql.ORPHAN_DISPUTE_UPDATES_SQL),
    "dispute_resolution_time": (jobs.dispute_resolution_time, sql.DISPUTE_RESOLUTION_TIME_SQL),
    "stale_open_disputes": (jobs.stale_open_disputes, sql.STALE_OPEN_DISPUTES_SQL),
    "negotiation_attempts": (jobs.negotiation_attempts, sql.NEGOTIATION_ATTEMPTS_SQL),
    "note_word_outcomes": (jobs.note_word_outcomes, sql.NOTE_WORD_OUTCOMES_SQL),
    "posted_credit_reconciliation": (jobs.posted_credit_reconciliation, sql.POSTED_CREDIT_RECONCILIATION_SQL),
    "create_tables": (jobs.create_tables, sql.CREATE_TABLES_SQL),
    "over_reporting_onset": (jobs.over_reporting_onset, sql.OVER_REPORTING_ONSET_SQL),
    "dispute_time_curve": (jobs.dispute_time_curve, sql.DISPUTE_TIME_CURVE_SQL),
    "mistyped_keys": (jobs.mistyped_keys, sql.MISTYPED_KEYS_SQL),
    "decision_basis": (jobs.decision_basis, sql.DECISION_BASIS_SQL),
    "attempt_credits_received": (jobs.attempt_credits_received, sql.ATTEMPT_CREDITS_RECEIVED_SQL),
    "daily_audit": (jobs.daily_audit, sql.DAILY_AUDIT_SQL),
    "recovery_by_month_end": (jobs.recovery_by_month_end, sql.RECOVERY_BY_MONTH_END_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, folder):
    job, statement = PAIRS[name]
    path = data_dir(folder)
    got = job(spark, path).collect()
    want = duck_for(path).execute(statement).fetchall()
    assert_same_rows(got, want)
