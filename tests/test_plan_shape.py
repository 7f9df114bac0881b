"""Physical plans stay JVM-side and scale: no Python UDFs, no cartesian or
nested-loop joins, filters and column pruning reach the scans, and the
per-account top-k is limited before its shuffle."""

from __future__ import annotations

import pytest

from overage_audit import jobs

from .conftest import data_dir

LAZY_JOBS = [
    "charge_measures", "claim_measures", "charge_difference", "usage_difference", "classify_charges",
    "classify_by_claim", "flag_invalid", "listing_by_category", "invalid_listing_desc", "written_back_credits",
    "success_rate_by_category", "success_rate_overall", "category_counts", "claim_category_counts",
    "category_share", "recovery_summary", "recovery_worklist", "credit_shortfall_by_category",
    "status_breakdown", "monthly_recovery_trend", "pending_backlog", "overbilled_by_category",
    "null_label_diagnostics", "stale_category_changes", "classifier_disagreement",
    "unclaimed_disputable_charges", "account_recovery_summary", "account_category_matrix",
    "account_cycle_overbilling", "usage_discrepancy_by_account", "worklist_per_account",
    "approx_distinct_accounts_by_category", "approx_charge_difference_quantiles",
    "approx_top_overcharged_accounts", "check_column_types", "check_category", "check_primary_key",
    "check_foreign_key", "integer_key_check", "money_text_parse", "export_duplicate_keys",
    "stored_key_conflicts", "stored_charge_corrections", "load_overages", "load_credits",
    "quarantine_summary", "load_reconciliation", "accepted_export_rows", "orphan_dispute_updates",
    "dispute_resolution_time", "merged_credits", "join_credits", "exclude_pending", "category_totals",
    "overall_totals", "classify_cte", "carrier_overbilling_trend", "repeat_offender_accounts",
    "stale_open_disputes",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_worklist_limits_before_shuffle(spark):
    df = jobs.worklist_per_account(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.usage_discrepancy_by_account(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(billed_usage), IsNotNull(true_usage)]" in plan
    assert "data_overage" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_key_search_never_broadcasts(spark):
    """Its tables grow with the charges, and Spark takes the exploded ones for small."""
    plan = plan_text(jobs.mistyped_keys(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
