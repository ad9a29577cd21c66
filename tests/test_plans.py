"""Plan checks: the read-only queries stay in the JVM and never pair rows
without a key."""

import pytest

from dealbook import jobs

READ_QUERIES = [
    "daily_cohort",
    "daily_payments",
    "daily_snapshot",
    "daily_snapshot_corrected",
    "daily_totals_direct",
    "daily_totals_corrected",
    "month_to_date_totals",
    "daily_totals",
    "month_revenue",
    "scorecard",
    "render_messages",
    "history_daily_totals_all",
    "history_month_revenue",
    "lead_scope",
    "lead_projection",
    "user_name_resolution",
    "stage_resolution",
    "lead_contacts_attach",
    "contact_companies_attach",
    "custom_values_long",
    "phone_digits",
    "custom_value_coercion",
    "custom_field_pivot",
    "contact_phone_cells",
    "lead_payment_ledger",
    "owner_month_payments",
    "payment_amount_quantiles",
    "approx_distinct_contacts",
    "landing_duplicates",
    "column_type_inference",
    "numeric_column_fill",
    "cell_normalization",
    "slots_to_ledger",
    "schema_aligned_union",
    "daily_totals_from_leads",
    "enriched_lead_tree",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Exchange SinglePartition"]


@pytest.mark.parametrize("name", READ_QUERIES)
def test_plan_has_no_python_or_unkeyed_pairing(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, found
