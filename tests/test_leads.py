import pytest

from dealbook import expected_sql, jobs
from tests.compare import assert_same_rows

LEAD_QUERIES = [
    "lead_scope",
    "lead_projection",
    "user_name_resolution",
    "stage_lookup_scan",
    "stage_resolution",
    "lead_contacts_attach",
    "lead_companies_attach",
    "contact_companies_attach",
    "field_catalogue_scan",
    "landing_duplicates",
    "namesake_managers",
    "source_freshness_audit",
    "custom_values_long",
    "phone_digits",
    "lead_payment_ledger",
    "owner_month_payments",
]


@pytest.mark.parametrize("name", ["identifier_normalization", "lead_reference_check"])
def test_more_lead_queries_match_expected_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, expected_sql.text(name))
