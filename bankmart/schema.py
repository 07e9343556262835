"""Field specification of the customer extract.

One table of (JSON path, Spark type, silver column) per nesting level drives
everything that types the feed: variant extraction from landed documents,
projection of the already-typed record tables, and the column lists of the
silver and gold tables.  Paths are tuples so that keys with spaces or hyphens
need no quoting.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    path: tuple[str, ...]
    dtype: str
    name: str

    @property
    def json_path(self) -> str:
        """Variant path such as ``$["digital_profile"]["Push Notification"]``."""
        return "$" + "".join(f'["{p}"]' for p in self.path)

    @property
    def column_path(self) -> str:
        """Nested column reference for a typed struct column."""
        return ".".join(f"`{p}`" for p in self.path)


def _fields(rows: list[tuple[str, str, str]]) -> tuple[Field, ...]:
    return tuple(Field(tuple(p.split(".")), t, n) for p, t, n in rows)


# Customer fields: JSON path (dot separated), Spark type, silver column name.
CUSTOMER_FIELDS = _fields([
    ("customer_id", "string", "customer_id"),
    ("first_name", "string", "first_name"),
    ("last_name", "string", "last_name"),
    ("full_name", "string", "full_name"),
    ("email", "string", "email"),
    ("phone_primary", "string", "phone_primary"),
    ("phone_secondary", "string", "phone_secondary"),
    ("date_of_birth", "date", "date_of_birth"),
    ("age", "bigint", "age"),
    ("gender", "string", "gender"),
    ("marital_status", "string", "marital_status"),
    ("nationality", "string", "nationality"),
    ("number_of_dependents", "bigint", "number_of_dependents"),
    ("annual_income", "double", "annual_income"),
    ("credit_score", "bigint", "credit_score"),
    ("credit_score_date", "date", "credit_score_date"),
    ("customer_segment", "string", "customer_segment"),
    ("customer_tier", "string", "customer_tier"),
    ("risk_rating", "string", "risk_rating"),
    ("onboarding_channel", "string", "onboarding_channel"),
    ("onboarding_date", "date", "onboarding_date"),
    ("primary_branch.branch_id", "string", "primary_branch_id"),
    ("primary_branch.branch_name", "string", "primary_branch_name"),
    ("primary_branch.branch_type", "string", "primary_branch_type"),
    ("primary_branch.city", "string", "primary_branch_city"),
    ("primary_branch.state", "string", "primary_branch_state"),
    ("primary_branch.region", "string", "primary_branch_region"),
    ("primary_branch.staff_count", "bigint", "primary_branch_staff_count"),
    ("primary_branch.established", "bigint", "primary_branch_established_year"),
    ("relationship_manager", "string", "relationship_manager"),
    ("mailing_address_same", "boolean", "mailing_address_same"),
    ("address.street", "string", "address_street"),
    ("address.city", "string", "address_city"),
    ("address.state", "string", "address_state"),
    ("address.zip_code", "string", "address_zip_code"),
    ("address.country", "string", "address_country"),
    ("address.address_type", "string", "address_type"),
    ("address.since_date", "date", "address_since_date"),
    ("address.verified", "boolean", "address_verified"),
    ("employment.employer", "string", "employer"),
    ("employment.status", "string", "employment_status"),
    ("income_verification.method", "string", "income_verification_method"),
    ("income_verification.verified", "boolean", "income_verified"),
    ("income_verification.verified_date", "date", "income_verified_date"),
    ("compliance.kyc_status", "string", "kyc_status"),
    ("compliance.kyc_completed_date", "date", "kyc_completed_date"),
    ("compliance.kyc_expiry_date", "date", "kyc_expiry_date"),
    ("compliance.aml_risk_score", "double", "aml_risk_score"),
    ("compliance.aml_last_reviewed", "date", "aml_last_reviewed"),
    ("compliance.pep_status", "string", "pep_status"),
    ("compliance.fatca_status", "string", "fatca_status"),
    ("compliance.crs_reportable", "boolean", "crs_reportable"),
    ("compliance.sanctions_checked", "boolean", "sanctions_checked"),
    ("compliance.sanctions_last_checked", "date", "sanctions_last_checked"),
    ("compliance.tax_residency", "string", "tax_residency"),
    ("compliance.tin", "string", "tin"),
    ("digital_profile.has_online_banking", "boolean", "has_online_banking"),
    ("digital_profile.has_mobile_app", "boolean", "has_mobile_app"),
    ("digital_profile.mobile_app_version", "string", "mobile_app_version"),
    ("digital_profile.last_login_date", "timestamp_ntz", "last_login_date"),
    ("digital_profile.last_login_channel", "string", "last_login_channel"),
    ("digital_profile.mfa_enabled", "boolean", "mfa_enabled"),
    ("digital_profile.mfa_method", "string", "mfa_method"),
    ("digital_profile.preferred_language", "string", "preferred_language"),
    ("digital_profile.paperless_enrolled", "boolean", "paperless_enrolled"),
    ("digital_profile.consent.data_sharing", "boolean", "consent_data_sharing"),
    ("digital_profile.consent.marketing_email", "boolean", "consent_marketing_email"),
    ("digital_profile.consent.terms_accepted_date", "date", "consent_terms_accepted_date"),
    ("digital_profile.consent.terms_version", "string", "consent_terms_version"),
    ("digital_profile.notification_preferences.Email", "boolean", "notif_email"),
    ("digital_profile.notification_preferences.SMS", "boolean", "notif_sms"),
    ("digital_profile.notification_preferences.Push Notification", "boolean", "notif_push"),
    ("digital_profile.notification_preferences.In-App", "boolean", "notif_in_app"),
    ("digital_profile.notification_preferences.Phone", "boolean", "notif_phone"),
    ("digital_profile.notification_preferences.Mail", "boolean", "notif_mail"),
    ("financial_summary.total_accounts", "bigint", "total_accounts"),
    ("financial_summary.total_deposit_balance", "double", "total_deposit_balance"),
    ("financial_summary.total_loan_outstanding", "double", "total_loan_outstanding"),
    ("financial_summary.total_loans", "bigint", "total_loans"),
    ("financial_summary.total_credit_cards", "bigint", "total_credit_cards"),
    ("financial_summary.total_credit_card_balance", "double", "total_credit_card_balance"),
    ("financial_summary.estimated_net_worth", "double", "estimated_net_worth"),
    ("financial_summary.lifetime_value_score", "double", "lifetime_value_score"),
    ("financial_summary.churn_risk_score", "double", "churn_risk_score"),
    ("financial_summary.relationship_depth", "string", "relationship_depth"),
    ("financial_summary.next_best_product", "string", "next_best_product"),
    ("metadata.source_system", "string", "source_system"),
    ("metadata.record_version", "bigint", "record_version"),
    ("metadata.last_updated", "timestamp_ntz", "metadata_last_updated"),
    ("metadata.etl_batch_id", "string", "etl_batch_id"),
    ("metadata.data_quality_score", "double", "data_quality_score"),
])

# Account fields (customers[].accounts[]).
ACCOUNT_FIELDS = _fields([
    ("account_id", "string", "account_id"),
    ("product_id", "string", "product_id"),
    ("product_name", "string", "product_name"),
    ("product_type", "string", "product_type"),
    ("product_category", "string", "product_category"),
    ("account_status", "string", "account_status"),
    ("opened_date", "date", "account_opened_date"),
    ("currency", "string", "account_currency"),
    ("current_balance", "double", "current_balance"),
    ("available_balance", "double", "available_balance"),
    ("interest_earned_ytd", "double", "interest_earned_ytd"),
    ("overdraft_protection", "boolean", "overdraft_protection"),
    ("monthly_fee_waived", "boolean", "monthly_fee_waived"),
    ("last_activity_date", "date", "last_activity_date"),
])

# Transaction fields (customers[].transactions[]).
TRANSACTION_FIELDS = _fields([
    ("transaction_id", "string", "transaction_id"),
    ("transaction_type", "string", "transaction_type"),
    ("transaction_date", "date", "transaction_date"),
    ("transaction_timestamp", "timestamp_ntz", "transaction_timestamp"),
    ("amount", "double", "transaction_amount"),
    ("currency", "string", "transaction_currency"),
    ("description", "string", "transaction_description"),
    ("status", "string", "transaction_status"),
    ("channel", "string", "transaction_channel"),
    ("reference_number", "string", "transaction_reference"),
    ("merchant_name", "string", "merchant_name"),
    ("merchant_category", "string", "merchant_category"),
    ("merchant_city", "string", "merchant_city"),
    ("is_international", "boolean", "is_international"),
    ("country_code", "string", "transaction_country_code"),
    ("processing.processor", "string", "processor"),
    ("processing.authorization_code", "string", "authorization_code"),
    ("processing.settlement_date", "date", "settlement_date"),
    ("fraud_flags.is_flagged", "boolean", "fraud_is_flagged"),
    ("fraud_flags.flag_reason", "string", "fraud_flag_reason"),
    ("fraud_flags.reviewed", "boolean", "fraud_reviewed"),
])

# Loan fields (customers[].loans[]).
LOAN_FIELDS = _fields([
    ("loan_id", "string", "loan_id"),
    ("loan_type", "string", "loan_type"),
    ("loan_purpose", "string", "loan_purpose"),
    ("loan_status", "string", "loan_status"),
    ("loan_amount", "double", "loan_amount"),
    ("outstanding_balance", "double", "loan_outstanding_balance"),
    ("interest_rate", "double", "loan_interest_rate"),
    ("term_months", "bigint", "loan_term_months"),
    ("emi_amount", "double", "loan_emi_amount"),
    ("disbursement_date", "date", "loan_disbursement_date"),
    ("maturity_date", "date", "loan_maturity_date"),
    ("payments_made", "bigint", "loan_payments_made"),
    ("missed_payments", "bigint", "loan_missed_payments"),
    ("next_payment_date", "date", "loan_next_payment_date"),
    ("next_payment_amount", "double", "loan_next_payment_amount"),
    ("origination_fee", "double", "loan_origination_fee"),
    ("prepayment_penalty", "boolean", "loan_prepayment_penalty"),
    ("collateral", "string", "loan_collateral"),
    ("insurance", "string", "loan_insurance"),
    ("co_borrower", "string", "loan_co_borrower"),
    ("loan_officer_id", "string", "loan_officer_id"),
])

# Credit card fields (customers[].credit_cards[]).
CARD_FIELDS = _fields([
    ("card_id", "string", "card_id"),
    ("card_number_masked", "string", "card_number_masked"),
    ("card_type", "string", "card_type"),
    ("status", "string", "card_status"),
    ("credit_limit", "double", "card_credit_limit"),
    ("current_balance", "double", "card_current_balance"),
    ("available_credit", "double", "card_available_credit"),
    ("utilization_pct", "double", "card_utilization_pct"),
    ("minimum_payment", "double", "card_minimum_payment"),
    ("due_date", "date", "card_due_date"),
    ("issued_date", "date", "card_issued_date"),
    ("expiry_date", "date", "card_expiry_date"),
    ("rewards_points", "bigint", "card_rewards_points"),
    ("rewards_tier", "string", "card_rewards_tier"),
    ("contactless_enabled", "boolean", "card_contactless_enabled"),
    ("international_transactions", "boolean", "card_international_txn"),
])

# Beneficiary fields (customers[].accounts[].beneficiaries[]).
BENEFICIARY_FIELDS = _fields([
    ("beneficiary_id", "string", "beneficiary_id"),
    ("name", "string", "beneficiary_name"),
    ("relationship", "string", "beneficiary_relationship"),
    ("percentage", "double", "beneficiary_percentage"),
    ("added_date", "date", "beneficiary_added_date"),
])

# Array paths under a customer element, keyed by entity.
CHILD_ARRAYS = {
    "accounts": ("accounts", ACCOUNT_FIELDS),
    "transactions": ("transactions", TRANSACTION_FIELDS),
    "loans": ("loans", LOAN_FIELDS),
    "cards": ("credit_cards", CARD_FIELDS),
}

# Gold table columns as (gold name, silver name), in table order.
DIM_CUSTOMER_COLUMNS = [(n, n) for n in (
    "customer_id first_name last_name full_name email phone_primary phone_secondary "
    "date_of_birth age gender marital_status nationality number_of_dependents annual_income "
    "income_verification_method income_verified income_verified_date credit_score "
    "credit_score_date customer_segment customer_tier risk_rating onboarding_channel "
    "onboarding_date relationship_manager mailing_address_same address_street address_city "
    "address_state address_zip_code address_country address_type address_since_date "
    "address_verified employer employment_status primary_branch_id primary_branch_name "
    "has_mobile_app has_online_banking last_login_date last_login_channel mfa_enabled "
    "paperless_enrolled kyc_status kyc_completed_date kyc_expiry_date aml_risk_score "
    "pep_status fatca_status total_accounts total_deposit_balance total_loan_outstanding "
    "total_credit_cards total_credit_card_balance total_loans estimated_net_worth "
    "lifetime_value_score churn_risk_score relationship_depth next_best_product"
).split()]

DIM_BRANCH_COLUMNS = [
    ("branch_id", "primary_branch_id"),
    ("branch_name", "primary_branch_name"),
    ("branch_type", "primary_branch_type"),
    ("city", "primary_branch_city"),
    ("state", "primary_branch_state"),
    ("region", "primary_branch_region"),
    ("staff_count", "primary_branch_staff_count"),
    ("established_year", "primary_branch_established_year"),
]

DIM_PRODUCT_COLUMNS = [
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("product_type", "product_type"),
    ("product_category", "product_category"),
]

FACT_ACCOUNT_COLUMNS = [
    ("account_id", "account_id"),
    ("customer_id", "customer_id"),
    ("branch_id", "primary_branch_id"),
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("product_type", "product_type"),
    ("product_category", "product_category"),
    ("account_status", "account_status"),
    ("opened_date", "account_opened_date"),
    ("currency", "account_currency"),
    ("current_balance", "current_balance"),
    ("available_balance", "available_balance"),
    ("interest_earned_ytd", "interest_earned_ytd"),
    ("overdraft_protection", "overdraft_protection"),
    ("monthly_fee_waived", "monthly_fee_waived"),
    ("last_activity_date", "last_activity_date"),
]

FACT_TRANSACTION_COLUMNS = [
    ("transaction_id", "transaction_id"),
    ("customer_id", "customer_id"),
    ("branch_id", "primary_branch_id"),
    ("reference_number", "transaction_reference"),
    ("transaction_type", "transaction_type"),
    ("transaction_date", "transaction_date"),
    ("transaction_timestamp", "transaction_timestamp"),
    ("amount", "transaction_amount"),
    ("currency", "transaction_currency"),
    ("status", "transaction_status"),
    ("channel", "transaction_channel"),
    ("description", "transaction_description"),
    ("merchant_name", "merchant_name"),
    ("merchant_category", "merchant_category"),
    ("merchant_city", "merchant_city"),
    ("country_code", "transaction_country_code"),
    ("is_international", "is_international"),
    ("fraud_is_flagged", "fraud_is_flagged"),
    ("fraud_flag_reason", "fraud_flag_reason"),
    ("fraud_reviewed", "fraud_reviewed"),
    ("authorization_code", "authorization_code"),
    ("processor", "processor"),
    ("settlement_date", "settlement_date"),
]

FACT_LOAN_COLUMNS = [
    ("loan_id", "loan_id"),
    ("customer_id", "customer_id"),
    ("branch_id", "primary_branch_id"),
    ("loan_type", "loan_type"),
    ("loan_purpose", "loan_purpose"),
    ("loan_status", "loan_status"),
    ("loan_amount", "loan_amount"),
    ("outstanding_balance", "loan_outstanding_balance"),
    ("interest_rate", "loan_interest_rate"),
    ("term_months", "loan_term_months"),
    ("emi_amount", "loan_emi_amount"),
    ("disbursement_date", "loan_disbursement_date"),
    ("maturity_date", "loan_maturity_date"),
    ("payments_made", "loan_payments_made"),
    ("missed_payments", "loan_missed_payments"),
    ("next_payment_date", "loan_next_payment_date"),
    ("next_payment_amount", "loan_next_payment_amount"),
    ("origination_fee", "loan_origination_fee"),
    ("prepayment_penalty", "loan_prepayment_penalty"),
    ("loan_officer_id", "loan_officer_id"),
    ("collateral", "loan_collateral"),
    ("insurance", "loan_insurance"),
    ("co_borrower", "loan_co_borrower"),
]

FACT_CARD_COLUMNS = [
    ("card_id", "card_id"),
    ("customer_id", "customer_id"),
    ("branch_id", "primary_branch_id"),
    ("card_type", "card_type"),
    ("status", "card_status"),
    ("credit_limit", "card_credit_limit"),
    ("current_balance", "card_current_balance"),
    ("available_credit", "card_available_credit"),
    ("utilization_pct", "card_utilization_pct"),
    ("minimum_payment", "card_minimum_payment"),
    ("due_date", "card_due_date"),
    ("issued_date", "card_issued_date"),
    ("expiry_date", "card_expiry_date"),
]
