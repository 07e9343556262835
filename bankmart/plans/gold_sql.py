"""Expected-result SQL (DuckDB dialect) for the gold tables over the record tables.

Each constant states, in plain SQL over views named after the record tables,
what the matching builder in :mod:`bankmart.plans.gold` returns.  The test
suite runs both and compares them.  The statements are written for clarity,
not speed: windows rank every row and the as-written weights use correlated
subqueries.
"""

from bankmart.schema import ACCOUNT_FIELDS, CARD_FIELDS, LOAN_FIELDS, TRANSACTION_FIELDS, Field


def tiebreak(alias: str, fields: tuple[Field, ...], key: str, extra: str = "") -> str:
    """Order among rows of one record: greatest values first, NULL lowest; free text doesn't count."""
    cols = [f"{alias}.customer_id"] + [f"{alias}." + ".".join(f.path) for f in fields if f.name not in (
        key, "transaction_description")]
    if extra:
        cols.append(f"{alias}.{extra}")
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


NEWEST = "src_ts DESC, src_file DESC, rec_id DESC"

# Common table expressions: current records, their facts and the as-written
# weighted facts.  Each ends without a trailing comma.
CURRENT_GOLD_CTES = ("""
cr AS (SELECT DISTINCT ON (rec_id) * FROM customer_records ORDER BY rec_id),
cur AS (
  SELECT * FROM cr WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_ts DESC, src_file DESC, rec_id DESC) = 1
),
dim_customer AS (
  SELECT customer_id, full_name, age, annual_income, credit_score, customer_segment, customer_tier,
         risk_rating, primary_branch.branch_id AS primary_branch_id,
         primary_branch.branch_name AS primary_branch_name, employment.status AS employment_status,
         compliance.kyc_status AS kyc_status, compliance.kyc_expiry_date AS kyc_expiry_date,
         compliance.aml_risk_score AS aml_risk_score, compliance.pep_status AS pep_status,
         compliance.fatca_status AS fatca_status, digital_profile.last_login_date AS last_login_date,
         financial_summary.total_deposit_balance AS total_deposit_balance,
         financial_summary.total_loan_outstanding AS total_loan_outstanding,
         financial_summary.estimated_net_worth AS estimated_net_worth,
         financial_summary.lifetime_value_score AS lifetime_value_score,
         financial_summary.churn_risk_score AS churn_risk_score,
         compliance.tin AS tin, phone_primary, email, src_ts, src_file
  FROM cur
),
dim_branch AS (
  SELECT primary_branch.branch_id AS branch_id, primary_branch.branch_name AS branch_name,
         primary_branch.branch_type AS branch_type, primary_branch.city AS city,
         primary_branch.state AS state, primary_branch.region AS region,
         primary_branch.staff_count AS staff_count, primary_branch.established AS established_year
  FROM cr WHERE primary_branch.branch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY primary_branch.branch_id
                             ORDER BY src_ts DESC, src_file DESC, rec_id DESC) = 1
),
par AS (SELECT rec_id, src_ts, src_file, primary_branch.branch_id AS p_branch FROM cr),
fact_account_balances AS (
  SELECT account_id, a.customer_id, p_branch AS branch_id, product_id, account_status, opened_date, currency,
         current_balance, available_balance, interest_earned_ytd, last_activity_date, beneficiaries
  FROM account_records a JOIN par USING (rec_id) WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY """ + NEWEST + ", "
    + tiebreak("a", ACCOUNT_FIELDS, "account_id", "beneficiaries") + """) = 1
),
fact_transactions AS (
  SELECT transaction_id, t.customer_id, p_branch AS branch_id, transaction_type, transaction_date, amount,
         status, channel, merchant_name, is_international, fraud_flags.is_flagged AS fraud_is_flagged,
         fraud_flags.flag_reason AS fraud_flag_reason, fraud_flags.reviewed AS fraud_reviewed,
         processing.settlement_date AS settlement_date, processing.processor AS processor
  FROM txn_records t JOIN par USING (rec_id) WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY """ + NEWEST + ", "
    + tiebreak("t", TRANSACTION_FIELDS, "transaction_id") + """) = 1
),
fact_loans AS (
  SELECT loan_id, l.customer_id, p_branch AS branch_id, loan_type, loan_purpose, loan_status, loan_amount,
         outstanding_balance, interest_rate, term_months, emi_amount, missed_payments, origination_fee
  FROM loan_records l JOIN par USING (rec_id) WHERE loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY """ + NEWEST + ", "
    + tiebreak("l", LOAN_FIELDS, "loan_id") + """) = 1
),
fact_cards AS (
  SELECT card_id, c.customer_id, p_branch AS branch_id, card_type, status, credit_limit, current_balance,
         available_credit, utilization_pct, due_date, expiry_date
  FROM card_records c JOIN par USING (rec_id) WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY """ + NEWEST + ", "
    + tiebreak("c", CARD_FIELDS, "card_id") + """) = 1
)
""")

WIDE_GOLD_CTES = """
kept AS (
  SELECT * FROM cr c
  WHERE src_ts IS NOT NULL
    AND src_file = (SELECT max(src_file) FROM customer_records c2 WHERE c2.src_ts = c.src_ts)
),
ka AS (SELECT DISTINCT * FROM account_records WHERE rec_id IN (SELECT rec_id FROM kept)),
kt AS (SELECT DISTINCT * FROM txn_records WHERE rec_id IN (SELECT rec_id FROM kept)),
kl AS (SELECT DISTINCT * FROM loan_records WHERE rec_id IN (SELECT rec_id FROM kept)),
kc AS (SELECT DISTINCT * FROM card_records WHERE rec_id IN (SELECT rec_id FROM kept)),
wts AS (
  SELECT k.rec_id, k.primary_branch.branch_id AS p_branch,
         greatest(1, coalesce((SELECT sum(greatest(1, coalesce(len(beneficiaries), 0)))
                               FROM ka WHERE ka.rec_id = k.rec_id), 1)) AS wa,
         greatest(1, (SELECT count(*) FROM kt WHERE kt.rec_id = k.rec_id)) AS wt,
         greatest(1, (SELECT count(*) FROM kl WHERE kl.rec_id = k.rec_id)) AS wl,
         greatest(1, (SELECT count(*) FROM kc WHERE kc.rec_id = k.rec_id)) AS wc
  FROM kept k
),
fact_account_balances_wide AS (
  SELECT a.*, p_branch AS branch_id,
         greatest(1, coalesce(len(beneficiaries), 0)) * wt * wl * wc AS _weight
  FROM ka a JOIN wts USING (rec_id) WHERE account_id IS NOT NULL
),
fact_transactions_wide AS (
  SELECT t.*, p_branch AS branch_id, fraud_flags.is_flagged AS fraud_is_flagged,
         fraud_flags.flag_reason AS fraud_flag_reason, wa * wl * wc AS _weight
  FROM kt t JOIN wts USING (rec_id) WHERE transaction_id IS NOT NULL
),
fact_loans_wide AS (
  SELECT l.*, p_branch AS branch_id, wa * wt * wc AS _weight
  FROM kl l JOIN wts USING (rec_id) WHERE loan_id IS NOT NULL
),
dim_branch_wide AS (
  SELECT DISTINCT primary_branch.branch_id AS branch_id, primary_branch.branch_name AS branch_name,
         primary_branch.branch_type AS branch_type, primary_branch.city AS city,
         primary_branch.state AS state, primary_branch.region AS region,
         primary_branch.staff_count AS staff_count, primary_branch.established AS established_year
  FROM kept WHERE primary_branch.branch_id IS NOT NULL
)
"""

GOLD_CTES = CURRENT_GOLD_CTES + "," + WIDE_GOLD_CTES


def with_gold(select: str) -> str:
    """Prefix a query over the gold CTE names with their definitions."""
    return "WITH " + GOLD_CTES + "\n" + select


DIM_CUSTOMER_SQL = with_gold("""
SELECT customer_id, full_name, age, annual_income, credit_score, customer_segment, customer_tier, risk_rating,
       primary_branch_id, primary_branch_name, employment_status, kyc_status, kyc_expiry_date, aml_risk_score,
       pep_status, fatca_status, last_login_date, total_deposit_balance, total_loan_outstanding,
       estimated_net_worth, lifetime_value_score, churn_risk_score
FROM dim_customer
""")

DIM_BRANCH_SQL = with_gold("SELECT * FROM dim_branch")

DIM_BRANCH_WIDE_SQL = with_gold("SELECT * FROM dim_branch_wide")

DIM_PRODUCT_SQL = with_gold("""
SELECT product_id, product_name, product_type, product_category
FROM account_records a JOIN par USING (rec_id)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY src_ts DESC, src_file DESC, rec_id DESC,
                                    product_name DESC NULLS LAST, product_type DESC NULLS LAST,
                                    product_category DESC NULLS LAST) = 1
""")

DIM_PRODUCT_WIDE_SQL = with_gold("""
SELECT DISTINCT product_id, product_name, product_type, product_category
FROM account_records WHERE product_id IS NOT NULL AND rec_id IN (SELECT rec_id FROM kept)
""")

FACT_ACCOUNT_BALANCES_SQL = with_gold("""
SELECT account_id, customer_id, branch_id, product_id, account_status, opened_date, currency, current_balance,
       available_balance, interest_earned_ytd, last_activity_date
FROM fact_account_balances
""")

FACT_TRANSACTIONS_SQL = with_gold("""
SELECT transaction_id, customer_id, branch_id, transaction_type, transaction_date, amount, status, channel,
       merchant_name, is_international, fraud_is_flagged, fraud_flag_reason, fraud_reviewed, settlement_date
FROM fact_transactions
""")

FACT_LOANS_SQL = with_gold("""
SELECT loan_id, customer_id, branch_id, loan_type, loan_purpose, loan_status, loan_amount, outstanding_balance,
       interest_rate, term_months, emi_amount, missed_payments, origination_fee
FROM fact_loans
""")

FACT_CARDS_SQL = with_gold("SELECT * FROM fact_cards")
