"""Expected-result SQL (DuckDB dialect) for the reports in :mod:`bankmart.plans.reports`.

Written over the gold CTEs of :mod:`bankmart.plans.gold_sql`.  The as-written
reports join weighted facts exactly as the weights prescribe; they never
expand the cross product.
"""

from bankmart.plans.gold_sql import with_gold

KPI_SUMMARY_SQL = with_gold("""
, fa AS (SELECT * FROM fact_account_balances WHERE customer_id IN (SELECT customer_id FROM dim_customer))
, ft AS (SELECT * FROM fact_transactions WHERE customer_id IN (SELECT customer_id FROM dim_customer))
, fl AS (SELECT * FROM fact_loans WHERE customer_id IN (SELECT customer_id FROM dim_customer))
SELECT (SELECT count(*) FROM dim_customer) AS total_customers,
       (SELECT count(DISTINCT account_id) FROM fa) AS total_accounts,
       (SELECT sum(current_balance) FROM fa) AS total_deposit_balance,
       (SELECT avg(current_balance) FROM fa) AS avg_account_balance,
       (SELECT sum(interest_earned_ytd) FROM fa) AS total_interest_earned_ytd,
       (SELECT count(DISTINCT transaction_id) FROM ft) AS total_transactions,
       (SELECT sum(amount) FROM ft) AS total_transaction_volume,
       (SELECT count(DISTINCT loan_id) FROM fl) AS total_loans,
       (SELECT sum(loan_amount) FROM fl) AS total_loan_amount,
       (SELECT sum(outstanding_balance) FROM fl) AS total_loan_outstanding,
       (SELECT avg(credit_score) FROM dim_customer) AS avg_credit_score,
       CASE WHEN (SELECT count(*) FROM dim_customer) = 0 THEN NULL
            ELSE (SELECT count(*) FROM ft WHERE fraud_is_flagged) END AS flagged_transactions
""")

KPI_SUMMARY_WIDE_SQL = with_gold("""
, fa AS (SELECT * FROM fact_account_balances_wide WHERE customer_id IN (SELECT customer_id FROM dim_customer))
, ft AS (SELECT * FROM fact_transactions_wide WHERE customer_id IN (SELECT customer_id FROM dim_customer))
, fl AS (SELECT * FROM fact_loans_wide WHERE customer_id IN (SELECT customer_id FROM dim_customer))
, n AS (
  SELECT d.customer_id, d.credit_score,
         greatest(1, coalesce((SELECT sum(_weight) FROM fa WHERE fa.customer_id = d.customer_id), 1)) AS na,
         greatest(1, coalesce((SELECT sum(_weight) FROM ft WHERE ft.customer_id = d.customer_id), 1)) AS nt,
         greatest(1, coalesce((SELECT sum(_weight) FROM fl WHERE fl.customer_id = d.customer_id), 1)) AS nl
  FROM dim_customer d
)
SELECT (SELECT count(*) FROM dim_customer) AS total_customers,
       (SELECT count(DISTINCT account_id) FROM fa) AS total_accounts,
       (SELECT sum(current_balance * _weight * nt * nl) FROM fa JOIN n USING (customer_id)) AS total_deposit_balance,
       (SELECT sum(current_balance * _weight * nt * nl)
               / sum(CASE WHEN current_balance IS NOT NULL THEN _weight * nt * nl END)
        FROM fa JOIN n USING (customer_id)) AS avg_account_balance,
       (SELECT sum(interest_earned_ytd * _weight * nt * nl) FROM fa JOIN n USING (customer_id))
         AS total_interest_earned_ytd,
       (SELECT count(DISTINCT transaction_id) FROM ft) AS total_transactions,
       (SELECT sum(amount * _weight * na * nl) FROM ft JOIN n USING (customer_id)) AS total_transaction_volume,
       (SELECT count(DISTINCT loan_id) FROM fl) AS total_loans,
       (SELECT sum(loan_amount * _weight * na * nt) FROM fl JOIN n USING (customer_id)) AS total_loan_amount,
       (SELECT sum(outstanding_balance * _weight * na * nt) FROM fl JOIN n USING (customer_id))
         AS total_loan_outstanding,
       (SELECT sum(credit_score * na * nt * nl) / sum(CASE WHEN credit_score IS NOT NULL THEN na * nt * nl END)
        FROM n) AS avg_credit_score,
       (SELECT TRY_CAST(sum(CASE WHEN fraud_is_flagged THEN _weight * na * nl ELSE 0 END) AS BIGINT)
        FROM n LEFT JOIN ft USING (customer_id)) AS flagged_transactions
""")

SEGMENT_STATS_SQL = with_gold("""
SELECT customer_segment, customer_tier, count(DISTINCT customer_id) AS customer_count,
       avg(annual_income) AS avg_annual_income, avg(credit_score) AS avg_credit_score,
       avg(churn_risk_score) AS avg_churn_risk, avg(lifetime_value_score) AS avg_lifetime_value,
       avg(total_deposit_balance) AS avg_deposit_balance, avg(total_loan_outstanding) AS avg_loan_outstanding,
       avg(estimated_net_worth) AS avg_net_worth
FROM dim_customer GROUP BY ALL
""")

RISK_DISTRIBUTION_SQL = with_gold("""
SELECT risk_rating, customer_segment, kyc_status, pep_status, fatca_status,
       count(DISTINCT customer_id) AS customer_count, avg(credit_score) AS avg_credit_score,
       avg(aml_risk_score) AS avg_aml_risk_score, avg(churn_risk_score) AS avg_churn_risk,
       avg(annual_income) AS avg_annual_income, avg(total_loan_outstanding) AS avg_loan_outstanding
FROM dim_customer GROUP BY ALL
""")

LOAN_PORTFOLIO_SQL = with_gold("""
SELECT loan_type, loan_purpose, loan_status, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount) AS total_loan_amount, sum(outstanding_balance) AS total_outstanding,
       avg(interest_rate) AS avg_interest_rate, avg(term_months) AS avg_term_months,
       CAST(sum(missed_payments) AS BIGINT) AS total_missed_payments, avg(emi_amount) AS avg_emi_amount,
       sum(origination_fee) AS total_origination_fees
FROM fact_loans GROUP BY ALL
""")

LOAN_PORTFOLIO_WIDE_SQL = with_gold("""
SELECT loan_type, loan_purpose, loan_status, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount * _weight) AS total_loan_amount, sum(outstanding_balance * _weight) AS total_outstanding,
       sum(interest_rate * _weight) / sum(CASE WHEN interest_rate IS NOT NULL THEN _weight END) AS avg_interest_rate,
       sum(term_months * _weight) / sum(CASE WHEN term_months IS NOT NULL THEN _weight END) AS avg_term_months,
       CAST(sum(missed_payments * _weight) AS BIGINT) AS total_missed_payments,
       sum(emi_amount * _weight) / sum(CASE WHEN emi_amount IS NOT NULL THEN _weight END) AS avg_emi_amount,
       sum(origination_fee * _weight) AS total_origination_fees
FROM fact_loans_wide GROUP BY ALL
""")

MONTHLY_TXN_TRENDS_SQL = with_gold("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, transaction_type, channel,
       count(DISTINCT transaction_id) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       CAST(sum(CASE WHEN is_international THEN 1 ELSE 0 END) AS BIGINT) AS international_count,
       CAST(sum(CASE WHEN fraud_is_flagged THEN 1 ELSE 0 END) AS BIGINT) AS fraud_flagged_count
FROM fact_transactions GROUP BY ALL
""")

MONTHLY_TXN_TRENDS_WIDE_SQL = with_gold("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, transaction_type, channel,
       count(DISTINCT transaction_id) AS txn_count, sum(amount * _weight) AS total_amount,
       sum(amount * _weight) / sum(CASE WHEN amount IS NOT NULL THEN _weight END) AS avg_amount,
       CAST(sum(CASE WHEN is_international THEN _weight ELSE 0 END) AS BIGINT) AS international_count,
       CAST(sum(CASE WHEN fraud_is_flagged THEN _weight ELSE 0 END) AS BIGINT) AS fraud_flagged_count
FROM fact_transactions_wide GROUP BY ALL
""")

REGIONAL_PERFORMANCE_SQL = with_gold("""
, g AS (SELECT DISTINCT region, state, branch_name, branch_type FROM dim_branch)
, a AS (SELECT f.*, b.region, b.state, b.branch_name, b.branch_type
        FROM fact_account_balances f JOIN dim_branch b USING (branch_id))
, l AS (SELECT f.*, b.region, b.state, b.branch_name, b.branch_type
        FROM fact_loans f JOIN dim_branch b USING (branch_id))
, aa AS (SELECT region, state, branch_name, branch_type, count(DISTINCT customer_id) AS customer_count,
                count(DISTINCT account_id) AS account_count, sum(current_balance) AS total_deposits,
                avg(current_balance) AS avg_account_balance, sum(interest_earned_ytd) AS total_interest_ytd
         FROM a GROUP BY ALL)
, ll AS (SELECT region, state, branch_name, branch_type, count(DISTINCT loan_id) AS loan_count,
                sum(outstanding_balance) AS total_loan_outstanding FROM l GROUP BY ALL)
SELECT g.region, g.state, g.branch_name, g.branch_type,
       coalesce(aa.customer_count, 0) AS customer_count, coalesce(aa.account_count, 0) AS account_count,
       aa.total_deposits, aa.avg_account_balance, aa.total_interest_ytd,
       coalesce(ll.loan_count, 0) AS loan_count, ll.total_loan_outstanding
FROM g
LEFT JOIN aa ON g.region IS NOT DISTINCT FROM aa.region AND g.state IS NOT DISTINCT FROM aa.state
  AND g.branch_name IS NOT DISTINCT FROM aa.branch_name AND g.branch_type IS NOT DISTINCT FROM aa.branch_type
LEFT JOIN ll ON g.region IS NOT DISTINCT FROM ll.region AND g.state IS NOT DISTINCT FROM ll.state
  AND g.branch_name IS NOT DISTINCT FROM ll.branch_name AND g.branch_type IS NOT DISTINCT FROM ll.branch_type
""")

REGIONAL_PERFORMANCE_WIDE_SQL = with_gold("""
, g AS (SELECT DISTINCT region, state, branch_name, branch_type FROM dim_branch_wide)
, nb AS (SELECT branch_id,
                greatest(1, coalesce((SELECT sum(_weight) FROM fact_account_balances_wide f
                                      WHERE f.branch_id = b.branch_id), 1)) AS na,
                greatest(1, coalesce((SELECT sum(_weight) FROM fact_loans_wide f
                                      WHERE f.branch_id = b.branch_id), 1)) AS nl
         FROM (SELECT DISTINCT branch_id FROM dim_branch_wide) b)
, a AS (SELECT f.*, b.region, b.state, b.branch_name, b.branch_type, f._weight * nb.nl AS m
        FROM fact_account_balances_wide f JOIN dim_branch_wide b USING (branch_id) JOIN nb USING (branch_id))
, l AS (SELECT f.*, b.region, b.state, b.branch_name, b.branch_type, f._weight * nb.na AS m
        FROM fact_loans_wide f JOIN dim_branch_wide b USING (branch_id) JOIN nb USING (branch_id))
, aa AS (SELECT region, state, branch_name, branch_type, count(DISTINCT customer_id) AS customer_count,
                count(DISTINCT account_id) AS account_count, sum(current_balance * m) AS total_deposits,
                sum(current_balance * m) / sum(CASE WHEN current_balance IS NOT NULL THEN m END)
                  AS avg_account_balance,
                sum(interest_earned_ytd * m) AS total_interest_ytd
         FROM a GROUP BY ALL)
, ll AS (SELECT region, state, branch_name, branch_type, count(DISTINCT loan_id) AS loan_count,
                sum(outstanding_balance * m) AS total_loan_outstanding FROM l GROUP BY ALL)
SELECT g.region, g.state, g.branch_name, g.branch_type,
       coalesce(aa.customer_count, 0) AS customer_count, coalesce(aa.account_count, 0) AS account_count,
       aa.total_deposits, aa.avg_account_balance, aa.total_interest_ytd,
       coalesce(ll.loan_count, 0) AS loan_count, ll.total_loan_outstanding
FROM g
LEFT JOIN aa ON g.region IS NOT DISTINCT FROM aa.region AND g.state IS NOT DISTINCT FROM aa.state
  AND g.branch_name IS NOT DISTINCT FROM aa.branch_name AND g.branch_type IS NOT DISTINCT FROM aa.branch_type
LEFT JOIN ll ON g.region IS NOT DISTINCT FROM ll.region AND g.state IS NOT DISTINCT FROM ll.state
  AND g.branch_name IS NOT DISTINCT FROM ll.branch_name AND g.branch_type IS NOT DISTINCT FROM ll.branch_type
""")

RISK_KPIS_SQL = with_gold("""
SELECT count(*) AS total_cust,
       CAST(sum(CASE WHEN risk_rating = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_risk,
       CAST(round(CAST(sum(CASE WHEN risk_rating = 'High' THEN 1 ELSE 0 END) AS DECIMAL(38, 10)) * 100
                  / count(*), 1) AS DOUBLE) AS high_risk_pct,
       CAST(round(avg(CAST(credit_score AS DECIMAL(38, 10))), 0) AS DOUBLE) AS avg_score,
       CAST(round(avg(CAST(aml_risk_score AS DECIMAL(38, 10))), 1) AS DOUBLE) AS avg_aml,
       CAST(sum(CASE WHEN pep_status = 'PEP' THEN 1 ELSE 0 END) AS BIGINT) AS pep_cnt,
       CAST(sum(CASE WHEN pep_status = 'Former PEP' THEN 1 ELSE 0 END) AS BIGINT) AS fmrpep_cnt
FROM dim_customer
""")

RISK_RATING_COUNTS_SQL = with_gold("""
SELECT risk_rating, count(*) AS cnt FROM dim_customer GROUP BY ALL ORDER BY cnt DESC, risk_rating NULLS LAST
""")

CREDIT_SCORE_HISTOGRAM_SQL = with_gold("""
SELECT CAST(floor(credit_score / 50) * 50 AS BIGINT) AS bucket,
       CAST(CAST(floor(credit_score / 50) * 50 AS BIGINT) AS VARCHAR) || '-'
         || CAST(CAST(floor(credit_score / 50) * 50 AS BIGINT) + 49 AS VARCHAR) AS label,
       count(*) AS cnt
FROM dim_customer GROUP BY ALL ORDER BY bucket NULLS LAST
""")

LOAN_STATUS_SUMMARY_SQL = with_gold("""
SELECT loan_status AS status, count(*) AS loans,
       CAST(round(sum(CAST(outstanding_balance AS DECIMAL(38, 10))) / 1000000000, 2) AS DOUBLE) AS outstanding_b,
       CAST(sum(missed_payments) AS BIGINT) AS missed_payments
FROM fact_loans GROUP BY ALL ORDER BY outstanding_b DESC NULLS FIRST, status
""")

LOAN_STATUS_SUMMARY_WIDE_SQL = with_gold("""
SELECT loan_status AS status, CAST(sum(_weight) AS BIGINT) AS loans,
       CAST(round(sum(CAST(outstanding_balance AS DECIMAL(38, 10)) * _weight) / 1000000000, 2) AS DOUBLE)
         AS outstanding_b,
       CAST(sum(missed_payments * _weight) AS BIGINT) AS missed_payments
FROM fact_loans_wide GROUP BY ALL ORDER BY outstanding_b DESC NULLS FIRST, status
""")

FRAUD_REASONS_SQL = with_gold("""
SELECT coalesce(fraud_flag_reason, 'Unspecified') AS reason, count(*) AS flags,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10))) / 1000000, 1) AS DOUBLE) AS amount_m
FROM fact_transactions WHERE fraud_is_flagged GROUP BY ALL ORDER BY flags DESC, reason
""")

FRAUD_REASONS_WIDE_SQL = with_gold("""
SELECT coalesce(fraud_flag_reason, 'Unspecified') AS reason, CAST(sum(_weight) AS BIGINT) AS flags,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10)) * _weight) / 1000000, 1) AS DOUBLE) AS amount_m
FROM fact_transactions_wide WHERE fraud_is_flagged GROUP BY ALL ORDER BY flags DESC, reason
""")

TOP_RISK_EXPOSURE_SQL = with_gold("""
SELECT d.customer_id, d.full_name, d.credit_score,
       CAST(round(CAST(d.aml_risk_score AS DECIMAL(38, 10)), 1) AS DOUBLE) AS aml_score, d.pep_status,
       count(l.loan_id) AS loans,
       CAST(round(sum(CAST(l.outstanding_balance AS DECIMAL(38, 10))) / 1000000, 2) AS DOUBLE) AS outstanding_m,
       CAST(sum(l.missed_payments) AS BIGINT) AS missed
FROM dim_customer d JOIN fact_loans l USING (customer_id)
WHERE d.risk_rating = 'High'
GROUP BY ALL ORDER BY outstanding_m DESC NULLS FIRST, customer_id LIMIT 20
""")

TOP_RISK_EXPOSURE_WIDE_SQL = with_gold("""
SELECT d.customer_id, d.full_name, d.credit_score,
       CAST(round(CAST(d.aml_risk_score AS DECIMAL(38, 10)), 1) AS DOUBLE) AS aml_score, d.pep_status,
       CAST(sum(l._weight) AS BIGINT) AS loans,
       CAST(round(sum(CAST(l.outstanding_balance AS DECIMAL(38, 10)) * l._weight) / 1000000, 2) AS DOUBLE)
         AS outstanding_m,
       CAST(sum(l.missed_payments * l._weight) AS BIGINT) AS missed
FROM dim_customer d JOIN fact_loans_wide l USING (customer_id)
WHERE d.risk_rating = 'High'
GROUP BY ALL ORDER BY outstanding_m DESC NULLS FIRST, customer_id LIMIT 20
""")
