"""Expected-result SQL (DuckDB dialect) for :mod:`bankmart.plans.insights`, quality
checks and approximate reports, over the gold CTEs of
:mod:`bankmart.plans.gold_sql`."""

from bankmart.plans.gold_sql import with_gold

CUSTOMER_360_SQL = with_gold("""
SELECT d.customer_id,
       (SELECT count(*) FROM fact_account_balances a WHERE a.customer_id = d.customer_id) AS accounts,
       (SELECT sum(current_balance) FROM fact_account_balances a WHERE a.customer_id = d.customer_id) AS deposits,
       (SELECT count(*) FROM fact_loans l WHERE l.customer_id = d.customer_id) AS loans,
       (SELECT sum(outstanding_balance) FROM fact_loans l WHERE l.customer_id = d.customer_id) AS outstanding,
       (SELECT count(*) FROM fact_cards c WHERE c.customer_id = d.customer_id) AS cards,
       (SELECT sum(current_balance) FROM fact_cards c WHERE c.customer_id = d.customer_id) AS card_balance,
       (SELECT count(*) FROM fact_transactions t WHERE t.customer_id = d.customer_id) AS transactions,
       (SELECT sum(amount) FROM fact_transactions t WHERE t.customer_id = d.customer_id) AS txn_volume,
       (SELECT max(transaction_date) FROM fact_transactions t WHERE t.customer_id = d.customer_id) AS last_txn_date
FROM dim_customer d
""")

KYC_REFRESH_DUE_SQL = with_gold("""
SELECT customer_id, kyc_status, kyc_expiry_date,
       CAST(kyc_expiry_date - DATE '2025-01-01' AS INTEGER) AS days_left,
       CASE WHEN kyc_status = 'Expired' OR kyc_expiry_date < DATE '2025-01-01' THEN 'expired'
            WHEN kyc_expiry_date < DATE '2025-01-01' + INTERVAL 90 DAY THEN 'expiring' END AS reason,
       risk_rating
FROM dim_customer
WHERE kyc_status = 'Expired' OR kyc_expiry_date < DATE '2025-01-01' + INTERVAL 90 DAY
""")

FRAUD_REVIEW_QUEUE_SQL = with_gold("""
SELECT t.transaction_id, t.customer_id, t.amount, t.transaction_date,
       coalesce(t.fraud_flag_reason, 'Unspecified') AS reason, d.risk_rating
FROM fact_transactions t LEFT JOIN dim_customer d USING (customer_id)
WHERE t.fraud_is_flagged AND t.fraud_reviewed IS NOT TRUE
ORDER BY t.amount DESC NULLS FIRST, t.transaction_id
""")

DORMANT_ACCOUNTS_SQL = with_gold("""
SELECT account_id, customer_id, last_activity_date,
       CAST(DATE '2025-01-01' - last_activity_date AS INTEGER) AS days_inactive, current_balance
FROM fact_account_balances
WHERE account_status = 'Active' AND last_activity_date < DATE '2025-01-01' - INTERVAL 365 DAY
""")

SETTLEMENT_LAG_SQL = with_gold("""
SELECT processor, count(*) AS txns, avg(settlement_date - transaction_date) AS avg_lag_days,
       CAST(max(settlement_date - transaction_date) AS INTEGER) AS max_lag_days,
       avg(CASE WHEN settlement_date = transaction_date THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM fact_transactions
WHERE status = 'Completed' AND transaction_date IS NOT NULL AND settlement_date IS NOT NULL
GROUP BY ALL
""")

LOAN_DELINQUENCY_BUCKETS_SQL = with_gold("""
SELECT CASE WHEN missed_payments IS NULL THEN 'unknown' WHEN missed_payments = 0 THEN '0'
            WHEN missed_payments BETWEEN 1 AND 2 THEN '1-2' WHEN missed_payments BETWEEN 3 AND 5 THEN '3-5'
            WHEN missed_payments >= 6 THEN '6+' ELSE 'unknown' END AS bucket,
       count(*) AS loans, sum(outstanding_balance) AS outstanding,
       sum(outstanding_balance) / (SELECT sum(outstanding_balance) FROM fact_loans) AS share
FROM fact_loans GROUP BY ALL
""")

DIM_DATE_SQL = with_gold("""
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS d
      FROM fact_transactions WHERE transaction_date IS NOT NULL HAVING count(*) > 0)
""")

FILTER_GOLD_KPIS_SQL = with_gold("""
, c AS (SELECT * FROM dim_customer
        WHERE customer_segment IN ('Mass Market', 'Affluent') AND risk_rating IN ('High', 'Medium')
          AND primary_branch_id IN (SELECT branch_id FROM dim_branch WHERE region IN ('Northeast', 'West')))
, fa AS (SELECT * FROM fact_account_balances WHERE customer_id IN (SELECT customer_id FROM c))
, ft AS (SELECT * FROM fact_transactions WHERE customer_id IN (SELECT customer_id FROM c))
, fl AS (SELECT * FROM fact_loans WHERE customer_id IN (SELECT customer_id FROM c))
SELECT (SELECT count(*) FROM c) AS total_customers,
       (SELECT count(DISTINCT account_id) FROM fa) AS total_accounts,
       (SELECT sum(current_balance) FROM fa) AS total_deposit_balance,
       (SELECT count(DISTINCT transaction_id) FROM ft) AS total_transactions,
       (SELECT sum(amount) FROM ft) AS total_transaction_volume,
       (SELECT count(DISTINCT loan_id) FROM fl) AS total_loans,
       (SELECT sum(outstanding_balance) FROM fl) AS total_loan_outstanding,
       (SELECT avg(credit_score) FROM c) AS avg_credit_score,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN NULL
            ELSE (SELECT count(*) FROM ft WHERE fraud_is_flagged) END AS flagged_transactions
""")

AUM_BY_REGION_SQL = with_gold("""
, a AS (SELECT f.*, b.region FROM fact_account_balances f LEFT JOIN dim_branch b USING (branch_id))
SELECT 'region' AS level, region, count(*) AS accounts, sum(current_balance) AS total_balance FROM a GROUP BY region
UNION ALL
SELECT 'total', NULL, count(*), sum(current_balance) FROM a
""")

NPL_RATIO_SQL = with_gold("""
SELECT count(*) FILTER (WHERE loan_status IN ('Defaulted', 'Delinquent')) AS npl_loans,
       sum(outstanding_balance) FILTER (WHERE loan_status IN ('Defaulted', 'Delinquent')) AS npl_outstanding,
       sum(outstanding_balance) AS total_outstanding,
       sum(outstanding_balance) FILTER (WHERE loan_status IN ('Defaulted', 'Delinquent'))
         / nullif(sum(outstanding_balance), 0) AS npl_ratio
FROM fact_loans
""")

INCOME_HISTOGRAM_SQL = with_gold("""
SELECT CAST(floor(annual_income / 10000) * 10000 AS DOUBLE) AS bucket, count(*) AS cnt
FROM dim_customer GROUP BY ALL ORDER BY bucket NULLS LAST
""")

CATEGORY_MIX_SQL = with_gold("""
, s AS (SELECT 'customer_segment' AS dimension, customer_segment AS value FROM dim_customer
        UNION ALL SELECT 'employment_status', employment_status FROM dim_customer
        UNION ALL SELECT 'kyc_status', kyc_status FROM dim_customer
        UNION ALL SELECT 'channel', channel FROM fact_transactions)
SELECT dimension, value, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM s GROUP BY dimension, value
""")

RATE_VS_AMOUNT_SQL = with_gold("""
SELECT CAST(CASE WHEN loan_amount > 0 THEN floor(log10(loan_amount)) END AS BIGINT) AS amount_bin,
       CAST(floor(interest_rate) AS BIGINT) AS rate_bin, count(*) AS loans, avg(interest_rate) AS avg_rate,
       sum(loan_amount) AS total_amount
FROM fact_loans GROUP BY ALL
""")

FAILED_TXN_TREND_SQL = with_gold("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, count(*) AS total,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       sum(amount) FILTER (WHERE status = 'Failed') AS failed_amount,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failed_share
FROM fact_transactions GROUP BY ALL
""")

AML_EXPOSURE_SQL = with_gold("""
, c AS (SELECT customer_id,
               CASE WHEN aml_risk_score >= 0 AND aml_risk_score < 20 THEN '0-20'
                    WHEN aml_risk_score >= 20 AND aml_risk_score < 40 THEN '20-40'
                    WHEN aml_risk_score >= 40 AND aml_risk_score < 60 THEN '40-60'
                    WHEN aml_risk_score >= 60 AND aml_risk_score < 80 THEN '60-80'
                    WHEN aml_risk_score >= 80 AND aml_risk_score <= 100 THEN '80-100' END AS band,
               (SELECT sum(current_balance) FROM fact_account_balances a WHERE a.customer_id = d.customer_id) AS dep
        FROM dim_customer d)
SELECT band, count(*) AS customers, sum(dep) AS deposits FROM c GROUP BY ALL
""")

CREDIT_RISK_MATRIX_SQL = with_gold("""
SELECT CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good' WHEN credit_score < 800 THEN 'Very Good'
            WHEN credit_score >= 800 THEN 'Exceptional' END AS tier,
       count(*) FILTER (WHERE risk_rating = 'High') AS high,
       count(*) FILTER (WHERE risk_rating = 'Medium') AS medium,
       count(*) FILTER (WHERE risk_rating = 'Low') AS low,
       count(*) FILTER (WHERE risk_rating IS NULL OR risk_rating NOT IN ('High', 'Medium', 'Low')) AS other
FROM dim_customer GROUP BY ALL
""")

CARD_OVER_LIMIT_SQL = with_gold("""
SELECT card_id, customer_id, branch_id, credit_limit, current_balance, current_balance - credit_limit AS excess
FROM fact_cards WHERE current_balance > credit_limit
""")

BENEFICIARY_SHARE_CHECK_SQL = with_gold("""
SELECT account_id, customer_id, len(beneficiaries) AS beneficiaries,
       list_sum(list_transform(list_filter(beneficiaries, lambda b: b.percentage IS NOT NULL), lambda b: b.percentage))
         AS share_total
FROM fact_account_balances
WHERE len(beneficiaries) > 0
  AND (list_bool_or(list_transform(beneficiaries, lambda b: b.percentage IS NULL))
       OR abs(coalesce(list_sum(list_transform(list_filter(beneficiaries, lambda b: b.percentage IS NOT NULL),
                                               lambda b: b.percentage)), 0) - 100) > 0.01)
""")

SUMMARY_RECONCILIATION_SQL = with_gold("""
, r AS (SELECT c.customer_id, c.financial_summary.total_accounts AS declared_accounts,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM account_records a WHERE a.rec_id = c.rec_id))
                 AS actual_accounts,
               c.financial_summary.total_loans AS declared_loans,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_records l WHERE l.rec_id = c.rec_id))
                 AS actual_loans,
               c.financial_summary.total_credit_cards AS declared_cards,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM card_records k WHERE k.rec_id = c.rec_id))
                 AS actual_cards
        FROM cur c)
SELECT * FROM r
WHERE declared_accounts IS DISTINCT FROM actual_accounts OR declared_loans IS DISTINCT FROM actual_loans
   OR declared_cards IS DISTINCT FROM actual_cards
""")

ROW_COUNTS_SQL = with_gold("""
SELECT 'customer_records' AS table_name, count(*) AS rows FROM customer_records
UNION ALL SELECT 'account_records', count(*) FROM account_records
UNION ALL SELECT 'txn_records', count(*) FROM txn_records
UNION ALL SELECT 'loan_records', count(*) FROM loan_records
UNION ALL SELECT 'card_records', count(*) FROM card_records
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'dim_product', (SELECT count(DISTINCT product_id) FROM account_records)
UNION ALL SELECT 'fact_account_balances', count(*) FROM fact_account_balances
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_loans', count(*) FROM fact_loans
""")

NULL_KEYS_SQL = """
SELECT 'customer_records' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE customer_id IS NULL)
  AS null_rows FROM customer_records
UNION ALL SELECT 'account_records', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_records
UNION ALL SELECT 'account_records', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM account_records
UNION ALL SELECT 'txn_records', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM txn_records
UNION ALL SELECT 'txn_records', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM txn_records
UNION ALL SELECT 'loan_records', 'loan_id', count(*) FILTER (WHERE loan_id IS NULL) FROM loan_records
UNION ALL SELECT 'loan_records', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM loan_records
UNION ALL SELECT 'card_records', 'card_id', count(*) FILTER (WHERE card_id IS NULL) FROM card_records
"""

DUPLICATE_KEYS_SQL = """
SELECT customer_id, count(DISTINCT rec_id) AS records, count(DISTINCT src_file) AS files
FROM customer_records WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT rec_id) > 1
"""

ORPHAN_ROWS_SQL = with_gold("""
SELECT 'fact_account_balances' AS fact_table, 'dim_customer' AS dim_table,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer))
         AS orphans FROM fact_account_balances
UNION ALL SELECT 'fact_account_balances', 'dim_branch',
       count(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM dim_branch))
       FROM fact_account_balances
UNION ALL SELECT 'fact_transactions', 'dim_customer',
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer))
       FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'dim_branch',
       count(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM dim_branch))
       FROM fact_transactions
UNION ALL SELECT 'fact_loans', 'dim_customer',
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer))
       FROM fact_loans
UNION ALL SELECT 'fact_loans', 'dim_branch',
       count(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM dim_branch))
       FROM fact_loans
""")

BRANCH_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (rec_id) * FROM customer_records WHERE primary_branch.branch_id IS NOT NULL),
b AS (SELECT primary_branch.branch_id AS branch_id, src_ts, src_file, rec_id, primary_branch AS v,
             primary_branch.branch_name AS branch_name, primary_branch.staff_count AS staff_count,
             primary_branch.region AS region FROM r),
s AS (SELECT *, CASE WHEN lag(v) OVER w IS NULL OR lag(v) OVER w IS DISTINCT FROM v THEN 1 ELSE 0 END AS st
      FROM b WINDOW w AS (PARTITION BY branch_id ORDER BY src_ts, src_file, rec_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY branch_id ORDER BY src_ts, src_file, rec_id) AS version FROM s)
SELECT branch_id, CAST(version AS BIGINT) AS version, branch_name, staff_count, region, src_ts AS valid_from,
       version = max(version) OVER (PARTITION BY branch_id) AS is_current
FROM n WHERE st = 1
"""
