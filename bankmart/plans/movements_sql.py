"""Expected-result SQL (DuckDB dialect) for :mod:`bankmart.plans.movements`."""

from bankmart.plans.gold_sql import tiebreak, with_gold
from bankmart.schema import LOAN_FIELDS

LOAN_STATUS_TRANSITIONS_SQL = with_gold(f"""
, deliveries AS (
  SELECT l.*, cr.src_ts, cr.src_file FROM loan_records l JOIN cr ON l.rec_id = cr.rec_id WHERE l.loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.loan_id, l.rec_id ORDER BY {tiebreak("l", LOAN_FIELDS, "loan_id")}) = 1
),
steps AS (
  SELECT lag(loan_status) OVER w AS from_status, loan_status AS to_status, outstanding_balance, row_number() OVER w AS delivery
  FROM deliveries WINDOW w AS (PARTITION BY loan_id ORDER BY src_ts, src_file, rec_id)
)
SELECT from_status, to_status, count(*) AS transitions, sum(outstanding_balance) AS outstanding,
       count(*) / (SELECT count(*) FROM steps o WHERE o.delivery > 1 AND o.from_status IS NOT DISTINCT FROM s.from_status) AS share
FROM steps s WHERE delivery > 1 GROUP BY from_status, to_status
""")

CUSTOMER_HISTORY_AS_OF_SQL = with_gold("""
, known AS (
  SELECT customer_id, src_ts, src_file, rec_id,
         {'credit_score': credit_score, 'risk_rating': risk_rating, 'customer_segment': customer_segment,
          'customer_tier': customer_tier, 'branch_id': primary_branch.branch_id, 'kyc_status': compliance.kyc_status} AS held
  FROM cr WHERE customer_id IS NOT NULL AND src_ts < TIMESTAMP '2024-07-01'
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR held IS DISTINCT FROM lag(held) OVER w AS fresh
  FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY src_ts, src_file, rec_id)
)
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS version, held.credit_score, held.risk_rating,
       held.customer_segment, held.customer_tier, held.branch_id, held.kyc_status, src_ts AS valid_from
FROM marked WHERE fresh
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_ts DESC, src_file DESC, rec_id DESC) = 1
""")

UNUSUAL_TRANSACTIONS_SQL = with_gold("""
, t AS (SELECT transaction_id, customer_id, transaction_date, amount FROM fact_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL),
usual AS (
  SELECT *, count(*) OVER w AS history, avg(amount) OVER w AS usual_amount FROM t
  WINDOW w AS (PARTITION BY customer_id ORDER BY CAST(transaction_date AS TIMESTAMP)
               RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT * FROM usual WHERE history >= 3 AND amount > 10 * usual_amount
""")

TRANSACTIONS_WITH_HISTORY_SQL = with_gold("""
, known AS (
  SELECT customer_id, src_ts, src_file, rec_id,
         {'credit_score': credit_score, 'risk_rating': risk_rating, 'customer_segment': customer_segment,
          'customer_tier': customer_tier, 'branch_id': primary_branch.branch_id, 'kyc_status': compliance.kyc_status} AS held
  FROM cr WHERE customer_id IS NOT NULL
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR held IS DISTINCT FROM lag(held) OVER w AS fresh
  FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY src_ts, src_file, rec_id)
),
versions AS (
  SELECT customer_id, held, CAST(src_ts AS DATE) AS since,
         row_number() OVER (PARTITION BY customer_id ORDER BY src_ts, src_file, rec_id) AS version
  FROM marked WHERE fresh
)
SELECT transaction_id, t.customer_id, transaction_date, amount, version, since > transaction_date AS before_history,
       held.risk_rating, held.customer_segment, held.credit_score, held.kyc_status
FROM fact_transactions t
LEFT JOIN versions v ON v.customer_id = t.customer_id AND (since <= transaction_date OR (version = 1 AND transaction_date IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version DESC) = 1
""")
