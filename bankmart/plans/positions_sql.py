"""Expected-result SQL (DuckDB dialect) for :mod:`bankmart.plans.positions`: every month computed anew."""


def _current(table: str, key: str, columns: str) -> str:
    """Per month end, the newest row of each key delivered by then; ``columns`` break ties in table order."""
    order = ", ".join(f"t.{c} DESC NULLS LAST" for c in columns.split())
    return f"""(
  SELECT m.month_end, t.* FROM months m JOIN cr ON cr.src_ts < m.month_end + INTERVAL 1 DAY
  JOIN {table} t ON t.rec_id = cr.rec_id WHERE t.{key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month_end, t.{key} ORDER BY cr.src_ts DESC, cr.src_file DESC, cr.rec_id DESC, {order}) = 1
)"""


_ACCOUNT = ("customer_id product_id product_name product_type product_category account_status opened_date currency "
            "current_balance available_balance")
_LOAN = ("customer_id loan_type loan_purpose loan_status loan_amount outstanding_balance interest_rate emi_amount term_months "
         "disbursement_date maturity_date payments_made missed_payments")

MONTH_END_POSITION_SQL = f"""
WITH cr AS (SELECT DISTINCT rec_id, src_ts, src_file FROM customer_records),
months AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(src_ts)), date_trunc('month', max(src_ts)), INTERVAL 1 MONTH))) AS month_end
  FROM customer_records
),
c AS (SELECT month_end, count(DISTINCT customer_id) AS customers
      FROM months m JOIN customer_records r ON r.src_ts < m.month_end + INTERVAL 1 DAY GROUP BY month_end),
a AS (SELECT month_end, count(*) AS accounts, sum(current_balance) AS deposits
      FROM {_current("account_records", "account_id", _ACCOUNT)} GROUP BY month_end),
l AS (SELECT month_end, count(*) AS loans, sum(outstanding_balance) AS outstanding,
             sum(outstanding_balance) FILTER (loan_status IN ('Defaulted', 'Delinquent')) AS npl_outstanding
      FROM {_current("loan_records", "loan_id", _LOAN)} GROUP BY month_end)
SELECT month_end, coalesce(customers, 0) AS customers, coalesce(accounts, 0) AS accounts, deposits, coalesce(loans, 0) AS loans,
       outstanding, npl_outstanding, npl_outstanding / nullif(outstanding, 0) AS npl_ratio
FROM months LEFT JOIN c USING (month_end) LEFT JOIN a USING (month_end) LEFT JOIN l USING (month_end)
"""
