"""Expected-result SQL (DuckDB dialect) for :mod:`bankmart.plans.activity` and :mod:`bankmart.plans.cube`."""

from bankmart.plans.gold_sql import with_gold

ACTIVE_CUSTOMERS_SQL = with_gold("""
, periods AS (
  SELECT p.period_type, date_trunc(p.period_type, transaction_date)::DATE AS period_start, channel, customer_id
  FROM fact_transactions, (VALUES ('month'), ('quarter'), ('year')) p(period_type)
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT period_type, period_start, channel, false AS all_channels, count(DISTINCT customer_id) AS active_customers, count(*) AS transactions
FROM periods GROUP BY period_type, period_start, channel
UNION ALL
SELECT period_type, period_start, NULL, true, count(DISTINCT customer_id), count(*) FROM periods GROUP BY period_type, period_start
""")

_SIDES = "customer_segment, risk_rating, region"


def _chart(name: str, category: str, source: str, amount: str = "NULL") -> str:
    return (f"SELECT '{name}' AS chart, {category} AS category, {_SIDES}, count(*) AS items, sum({amount}::DOUBLE) AS amount "
            f"FROM {source} GROUP BY ALL")


DASHBOARD_CUBE_SQL = with_gold("""
, c AS (SELECT d.*, b.region, CASE WHEN aml_risk_score >= 0 AND aml_risk_score < 20 THEN '0-20' WHEN aml_risk_score >= 20 AND
          aml_risk_score < 40 THEN '20-40' WHEN aml_risk_score >= 40 AND aml_risk_score < 60 THEN '40-60' WHEN aml_risk_score >= 60
          AND aml_risk_score < 80 THEN '60-80' WHEN aml_risk_score >= 80 AND aml_risk_score <= 100 THEN '80-100' END AS band
        FROM dim_customer d LEFT JOIN dim_branch b ON d.primary_branch_id = b.branch_id),
a AS (SELECT f.current_balance, c.* FROM fact_account_balances f JOIN c USING (customer_id)),
l AS (SELECT f.outstanding_balance, f.loan_type, f.loan_status, c.* FROM fact_loans f JOIN c USING (customer_id)),
t AS (SELECT f.amount AS paid, f.channel, f.status, strftime(f.transaction_date, '%Y-%m') AS month, c.*
      FROM fact_transactions f JOIN c USING (customer_id))
""" + "\nUNION ALL\n".join([
    _chart("credit_score", "credit_score::VARCHAR", "c"),
    _chart("income", "(floor(annual_income / 10000) * 10000)::BIGINT::VARCHAR", "c"),
    _chart("employment_status", "employment_status", "c"), _chart("kyc_status", "kyc_status", "c"),
    _chart("aum", "NULL::VARCHAR", "a", "current_balance"), _chart("aml_band", "band", "a", "current_balance"),
    _chart("loan_type", "loan_type", "l", "outstanding_balance"), _chart("loan_status", "loan_status", "l", "outstanding_balance"),
    _chart("channel", "channel", "t", "paid"), _chart("month", "month", "t", "paid"),
    _chart("failed_month", "month", "(SELECT * FROM t WHERE status = 'Failed')", "paid"),
]))
