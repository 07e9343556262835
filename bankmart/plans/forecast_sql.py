"""Expected-result SQL (DuckDB dialect) for :mod:`bankmart.plans.forecast`: every loan paid off step by step."""

from bankmart.plans.gold_sql import tiebreak, with_gold
from bankmart.schema import LOAN_FIELDS

LOAN_REPAYMENT_FORECAST_SQL = with_gold(f"""
, newest AS (
  SELECT l.* FROM loan_records l JOIN par USING (rec_id) WHERE loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY src_ts DESC, src_file DESC, rec_id DESC,
                             {tiebreak("l", LOAN_FIELDS, "loan_id")}) = 1
),
paying AS (
  SELECT date_trunc('month', next_payment_date)::DATE AS due_month, coalesce(loan_status IN ('Defaulted', 'Delinquent'), false) AS at_risk,
         outstanding_balance AS owed, outstanding_balance * interest_rate / 1200 AS interest, interest_rate, emi_amount
  FROM newest WHERE outstanding_balance >= 0.005 AND emi_amount > 0 AND interest_rate >= 0 AND next_payment_date < DATE '2060-01-01'
  UNION ALL
  SELECT (due_month + INTERVAL 1 MONTH)::DATE, at_risk, owed + interest - emi_amount,
         (owed + interest - emi_amount) * interest_rate / 1200, interest_rate, emi_amount
  FROM paying WHERE owed + interest - emi_amount >= 0.005 AND due_month < DATE '2059-12-01'
)
SELECT due_month, at_risk, count(*) AS loans, sum(interest) AS interest, sum(least(emi_amount, owed + interest) - interest) AS principal,
       sum(CASE WHEN owed + interest - emi_amount < 0.005 THEN 0 ELSE owed + interest - emi_amount END) AS remaining
FROM paying GROUP BY due_month, at_risk
""").replace("WITH ", "WITH RECURSIVE ", 1)
