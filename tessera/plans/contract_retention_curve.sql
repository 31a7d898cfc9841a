-- Kaplan-Meier retention per contract: a self-join counts who is still at risk in each month.
WITH cust AS (
  SELECT contract, tenure, (churn = 'Yes')::INT AS label
  FROM (SELECT DISTINCT * FROM subscribers)
  WHERE churn IN ('Yes', 'No') AND tenure IS NOT NULL AND contract IS NOT NULL
), months AS (
  SELECT m.contract, m.tenure, count(*) AS at_risk,
         sum(CASE WHEN c.tenure = m.tenure THEN c.label ELSE 0 END)::BIGINT AS churned
  FROM (SELECT DISTINCT contract, tenure FROM cust) m
  JOIN cust c ON c.contract = m.contract AND c.tenure >= m.tenure
  GROUP BY m.contract, m.tenure
)
SELECT m.contract, m.tenure, m.at_risk, m.churned, product(1 - e.churned / e.at_risk) AS retention
FROM months m JOIN months e ON e.contract = m.contract AND e.tenure <= m.tenure
GROUP BY m.contract, m.tenure, m.at_risk, m.churned
