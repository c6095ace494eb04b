-- Share of each month's new members who buy in each later month.
WITH p AS (
  SELECT DISTINCT member_number AS m, date_trunc('month', try_cast(purchase_date AS DATE)) AS d FROM purchases
  WHERE regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(purchase_date AS DATE) IS NOT NULL AND member_number IS NOT NULL
),
f AS (SELECT m, min(d) AS cohort FROM p GROUP BY m),
n AS (SELECT cohort, count(*) AS members FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, d) AS INT) AS months_since, any_value(members) AS members,
       count(*) AS active, count(*) / any_value(members) AS retention
FROM p JOIN f USING (m) JOIN n USING (cohort)
GROUP BY ALL
