-- The month from which each item sells at the most different rate.
WITH p AS (
  SELECT item_description AS item, CAST(date_trunc('month', try_cast(purchase_date AS DATE)) AS DATE) AS d FROM purchases
  WHERE regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(purchase_date AS DATE) IS NOT NULL AND item_description IS NOT NULL
),
months AS (SELECT d AS k, (SELECT count(*) FROM p q WHERE q.d < months.d) AS big_a FROM (SELECT DISTINCT d FROM p) months),
g AS (
  SELECT p.item, k, big_a, (SELECT count(*) FROM p) - big_a AS big_b, count(*) FILTER (p.d < k) AS a, count(*) FILTER (p.d >= k) AS b
  FROM p, months WHERE big_a > 0 GROUP BY ALL
),
s AS (
  SELECT *, round(2 * (CASE WHEN a > 0 THEN a * ln(a * (big_a + big_b)::DOUBLE / ((a + b) * big_a)) ELSE 0 END
                     + CASE WHEN b > 0 THEN b * ln(b * (big_a + big_b)::DOUBLE / ((a + b) * big_b)) ELSE 0 END), 6) AS score
  FROM g
)
SELECT item, k AS month, a / big_a AS share_before, b / big_b AS share_after, score
FROM s QUALIFY row_number() OVER (PARTITION BY item ORDER BY score DESC, k) = 1
