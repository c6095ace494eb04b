WITH d AS (SELECT item_description AS item, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN month(try_cast(purchase_date AS DATE)) END AS m FROM purchases)
SELECT item, count(*) FILTER (m IN (12, 1, 2)) AS winter, count(*) FILTER (m IN (3, 4, 5)) AS spring,
  count(*) FILTER (m IN (6, 7, 8)) AS summer, count(*) FILTER (m IS NULL OR m IN (9, 10, 11)) AS autumn
FROM d GROUP BY item
