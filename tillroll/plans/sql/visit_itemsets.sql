-- Frequent itemsets of visit baskets at support 0.003 (level-wise Apriori).
WITH RECURSIVE p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases),
v AS (SELECT member_number, d, row_number() OVER () AS bid FROM (SELECT DISTINCT member_number, d FROM p)),
b AS (SELECT DISTINCT v.bid, p.item FROM p JOIN v ON p.member_number IS NOT DISTINCT FROM v.member_number
      AND p.d IS NOT DISTINCT FROM v.d WHERE p.item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM v),
mc AS (SELECT ceil(CAST(0.003 AS DOUBLE) * n) AS m FROM nb),
t(bid, items) AS (
  SELECT bid, [item] FROM b
  WHERE item IN (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT m FROM mc))
  UNION ALL
  SELECT t.bid, list_append(t.items, b.item) FROM t JOIN b ON t.bid = b.bid AND b.item > t.items[-1]
  WHERE list_append(t.items, b.item) IN (
    SELECT list_append(t2.items, b2.item) FROM t t2 JOIN b b2 ON t2.bid = b2.bid AND b2.item > t2.items[-1]
    GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc))
),
fi AS (SELECT items, CAST(count(*) AS BIGINT) AS freq FROM t GROUP BY items)
SELECT items, freq FROM fi
