-- Visit rules (support 0.003, confidence 0.05) from before 2016, with their measures over the visits since.
WITH RECURSIVE p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases),
v AS (SELECT d < DATE '2016-01-01' AS early, coalesce(list(DISTINCT item) FILTER (item IS NOT NULL), []) AS items, row_number() OVER () AS bid
      FROM p WHERE d IS NOT NULL GROUP BY member_number, d),
b AS (SELECT bid, unnest(items) AS item FROM v WHERE early),
nb AS (SELECT count(*) FILTER (early) AS n, count(*) FILTER (NOT early) AS later_n FROM v),
mc AS (SELECT ceil(CAST(0.003 AS DOUBLE) * n) AS m FROM nb),
t(bid, items) AS (
  SELECT bid, [item] FROM b WHERE item IN (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT m FROM mc))
  UNION ALL
  SELECT t.bid, list_append(t.items, b.item) FROM t JOIN b ON t.bid = b.bid AND b.item > t.items[-1]
  WHERE list_append(t.items, b.item) IN (
    SELECT list_append(t2.items, b2.item) FROM t t2 JOIN b b2 ON t2.bid = b2.bid AND b2.item > t2.items[-1]
    GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc))
),
f AS (SELECT items, count(*) AS n FROM t GROUP BY items),
c AS (SELECT f.items, any_value(f.n) AS n, count(v.bid) AS later_n FROM f LEFT JOIN v ON NOT v.early AND list_has_all(v.items, f.items) GROUP BY f.items),
r AS (SELECT items, n, later_n, unnest(items) AS y FROM c WHERE len(items) >= 2)
SELECT x.items AS antecedent, [r.y] AS consequent, r.n / x.n AS confidence, r.n / x.n * nb.n / s.n AS lift, x.later_n AS later_baskets,
       r.later_n / nullif(x.later_n, 0) AS later_confidence, r.later_n / nullif(x.later_n, 0) * nb.later_n / nullif(s.later_n, 0) AS later_lift
FROM r JOIN c x ON x.items = list_filter(r.items, lambda i: i <> r.y) JOIN c s ON s.items = [r.y] CROSS JOIN nb
WHERE r.n / x.n >= 0.05
