-- Visit-basket rules mined separately within each season (support 0.003, confidence 0.05).
WITH RECURSIVE p AS (SELECT member_number, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d, item_description AS item FROM purchases),
v AS (SELECT member_number, d, CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season, row_number() OVER () AS bid FROM (SELECT DISTINCT member_number, d FROM p)),
b AS (SELECT DISTINCT v.bid, v.season, p.item FROM p JOIN v ON p.member_number IS NOT DISTINCT FROM v.member_number
      AND p.d IS NOT DISTINCT FROM v.d WHERE p.item IS NOT NULL),
nb AS (SELECT season, count(*) AS n FROM v GROUP BY season),
mc AS (SELECT season, ceil(CAST(0.003 AS DOUBLE) * n) AS m FROM nb),
f1 AS (SELECT c.season, c.item FROM (SELECT season, item, count(*) AS c FROM b GROUP BY 1, 2) c
       JOIN mc ON c.season = mc.season WHERE c.c >= mc.m),
t(bid, items) AS (
  SELECT b.bid, [b.season, b.item] FROM b JOIN f1 ON b.season = f1.season AND b.item = f1.item
  UNION ALL
  SELECT t.bid, list_append(t.items, b.item) FROM t JOIN b ON t.bid = b.bid AND b.item > t.items[-1]
  WHERE list_append(t.items, b.item) IN (
    SELECT x.cand FROM (
      SELECT list_append(t2.items, b2.item) AS cand, count(*) AS c FROM t t2
      JOIN b b2 ON t2.bid = b2.bid AND b2.item > t2.items[-1] GROUP BY 1) x
    JOIN mc ON x.cand[1] = mc.season WHERE x.c >= mc.m)
),
fi AS (SELECT items[1] AS season, items[2:] AS items, CAST(count(*) AS BIGINT) AS freq FROM t GROUP BY t.items),
ry AS (SELECT season, items, freq, unnest(items) AS y FROM fi WHERE len(items) >= 2),
rules AS (
  SELECT ry.season, list_filter(ry.items, lambda x: x <> ry.y) AS antecedent, [ry.y] AS consequent,
         CAST(ry.freq AS DOUBLE) / a.freq AS confidence,
         (CAST(ry.freq AS DOUBLE) / a.freq) / (CAST(c.freq AS DOUBLE) / nb.n) AS lift,
         CAST(ry.freq AS DOUBLE) / nb.n AS support
  FROM ry JOIN fi a ON a.season = ry.season AND a.items = list_filter(ry.items, lambda x: x <> ry.y)
          JOIN fi c ON c.season = ry.season AND c.items = [ry.y]
          JOIN nb ON nb.season = ry.season
  WHERE CAST(ry.freq AS DOUBLE) / a.freq >= 0.05
)
SELECT * FROM rules
