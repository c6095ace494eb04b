-- Per member, items of member rules whose antecedent the member owns and whose consequent they lack.
WITH RECURSIVE v AS (SELECT member_number, row_number() OVER () AS bid FROM (SELECT DISTINCT member_number FROM purchases)),
b AS (SELECT DISTINCT v.bid, q.item_description AS item FROM purchases q
      JOIN v ON q.member_number IS NOT DISTINCT FROM v.member_number WHERE q.item_description IS NOT NULL),
nb AS (SELECT count(*) AS n FROM v),
mc AS (SELECT ceil(CAST(0.01 AS DOUBLE) * n) AS m FROM nb),
t(bid, items) AS (
  SELECT bid, [item] FROM b
  WHERE item IN (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT m FROM mc))
  UNION ALL
  SELECT t.bid, list_append(t.items, b.item) FROM t JOIN b ON t.bid = b.bid AND b.item > t.items[-1]
  WHERE list_append(t.items, b.item) IN (
    SELECT list_append(t2.items, b2.item) FROM t t2 JOIN b b2 ON t2.bid = b2.bid AND b2.item > t2.items[-1]
    GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc))
),
fi AS (SELECT items, CAST(count(*) AS BIGINT) AS freq FROM t GROUP BY items),
ry AS (SELECT items, freq, unnest(items) AS y FROM fi WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(ry.items, lambda x: x <> ry.y) AS antecedent, [ry.y] AS consequent,
         CAST(ry.freq AS DOUBLE) / a.freq AS confidence,
         (CAST(ry.freq AS DOUBLE) / a.freq) / (CAST(c.freq AS DOUBLE) / (SELECT n FROM nb)) AS lift,
         CAST(ry.freq AS DOUBLE) / (SELECT n FROM nb) AS support
  FROM ry JOIN fi a ON a.items = list_filter(ry.items, lambda x: x <> ry.y)
          JOIN fi c ON c.items = [ry.y]
  WHERE CAST(ry.freq AS DOUBLE) / a.freq >= 0.3
),
rr AS (SELECT row_number() OVER () AS rid, antecedent, consequent[1] AS y, confidence FROM rules),
ante AS (SELECT rid, len(antecedent) AS k, unnest(antecedent) AS x FROM rr),
mi AS (SELECT DISTINCT member_number, item_description AS item FROM purchases WHERE item_description IS NOT NULL),
matched AS (SELECT mi.member_number, ante.rid FROM mi JOIN ante ON mi.item = ante.x
            GROUP BY mi.member_number, ante.rid, ante.k HAVING count(*) = ante.k),
app AS (SELECT m.member_number, r.y, r.confidence FROM matched m JOIN rr r ON m.rid = r.rid)
SELECT member_number, y AS item, max(confidence) AS confidence FROM app
WHERE NOT EXISTS (SELECT 1 FROM mi WHERE mi.member_number IS NOT DISTINCT FROM app.member_number AND mi.item = app.y)
GROUP BY 1, 2
