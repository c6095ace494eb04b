-- Repeat-weighted pair counts within each member's history.
WITH c AS (SELECT member_number AS g, item_description AS item, count(*) AS c FROM purchases
           WHERE item_description IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT a.item AS ia, b.item AS ib,
              CASE WHEN a.item = b.item THEN a.c * (a.c - 1) // 2 ELSE a.c * b.c END AS w
       FROM c a JOIN c b ON a.g IS NOT DISTINCT FROM b.g AND a.item <= b.item)
SELECT ia || ',' || ib AS item_pair, CAST(sum(w) AS BIGINT) AS n FROM pr GROUP BY ia, ib HAVING sum(w) > 0
