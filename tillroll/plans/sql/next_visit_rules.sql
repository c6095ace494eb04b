WITH lines AS (
  SELECT DISTINCT member_number AS m, item_description AS i,
    CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(purchase_date AS DATE) END AS d
  FROM purchases),
visits AS (SELECT DISTINCT m, d FROM lines WHERE m IS NOT NULL AND d IS NOT NULL),
steps AS (SELECT * FROM (SELECT m, d, lead(d) OVER (PARTITION BY m ORDER BY d) AS e FROM visits) WHERE e IS NOT NULL),
a AS (SELECT s.m, s.d, i FROM steps s JOIN lines l ON l.m = s.m AND l.d = s.d WHERE i IS NOT NULL),
b AS (SELECT s.m, s.d, i FROM steps s JOIN lines l ON l.m = s.m AND l.d = s.e WHERE i IS NOT NULL),
f AS (SELECT i, count(*) AS n FROM a GROUP BY i),
g AS (SELECT i, count(*) AS n FROM b GROUP BY i),
c AS (SELECT a.i AS item, b.i AS next_item, count(*) AS n FROM a JOIN b USING (m, d) GROUP BY ALL),
t AS (SELECT count(*) AS steps FROM steps)
SELECT c.item, c.next_item, c.n, c.n::DOUBLE / f.n AS confidence, c.n::DOUBLE / f.n * steps / g.n AS lift
FROM c JOIN f ON f.i = c.item JOIN g ON g.i = c.next_item, t
WHERE c.n >= ceil(0.003::DOUBLE * steps) AND c.n::DOUBLE / f.n >= 0.05
