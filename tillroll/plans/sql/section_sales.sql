-- Lines of each distinct planned (section, item); 0 when nobody bought it.
WITH plan AS (SELECT DISTINCT section, item FROM (SELECT section, unnest(items) AS item FROM shelf_sections)),
c AS (SELECT item_description AS item, count(*) AS n FROM purchases GROUP BY 1)
SELECT plan.section, plan.item, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM plan LEFT JOIN c ON plan.item = c.item
