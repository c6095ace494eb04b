-- Lines per exported year and month.
SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM purchases GROUP BY 1, 2
ORDER BY year NULLS FIRST, month NULLS FIRST
