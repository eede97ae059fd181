WITH sizes AS (
    SELECT store_key, tier, pass, original, count(*) AS items FROM trimming_survivors GROUP BY ALL
), steps AS (
    SELECT *, lead(items, 1, 0) OVER (PARTITION BY store_key, tier ORDER BY pass) AS rows_left FROM sizes
)
SELECT store_key, tier, pass + 1 AS pass, items - rows_left AS rows_removed, rows_left,
       rows_left / original AS share_left
FROM steps
WHERE pass < 11 AND 10 * items > 7 * original
