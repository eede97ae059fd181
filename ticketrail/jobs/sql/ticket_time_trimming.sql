WITH survived AS (
    SELECT line_id, store_key, tier, ticket_seconds, max(pass) + 1 AS pass FROM trimming_survivors GROUP BY ALL
)
SELECT line_id, store_key, tier, ticket_seconds, passes.pass AS removed_in_pass
FROM survived LEFT JOIN trimming_pass_report passes USING (store_key, tier, pass)
