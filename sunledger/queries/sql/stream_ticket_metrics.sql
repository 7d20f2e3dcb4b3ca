-- uses: merge_ticket_updates
WITH incidents AS (SELECT * FROM merge_ticket_updates)
SELECT * FROM ${ticket_metrics}
