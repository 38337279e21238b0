-- Histogram of nested event types.
SELECT e.type AS type, COUNT(*) AS count
FROM (SELECT unnest(events) AS e FROM band_logs)
GROUP BY e.type ORDER BY count DESC, type ASC NULLS LAST
