-- Event types per logged transaction.
SELECT transaction_hash, e.type AS type, COUNT(*) AS count
FROM (SELECT transaction_hash, unnest(events) AS e FROM band_logs)
GROUP BY transaction_hash, e.type
