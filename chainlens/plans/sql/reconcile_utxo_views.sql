-- Keys where flat and nested UTXO views disagree.
WITH nested AS (
    SELECT hash AS transaction_hash, 'input' AS kind, e.index AS index, e.addresses AS addresses, e.type AS type, e.value AS value
    FROM (SELECT hash, unnest(inputs) AS e FROM btc_transactions)
    UNION ALL
    SELECT hash, 'output', e.index, e.addresses, e.type, e.value
    FROM (SELECT hash, unnest(outputs) AS e FROM btc_transactions)
),
flat AS (
    SELECT transaction_hash, 'input' AS kind, index, addresses, type, value FROM btc_inputs
    UNION ALL
    SELECT transaction_hash, 'output', index, addresses, type, value FROM btc_outputs
),
n AS (SELECT transaction_hash, kind, index, COUNT(*) AS rows, FIRST(addresses) AS addresses, FIRST(type) AS type, FIRST(value) AS value
      FROM nested GROUP BY ALL),
f AS (SELECT transaction_hash, kind, index, COUNT(*) AS rows, FIRST(addresses) AS addresses, FIRST(type) AS type, FIRST(value) AS value
      FROM flat GROUP BY ALL),
j AS (
    SELECT COALESCE(n.transaction_hash, f.transaction_hash) AS transaction_hash, COALESCE(n.kind, f.kind) AS kind,
           COALESCE(n.index, f.index) AS index,
           CASE WHEN f.rows IS NULL THEN 'missing_flat'
                WHEN n.rows IS NULL THEN 'missing_nested'
                WHEN n.rows > 1 OR f.rows > 1 OR n.addresses IS DISTINCT FROM f.addresses
                     OR n.type IS DISTINCT FROM f.type OR n.value IS DISTINCT FROM f.value THEN 'different' END AS status
    FROM n FULL OUTER JOIN f ON n.transaction_hash = f.transaction_hash AND n.kind = f.kind AND n.index = f.index
)
SELECT * FROM j WHERE status IS NOT NULL
