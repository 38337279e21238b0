-- Inputs spending unknown outputs, disagreeing with them, or sharing them.
WITH ins AS (SELECT DISTINCT ON (transaction_hash, index) * FROM btc_inputs),
outs AS (SELECT DISTINCT ON (transaction_hash, index) * FROM btc_outputs),
spenders AS (
    SELECT spent_transaction_hash, spent_output_index, COUNT(*) AS n FROM ins
    GROUP BY spent_transaction_hash, spent_output_index
),
checked AS (
    SELECT i.transaction_hash, i.index,
           CASE WHEN o.transaction_hash IS NULL THEN 'unknown_output'
                WHEN i.value IS DISTINCT FROM o.value OR i.addresses IS DISTINCT FROM o.addresses THEN 'mismatch'
                WHEN s.n > 1 THEN 'double_spend' END AS problem
    FROM ins i
    LEFT JOIN outs o ON o.transaction_hash = i.spent_transaction_hash AND o.index = i.spent_output_index
    LEFT JOIN spenders s ON s.spent_transaction_hash = i.spent_transaction_hash AND s.spent_output_index = i.spent_output_index
)
SELECT transaction_hash, index, problem FROM checked WHERE problem IS NOT NULL
