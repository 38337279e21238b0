-- Transactions, active blocks and mean block spacing per chain and day.
SELECT chain, CAST(block_timestamp AS DATE) AS date, COUNT(*) AS transactions,
       COUNT(DISTINCT block_number) AS blocks, 86400 / COUNT(DISTINCT block_number) AS seconds_per_block
FROM chain_transactions GROUP BY chain, CAST(block_timestamp AS DATE)
