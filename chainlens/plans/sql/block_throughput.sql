-- Throughput of every non-empty block of eight chains.
WITH blocks AS (
    SELECT chain, block_number, COUNT(*) AS n, MIN(block_timestamp) AS time FROM chain_transactions
    GROUP BY chain, block_number
)
SELECT chain, block_number, time,
       n / (86400 / COUNT(*) OVER (PARTITION BY chain, CAST(time AS DATE))) AS throughput
FROM blocks
