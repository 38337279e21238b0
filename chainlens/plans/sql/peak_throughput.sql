-- Highest-throughput block of each chain, fastest first.
WITH blocks AS (
    SELECT chain, block_number, COUNT(*) AS n, MIN(block_timestamp) AS time FROM chain_transactions
    GROUP BY chain, block_number
),
rated AS (
    SELECT chain, block_number, time,
           n / (86400 / COUNT(*) OVER (PARTITION BY chain, CAST(time AS DATE))) AS throughput
    FROM blocks
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY chain ORDER BY throughput DESC, time ASC, block_number ASC) AS rn
    FROM rated
)
SELECT chain, throughput, time FROM ranked WHERE rn = 1 ORDER BY throughput DESC, chain
