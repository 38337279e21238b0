-- Blocks, share of the day's blocks and fee income per miner and day.
WITH fees AS (
    SELECT block_number,
           SUM(CASE WHEN receipt_gas_used IS NOT NULL AND receipt_effective_gas_price IS NOT NULL
                    THEN CAST(receipt_gas_used AS HUGEINT) * CAST(receipt_effective_gas_price AS HUGEINT) END) AS paid,
           SUM(CASE WHEN receipt_gas_used IS NOT NULL AND receipt_effective_gas_price IS NOT NULL
                    THEN CAST(receipt_gas_used AS HUGEINT) END) AS gas
    FROM eth_transactions GROUP BY block_number
),
mined AS (
    SELECT CAST(b.timestamp AS DATE) AS date, b.miner,
           f.paid - COALESCE(CAST(b.base_fee_per_gas AS HUGEINT), 0) * f.gas AS fee
    FROM eth_blocks b LEFT JOIN fees f ON f.block_number = b.number
),
per_miner AS (
    SELECT date, miner, COUNT(*) AS blocks, SUM(fee) AS fee FROM mined GROUP BY date, miner
)
SELECT date, miner, blocks, blocks / SUM(blocks) OVER (PARTITION BY date) AS share,
       CAST(fee AS DECIMAL(38,0)) AS fee
FROM per_miner
