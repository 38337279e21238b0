-- Miner fee income per block above the base fee.
SELECT b.number, b.miner,
       CAST(SUM(CAST(t.receipt_gas_used AS HUGEINT)
                * (CAST(t.receipt_effective_gas_price AS HUGEINT) - COALESCE(CAST(b.base_fee_per_gas AS HUGEINT), 0))) AS DECIMAL(38,0)) AS fee
FROM eth_transactions t JOIN eth_blocks b ON b.number = t.block_number
GROUP BY b.number, b.miner
