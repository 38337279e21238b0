-- Base fee burned per UTC day; transactions without a block burn their whole fee.
SELECT CAST(t.block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN b.number IS NOT NULL
                     THEN CAST(t.receipt_gas_used AS HUGEINT) * COALESCE(CAST(b.base_fee_per_gas AS HUGEINT), 0)
                     ELSE CAST(t.receipt_gas_used AS HUGEINT) * CAST(t.receipt_effective_gas_price AS HUGEINT) END) AS DECIMAL(38,0)) AS burned,
       COUNT(*) AS transactions
FROM eth_transactions t LEFT JOIN eth_blocks b ON b.number = t.block_number
GROUP BY CAST(t.block_timestamp AS DATE)
