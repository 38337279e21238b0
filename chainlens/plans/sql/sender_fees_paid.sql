-- Total gas fees paid by each sender.
SELECT from_address AS address,
       CAST(SUM(CAST(receipt_gas_used AS HUGEINT) * CAST(receipt_effective_gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS fees,
       COUNT(*) AS transactions
FROM eth_transactions GROUP BY from_address
