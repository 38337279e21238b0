-- Wei issued per UTC day by genesis allocations and mining rewards.
SELECT CAST(block_timestamp AS DATE) AS date, CAST(SUM(CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS value
FROM eth_traces WHERE trace_type IN ('genesis', 'reward')
GROUP BY CAST(block_timestamp AS DATE)
