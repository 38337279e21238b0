-- One edge list from transactions and contract transitions.
WITH edges AS (
    SELECT id AS transaction_id, block_number, block_timestamp, sender AS from_address, to_addr AS to_address
    FROM zil_transactions
    UNION ALL
    SELECT transaction_id, block_number, block_timestamp, addr, recipient FROM zil_transitions
)
SELECT * FROM edges
