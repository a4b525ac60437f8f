-- The quote history with all valid files applied.
-- Uses: quote_entries
SELECT value_date, swap_id, tenor, if(file_id IS NULL, settlement_freq, 1) AS settlement_freq,
       value, coalesce(arrived_at, last_updated) AS last_updated
FROM quote_entries
QUALIFY position = max(position) OVER (PARTITION BY value_date, swap_id, tenor)
