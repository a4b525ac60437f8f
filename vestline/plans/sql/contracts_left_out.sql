WITH last_snapshots AS (
    SELECT *, max(value_date) OVER () AS latest FROM contract_snapshots
    QUALIFY value_date = max(value_date) OVER (PARTITION BY contract_no)
)
SELECT contract_no, value_date AS last_seen, guarantee,
       12 * (trunc(vesting_age)::BIGINT + pay_period) - 1 - date_diff('month', birth_date, latest)
           AS months_left
FROM last_snapshots
WHERE value_date < latest AND (months_left IS NULL OR months_left >= 0)
