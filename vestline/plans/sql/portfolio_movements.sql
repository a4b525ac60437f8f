WITH states AS (
    SELECT contract_no, year(value_date)::INTEGER AS year, guarantee,
           (birth_date, sex, vesting_age, guarantee, pay_period, table_code) AS state
    FROM contract_snapshots
    QUALIFY value_date = max(value_date) OVER (PARTITION BY contract_no, year(value_date))
)
SELECT coalesce(n.year, o.year + 1) AS year,
       CASE WHEN o.year IS NULL THEN 'new' WHEN n.year IS NULL THEN 'ended'
            WHEN n.state IS NOT DISTINCT FROM o.state THEN 'unchanged'
            ELSE 'changed' END AS movement,
       count(*) AS n_contracts,
       coalesce(sum(o.guarantee), 0)::DECIMAL(30, 6) AS opening_guarantee,
       coalesce(sum(n.guarantee), 0)::DECIMAL(30, 6) AS closing_guarantee
FROM states n FULL JOIN states o ON n.contract_no = o.contract_no AND n.year = o.year + 1
WHERE coalesce(n.year, o.year + 1) <= (SELECT max(year) FROM states)
GROUP BY 1, 2
