WITH judged AS (
    SELECT contract_no, value_date, [
        if(birth_date IS NULL OR sex IS NULL OR vesting_age IS NULL OR guarantee IS NULL
           OR pay_period IS NULL OR table_code IS NULL, 'missing_value', NULL),
        if(table_code IS NOT NULL AND sex IS NOT NULL AND coalesce(c, 0) <= 1, 'no_basis', NULL),
        if(birth_date > value_date, 'born_later', NULL),
        if(vesting_age <= 0 OR guarantee <= 0 OR pay_period <= 0, 'not_positive', NULL),
        if(birth_date <> lag(birth_date) OVER w OR sex <> lag(sex) OVER w, 'identity_changed', NULL)
    ] AS reasons
    FROM contract_snapshots LEFT JOIN mortality_basis USING (table_code, sex)
    WINDOW w AS (PARTITION BY contract_no ORDER BY value_date)
)
SELECT contract_no, value_date, unnest([x FOR x IN reasons IF x IS NOT NULL]) AS reason FROM judged
