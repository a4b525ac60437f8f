-- Uses: merged_contracts
WITH compared AS (
    SELECT contract_no, value_date, file_id, s.contract_no IS NULL AS is_new,
           [name FOR name IN [
               if(d.birth_date IS DISTINCT FROM s.birth_date, 'birth_date', NULL),
               if(d.sex IS DISTINCT FROM s.sex, 'sex', NULL),
               if(d.vesting_age IS DISTINCT FROM s.vesting_age, 'vesting_age', NULL),
               if(d.guarantee IS DISTINCT FROM s.guarantee, 'guarantee', NULL),
               if(d.pay_period IS DISTINCT FROM s.pay_period, 'pay_period', NULL),
               if(d.table_code IS DISTINCT FROM s.table_code, 'table_code', NULL)]
            IF name IS NOT NULL AND s.contract_no IS NOT NULL] AS changed_columns
    FROM merged_contracts d LEFT JOIN contract_snapshots s USING (contract_no, value_date)
    WHERE file_id IS NOT NULL
)
SELECT contract_no, value_date, file_id,
       if(is_new, 'insert', if(len(changed_columns) > 0, 'update', 'unchanged')) AS action,
       changed_columns
FROM compared
