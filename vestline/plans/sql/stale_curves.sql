-- Uses: current_curves, liquid_sets
WITH requests AS (
    SELECT projection_id, value_date, swap_id, coalesce(tenors, []) AS tenors, rates,
           try_cast(request_parameters AS JSON) AS doc,
           json_extract(doc, '$.par_maturities[*]') AS old_tenors,
           json_extract(doc, '$.par_rates[*]') AS old_rates
    FROM current_curves LEFT JOIN liquid_sets USING (value_date, swap_id)
    WHERE NOT starts_with(swap_id, 'EIOPA_')
), compared AS (
    SELECT *,
           json_type(doc, '$.par_maturities') = 'ARRAY' AND json_type(doc, '$.par_rates') = 'ARRAY'
           AND len(old_tenors) = len(old_rates)
           AND len(old_tenors) = len([x FOR x IN old_tenors IF json_type(x) LIKE '%BIGINT'])
           AND len(old_rates) = len([x FOR x IN old_rates
                                     IF json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')])
               AS readable,
           list_max([abs(try_cast(old_rates[i]::VARCHAR AS DECIMAL(30, 12)) - rates[i]) * 10000
                     FOR i IN generate_series(1, len(rates))]) AS change
    FROM requests
)
SELECT projection_id, value_date, swap_id,
       CASE WHEN readable IS NOT TRUE THEN 'unreadable'
            WHEN try_cast(old_tenors AS BIGINT[]) <> tenors THEN 'tenors'
            WHEN change > 0 THEN 'rates' END AS reason,
       if(reason = 'rates', change, NULL)::DECIMAL(20, 8) AS max_change_bps
FROM compared
WHERE reason IS NOT NULL
