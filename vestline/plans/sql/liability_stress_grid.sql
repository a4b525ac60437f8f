-- Uses: priced_benefits
SELECT table_code, shift_bps, mortality_pct,
       coalesce(sum(guarantee * pow(benefit / nullif(guarantee, 0), mortality_pct / 100)
                    * pow(1 + spot_value + shift_bps / 10000, -month / 12))
                FILTER (1 + spot_value + shift_bps * 0.0001 > 0), 0) AS present_value
FROM (SELECT DISTINCT table_code FROM projected) LEFT JOIN priced_benefits USING (table_code),
     (VALUES (-100), (-50), (0), (50), (100)) shifts(shift_bps),
     (VALUES (80), (100), (115)) levels(mortality_pct)
GROUP BY table_code, shift_bps, mortality_pct
