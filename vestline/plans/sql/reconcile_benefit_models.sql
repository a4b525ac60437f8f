-- Uses: replied_snapshots AS chosen, projected
WITH theirs AS (
    SELECT contract_no, value_date, month, coalesce(sum(benefit), 0)::DOUBLE AS reply
    FROM (SELECT contract_no, value_date, unnest(payments, recursive := true)
          FROM usable_benefit_replies)
    GROUP BY contract_no, value_date, month
), ours AS (
    SELECT contract_no, value_date, unnest(payments, recursive := true) FROM projected
), months AS (
    SELECT * FROM theirs FULL JOIN ours USING (contract_no, value_date, month)
)
SELECT contract_no, value_date, count(reply - benefit) AS n_both,
       count(reply) - n_both AS n_reply_only, count(benefit) - n_both AS n_own_only,
       coalesce(sum(reply), 0) AS reply_total, coalesce(sum(benefit), 0) AS own_total,
       max(abs(reply - benefit)) AS max_abs_gap
FROM usable_benefit_replies LEFT JOIN months USING (contract_no, value_date)
GROUP BY contract_no, value_date
