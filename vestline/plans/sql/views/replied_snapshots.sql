-- The snapshots for which the outside benefit model gave a usable reply.
-- Uses: usable_benefit_replies
SELECT * FROM contract_snapshots SEMI JOIN usable_benefit_replies USING (contract_no, value_date)
