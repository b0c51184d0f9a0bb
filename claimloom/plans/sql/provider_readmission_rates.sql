-- Each hospital's discharges and the readmissions that follow them.
-- uses: readmission_flags claims_bronze_to_silver
WITH stays AS (
    SELECT readmission_flags.*, coalesce(nullif(prvdr_num, ''), 'UNKNOWN') AS prvdr_num, claim_payment_amount
    FROM readmission_flags JOIN claims_bronze_to_silver USING (patient_id_hash, claim_id)
)
SELECT stay.prvdr_num, count(*) AS discharge_count, count(again.claim_id) AS readmission_count,
    readmission_count / discharge_count AS readmission_rate,
    coalesce(sum(again.claim_payment_amount), 0)::DECIMAL(28, 2) AS readmission_payment
FROM stays stay
LEFT JOIN stays again ON again.patient_id_hash = stay.patient_id_hash AND again.prev_claim_id = stay.claim_id
    AND again.is_readmit = 1
GROUP BY stay.prvdr_num
