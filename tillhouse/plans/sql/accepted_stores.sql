SELECT v.* EXCLUDE (reject_reason), r.delivered_at
FROM {{validate_store_rows}} v JOIN raw_stores r USING (arrival_no)
WHERE reject_reason IS NULL
