-- Registry and ledger rows whose tax id cannot be read, with the reason.
WITH written AS (
    SELECT 'fund_registry' AS source, CAST(_ord AS BIGINT) AS row_id, CNPJ_Fundo AS raw FROM fund_registry
    UNION ALL SELECT 'fund_ledger', CAST(_ord AS BIGINT), CNPJ FROM fund_ledger
    UNION ALL SELECT 'desk_ledger', CAST(_ord AS BIGINT), CNPJ FROM desk_ledger
)
SELECT source, row_id, raw,
       CASE WHEN length(regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g')) > 14 THEN 'too_long' ELSE 'missing' END AS reason
FROM written
WHERE NOT coalesce(length(regexp_replace(raw, '[^0-9]', '', 'g')) BETWEEN 1 AND 14, false)
