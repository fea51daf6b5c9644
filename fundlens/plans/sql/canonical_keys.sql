-- Digit key and masked key of every written tax id of the four keyed tables.
WITH written AS (
    SELECT 'fund_registry' AS source, CAST(_ord AS BIGINT) AS row_id, CNPJ_Fundo AS raw FROM fund_registry
    UNION ALL SELECT 'fund_ledger', CAST(_ord AS BIGINT), CNPJ FROM fund_ledger
    UNION ALL SELECT 'desk_ledger', CAST(_ord AS BIGINT), CNPJ FROM desk_ledger
    UNION ALL SELECT 'filing_sheet', CAST(sheet_row AS BIGINT), CNPJ FROM filing_sheet
), keyed AS (
    SELECT source, row_id, raw,
           CASE WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                THEN lpad(regexp_replace(raw, '[^0-9]', '', 'g'), 14, '0') END AS cnpj_num
    FROM written
)
SELECT source, row_id, raw, cnpj_num,
       substr(cnpj_num, 1, 2) || '.' || substr(cnpj_num, 3, 3) || '.' || substr(cnpj_num, 6, 3) || '/'
       || substr(cnpj_num, 9, 4) || '-' || substr(cnpj_num, 13, 2) AS cnpj_masked
FROM keyed
