-- Digit keys written on two or more rows of the registry or a ledger.
WITH written AS (
    SELECT 'fund_registry' AS source, _ord, CNPJ_Fundo AS raw FROM fund_registry
    UNION ALL SELECT 'fund_ledger', _ord, CNPJ FROM fund_ledger
    UNION ALL SELECT 'desk_ledger', _ord, CNPJ FROM desk_ledger
), keyed AS (
    SELECT source, _ord, CASE WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                              THEN lpad(regexp_replace(raw, '[^0-9]', '', 'g'), 14, '0') END AS cnpj_num
    FROM written
)
SELECT source, cnpj_num, CAST(count(*) AS BIGINT) AS rows, CAST(min(_ord) AS BIGINT) AS first_ord
FROM keyed WHERE cnpj_num IS NOT NULL
GROUP BY source, cnpj_num HAVING count(*) >= 2
