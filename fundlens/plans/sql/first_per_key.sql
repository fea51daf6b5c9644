-- Earliest ledger row per digit key; rows without a readable key are left out.
WITH keyed AS (
    SELECT *, CASE WHEN length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                   THEN lpad(regexp_replace(CNPJ, '[^0-9]', '', 'g'), 14, '0') END AS cnpj_num
    FROM fund_ledger
)
SELECT cnpj_num, _ord, CNPJ, Situacao, Nome_do_Fundo, Link_do_Drive
FROM keyed
WHERE cnpj_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj_num ORDER BY _ord) = 1
