-- Both ledgers mapped onto the common status, name and link columns, values unchanged.
SELECT 'fund_ledger' AS source, _ord, CNPJ, Situacao AS status, Nome_do_Fundo AS name,
       Link_do_Drive AS link
FROM fund_ledger
UNION ALL
SELECT 'desk_ledger', _ord, CNPJ, Status_do_Fundo, Denominacao, Pasta
FROM desk_ledger
