-- Registry funds of the default administrator that operate normally, of the audited types, and
-- whose name holds no fund-of-funds marker nor registry-scope excluded literal (ignoring case,
-- not accents). A null name is kept.
WITH words AS (
    SELECT lower(literal) AS w FROM name_exclusions WHERE scope = 'registry' AND literal <> ''
    UNION ALL SELECT * FROM (VALUES ('fic'), ('cotas'), ('fc')) AS t(w)
)
SELECT r._ord, r.CNPJ_Fundo, r.Denominacao_Social, r.Tipo_Fundo, r.Situacao, r.Administrador,
       r.GFI, r.Data_Atualizacao
FROM fund_registry r
WHERE r.Administrador = 'ÍRIS ADMINISTRAÇÃO FIDUCIÁRIA DTVM S.A.'
  AND r.Situacao = 'Em Funcionamento Normal'
  AND r.Tipo_Fundo IN ('FI', 'FAPI', 'FIIM')
  AND (r.Denominacao_Social IS NULL
       OR NOT EXISTS (SELECT 1 FROM words WHERE contains(lower(r.Denominacao_Social), words.w)))
