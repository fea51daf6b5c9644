-- Findings of the month check and the funds that have them, by administrator of the fund's first registry row.
WITH v AS (
    SELECT CNPJ, CDA_Competencia AS value FROM filing_sheet
    UNION ALL SELECT CNPJ, Balancete_Competencia FROM filing_sheet
), t AS (SELECT CNPJ, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM v WHERE value IS NOT NULL),
findings AS (
  SELECT CASE WHEN length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
              THEN lpad(regexp_replace(CNPJ, '[^0-9]', '', 'g'), 14, '0') END AS k
  FROM t
  WHERE NOT (regexp_full_match(t, '(\d{2}/)?08/2025') OR regexp_full_match(t, '2025-0?8'))
), registry AS (
  SELECT lpad(regexp_replace(CNPJ_Fundo, '[^0-9]', '', 'g'), 14, '0') AS k, first(Administrador ORDER BY _ord) AS administrator
  FROM fund_registry WHERE length(regexp_replace(CNPJ_Fundo, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
  GROUP BY k
)
SELECT administrator, count(*) AS findings, count(DISTINCT findings.k) AS funds
FROM findings LEFT JOIN registry ON registry.k = findings.k
GROUP BY administrator
