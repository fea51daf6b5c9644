-- Summary of the month check (target 08/2025, the sentinel counted) on the filing sheet.
WITH v AS (
    SELECT CNPJ, 'CDA' AS origin, CDA_Competencia AS value FROM filing_sheet
    UNION ALL SELECT CNPJ, 'Balancete', Balancete_Competencia FROM filing_sheet
), t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM v WHERE value IS NOT NULL),
m AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '\d{2}/\d{2}/20\d{2}') THEN substr(t, 4, 7)
    WHEN regexp_full_match(t, '\d{2}/20\d{2}') THEN t
    WHEN regexp_full_match(t, '20\d{2}-\d{1,2}') AND CAST(split_part(t, '-', 2) AS INT) BETWEEN 1 AND 12
      THEN lpad(split_part(t, '-', 2)::INT::VARCHAR, 2, '0') || '/' || split_part(t, '-', 1)
  END AS month FROM t
), findings AS (
  SELECT CNPJ, origin FROM m
  WHERE upper(t) = 'NÃO POSSUI' OR month IS DISTINCT FROM '08/2025'
), per_key AS (
  SELECT CNPJ, bool_or(origin = 'CDA') AS c, bool_or(origin = 'Balancete') AS b
  FROM findings WHERE CNPJ IS NOT NULL GROUP BY CNPJ
)
SELECT CAST((SELECT count(DISTINCT CNPJ) FROM filing_sheet) AS BIGINT) AS total_fundos,
       CAST((SELECT count(*) FROM findings) AS BIGINT) AS linhas,
       CAST(count(*) AS BIGINT) AS fundos_com_erro,
       CAST(count(*) FILTER (WHERE c AND NOT b) AS BIGINT) AS somente_cda,
       CAST(count(*) FILTER (WHERE b AND NOT c) AS BIGINT) AS somente_balancete,
       CAST(count(*) FILTER (WHERE b AND c) AS BIGINT) AS ambos,
       CASE WHEN (SELECT count(DISTINCT CNPJ) FROM filing_sheet) > 0
            THEN count(*) / (SELECT count(DISTINCT CNPJ) FROM filing_sheet) ELSE 0.0 END::DOUBLE AS perc
FROM per_key
