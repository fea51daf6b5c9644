-- Month forms of both period columns of the filing sheet: month (month unchecked in the
-- first two rules) and month_checked.
WITH v AS (
    SELECT sheet_row, 'CDA' AS origin, CDA_Competencia AS value FROM filing_sheet
    UNION ALL SELECT sheet_row, 'Balancete', Balancete_Competencia FROM filing_sheet
), t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM v)
SELECT sheet_row, origin, value,
  CASE
    WHEN regexp_full_match(t, '\d{2}/\d{2}/20\d{2}') THEN substr(t, 4, 7)
    WHEN regexp_full_match(t, '\d{2}/20\d{2}') THEN t
    WHEN regexp_full_match(t, '20\d{2}-\d{1,2}') AND CAST(split_part(t, '-', 2) AS INT) BETWEEN 1 AND 12
      THEN lpad(split_part(t, '-', 2)::INT::VARCHAR, 2, '0') || '/' || split_part(t, '-', 1)
  END AS month,
  CASE
    WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/20\d{2}') AND CAST(split_part(t, '/', 2) AS INT) BETWEEN 1 AND 12
      THEN lpad(split_part(t, '/', 2)::INT::VARCHAR, 2, '0') || '/' || split_part(t, '/', 3)
    WHEN regexp_full_match(t, '\d{1,2}/20\d{2}') AND CAST(split_part(t, '/', 1) AS INT) BETWEEN 1 AND 12
      THEN lpad(split_part(t, '/', 1)::INT::VARCHAR, 2, '0') || '/' || split_part(t, '/', 2)
    WHEN regexp_full_match(t, '20\d{2}-\d{1,2}') AND CAST(split_part(t, '-', 2) AS INT) BETWEEN 1 AND 12
      THEN lpad(split_part(t, '-', 2)::INT::VARCHAR, 2, '0') || '/' || split_part(t, '-', 1)
  END AS month_checked
FROM t
