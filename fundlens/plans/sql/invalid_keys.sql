-- Readable tax ids whose check digits are wrong, and the id that a spreadsheet damaged, where that one is valid.
WITH written AS (
  SELECT 'fund_registry' AS source, _ord AS row_id, CNPJ_Fundo AS raw FROM fund_registry
  UNION ALL SELECT 'fund_ledger', _ord, CNPJ FROM fund_ledger
  UNION ALL SELECT 'desk_ledger', _ord, CNPJ FROM desk_ledger
  UNION ALL SELECT 'filing_sheet', sheet_row, CNPJ FROM filing_sheet
),
digits AS (
  SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS d,
    CASE WHEN rtrim(raw) LIKE '%.0' THEN regexp_replace(left(rtrim(raw), -2), '[^0-9]', '', 'g') END AS d_before
  FROM written
),
keyed AS (
  SELECT *, CASE WHEN length(d) BETWEEN 1 AND 14 THEN lpad(d, 14, '0') END AS k,
    CASE WHEN length(d_before) BETWEEN 1 AND 14 THEN lpad(d_before, 14, '0') END AS k_before
  FROM digits
),
sums AS (
  SELECT *,
    list_sum(list_transform(range(1, 13), lambda i: k[i]::INT * [5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS r1,
    list_sum(list_transform(range(1, 14), lambda i: k[i]::INT * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS r2,
    list_sum(list_transform(range(1, 13), lambda i: k_before[i]::INT * [5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS b1,
    list_sum(list_transform(range(1, 14), lambda i: k_before[i]::INT * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS b2
  FROM keyed
)
SELECT source, row_id, raw, k AS cnpj_num,
  CASE WHEN k_before <> repeat('0', 14) AND k_before[13]::INT = (CASE WHEN b1 < 2 THEN 0 ELSE 11 - b1 END)
    AND k_before[14]::INT = (CASE WHEN b2 < 2 THEN 0 ELSE 11 - b2 END) THEN k_before END AS repaired
FROM sums
WHERE k IS NOT NULL AND NOT (k <> repeat('0', 14) AND k[13]::INT = (CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END)
  AND k[14]::INT = (CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END))
