-- Each filing-sheet row with the folder link of the earliest ledger row of its digit key;
-- '' when there is no such row, no key or no link.
WITH ledger AS (
    SELECT CASE WHEN length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                THEN lpad(regexp_replace(CNPJ, '[^0-9]', '', 'g'), 14, '0') END AS k,
           _ord, Link_do_Drive
    FROM fund_ledger
),
links AS (
    SELECT k, Link_do_Drive FROM ledger WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY _ord) = 1
)
SELECT s.sheet_row, s.CNPJ, coalesce(l.Link_do_Drive, '') AS Drive
FROM filing_sheet s
LEFT JOIN links l
  ON l.k = CASE WHEN length(regexp_replace(s.CNPJ, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
                THEN lpad(regexp_replace(s.CNPJ, '[^0-9]', '', 'g'), 14, '0') END
