-- Registry funds that bear the name of a ledger row whose tax id is missing, unreadable or unknown.
WITH registry AS (
  SELECT lpad(regexp_replace(CNPJ_Fundo, '[^0-9]', '', 'g'), 14, '0') AS k,
    nullif(trim(regexp_replace(upper(strip_accents(Denominacao_Social)), '[^A-Z0-9]+', ' ', 'g')), '') AS n
  FROM fund_registry WHERE length(regexp_replace(CNPJ_Fundo, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
),
ledgers AS (
  SELECT 'fund_ledger' AS source, _ord, CNPJ AS raw, Nome_do_Fundo AS name FROM fund_ledger
  UNION ALL SELECT 'desk_ledger', _ord, CNPJ, Denominacao FROM desk_ledger
),
keyed AS (
  SELECT *, regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS d,
    nullif(trim(regexp_replace(upper(strip_accents(name)), '[^A-Z0-9]+', ' ', 'g')), '') AS n
  FROM ledgers
),
lost AS (
  SELECT * FROM keyed
  WHERE length(d) NOT BETWEEN 1 AND 14 OR NOT EXISTS (SELECT 1 FROM registry r WHERE r.k = lpad(d, 14, '0'))
)
SELECT source, _ord, raw, name, count(DISTINCT r.k) AS candidates,
  CASE WHEN count(DISTINCT r.k) = 1
    THEN regexp_replace(min(r.k), '(..)(...)(...)(....)(..)', '\1.\2.\3/\4-\5') END AS CNPJ
FROM lost LEFT JOIN registry r ON r.n = lost.n
GROUP BY source, _ord, raw, name
