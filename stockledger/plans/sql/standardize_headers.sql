WITH trimmed AS (
  SELECT *, nullif(upper(trim(location_id)), '') AS code, trim(fiscal_period) AS period,
         fiscal_year BETWEEN 1000 AND 9999 AND fiscal_month BETWEEN 1 AND 12 AS valid
  FROM header_feed),
readable AS (
  SELECT *, coalesce(regexp_matches(period, '^[0-9]{4}[-/]?(0?[1-9]|1[0-2])$'), false) AS is_period
  FROM trimmed),
parts AS (
  SELECT *, CASE WHEN is_period THEN CAST(period[1:4] AS INT) WHEN valid THEN fiscal_year END AS y,
         CASE WHEN is_period THEN CAST(ltrim(period[5:], '-/') AS INT)
              WHEN valid THEN fiscal_month END AS m
  FROM readable),
standard AS (
  SELECT inventory_id, batch_id, received_at, location_id AS l0, fiscal_period AS p0,
         fiscal_year AS y0, fiscal_month AS m0, fiscal_quarter AS q0,
         CASE WHEN regexp_matches(code, '^LOC[0-9]+$') THEN 'LOC-' || code[4:] ELSE code END AS l,
         lpad(CAST(y AS VARCHAR), 4, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS p,
         coalesce(y, fiscal_year) AS y, coalesce(m, fiscal_month) AS m,
         coalesce(CAST((m + 2) // 3 AS INT), fiscal_quarter) AS q
  FROM parts)
SELECT inventory_id, l AS location_id, p AS fiscal_period, y AS fiscal_year, m AS fiscal_month,
       q AS fiscal_quarter, batch_id, received_at,
       list_filter([CASE WHEN l IS DISTINCT FROM l0 THEN 'location_id' END,
                    CASE WHEN p IS DISTINCT FROM p0 THEN 'fiscal_period' END,
                    CASE WHEN y IS DISTINCT FROM y0 THEN 'fiscal_year' END,
                    CASE WHEN m IS DISTINCT FROM m0 THEN 'fiscal_month' END,
                    CASE WHEN q IS DISTINCT FROM q0 THEN 'fiscal_quarter' END],
                   lambda c: c IS NOT NULL) AS repaired_columns
FROM standard
