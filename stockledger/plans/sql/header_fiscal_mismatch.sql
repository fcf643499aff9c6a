WITH rows AS (
  SELECT 'header_feed' AS table_name, inventory_id, fiscal_period, fiscal_year, fiscal_month,
         fiscal_quarter FROM header_feed
  UNION ALL
  SELECT 'stock_header', inventory_id, fiscal_period, fiscal_year, fiscal_month, fiscal_quarter
  FROM stock_header),
checked AS (
  SELECT *, COALESCE(regexp_full_match(fiscal_period, '[0-9]{4}-[0-9]{2}'), false) AS good
  FROM rows),
problems AS (
  SELECT table_name, inventory_id, fiscal_period, fiscal_year, fiscal_month, fiscal_quarter,
         list_filter([
           CASE WHEN fiscal_period IS NULL OR fiscal_year IS NULL OR fiscal_month IS NULL
                     OR fiscal_quarter IS NULL THEN 'missing' END,
           CASE WHEN fiscal_period IS NOT NULL AND NOT good THEN 'bad_format' END,
           CASE WHEN good AND fiscal_year IS NOT NULL
                     AND CAST(substr(fiscal_period, 1, 4) AS INT) <> fiscal_year
                THEN 'year_mismatch' END,
           CASE WHEN good AND fiscal_month IS NOT NULL
                     AND CAST(substr(fiscal_period, 6, 2) AS INT) <> fiscal_month
                THEN 'month_mismatch' END,
           CASE WHEN fiscal_month IS NOT NULL AND fiscal_quarter IS NOT NULL
                     AND fiscal_quarter <> CAST(trunc((fiscal_month - 1) / 3) AS INT) + 1
                THEN 'quarter_mismatch' END], lambda x: x IS NOT NULL) AS problems
  FROM checked)
SELECT * FROM problems WHERE len(problems) > 0
