-- Calendar parts of each clean sale.
WITH raw AS (
  SELECT DISTINCT parcelid, logerror, transactiondate, recorded_at FROM parcel_transactions),
clean_sales AS (
  SELECT parcelid, logerror,
         CAST(try_strptime(trim(transactiondate), '%Y-%m-%d') AS DATE) AS transactiondate,
         recorded_at,
         CAST(year(try_strptime(trim(transactiondate), '%Y-%m-%d')) AS INTEGER) AS year
  FROM raw
  WHERE regexp_full_match(trim(transactiondate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(transactiondate), '%Y-%m-%d') IS NOT NULL)
SELECT parcelid, logerror, recorded_at,
       CAST(year(transactiondate) AS INTEGER) AS transaction_year,
       CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS transaction_month,
       CAST(day(transactiondate) AS INTEGER) AS transaction_day,
       CAST((year(transactiondate) - 2016) * 4 + quarter(transactiondate) AS INTEGER) AS transaction_quarter
FROM clean_sales
