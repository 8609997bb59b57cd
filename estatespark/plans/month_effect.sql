-- Mean label per sale month minus the overall mean.
WITH raw AS (
  SELECT DISTINCT parcelid, logerror, transactiondate, recorded_at FROM parcel_transactions),
clean_sales AS (
  SELECT parcelid, logerror,
         CAST(try_strptime(trim(transactiondate), '%Y-%m-%d') AS DATE) AS transactiondate,
         recorded_at,
         CAST(year(try_strptime(trim(transactiondate), '%Y-%m-%d')) AS INTEGER) AS year
  FROM raw
  WHERE regexp_full_match(trim(transactiondate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(transactiondate), '%Y-%m-%d') IS NOT NULL),
month_effects AS (
  SELECT CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS sales,
         avg(logerror) - (SELECT avg(logerror) FROM clean_sales WHERE logerror IS NOT NULL) AS month_effect
  FROM clean_sales WHERE logerror IS NOT NULL GROUP BY 1)
SELECT * FROM month_effects
