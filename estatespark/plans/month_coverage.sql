-- Sales, labelled sales and late arrivals for each month 2016-01 to 2017-09.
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
SELECT m.month,
       printf('%04d-%02d', 2016 + (m.month - 1) // 12, (m.month - 1) % 12 + 1) AS year_month,
       CAST(count(s.parcelid) AS BIGINT) AS sales,
       CAST(count(s.logerror) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE s.parcelid IS NOT NULL
            AND epoch_us(s.recorded_at) > (CAST(epoch(s.transactiondate) AS BIGINT) + 30 * 86400) * 1000000) AS BIGINT) AS late
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 22)) m
LEFT JOIN clean_sales s ON (year(s.transactiondate) - 2016) * 12 + month(s.transactiondate) = m.month
GROUP BY m.month
