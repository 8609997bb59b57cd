-- Best day of each sale month by its lowest absolute label, and the best month.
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
curves AS (
  SELECT CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS candidate,
         CAST(day(transactiondate) AS INTEGER) AS round, min(abs(logerror)) AS mae
  FROM clean_sales WHERE logerror IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY candidate ORDER BY mae, round) AS place,
         count(*) OVER (PARTITION BY candidate) AS rounds
  FROM curves)
SELECT candidate, CAST(rounds AS BIGINT) AS rounds, round AS best_round, mae AS best_mae,
       row_number() OVER (ORDER BY mae, candidate) = 1 AS chosen
FROM ranked WHERE place = 1
