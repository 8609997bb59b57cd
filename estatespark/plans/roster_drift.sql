-- Distance between the distributions of every attribute among sales and among roster parcels.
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
snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
sides AS (
  SELECT 'train' AS side, a.* EXCLUDE (parcelid, snapshot_year)
  FROM clean_sales s LEFT JOIN snapshots a ON a.parcelid = s.parcelid AND a.snapshot_year = s.year
  UNION ALL
  SELECT 'score', a.* EXCLUDE (parcelid, snapshot_year)
  FROM scoring_roster r LEFT JOIN snapshots a ON a.parcelid = r.parcelid AND a.snapshot_year = 2016),
numbers AS (
  SELECT * FROM (SELECT * EXCLUDE (hashottuborspa, propertycountylandusecode, propertyzoningdesc, fireplaceflag, taxdelinquencyflag) FROM sides)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE side))),
texts AS (
  SELECT * FROM (SELECT side, hashottuborspa, propertycountylandusecode, propertyzoningdesc, fireplaceflag, taxdelinquencyflag FROM sides)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE side))),
profile AS (
  SELECT column_name, count(value) FILTER (WHERE side = 'train') AS train_values,
         avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'train') AS train_null_share,
         count(value) FILTER (WHERE side = 'score') AS score_values,
         avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'score') AS score_null_share
  FROM (SELECT side, column_name, CAST(value AS VARCHAR) AS value FROM numbers UNION ALL SELECT * FROM texts)
  GROUP BY column_name),
number_counts AS (
  SELECT column_name, value, count(*) FILTER (WHERE side = 'train') AS a, count(*) FILTER (WHERE side = 'score') AS b
  FROM numbers WHERE value IS NOT NULL GROUP BY column_name, value),
text_counts AS (
  SELECT column_name, value, count(*) FILTER (WHERE side = 'train') AS a, count(*) FILTER (WHERE side = 'score') AS b
  FROM texts WHERE value IS NOT NULL GROUP BY column_name, value),
gaps AS (
  SELECT column_name, max(abs(a / train_values - b / score_values)) AS gap
  FROM (SELECT column_name, sum(a) OVER up_to AS a, sum(b) OVER up_to AS b FROM number_counts
        WINDOW up_to AS (PARTITION BY column_name ORDER BY value)) JOIN profile USING (column_name)
  WHERE train_values > 0 AND score_values > 0 GROUP BY column_name
  UNION ALL
  SELECT column_name, sum(abs(a / train_values - b / score_values)) / 2 AS gap
  FROM text_counts JOIN profile USING (column_name)
  WHERE train_values > 0 AND score_values > 0 GROUP BY column_name)
SELECT column_name, train_values, train_null_share, score_values, score_null_share, gap
FROM profile LEFT JOIN gaps USING (column_name)
