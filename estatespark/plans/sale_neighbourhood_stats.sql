-- In-band sales with their zero-filled neighbourhood's mean area and median build year.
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
zeroed AS (
  SELECT parcelid, snapshot_year, coalesce(regionidneighborhood, 0.0) AS regionidneighborhood,
         coalesce(calculatedfinishedsquarefeet, 0.0) AS area, coalesce(yearbuilt, 0.0) AS yearbuilt
  FROM snapshots),
stats AS (
  SELECT snapshot_year, regionidneighborhood, avg(area) AS mean_area, CAST(median(yearbuilt) AS DOUBLE) AS med_year
  FROM zeroed GROUP BY snapshot_year, regionidneighborhood),
per_parcel AS (
  SELECT z.parcelid, z.snapshot_year, z.regionidneighborhood, s.mean_area, s.med_year
  FROM zeroed z JOIN stats s USING (snapshot_year, regionidneighborhood))
SELECT s.parcelid, s.transactiondate, s.year, s.logerror, p.regionidneighborhood, p.mean_area, p.med_year
FROM clean_sales s LEFT JOIN per_parcel p ON p.parcelid = s.parcelid AND p.snapshot_year = s.year
WHERE s.logerror IS NULL OR (s.logerror >= CAST(-0.4 AS DOUBLE) AND s.logerror <= CAST(0.419 AS DOUBLE))
