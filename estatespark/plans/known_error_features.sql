-- Mean label of the sales on record before each sale's date, by parcel, neighbourhood, city and overall.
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
sales AS (
  SELECT row_number() OVER () AS id, s.*, a.regionidneighborhood AS area, a.regionidcity AS city
  FROM clean_sales s LEFT JOIN snapshots a ON a.parcelid = s.parcelid AND a.snapshot_year = s.year)
SELECT s.parcelid, s.transactiondate, s.recorded_at, s.logerror,
       count(k.id) FILTER (WHERE k.parcelid = s.parcelid) AS parcel_sales,
       avg(k.logerror) FILTER (WHERE k.parcelid = s.parcelid) AS parcel_error,
       count(k.id) FILTER (WHERE k.area = s.area) AS neighbourhood_sales,
       avg(k.logerror) FILTER (WHERE k.area = s.area) AS neighbourhood_error,
       count(k.id) FILTER (WHERE k.city = s.city) AS city_sales,
       avg(k.logerror) FILTER (WHERE k.city = s.city) AS city_error,
       count(k.id) AS all_sales, avg(k.logerror) AS all_error
FROM sales s LEFT JOIN sales k
  ON k.id <> s.id AND k.logerror IS NOT NULL AND k.recorded_at < CAST(s.transactiondate AS TIMESTAMPTZ)
GROUP BY s.id, s.parcelid, s.transactiondate, s.recorded_at, s.logerror
