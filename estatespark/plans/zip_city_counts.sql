-- Parcels per zip and city per snapshot year.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT snapshot_year, 'zip' AS level, regionidzip AS region_id, CAST(count(*) AS BIGINT) AS parcels
FROM snapshots WHERE regionidzip IS NOT NULL GROUP BY snapshot_year, regionidzip
UNION ALL
SELECT snapshot_year, 'city', regionidcity, CAST(count(*) AS BIGINT)
FROM snapshots WHERE regionidcity IS NOT NULL GROUP BY snapshot_year, regionidcity
