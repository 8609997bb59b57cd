-- Mean area and exact medians per neighbourhood and year.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT snapshot_year, regionidneighborhood, CAST(count(*) AS BIGINT) AS parcels,
       avg(calculatedfinishedsquarefeet) AS mean_area,
       CAST(median(yearbuilt) AS DOUBLE) AS med_year, CAST(median(latitude) AS DOUBLE) AS med_lat,
       CAST(median(longitude) AS DOUBLE) AS med_long
FROM snapshots WHERE regionidneighborhood IS NOT NULL
GROUP BY snapshot_year, regionidneighborhood
