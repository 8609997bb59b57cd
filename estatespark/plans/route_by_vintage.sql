-- Stand-in values routed by snapshot year.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT r.parcelid AS ParcelId,
       v.s16 AS "201610", v.s16 AS "201611", v.s16 AS "201612",
       v.s17 AS "201710", v.s17 AS "201711", v.s17 AS "201712"
FROM scoring_roster r LEFT JOIN (
  SELECT parcelid,
         max(CASE WHEN snapshot_year = 2016 THEN snapshot_year + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 END) AS s16,
         max(CASE WHEN snapshot_year = 2017 THEN snapshot_year + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 END) AS s17
  FROM snapshots GROUP BY parcelid) v ON v.parcelid = r.parcelid
