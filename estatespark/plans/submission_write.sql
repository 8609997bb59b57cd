-- Routed values as written text with five decimals.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
routed AS (
  SELECT r.parcelid AS ParcelId,
         v.s16 AS "201610", v.s16 AS "201611", v.s16 AS "201612",
         v.s17 AS "201710", v.s17 AS "201711", v.s17 AS "201712"
  FROM scoring_roster r LEFT JOIN (
    SELECT parcelid,
           max(CASE WHEN snapshot_year = 2016 THEN snapshot_year + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 END) AS s16,
           max(CASE WHEN snapshot_year = 2017 THEN snapshot_year + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 END) AS s17
    FROM snapshots GROUP BY parcelid) v ON v.parcelid = r.parcelid)
SELECT ParcelId, CASE WHEN "201610" IS NULL THEN '' ELSE printf('%.5f', "201610") END AS "201610", CASE WHEN "201611" IS NULL THEN '' ELSE printf('%.5f', "201611") END AS "201611", CASE WHEN "201612" IS NULL THEN '' ELSE printf('%.5f', "201612") END AS "201612", CASE WHEN "201710" IS NULL THEN '' ELSE printf('%.5f', "201710") END AS "201710", CASE WHEN "201711" IS NULL THEN '' ELSE printf('%.5f', "201711") END AS "201711", CASE WHEN "201712" IS NULL THEN '' ELSE printf('%.5f', "201712") END AS "201712"
FROM routed
