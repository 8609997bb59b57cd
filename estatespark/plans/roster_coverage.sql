-- Roster parcels by the snapshot years that hold them.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
flags AS (
  SELECT r.parcelid,
         max(CASE WHEN a.snapshot_year = 2016 THEN 1 ELSE 0 END) AS in16,
         max(CASE WHEN a.snapshot_year = 2017 THEN 1 ELSE 0 END) AS in17
  FROM scoring_roster r LEFT JOIN snapshots a ON a.parcelid = r.parcelid
  GROUP BY r.parcelid),
status AS (
  SELECT CASE WHEN in16 = 1 AND in17 = 1 THEN 'both' WHEN in16 = 1 THEN 'only_2016'
              WHEN in17 = 1 THEN 'only_2017' ELSE 'neither' END AS status
  FROM flags),
names(status) AS (VALUES ('both'), ('only_2016'), ('only_2017'), ('neither'))
SELECT n.status, CAST(count(s.status) AS BIGINT) AS parcels,
       CAST(count(s.status) AS DOUBLE) / (SELECT count(*) FROM scoring_roster) AS share
FROM names n LEFT JOIN status s USING (status)
GROUP BY n.status
