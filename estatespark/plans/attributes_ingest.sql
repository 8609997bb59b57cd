-- Clean snapshots: one row per parcel and snapshot year.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT * FROM snapshots
