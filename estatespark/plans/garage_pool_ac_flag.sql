-- Garage, spa-type pool and air conditioning other than type 5.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT parcelid, snapshot_year,
       CAST(coalesce(garagecarcnt > 0 AND pooltypeid10 > 0, false)
            AND airconditioningtypeid IS DISTINCT FROM 5 AS INTEGER) AS flag
FROM snapshots
