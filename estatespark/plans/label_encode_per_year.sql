-- Per-year code books of the type-filled text columns.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
filled AS (
  SELECT snapshot_year, coalesce(hashottuborspa, 'FALSE') AS hashottuborspa,
       coalesce(propertycountylandusecode, 'None') AS propertycountylandusecode,
       coalesce(propertyzoningdesc, 'None') AS propertyzoningdesc,
       coalesce(fireplaceflag, 'FALSE') AS fireplaceflag,
       coalesce(taxdelinquencyflag, 'None') AS taxdelinquencyflag
  FROM snapshots),
long AS (UNPIVOT filled ON hashottuborspa, propertycountylandusecode, propertyzoningdesc, fireplaceflag, taxdelinquencyflag INTO NAME column_name VALUE value)
SELECT snapshot_year, column_name, value,
       CAST(row_number() OVER (PARTITION BY snapshot_year, column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT snapshot_year, column_name, value FROM long)
