-- Stand-in values plus each target's month effect.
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
month_effects AS (
  SELECT CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS sales,
         avg(logerror) - (SELECT avg(logerror) FROM clean_sales WHERE logerror IS NOT NULL) AS month_effect
  FROM clean_sales WHERE logerror IS NOT NULL GROUP BY 1),
snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
roster_attrs AS (
  SELECT r.parcelid AS ParcelId,
       a.airconditioningtypeid,
       a.architecturalstyletypeid,
       a.basementsqft,
       a.bathroomcnt,
       a.bedroomcnt,
       a.buildingqualitytypeid,
       a.calculatedbathnbr,
       a.decktypeid,
       a.calculatedfinishedsquarefeet,
       a.finishedsquarefeet12,
       a.finishedsquarefeet13,
       a.finishedsquarefeet15,
       a.fips,
       a.fireplacecnt,
       a.fullbathcnt,
       a.garagecarcnt,
       a.garagetotalsqft,
       a.hashottuborspa,
       a.heatingorsystemtypeid,
       a.latitude,
       a.longitude,
       a.lotsizesquarefeet,
       a.poolcnt,
       a.poolsizesum,
       a.pooltypeid10,
       a.propertycountylandusecode,
       a.propertylandusetypeid,
       a.propertyzoningdesc,
       a.rawcensustractandblock,
       a.regionidcity,
       a.regionidcounty,
       a.regionidneighborhood,
       a.regionidzip,
       a.roomcnt,
       a.storytypeid,
       a.threequarterbathnbr,
       a.typeconstructiontypeid,
       a.unitcnt,
       a.yardbuildingsqft17,
       a.yardbuildingsqft26,
       a.yearbuilt,
       a.numberofstories,
       a.fireplaceflag,
       a.structuretaxvaluedollarcnt,
       a.taxvaluedollarcnt,
       a.landtaxvaluedollarcnt,
       a.taxamount,
       a.taxdelinquencyflag,
       a.taxdelinquencyyear,
       a.censustractandblock
  FROM scoring_roster r
  LEFT JOIN (SELECT * FROM snapshots WHERE snapshot_year = 2016) a ON a.parcelid = r.parcelid)
SELECT ParcelId,
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 10), 0) AS "201610",
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 11), 0) AS "201611",
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 12), 0) AS "201612",
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 21), 0) AS "201710",
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 21), 0) AS "201711",
       base + coalesce((SELECT month_effect FROM month_effects WHERE month = 21), 0) AS "201712"
FROM (SELECT ParcelId, 2016 + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 AS base FROM roster_attrs)
