-- Null attributes of sales replaced by -999.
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
sales_attrs AS (
  SELECT s.parcelid, s.logerror, s.transactiondate, s.recorded_at, s.year,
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
  FROM clean_sales s LEFT JOIN snapshots a ON a.parcelid = s.parcelid AND a.snapshot_year = s.year)
SELECT parcelid, logerror, transactiondate, recorded_at, year,
       coalesce(airconditioningtypeid, -999.0) AS airconditioningtypeid,
       coalesce(architecturalstyletypeid, -999.0) AS architecturalstyletypeid,
       coalesce(basementsqft, -999.0) AS basementsqft,
       coalesce(bathroomcnt, -999.0) AS bathroomcnt,
       coalesce(bedroomcnt, -999.0) AS bedroomcnt,
       coalesce(buildingqualitytypeid, -999.0) AS buildingqualitytypeid,
       coalesce(calculatedbathnbr, -999.0) AS calculatedbathnbr,
       coalesce(decktypeid, -999.0) AS decktypeid,
       coalesce(calculatedfinishedsquarefeet, -999.0) AS calculatedfinishedsquarefeet,
       coalesce(finishedsquarefeet12, -999.0) AS finishedsquarefeet12,
       coalesce(finishedsquarefeet13, -999.0) AS finishedsquarefeet13,
       coalesce(finishedsquarefeet15, -999.0) AS finishedsquarefeet15,
       coalesce(fips, -999.0) AS fips,
       coalesce(fireplacecnt, -999.0) AS fireplacecnt,
       coalesce(fullbathcnt, -999.0) AS fullbathcnt,
       coalesce(garagecarcnt, -999.0) AS garagecarcnt,
       coalesce(garagetotalsqft, -999.0) AS garagetotalsqft,
       coalesce(hashottuborspa, '-999') AS hashottuborspa,
       coalesce(heatingorsystemtypeid, -999.0) AS heatingorsystemtypeid,
       coalesce(latitude, -999.0) AS latitude,
       coalesce(longitude, -999.0) AS longitude,
       coalesce(lotsizesquarefeet, -999.0) AS lotsizesquarefeet,
       coalesce(poolcnt, -999.0) AS poolcnt,
       coalesce(poolsizesum, -999.0) AS poolsizesum,
       coalesce(pooltypeid10, -999.0) AS pooltypeid10,
       coalesce(propertycountylandusecode, '-999') AS propertycountylandusecode,
       coalesce(propertylandusetypeid, -999.0) AS propertylandusetypeid,
       coalesce(propertyzoningdesc, '-999') AS propertyzoningdesc,
       coalesce(rawcensustractandblock, -999.0) AS rawcensustractandblock,
       coalesce(regionidcity, -999.0) AS regionidcity,
       coalesce(regionidcounty, -999.0) AS regionidcounty,
       coalesce(regionidneighborhood, -999.0) AS regionidneighborhood,
       coalesce(regionidzip, -999.0) AS regionidzip,
       coalesce(roomcnt, -999.0) AS roomcnt,
       coalesce(storytypeid, -999.0) AS storytypeid,
       coalesce(threequarterbathnbr, -999.0) AS threequarterbathnbr,
       coalesce(typeconstructiontypeid, -999.0) AS typeconstructiontypeid,
       coalesce(unitcnt, -999.0) AS unitcnt,
       coalesce(yardbuildingsqft17, -999.0) AS yardbuildingsqft17,
       coalesce(yardbuildingsqft26, -999.0) AS yardbuildingsqft26,
       coalesce(yearbuilt, -999.0) AS yearbuilt,
       coalesce(numberofstories, -999.0) AS numberofstories,
       coalesce(fireplaceflag, '-999') AS fireplaceflag,
       coalesce(structuretaxvaluedollarcnt, -999.0) AS structuretaxvaluedollarcnt,
       coalesce(taxvaluedollarcnt, -999.0) AS taxvaluedollarcnt,
       coalesce(landtaxvaluedollarcnt, -999.0) AS landtaxvaluedollarcnt,
       coalesce(taxamount, -999.0) AS taxamount,
       coalesce(taxdelinquencyflag, '-999') AS taxdelinquencyflag,
       coalesce(taxdelinquencyyear, -999.0) AS taxdelinquencyyear,
       coalesce(censustractandblock, -999.0) AS censustractandblock
FROM sales_attrs
