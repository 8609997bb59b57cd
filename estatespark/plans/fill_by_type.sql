-- Nulls filled by column type.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes)
SELECT parcelid, snapshot_year,
       coalesce(airconditioningtypeid, 0.0) AS airconditioningtypeid,
       coalesce(architecturalstyletypeid, 0.0) AS architecturalstyletypeid,
       coalesce(basementsqft, 0.0) AS basementsqft,
       coalesce(bathroomcnt, 0.0) AS bathroomcnt,
       coalesce(bedroomcnt, 0.0) AS bedroomcnt,
       coalesce(buildingqualitytypeid, 0.0) AS buildingqualitytypeid,
       coalesce(calculatedbathnbr, 0.0) AS calculatedbathnbr,
       coalesce(decktypeid, 0.0) AS decktypeid,
       coalesce(calculatedfinishedsquarefeet, 0.0) AS calculatedfinishedsquarefeet,
       coalesce(finishedsquarefeet12, 0.0) AS finishedsquarefeet12,
       coalesce(finishedsquarefeet13, 0.0) AS finishedsquarefeet13,
       coalesce(finishedsquarefeet15, 0.0) AS finishedsquarefeet15,
       coalesce(fips, 0.0) AS fips,
       coalesce(fireplacecnt, 0.0) AS fireplacecnt,
       coalesce(fullbathcnt, 0.0) AS fullbathcnt,
       coalesce(garagecarcnt, 0.0) AS garagecarcnt,
       coalesce(garagetotalsqft, 0.0) AS garagetotalsqft,
       coalesce(hashottuborspa, 'FALSE') AS hashottuborspa,
       coalesce(heatingorsystemtypeid, 0.0) AS heatingorsystemtypeid,
       coalesce(latitude, 0.0) AS latitude,
       coalesce(longitude, 0.0) AS longitude,
       coalesce(lotsizesquarefeet, 0.0) AS lotsizesquarefeet,
       coalesce(poolcnt, 0.0) AS poolcnt,
       coalesce(poolsizesum, 0.0) AS poolsizesum,
       coalesce(pooltypeid10, 0.0) AS pooltypeid10,
       coalesce(propertycountylandusecode, 'None') AS propertycountylandusecode,
       coalesce(propertylandusetypeid, 0.0) AS propertylandusetypeid,
       coalesce(propertyzoningdesc, 'None') AS propertyzoningdesc,
       coalesce(rawcensustractandblock, 0.0) AS rawcensustractandblock,
       coalesce(regionidcity, 0.0) AS regionidcity,
       coalesce(regionidcounty, 0.0) AS regionidcounty,
       coalesce(regionidneighborhood, 0.0) AS regionidneighborhood,
       coalesce(regionidzip, 0.0) AS regionidzip,
       coalesce(roomcnt, 0.0) AS roomcnt,
       coalesce(storytypeid, 0.0) AS storytypeid,
       coalesce(threequarterbathnbr, 0.0) AS threequarterbathnbr,
       coalesce(typeconstructiontypeid, 0.0) AS typeconstructiontypeid,
       coalesce(unitcnt, 0.0) AS unitcnt,
       coalesce(yardbuildingsqft17, 0.0) AS yardbuildingsqft17,
       coalesce(yardbuildingsqft26, 0.0) AS yardbuildingsqft26,
       coalesce(yearbuilt, 0.0) AS yearbuilt,
       coalesce(numberofstories, 0.0) AS numberofstories,
       coalesce(fireplaceflag, 'FALSE') AS fireplaceflag,
       coalesce(structuretaxvaluedollarcnt, 0.0) AS structuretaxvaluedollarcnt,
       coalesce(taxvaluedollarcnt, 0.0) AS taxvaluedollarcnt,
       coalesce(landtaxvaluedollarcnt, 0.0) AS landtaxvaluedollarcnt,
       coalesce(taxamount, 0.0) AS taxamount,
       coalesce(taxdelinquencyflag, 'None') AS taxdelinquencyflag,
       coalesce(taxdelinquencyyear, 0.0) AS taxdelinquencyyear,
       coalesce(censustractandblock, 0.0) AS censustractandblock
FROM snapshots
