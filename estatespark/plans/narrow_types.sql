-- Roster attributes narrowed to 32-bit floats.
WITH snapshots AS (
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
       CAST(airconditioningtypeid AS FLOAT) AS airconditioningtypeid,
       CAST(architecturalstyletypeid AS FLOAT) AS architecturalstyletypeid,
       CAST(basementsqft AS FLOAT) AS basementsqft,
       CAST(bathroomcnt AS FLOAT) AS bathroomcnt,
       CAST(bedroomcnt AS FLOAT) AS bedroomcnt,
       CAST(buildingqualitytypeid AS FLOAT) AS buildingqualitytypeid,
       CAST(calculatedbathnbr AS FLOAT) AS calculatedbathnbr,
       CAST(decktypeid AS FLOAT) AS decktypeid,
       CAST(calculatedfinishedsquarefeet AS FLOAT) AS calculatedfinishedsquarefeet,
       CAST(finishedsquarefeet12 AS FLOAT) AS finishedsquarefeet12,
       CAST(finishedsquarefeet13 AS FLOAT) AS finishedsquarefeet13,
       CAST(finishedsquarefeet15 AS FLOAT) AS finishedsquarefeet15,
       CAST(fips AS FLOAT) AS fips,
       CAST(fireplacecnt AS FLOAT) AS fireplacecnt,
       CAST(fullbathcnt AS FLOAT) AS fullbathcnt,
       CAST(garagecarcnt AS FLOAT) AS garagecarcnt,
       CAST(garagetotalsqft AS FLOAT) AS garagetotalsqft,
       hashottuborspa,
       CAST(heatingorsystemtypeid AS FLOAT) AS heatingorsystemtypeid,
       CAST(latitude AS FLOAT) AS latitude,
       CAST(longitude AS FLOAT) AS longitude,
       CAST(lotsizesquarefeet AS FLOAT) AS lotsizesquarefeet,
       CAST(poolcnt AS FLOAT) AS poolcnt,
       CAST(poolsizesum AS FLOAT) AS poolsizesum,
       CAST(pooltypeid10 AS FLOAT) AS pooltypeid10,
       propertycountylandusecode,
       CAST(propertylandusetypeid AS FLOAT) AS propertylandusetypeid,
       propertyzoningdesc,
       CAST(rawcensustractandblock AS FLOAT) AS rawcensustractandblock,
       CAST(regionidcity AS FLOAT) AS regionidcity,
       CAST(regionidcounty AS FLOAT) AS regionidcounty,
       CAST(regionidneighborhood AS FLOAT) AS regionidneighborhood,
       CAST(regionidzip AS FLOAT) AS regionidzip,
       CAST(roomcnt AS FLOAT) AS roomcnt,
       CAST(storytypeid AS FLOAT) AS storytypeid,
       CAST(threequarterbathnbr AS FLOAT) AS threequarterbathnbr,
       CAST(typeconstructiontypeid AS FLOAT) AS typeconstructiontypeid,
       CAST(unitcnt AS FLOAT) AS unitcnt,
       CAST(yardbuildingsqft17 AS FLOAT) AS yardbuildingsqft17,
       CAST(yardbuildingsqft26 AS FLOAT) AS yardbuildingsqft26,
       CAST(yearbuilt AS FLOAT) AS yearbuilt,
       CAST(numberofstories AS FLOAT) AS numberofstories,
       fireplaceflag,
       CAST(structuretaxvaluedollarcnt AS FLOAT) AS structuretaxvaluedollarcnt,
       CAST(taxvaluedollarcnt AS FLOAT) AS taxvaluedollarcnt,
       CAST(landtaxvaluedollarcnt AS FLOAT) AS landtaxvaluedollarcnt,
       CAST(taxamount AS FLOAT) AS taxamount,
       taxdelinquencyflag,
       CAST(taxdelinquencyyear AS FLOAT) AS taxdelinquencyyear,
       CAST(censustractandblock AS FLOAT) AS censustractandblock
FROM roster_attrs
