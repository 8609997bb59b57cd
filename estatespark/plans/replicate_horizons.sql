-- One stand-in value copied into all six months.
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
SELECT ParcelId, v AS "201610", v AS "201611", v AS "201612", v AS "201710", v AS "201711", v AS "201712"
FROM (SELECT ParcelId, 2016 + coalesce(calculatedfinishedsquarefeet, 0) / 100000.0 AS v FROM roster_attrs)
