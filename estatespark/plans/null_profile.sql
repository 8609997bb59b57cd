-- Share of nulls per snapshot year and column, largest first.
WITH snapshots AS (
  SELECT DISTINCT ON (parcelid, snapshot_year) * FROM parcel_attributes),
counts AS (
  SELECT snapshot_year, count(*) AS rows,
       count(*) FILTER (WHERE airconditioningtypeid IS NULL) AS airconditioningtypeid,
       count(*) FILTER (WHERE architecturalstyletypeid IS NULL) AS architecturalstyletypeid,
       count(*) FILTER (WHERE basementsqft IS NULL) AS basementsqft,
       count(*) FILTER (WHERE bathroomcnt IS NULL) AS bathroomcnt,
       count(*) FILTER (WHERE bedroomcnt IS NULL) AS bedroomcnt,
       count(*) FILTER (WHERE buildingqualitytypeid IS NULL) AS buildingqualitytypeid,
       count(*) FILTER (WHERE calculatedbathnbr IS NULL) AS calculatedbathnbr,
       count(*) FILTER (WHERE decktypeid IS NULL) AS decktypeid,
       count(*) FILTER (WHERE calculatedfinishedsquarefeet IS NULL) AS calculatedfinishedsquarefeet,
       count(*) FILTER (WHERE finishedsquarefeet12 IS NULL) AS finishedsquarefeet12,
       count(*) FILTER (WHERE finishedsquarefeet13 IS NULL) AS finishedsquarefeet13,
       count(*) FILTER (WHERE finishedsquarefeet15 IS NULL) AS finishedsquarefeet15,
       count(*) FILTER (WHERE fips IS NULL) AS fips,
       count(*) FILTER (WHERE fireplacecnt IS NULL) AS fireplacecnt,
       count(*) FILTER (WHERE fullbathcnt IS NULL) AS fullbathcnt,
       count(*) FILTER (WHERE garagecarcnt IS NULL) AS garagecarcnt,
       count(*) FILTER (WHERE garagetotalsqft IS NULL) AS garagetotalsqft,
       count(*) FILTER (WHERE hashottuborspa IS NULL) AS hashottuborspa,
       count(*) FILTER (WHERE heatingorsystemtypeid IS NULL) AS heatingorsystemtypeid,
       count(*) FILTER (WHERE latitude IS NULL) AS latitude,
       count(*) FILTER (WHERE longitude IS NULL) AS longitude,
       count(*) FILTER (WHERE lotsizesquarefeet IS NULL) AS lotsizesquarefeet,
       count(*) FILTER (WHERE poolcnt IS NULL) AS poolcnt,
       count(*) FILTER (WHERE poolsizesum IS NULL) AS poolsizesum,
       count(*) FILTER (WHERE pooltypeid10 IS NULL) AS pooltypeid10,
       count(*) FILTER (WHERE propertycountylandusecode IS NULL) AS propertycountylandusecode,
       count(*) FILTER (WHERE propertylandusetypeid IS NULL) AS propertylandusetypeid,
       count(*) FILTER (WHERE propertyzoningdesc IS NULL) AS propertyzoningdesc,
       count(*) FILTER (WHERE rawcensustractandblock IS NULL) AS rawcensustractandblock,
       count(*) FILTER (WHERE regionidcity IS NULL) AS regionidcity,
       count(*) FILTER (WHERE regionidcounty IS NULL) AS regionidcounty,
       count(*) FILTER (WHERE regionidneighborhood IS NULL) AS regionidneighborhood,
       count(*) FILTER (WHERE regionidzip IS NULL) AS regionidzip,
       count(*) FILTER (WHERE roomcnt IS NULL) AS roomcnt,
       count(*) FILTER (WHERE storytypeid IS NULL) AS storytypeid,
       count(*) FILTER (WHERE threequarterbathnbr IS NULL) AS threequarterbathnbr,
       count(*) FILTER (WHERE typeconstructiontypeid IS NULL) AS typeconstructiontypeid,
       count(*) FILTER (WHERE unitcnt IS NULL) AS unitcnt,
       count(*) FILTER (WHERE yardbuildingsqft17 IS NULL) AS yardbuildingsqft17,
       count(*) FILTER (WHERE yardbuildingsqft26 IS NULL) AS yardbuildingsqft26,
       count(*) FILTER (WHERE yearbuilt IS NULL) AS yearbuilt,
       count(*) FILTER (WHERE numberofstories IS NULL) AS numberofstories,
       count(*) FILTER (WHERE fireplaceflag IS NULL) AS fireplaceflag,
       count(*) FILTER (WHERE structuretaxvaluedollarcnt IS NULL) AS structuretaxvaluedollarcnt,
       count(*) FILTER (WHERE taxvaluedollarcnt IS NULL) AS taxvaluedollarcnt,
       count(*) FILTER (WHERE landtaxvaluedollarcnt IS NULL) AS landtaxvaluedollarcnt,
       count(*) FILTER (WHERE taxamount IS NULL) AS taxamount,
       count(*) FILTER (WHERE taxdelinquencyflag IS NULL) AS taxdelinquencyflag,
       count(*) FILTER (WHERE taxdelinquencyyear IS NULL) AS taxdelinquencyyear,
       count(*) FILTER (WHERE censustractandblock IS NULL) AS censustractandblock
  FROM snapshots GROUP BY snapshot_year),
long AS (UNPIVOT counts ON airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingqualitytypeid, calculatedbathnbr, decktypeid, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, finishedsquarefeet15, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, pooltypeid10, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yardbuildingsqft26, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock INTO NAME column_name VALUE nulls)
SELECT snapshot_year, column_name, CAST(nulls AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows,
       CAST(100 AS DOUBLE) * nulls / rows AS null_percent,
       CAST(row_number() OVER (PARTITION BY snapshot_year
                               ORDER BY CAST(100 AS DOUBLE) * nulls / rows DESC, column_name) AS INTEGER) AS rank
FROM long
