-- Columns of the profiled table with exactly one distinct non-null value.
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
  FROM clean_sales s LEFT JOIN snapshots a ON a.parcelid = s.parcelid AND a.snapshot_year = s.year),
prof AS (
  SELECT parcelid, logerror,
         CAST(year(transactiondate) AS INTEGER) AS transaction_year,
         CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS transaction_month,
         CAST(day(transactiondate) AS INTEGER) AS transaction_day,
         CAST((year(transactiondate) - 2016) * 4 + quarter(transactiondate) AS INTEGER) AS transaction_quarter,
         recorded_at, year,
       airconditioningtypeid,
       architecturalstyletypeid,
       basementsqft,
       bathroomcnt,
       bedroomcnt,
       buildingqualitytypeid,
       calculatedbathnbr,
       decktypeid,
       calculatedfinishedsquarefeet,
       finishedsquarefeet12,
       finishedsquarefeet13,
       finishedsquarefeet15,
       fips,
       fireplacecnt,
       fullbathcnt,
       garagecarcnt,
       garagetotalsqft,
       hashottuborspa,
       heatingorsystemtypeid,
       latitude,
       longitude,
       lotsizesquarefeet,
       poolcnt,
       poolsizesum,
       pooltypeid10,
       propertycountylandusecode,
       propertylandusetypeid,
       propertyzoningdesc,
       rawcensustractandblock,
       regionidcity,
       regionidcounty,
       regionidneighborhood,
       regionidzip,
       roomcnt,
       storytypeid,
       threequarterbathnbr,
       typeconstructiontypeid,
       unitcnt,
       yardbuildingsqft17,
       yardbuildingsqft26,
       yearbuilt,
       numberofstories,
       fireplaceflag,
       structuretaxvaluedollarcnt,
       CASE WHEN year = 2017 THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
       landtaxvaluedollarcnt,
       CASE WHEN year = 2017 THEN NULL ELSE taxamount END AS taxamount,
       CASE WHEN year = 2017 THEN NULL ELSE taxdelinquencyflag END AS taxdelinquencyflag,
       CASE WHEN year = 2017 THEN NULL ELSE taxdelinquencyyear END AS taxdelinquencyyear,
       censustractandblock
  FROM sales_attrs),
col_stats AS (
  SELECT 'parcelid' AS column_name, 0 AS pos, count(*) AS rows, count(parcelid) AS nonnull, count(DISTINCT parcelid) AS nd, CAST(min(parcelid) AS VARCHAR) AS lo_text, min(parcelid) = max(parcelid) AS single FROM prof
  UNION ALL
  SELECT 'logerror' AS column_name, 1 AS pos, count(*) AS rows, count(logerror) AS nonnull, count(DISTINCT logerror) AS nd, CAST(min(logerror) AS VARCHAR) AS lo_text, min(logerror) = max(logerror) AS single FROM prof
  UNION ALL
  SELECT 'transaction_year' AS column_name, 2 AS pos, count(*) AS rows, count(transaction_year) AS nonnull, count(DISTINCT transaction_year) AS nd, CAST(min(transaction_year) AS VARCHAR) AS lo_text, min(transaction_year) = max(transaction_year) AS single FROM prof
  UNION ALL
  SELECT 'transaction_month' AS column_name, 3 AS pos, count(*) AS rows, count(transaction_month) AS nonnull, count(DISTINCT transaction_month) AS nd, CAST(min(transaction_month) AS VARCHAR) AS lo_text, min(transaction_month) = max(transaction_month) AS single FROM prof
  UNION ALL
  SELECT 'transaction_day' AS column_name, 4 AS pos, count(*) AS rows, count(transaction_day) AS nonnull, count(DISTINCT transaction_day) AS nd, CAST(min(transaction_day) AS VARCHAR) AS lo_text, min(transaction_day) = max(transaction_day) AS single FROM prof
  UNION ALL
  SELECT 'transaction_quarter' AS column_name, 5 AS pos, count(*) AS rows, count(transaction_quarter) AS nonnull, count(DISTINCT transaction_quarter) AS nd, CAST(min(transaction_quarter) AS VARCHAR) AS lo_text, min(transaction_quarter) = max(transaction_quarter) AS single FROM prof
  UNION ALL
  SELECT 'recorded_at' AS column_name, 6 AS pos, count(*) AS rows, count(recorded_at) AS nonnull, count(DISTINCT recorded_at) AS nd, CAST(min(recorded_at) AS VARCHAR) AS lo_text, min(recorded_at) = max(recorded_at) AS single FROM prof
  UNION ALL
  SELECT 'year' AS column_name, 7 AS pos, count(*) AS rows, count(year) AS nonnull, count(DISTINCT year) AS nd, CAST(min(year) AS VARCHAR) AS lo_text, min(year) = max(year) AS single FROM prof
  UNION ALL
  SELECT 'airconditioningtypeid' AS column_name, 8 AS pos, count(*) AS rows, count(airconditioningtypeid) AS nonnull, count(DISTINCT airconditioningtypeid) AS nd, CAST(min(airconditioningtypeid) AS VARCHAR) AS lo_text, min(airconditioningtypeid) = max(airconditioningtypeid) AS single FROM prof
  UNION ALL
  SELECT 'architecturalstyletypeid' AS column_name, 9 AS pos, count(*) AS rows, count(architecturalstyletypeid) AS nonnull, count(DISTINCT architecturalstyletypeid) AS nd, CAST(min(architecturalstyletypeid) AS VARCHAR) AS lo_text, min(architecturalstyletypeid) = max(architecturalstyletypeid) AS single FROM prof
  UNION ALL
  SELECT 'basementsqft' AS column_name, 10 AS pos, count(*) AS rows, count(basementsqft) AS nonnull, count(DISTINCT basementsqft) AS nd, CAST(min(basementsqft) AS VARCHAR) AS lo_text, min(basementsqft) = max(basementsqft) AS single FROM prof
  UNION ALL
  SELECT 'bathroomcnt' AS column_name, 11 AS pos, count(*) AS rows, count(bathroomcnt) AS nonnull, count(DISTINCT bathroomcnt) AS nd, CAST(min(bathroomcnt) AS VARCHAR) AS lo_text, min(bathroomcnt) = max(bathroomcnt) AS single FROM prof
  UNION ALL
  SELECT 'bedroomcnt' AS column_name, 12 AS pos, count(*) AS rows, count(bedroomcnt) AS nonnull, count(DISTINCT bedroomcnt) AS nd, CAST(min(bedroomcnt) AS VARCHAR) AS lo_text, min(bedroomcnt) = max(bedroomcnt) AS single FROM prof
  UNION ALL
  SELECT 'buildingqualitytypeid' AS column_name, 13 AS pos, count(*) AS rows, count(buildingqualitytypeid) AS nonnull, count(DISTINCT buildingqualitytypeid) AS nd, CAST(min(buildingqualitytypeid) AS VARCHAR) AS lo_text, min(buildingqualitytypeid) = max(buildingqualitytypeid) AS single FROM prof
  UNION ALL
  SELECT 'calculatedbathnbr' AS column_name, 14 AS pos, count(*) AS rows, count(calculatedbathnbr) AS nonnull, count(DISTINCT calculatedbathnbr) AS nd, CAST(min(calculatedbathnbr) AS VARCHAR) AS lo_text, min(calculatedbathnbr) = max(calculatedbathnbr) AS single FROM prof
  UNION ALL
  SELECT 'decktypeid' AS column_name, 15 AS pos, count(*) AS rows, count(decktypeid) AS nonnull, count(DISTINCT decktypeid) AS nd, CAST(min(decktypeid) AS VARCHAR) AS lo_text, min(decktypeid) = max(decktypeid) AS single FROM prof
  UNION ALL
  SELECT 'calculatedfinishedsquarefeet' AS column_name, 16 AS pos, count(*) AS rows, count(calculatedfinishedsquarefeet) AS nonnull, count(DISTINCT calculatedfinishedsquarefeet) AS nd, CAST(min(calculatedfinishedsquarefeet) AS VARCHAR) AS lo_text, min(calculatedfinishedsquarefeet) = max(calculatedfinishedsquarefeet) AS single FROM prof
  UNION ALL
  SELECT 'finishedsquarefeet12' AS column_name, 17 AS pos, count(*) AS rows, count(finishedsquarefeet12) AS nonnull, count(DISTINCT finishedsquarefeet12) AS nd, CAST(min(finishedsquarefeet12) AS VARCHAR) AS lo_text, min(finishedsquarefeet12) = max(finishedsquarefeet12) AS single FROM prof
  UNION ALL
  SELECT 'finishedsquarefeet13' AS column_name, 18 AS pos, count(*) AS rows, count(finishedsquarefeet13) AS nonnull, count(DISTINCT finishedsquarefeet13) AS nd, CAST(min(finishedsquarefeet13) AS VARCHAR) AS lo_text, min(finishedsquarefeet13) = max(finishedsquarefeet13) AS single FROM prof
  UNION ALL
  SELECT 'finishedsquarefeet15' AS column_name, 19 AS pos, count(*) AS rows, count(finishedsquarefeet15) AS nonnull, count(DISTINCT finishedsquarefeet15) AS nd, CAST(min(finishedsquarefeet15) AS VARCHAR) AS lo_text, min(finishedsquarefeet15) = max(finishedsquarefeet15) AS single FROM prof
  UNION ALL
  SELECT 'fips' AS column_name, 20 AS pos, count(*) AS rows, count(fips) AS nonnull, count(DISTINCT fips) AS nd, CAST(min(fips) AS VARCHAR) AS lo_text, min(fips) = max(fips) AS single FROM prof
  UNION ALL
  SELECT 'fireplacecnt' AS column_name, 21 AS pos, count(*) AS rows, count(fireplacecnt) AS nonnull, count(DISTINCT fireplacecnt) AS nd, CAST(min(fireplacecnt) AS VARCHAR) AS lo_text, min(fireplacecnt) = max(fireplacecnt) AS single FROM prof
  UNION ALL
  SELECT 'fullbathcnt' AS column_name, 22 AS pos, count(*) AS rows, count(fullbathcnt) AS nonnull, count(DISTINCT fullbathcnt) AS nd, CAST(min(fullbathcnt) AS VARCHAR) AS lo_text, min(fullbathcnt) = max(fullbathcnt) AS single FROM prof
  UNION ALL
  SELECT 'garagecarcnt' AS column_name, 23 AS pos, count(*) AS rows, count(garagecarcnt) AS nonnull, count(DISTINCT garagecarcnt) AS nd, CAST(min(garagecarcnt) AS VARCHAR) AS lo_text, min(garagecarcnt) = max(garagecarcnt) AS single FROM prof
  UNION ALL
  SELECT 'garagetotalsqft' AS column_name, 24 AS pos, count(*) AS rows, count(garagetotalsqft) AS nonnull, count(DISTINCT garagetotalsqft) AS nd, CAST(min(garagetotalsqft) AS VARCHAR) AS lo_text, min(garagetotalsqft) = max(garagetotalsqft) AS single FROM prof
  UNION ALL
  SELECT 'hashottuborspa' AS column_name, 25 AS pos, count(*) AS rows, count(hashottuborspa) AS nonnull, count(DISTINCT hashottuborspa) AS nd, CAST(min(hashottuborspa) AS VARCHAR) AS lo_text, min(hashottuborspa) = max(hashottuborspa) AS single FROM prof
  UNION ALL
  SELECT 'heatingorsystemtypeid' AS column_name, 26 AS pos, count(*) AS rows, count(heatingorsystemtypeid) AS nonnull, count(DISTINCT heatingorsystemtypeid) AS nd, CAST(min(heatingorsystemtypeid) AS VARCHAR) AS lo_text, min(heatingorsystemtypeid) = max(heatingorsystemtypeid) AS single FROM prof
  UNION ALL
  SELECT 'latitude' AS column_name, 27 AS pos, count(*) AS rows, count(latitude) AS nonnull, count(DISTINCT latitude) AS nd, CAST(min(latitude) AS VARCHAR) AS lo_text, min(latitude) = max(latitude) AS single FROM prof
  UNION ALL
  SELECT 'longitude' AS column_name, 28 AS pos, count(*) AS rows, count(longitude) AS nonnull, count(DISTINCT longitude) AS nd, CAST(min(longitude) AS VARCHAR) AS lo_text, min(longitude) = max(longitude) AS single FROM prof
  UNION ALL
  SELECT 'lotsizesquarefeet' AS column_name, 29 AS pos, count(*) AS rows, count(lotsizesquarefeet) AS nonnull, count(DISTINCT lotsizesquarefeet) AS nd, CAST(min(lotsizesquarefeet) AS VARCHAR) AS lo_text, min(lotsizesquarefeet) = max(lotsizesquarefeet) AS single FROM prof
  UNION ALL
  SELECT 'poolcnt' AS column_name, 30 AS pos, count(*) AS rows, count(poolcnt) AS nonnull, count(DISTINCT poolcnt) AS nd, CAST(min(poolcnt) AS VARCHAR) AS lo_text, min(poolcnt) = max(poolcnt) AS single FROM prof
  UNION ALL
  SELECT 'poolsizesum' AS column_name, 31 AS pos, count(*) AS rows, count(poolsizesum) AS nonnull, count(DISTINCT poolsizesum) AS nd, CAST(min(poolsizesum) AS VARCHAR) AS lo_text, min(poolsizesum) = max(poolsizesum) AS single FROM prof
  UNION ALL
  SELECT 'pooltypeid10' AS column_name, 32 AS pos, count(*) AS rows, count(pooltypeid10) AS nonnull, count(DISTINCT pooltypeid10) AS nd, CAST(min(pooltypeid10) AS VARCHAR) AS lo_text, min(pooltypeid10) = max(pooltypeid10) AS single FROM prof
  UNION ALL
  SELECT 'propertycountylandusecode' AS column_name, 33 AS pos, count(*) AS rows, count(propertycountylandusecode) AS nonnull, count(DISTINCT propertycountylandusecode) AS nd, CAST(min(propertycountylandusecode) AS VARCHAR) AS lo_text, min(propertycountylandusecode) = max(propertycountylandusecode) AS single FROM prof
  UNION ALL
  SELECT 'propertylandusetypeid' AS column_name, 34 AS pos, count(*) AS rows, count(propertylandusetypeid) AS nonnull, count(DISTINCT propertylandusetypeid) AS nd, CAST(min(propertylandusetypeid) AS VARCHAR) AS lo_text, min(propertylandusetypeid) = max(propertylandusetypeid) AS single FROM prof
  UNION ALL
  SELECT 'propertyzoningdesc' AS column_name, 35 AS pos, count(*) AS rows, count(propertyzoningdesc) AS nonnull, count(DISTINCT propertyzoningdesc) AS nd, CAST(min(propertyzoningdesc) AS VARCHAR) AS lo_text, min(propertyzoningdesc) = max(propertyzoningdesc) AS single FROM prof
  UNION ALL
  SELECT 'rawcensustractandblock' AS column_name, 36 AS pos, count(*) AS rows, count(rawcensustractandblock) AS nonnull, count(DISTINCT rawcensustractandblock) AS nd, CAST(min(rawcensustractandblock) AS VARCHAR) AS lo_text, min(rawcensustractandblock) = max(rawcensustractandblock) AS single FROM prof
  UNION ALL
  SELECT 'regionidcity' AS column_name, 37 AS pos, count(*) AS rows, count(regionidcity) AS nonnull, count(DISTINCT regionidcity) AS nd, CAST(min(regionidcity) AS VARCHAR) AS lo_text, min(regionidcity) = max(regionidcity) AS single FROM prof
  UNION ALL
  SELECT 'regionidcounty' AS column_name, 38 AS pos, count(*) AS rows, count(regionidcounty) AS nonnull, count(DISTINCT regionidcounty) AS nd, CAST(min(regionidcounty) AS VARCHAR) AS lo_text, min(regionidcounty) = max(regionidcounty) AS single FROM prof
  UNION ALL
  SELECT 'regionidneighborhood' AS column_name, 39 AS pos, count(*) AS rows, count(regionidneighborhood) AS nonnull, count(DISTINCT regionidneighborhood) AS nd, CAST(min(regionidneighborhood) AS VARCHAR) AS lo_text, min(regionidneighborhood) = max(regionidneighborhood) AS single FROM prof
  UNION ALL
  SELECT 'regionidzip' AS column_name, 40 AS pos, count(*) AS rows, count(regionidzip) AS nonnull, count(DISTINCT regionidzip) AS nd, CAST(min(regionidzip) AS VARCHAR) AS lo_text, min(regionidzip) = max(regionidzip) AS single FROM prof
  UNION ALL
  SELECT 'roomcnt' AS column_name, 41 AS pos, count(*) AS rows, count(roomcnt) AS nonnull, count(DISTINCT roomcnt) AS nd, CAST(min(roomcnt) AS VARCHAR) AS lo_text, min(roomcnt) = max(roomcnt) AS single FROM prof
  UNION ALL
  SELECT 'storytypeid' AS column_name, 42 AS pos, count(*) AS rows, count(storytypeid) AS nonnull, count(DISTINCT storytypeid) AS nd, CAST(min(storytypeid) AS VARCHAR) AS lo_text, min(storytypeid) = max(storytypeid) AS single FROM prof
  UNION ALL
  SELECT 'threequarterbathnbr' AS column_name, 43 AS pos, count(*) AS rows, count(threequarterbathnbr) AS nonnull, count(DISTINCT threequarterbathnbr) AS nd, CAST(min(threequarterbathnbr) AS VARCHAR) AS lo_text, min(threequarterbathnbr) = max(threequarterbathnbr) AS single FROM prof
  UNION ALL
  SELECT 'typeconstructiontypeid' AS column_name, 44 AS pos, count(*) AS rows, count(typeconstructiontypeid) AS nonnull, count(DISTINCT typeconstructiontypeid) AS nd, CAST(min(typeconstructiontypeid) AS VARCHAR) AS lo_text, min(typeconstructiontypeid) = max(typeconstructiontypeid) AS single FROM prof
  UNION ALL
  SELECT 'unitcnt' AS column_name, 45 AS pos, count(*) AS rows, count(unitcnt) AS nonnull, count(DISTINCT unitcnt) AS nd, CAST(min(unitcnt) AS VARCHAR) AS lo_text, min(unitcnt) = max(unitcnt) AS single FROM prof
  UNION ALL
  SELECT 'yardbuildingsqft17' AS column_name, 46 AS pos, count(*) AS rows, count(yardbuildingsqft17) AS nonnull, count(DISTINCT yardbuildingsqft17) AS nd, CAST(min(yardbuildingsqft17) AS VARCHAR) AS lo_text, min(yardbuildingsqft17) = max(yardbuildingsqft17) AS single FROM prof
  UNION ALL
  SELECT 'yardbuildingsqft26' AS column_name, 47 AS pos, count(*) AS rows, count(yardbuildingsqft26) AS nonnull, count(DISTINCT yardbuildingsqft26) AS nd, CAST(min(yardbuildingsqft26) AS VARCHAR) AS lo_text, min(yardbuildingsqft26) = max(yardbuildingsqft26) AS single FROM prof
  UNION ALL
  SELECT 'yearbuilt' AS column_name, 48 AS pos, count(*) AS rows, count(yearbuilt) AS nonnull, count(DISTINCT yearbuilt) AS nd, CAST(min(yearbuilt) AS VARCHAR) AS lo_text, min(yearbuilt) = max(yearbuilt) AS single FROM prof
  UNION ALL
  SELECT 'numberofstories' AS column_name, 49 AS pos, count(*) AS rows, count(numberofstories) AS nonnull, count(DISTINCT numberofstories) AS nd, CAST(min(numberofstories) AS VARCHAR) AS lo_text, min(numberofstories) = max(numberofstories) AS single FROM prof
  UNION ALL
  SELECT 'fireplaceflag' AS column_name, 50 AS pos, count(*) AS rows, count(fireplaceflag) AS nonnull, count(DISTINCT fireplaceflag) AS nd, CAST(min(fireplaceflag) AS VARCHAR) AS lo_text, min(fireplaceflag) = max(fireplaceflag) AS single FROM prof
  UNION ALL
  SELECT 'structuretaxvaluedollarcnt' AS column_name, 51 AS pos, count(*) AS rows, count(structuretaxvaluedollarcnt) AS nonnull, count(DISTINCT structuretaxvaluedollarcnt) AS nd, CAST(min(structuretaxvaluedollarcnt) AS VARCHAR) AS lo_text, min(structuretaxvaluedollarcnt) = max(structuretaxvaluedollarcnt) AS single FROM prof
  UNION ALL
  SELECT 'taxvaluedollarcnt' AS column_name, 52 AS pos, count(*) AS rows, count(taxvaluedollarcnt) AS nonnull, count(DISTINCT taxvaluedollarcnt) AS nd, CAST(min(taxvaluedollarcnt) AS VARCHAR) AS lo_text, min(taxvaluedollarcnt) = max(taxvaluedollarcnt) AS single FROM prof
  UNION ALL
  SELECT 'landtaxvaluedollarcnt' AS column_name, 53 AS pos, count(*) AS rows, count(landtaxvaluedollarcnt) AS nonnull, count(DISTINCT landtaxvaluedollarcnt) AS nd, CAST(min(landtaxvaluedollarcnt) AS VARCHAR) AS lo_text, min(landtaxvaluedollarcnt) = max(landtaxvaluedollarcnt) AS single FROM prof
  UNION ALL
  SELECT 'taxamount' AS column_name, 54 AS pos, count(*) AS rows, count(taxamount) AS nonnull, count(DISTINCT taxamount) AS nd, CAST(min(taxamount) AS VARCHAR) AS lo_text, min(taxamount) = max(taxamount) AS single FROM prof
  UNION ALL
  SELECT 'taxdelinquencyflag' AS column_name, 55 AS pos, count(*) AS rows, count(taxdelinquencyflag) AS nonnull, count(DISTINCT taxdelinquencyflag) AS nd, CAST(min(taxdelinquencyflag) AS VARCHAR) AS lo_text, min(taxdelinquencyflag) = max(taxdelinquencyflag) AS single FROM prof
  UNION ALL
  SELECT 'taxdelinquencyyear' AS column_name, 56 AS pos, count(*) AS rows, count(taxdelinquencyyear) AS nonnull, count(DISTINCT taxdelinquencyyear) AS nd, CAST(min(taxdelinquencyyear) AS VARCHAR) AS lo_text, min(taxdelinquencyyear) = max(taxdelinquencyyear) AS single FROM prof
  UNION ALL
  SELECT 'censustractandblock' AS column_name, 57 AS pos, count(*) AS rows, count(censustractandblock) AS nonnull, count(DISTINCT censustractandblock) AS nd, CAST(min(censustractandblock) AS VARCHAR) AS lo_text, min(censustractandblock) = max(censustractandblock) AS single FROM prof)
SELECT column_name, lo_text AS value FROM col_stats WHERE nd = 1
