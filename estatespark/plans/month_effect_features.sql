-- Training rows of the month-effect recipe.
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
  LEFT JOIN (SELECT * FROM snapshots WHERE snapshot_year = 2016) a ON a.parcelid = r.parcelid),
both_sides AS (
  SELECT coalesce(hashottuborspa, 'nan') AS hashottuborspa, coalesce(propertycountylandusecode, 'nan') AS propertycountylandusecode, coalesce(propertyzoningdesc, 'nan') AS propertyzoningdesc, coalesce(fireplaceflag, 'nan') AS fireplaceflag, coalesce(taxdelinquencyflag, 'nan') AS taxdelinquencyflag FROM sales_attrs
  UNION ALL
  SELECT coalesce(hashottuborspa, 'nan') AS hashottuborspa, coalesce(propertycountylandusecode, 'nan') AS propertycountylandusecode, coalesce(propertyzoningdesc, 'nan') AS propertyzoningdesc, coalesce(fireplaceflag, 'nan') AS fireplaceflag, coalesce(taxdelinquencyflag, 'nan') AS taxdelinquencyflag FROM roster_attrs),
joint_long AS (UNPIVOT both_sides ON hashottuborspa, propertycountylandusecode, propertyzoningdesc, fireplaceflag, taxdelinquencyflag INTO NAME column_name VALUE value),
joint_book AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM joint_long)),
month_effects AS (
  SELECT CAST((year(transactiondate) - 2016) * 12 + month(transactiondate) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS sales,
         avg(logerror) - (SELECT avg(logerror) FROM clean_sales WHERE logerror IS NOT NULL) AS month_effect
  FROM clean_sales WHERE logerror IS NOT NULL GROUP BY 1)
SELECT t.parcelid, t.transactiondate,
       CAST((year(t.transactiondate) - 2016) * 12 + month(t.transactiondate) AS INTEGER) AS month,
       t.logerror,
       t.airconditioningtypeid,
       t.architecturalstyletypeid,
       t.basementsqft,
       t.bathroomcnt,
       t.bedroomcnt,
       t.buildingqualitytypeid,
       t.calculatedbathnbr,
       t.decktypeid,
       t.calculatedfinishedsquarefeet,
       t.finishedsquarefeet12,
       t.finishedsquarefeet13,
       t.finishedsquarefeet15,
       t.fips,
       t.fireplacecnt,
       t.fullbathcnt,
       t.garagecarcnt,
       t.garagetotalsqft,
       b_hashottuborspa.code AS hashottuborspa,
       t.heatingorsystemtypeid,
       t.latitude / 1e6 AS latitude,
       t.longitude / 1e6 AS longitude,
       t.lotsizesquarefeet,
       t.poolcnt,
       t.poolsizesum,
       t.pooltypeid10,
       b_propertycountylandusecode.code AS propertycountylandusecode,
       t.propertylandusetypeid,
       b_propertyzoningdesc.code AS propertyzoningdesc,
       t.rawcensustractandblock,
       t.regionidcity,
       t.regionidcounty,
       t.regionidneighborhood,
       t.regionidzip,
       t.roomcnt,
       t.storytypeid,
       t.threequarterbathnbr,
       t.typeconstructiontypeid,
       t.unitcnt,
       t.yardbuildingsqft17,
       t.yardbuildingsqft26,
       t.yearbuilt,
       t.numberofstories,
       b_fireplaceflag.code AS fireplaceflag,
       CASE WHEN t.year = 2017 THEN NULL ELSE t.structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
       CASE WHEN t.year = 2017 THEN NULL ELSE t.taxvaluedollarcnt END AS taxvaluedollarcnt,
       CASE WHEN t.year = 2017 THEN NULL ELSE t.landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
       CASE WHEN t.year = 2017 THEN NULL ELSE t.taxamount END AS taxamount,
       b_taxdelinquencyflag.code AS taxdelinquencyflag,
       t.taxdelinquencyyear,
       t.censustractandblock / 1e12 AS censustractandblock,
       coalesce(me.month_effect, 0.0) AS month_effect
FROM sales_attrs t
  LEFT JOIN joint_book b_hashottuborspa ON b_hashottuborspa.column_name = 'hashottuborspa' AND b_hashottuborspa.value = coalesce(t.hashottuborspa, 'nan')
  LEFT JOIN joint_book b_propertycountylandusecode ON b_propertycountylandusecode.column_name = 'propertycountylandusecode' AND b_propertycountylandusecode.value = coalesce(t.propertycountylandusecode, 'nan')
  LEFT JOIN joint_book b_propertyzoningdesc ON b_propertyzoningdesc.column_name = 'propertyzoningdesc' AND b_propertyzoningdesc.value = coalesce(t.propertyzoningdesc, 'nan')
  LEFT JOIN joint_book b_fireplaceflag ON b_fireplaceflag.column_name = 'fireplaceflag' AND b_fireplaceflag.value = coalesce(t.fireplaceflag, 'nan')
  LEFT JOIN joint_book b_taxdelinquencyflag ON b_taxdelinquencyflag.column_name = 'taxdelinquencyflag' AND b_taxdelinquencyflag.value = coalesce(t.taxdelinquencyflag, 'nan')
  LEFT JOIN month_effects me ON me.month = (year(t.transactiondate) - 2016) * 12 + month(t.transactiondate)
WHERE t.logerror IS NOT NULL AND abs(t.logerror) < CAST(0.4 AS DOUBLE)
