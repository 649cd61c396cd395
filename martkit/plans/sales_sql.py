"""Results of the jobs on salespeople restated as DuckDB SQL over the sales tables."""

MERGE_CANDIDATES = """
WITH RECURSIVE held AS (
  SELECT BusinessEntityID AS p, 'a' || AddressID AS v FROM business_entity_address
  UNION SELECT BusinessEntityID, 'n' || NationalIDNumber FROM employee
  UNION SELECT BusinessEntityID, 'e' || trim(translate(EmailAddress, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                       'abcdefghijklmnopqrstuvwxyz'))
        FROM email_address WHERE trim(EmailAddress) <> ''),
people AS (SELECT * FROM held WHERE v IS NOT NULL AND p IN (SELECT BusinessEntityID FROM sales_person)),
links AS (SELECT DISTINCT a.p, b.p AS q FROM people a JOIN people b USING (v)),
reached AS (SELECT p, q FROM links UNION SELECT r.p, l.q FROM reached r JOIN links l ON r.q = l.p)
SELECT p AS BusinessEntityID, min(q) AS group_id, count(*)::BIGINT AS group_size
FROM reached GROUP BY p HAVING count(*) > 1"""

TERRITORY_CREDIT = """
WITH h AS (SELECT BusinessEntityID, TerritoryID, StartDate::DATE AS s, EndDate::DATE AS e
           FROM sales_territory_history),
held AS (SELECT DISTINCT o.SalesOrderID, o.TotalDue, h.BusinessEntityID, h.TerritoryID
         FROM sales_order_header o JOIN h ON h.TerritoryID = o.TerritoryID
          AND o.OrderDate::DATE BETWEEN h.s AND coalesce(h.e, DATE '9999-12-31')),
shares AS (SELECT *, (TotalDue * 10000)::HUGEINT * 10000000000 // count(*) OVER (PARTITION BY SalesOrderID) AS part
           FROM held)
SELECT BusinessEntityID, TerritoryID, count(SalesOrderID)::BIGINT AS orders,
       coalesce(sum(part), 0) / 1e14 AS credit
FROM (SELECT DISTINCT BusinessEntityID, TerritoryID FROM h) LEFT JOIN shares USING (BusinessEntityID, TerritoryID)
GROUP BY ALL"""
