"""Merge results restated as DuckDB SQL over the input tables, used to test the jobs.

The run timestamp and the generated GUIDs follow the same rules as the
jobs: the timestamp is one second past the latest audit time or request,
and a GUID is the MD5 of table, timestamp and new key laid out as 8-4-4-4-12.
"""

from __future__ import annotations

from martkit.plans.reporting_sql import ratio

T = """(SELECT date_trunc('second', max(t)) + INTERVAL 1 SECOND FROM (
  SELECT max(ModifiedDate) AS t FROM sales_person UNION ALL SELECT max(ModifiedDate) FROM employee
  UNION ALL SELECT max(ModifiedDate) FROM address
  UNION ALL SELECT max(ModifiedDate) FROM business_entity_address
  UNION ALL SELECT max(ModifiedDate) FROM sales_order_header
  UNION ALL SELECT max(ModifiedDate) FROM sales_territory_history
  UNION ALL SELECT max(ModifiedDate) FROM sales_person_quota_history
  UNION ALL SELECT max(requested_at) FROM merge_requests))"""


def guid(table: str, *keys: str) -> str:
    parts = ", ".join([f"'{table}'", f"strftime({T}, '%Y-%m-%d %H:%M:%S')"]
                      + [f"CAST({k} AS VARCHAR)" for k in keys])
    h = f"md5(concat_ws('|', {parts}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


OUTCOMES = """
o AS (
  SELECT r.*, CASE
    WHEN r.from_id IS NULL OR r.to_id IS NULL THEN 'null_id'
    WHEN r.from_id = r.to_id THEN 'self_merge'
    WHEN r.from_id NOT IN (SELECT BusinessEntityID FROM sales_person)
      OR r.to_id NOT IN (SELECT BusinessEntityID FROM sales_person) THEN 'unknown_id'
    WHEN (SELECT count(*) FROM merge_requests r2 WHERE r2.from_id = r.from_id) > 1
      THEN 'repeated_source'
    WHEN r.from_id IN (SELECT to_id FROM merge_requests WHERE to_id IS NOT NULL)
      OR r.to_id IN (SELECT from_id FROM merge_requests WHERE from_id IS NOT NULL) THEN 'chain'
    WHEN EXISTS (SELECT 1 FROM business_entity_address a JOIN business_entity_address b
                 ON a.AddressID = b.AddressID AND a.BusinessEntityID <> b.BusinessEntityID
                 WHERE a.BusinessEntityID = r.from_id) THEN 'shared_address'
    ELSE 'applied' END AS outcome
  FROM merge_requests r),
ap AS (SELECT * FROM o WHERE outcome = 'applied'),
cand AS (
  SELECT ap.* FROM ap WHERE AddressTypeID IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM business_entity_address l
    WHERE l.BusinessEntityID = ap.to_id AND l.AddressTypeID = ap.AddressTypeID)),
ins AS (
  SELECT c.*, (SELECT max(AddressID) FROM address)
              + ROW_NUMBER() OVER (ORDER BY c.from_id) AS NewAddressID
  FROM cand c
  WHERE c.from_id = (SELECT min(from_id) FROM cand c2
                     WHERE c2.to_id = c.to_id AND c2.AddressTypeID = c.AddressTypeID)),
moves AS (
  SELECT ap.from_id, ap.to_id, q.QuotaDate, q.SalesQuota
  FROM sales_person_quota_history q JOIN ap ON q.BusinessEntityID = ap.from_id
  WHERE NOT EXISTS (SELECT 1 FROM sales_person_quota_history s
                    WHERE s.BusinessEntityID = ap.to_id AND s.QuotaDate = q.QuotaDate)
    AND NOT EXISTS (SELECT 1 FROM sales_person_quota_history q2 JOIN ap a2
                    ON q2.BusinessEntityID = a2.from_id
                    WHERE a2.to_id = ap.to_id AND a2.from_id < ap.from_id
                      AND q2.QuotaDate = q.QuotaDate
                      AND NOT EXISTS (SELECT 1 FROM sales_person_quota_history s2
                                      WHERE s2.BusinessEntityID = a2.to_id
                                        AND s2.QuotaDate = q2.QuotaDate)))"""

W = "WITH " + OUTCOMES.lstrip() + "\n"

MERGE_SALES_PEOPLE = W + "SELECT request_id, from_id, to_id, outcome FROM o"

MERGE_ORDERS_REKEY = W + """
SELECT h.SalesOrderID, h.OrderDate, h.CustomerID, COALESCE(ap.to_id, h.SalesPersonID) AS SalesPersonID,
       h.TerritoryID, h.OnlineOrderFlag, h.SubTotal, h.TaxAmt, h.Freight, h.TotalDue, h.rowguid,
       h.ModifiedDate
FROM sales_order_header h LEFT JOIN ap ON ap.from_id = h.SalesPersonID"""

MERGE_ADDRESS_LINKS = W + f"""
SELECT * FROM business_entity_address WHERE BusinessEntityID NOT IN (SELECT from_id FROM ap)
UNION ALL
SELECT to_id, NewAddressID, AddressTypeID,
       {guid('business_entity_address', 'to_id', 'NewAddressID', 'AddressTypeID')}, {T}
FROM ins"""

MERGE_ADDRESSES = W + f"""
SELECT * FROM address WHERE AddressID NOT IN (
  SELECT AddressID FROM business_entity_address WHERE BusinessEntityID IN (SELECT from_id FROM ap))
UNION ALL
SELECT NewAddressID, AddressLine1, AddressLine2, City, StateProvinceID, PostalCode,
       SpatialLocation, {guid('address', 'NewAddressID')}, {T}
FROM ins"""

MERGE_TERRITORY_HISTORY = W + f"""
SELECT COALESCE(ap.to_id, t.BusinessEntityID) AS BusinessEntityID, t.TerritoryID, t.StartDate,
       t.EndDate,
       CASE WHEN ap.to_id IS NULL THEN t.rowguid
            ELSE {guid('sales_territory_history', 't.BusinessEntityID', 't.TerritoryID',
                       't.StartDate')} END AS rowguid,
       CASE WHEN ap.to_id IS NULL THEN t.ModifiedDate ELSE {T} END AS ModifiedDate
FROM sales_territory_history t LEFT JOIN ap ON ap.from_id = t.BusinessEntityID"""

MERGE_QUOTA_HISTORY = W + f"""
SELECT * FROM sales_person_quota_history WHERE BusinessEntityID NOT IN (SELECT from_id FROM ap)
UNION ALL
SELECT to_id, QuotaDate, SalesQuota, {guid('sales_person_quota_history', 'to_id', 'QuotaDate')},
       {T}
FROM moves"""

MERGE_QUOTA_HISTORY_AS_WRITTEN = W + """
SELECT * FROM sales_person_quota_history WHERE BusinessEntityID NOT IN (SELECT from_id FROM ap)"""


def _amounts(quota_added: bool) -> str:
    quota = ("COALESCE(s.SalesQuota, 0) + COALESCE(a.q, 0)" if quota_added
             else "COALESCE(s.SalesQuota, 0)")
    return W + f""",
add AS (SELECT ap.to_id, sum(COALESCE(p.SalesQuota, 0)) AS q, sum(COALESCE(p.Bonus, 0)) AS b,
               sum(COALESCE(p.SalesYTD, 0)) AS y, sum(COALESCE(p.SalesLastYear, 0)) AS l
        FROM ap JOIN sales_person p ON p.BusinessEntityID = ap.from_id GROUP BY ap.to_id)
SELECT s.BusinessEntityID, s.TerritoryID,
       CAST(CASE WHEN a.to_id IS NULL THEN s.SalesQuota ELSE {quota} END AS DECIMAL(19,4))
         AS SalesQuota,
       CAST(CASE WHEN a.to_id IS NULL THEN s.Bonus ELSE COALESCE(s.Bonus, 0) + a.b END
            AS DECIMAL(19,4)) AS Bonus,
       s.CommissionPct,
       CAST(CASE WHEN a.to_id IS NULL THEN s.SalesYTD ELSE COALESCE(s.SalesYTD, 0) + a.y END
            AS DECIMAL(19,4)) AS SalesYTD,
       CAST(CASE WHEN a.to_id IS NULL THEN s.SalesLastYear
                 ELSE COALESCE(s.SalesLastYear, 0) + a.l END AS DECIMAL(19,4)) AS SalesLastYear,
       s.rowguid, s.ModifiedDate
FROM sales_person s LEFT JOIN add a ON a.to_id = s.BusinessEntityID
WHERE s.BusinessEntityID NOT IN (SELECT from_id FROM ap)"""


MERGE_SALES_PERSON_AMOUNTS = _amounts(True)
MERGE_SALES_PERSON_AMOUNTS_AS_WRITTEN = _amounts(False)

MERGE_EMPLOYEE_FLAGS = W + """
SELECT BusinessEntityID, NationalIDNumber, LoginID, JobTitle, HireDate, SalariedFlag,
       CASE WHEN BusinessEntityID IN (SELECT from_id FROM ap) THEN false ELSE CurrentFlag END
         AS CurrentFlag, rowguid, ModifiedDate
FROM employee"""

SOURCE_ADDRESS_IDS = W + """
SELECT DISTINCT ap.from_id, l.AddressID
FROM ap JOIN business_entity_address l ON l.BusinessEntityID = ap.from_id"""

SURVIVORS_MISSING_ADDRESS_TYPE = W + """
SELECT request_id, from_id, to_id, AddressTypeID,
       from_id = min(from_id) OVER (PARTITION BY to_id, AddressTypeID) AS inserts
FROM cand"""

QUOTA_DATES_TO_MOVE = W + "SELECT from_id, to_id, QuotaDate, SalesQuota FROM moves"

SOURCE_AMOUNTS = W + """
SELECT ap.from_id, ap.to_id, p.SalesQuota, p.Bonus, p.SalesYTD, p.SalesLastYear
FROM ap JOIN sales_person p ON p.BusinessEntityID = ap.from_id"""

SHARED_ADDRESS_CONFLICTS = """
SELECT r.request_id, r.from_id, l.AddressID,
       (SELECT count(DISTINCT o.BusinessEntityID) FROM business_entity_address o
        WHERE o.AddressID = l.AddressID AND o.BusinessEntityID <> r.from_id) AS other_entities
FROM merge_requests r
JOIN (SELECT DISTINCT BusinessEntityID, AddressID FROM business_entity_address) l
  ON l.BusinessEntityID = r.from_id
WHERE r.from_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM business_entity_address o
              WHERE o.AddressID = l.AddressID AND o.BusinessEntityID <> r.from_id)"""

_NEXT = {
    "sales_person": MERGE_SALES_PERSON_AMOUNTS,
    "employee": MERGE_EMPLOYEE_FLAGS,
    "address": MERGE_ADDRESSES,
    "business_entity_address": MERGE_ADDRESS_LINKS,
    "sales_order_header": MERGE_ORDERS_REKEY,
    "sales_territory_history": MERGE_TERRITORY_HISTORY,
    "sales_person_quota_history": MERGE_QUOTA_HISTORY,
}


def _next(name: str) -> str:
    return f"({_NEXT[name]})"


MERGE_DANGLING_REFERENCES = f"""
SELECT 'link_without_address' AS check_name, count(*)::BIGINT AS violations
FROM {_next('business_entity_address')} l
WHERE l.AddressID NOT IN (SELECT AddressID FROM {_next('address')} a)
UNION ALL
SELECT 'order_without_sales_person', count(*)::BIGINT FROM {_next('sales_order_header')} h
WHERE h.SalesPersonID IS NOT NULL
  AND h.SalesPersonID NOT IN (SELECT BusinessEntityID FROM {_next('sales_person')} s)
UNION ALL
SELECT 'territory_without_sales_person', count(*)::BIGINT FROM {_next('sales_territory_history')} t
WHERE t.BusinessEntityID NOT IN (SELECT BusinessEntityID FROM {_next('sales_person')} s)
UNION ALL
SELECT 'quota_without_sales_person', count(*)::BIGINT FROM {_next('sales_person_quota_history')} q
WHERE q.BusinessEntityID NOT IN (SELECT BusinessEntityID FROM {_next('sales_person')} s)
UNION ALL
SELECT 'sales_person_without_employee', count(*)::BIGINT FROM {_next('sales_person')} s
WHERE s.BusinessEntityID NOT IN (SELECT BusinessEntityID FROM {_next('employee')} e)"""

MERGE_RUN_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_before,
       (SELECT count(*) FROM {_next(name)})::BIGINT AS rows_after,
       (SELECT count(*) FROM {_next(name)} x WHERE x.ModifiedDate = {T})::BIGINT AS stamped_rows"""
    for name in _NEXT)

TERRITORY_HISTORY_COLLISIONS = f"""
SELECT BusinessEntityID, TerritoryID, StartDate, count(*)::BIGINT AS rows
FROM {_next('sales_territory_history')} t GROUP BY ALL HAVING count(*) > 1"""

SALES_TOTALS_AFTER_MERGE = f"""
SELECT SalesPersonID, count(*)::BIGINT AS orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM {_next('sales_order_header')} h WHERE SalesPersonID IS NOT NULL GROUP BY SalesPersonID"""

MERGE_IMPACT_PREVIEW = W + """
SELECT ap.request_id, ap.from_id, ap.to_id,
  (SELECT count(*) FROM sales_order_header h WHERE h.SalesPersonID = ap.from_id)::BIGINT
    AS orders_moved,
  (SELECT count(*) FROM business_entity_address l WHERE l.BusinessEntityID = ap.from_id)::BIGINT
    AS links_deleted,
  (SELECT count(DISTINCT AddressID) FROM business_entity_address l
   WHERE l.BusinessEntityID = ap.from_id)::BIGINT AS addresses_deleted,
  EXISTS (SELECT 1 FROM ins WHERE ins.request_id = ap.request_id) AS address_inserted,
  (SELECT count(*) FROM sales_territory_history t WHERE t.BusinessEntityID = ap.from_id)::BIGINT
    AS territory_rows_moved,
  (SELECT count(*) FROM moves m WHERE m.from_id = ap.from_id)::BIGINT AS quota_rows_moved,
  ((SELECT count(*) FROM sales_person_quota_history q WHERE q.BusinessEntityID = ap.from_id)
   - (SELECT count(*) FROM moves m WHERE m.from_id = ap.from_id))::BIGINT AS quota_rows_deleted
FROM ap"""

ORDERS_BY_INACTIVE_SALES_PEOPLE = """
SELECT SalesPersonID, count(*)::BIGINT AS orders, CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
FROM sales_order_header
WHERE SalesPersonID IN (SELECT BusinessEntityID FROM employee WHERE NOT CurrentFlag)
GROUP BY SalesPersonID"""

QUOTA_ATTAINMENT = """
WITH t AS (
  SELECT q.BusinessEntityID, q.QuotaDate, q.SalesQuota,
         CAST(COALESCE((SELECT sum(h.TotalDue) FROM sales_order_header h
                        WHERE h.SalesPersonID = q.BusinessEntityID
                          AND h.OrderDate >= CAST(q.QuotaDate AS TIMESTAMP)
                          AND h.OrderDate < CAST(q.QuotaDate + INTERVAL 3 MONTH AS TIMESTAMP)), 0)
              AS DECIMAL(29,4)) AS orders_total
  FROM sales_person_quota_history q)
SELECT BusinessEntityID, QuotaDate, SalesQuota, orders_total,
       """ + ratio("CAST(orders_total * 10000 AS HUGEINT)", "CAST(SalesQuota * 10000 AS HUGEINT)") + """
         AS attainment
FROM t"""

MERGE_CHAIN_RESOLUTION = """
WITH RECURSIVE e AS (
  SELECT from_id, to_id AS next_id FROM (
    SELECT from_id, to_id, ROW_NUMBER() OVER (PARTITION BY from_id
             ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM merge_requests
    WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND from_id <> to_id) x WHERE rn = 1),
walk AS (
  SELECT from_id, next_id AS cur, 1 AS hops, [from_id] AS seen FROM e
  UNION ALL
  SELECT w.from_id, e.next_id, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN e ON e.from_id = w.cur
  WHERE NOT list_contains(w.seen, w.cur)),
ends AS (
  SELECT from_id, cur, hops FROM walk
  WHERE cur NOT IN (SELECT from_id FROM e))
SELECT e.from_id, ends.cur AS final_id, CAST(ends.hops AS INTEGER) AS hops
FROM e LEFT JOIN ends ON ends.from_id = e.from_id"""
