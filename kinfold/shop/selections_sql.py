"""Reference SQL that defines the expected results of the jobs in `selections`."""

from kinfold.shop.cascade_sql import (
    MARKED_CTE,
    SHOP_CTES,
    in_list_predicate,
    routes,
    seed_rows_sql,
    cascade_cte,
    shortest_cascade_cte,
)

_CUSTOMER_SUMMARY_SQL = (
    "customerid, customernumber, customername, segment, territory FROM customers"
)

LOAD_RELATIONS = f"""{SHOP_CTES}
SELECT referenceid AS relation_id,
  parent_table, CASE WHEN parent_column IS NOT NULL THEN [parent_column] END AS parent_columns,
  child_table, CASE WHEN child_column IS NOT NULL THEN [child_column] END AS child_columns,
  topologyordernum AS declared_order,
  CASE WHEN parent_table || parent_column || child_table || child_column IS NULL THEN 'incomplete'
    WHEN referenceid NOT IN (SELECT referenceid FROM known) THEN 'unknown'
    WHEN parent_table = child_table THEN 'self'
    WHEN referenceid > min(referenceid) OVER (
      PARTITION BY parent_table, parent_column, child_table, child_column) THEN 'repeat'
    ELSE 'ok' END AS status
FROM declared"""

SEED_EQUALS = f"""
SELECT 'number' AS seed, {_CUSTOMER_SUMMARY_SQL} WHERE customernumber = 181
UNION ALL SELECT 'quote', {_CUSTOMER_SUMMARY_SQL} WHERE territory = 'heron''s bay'
UNION ALL SELECT 'accent', {_CUSTOMER_SUMMARY_SQL} WHERE territory = chr(246) || 'st vorn'
UNION ALL SELECT 'sql', {_CUSTOMER_SUMMARY_SQL} WHERE segment = 'x'' OR ''a''=''a'"""

SEED_IN = (
    f"{SHOP_CTES} SELECT {_CUSTOMER_SUMMARY_SQL} WHERE {in_list_predicate('erase')}"
)

RELATED_ROWS = """
SELECT * FROM customer_orders WHERE orderid IN (
  SELECT orderid FROM orderdetails JOIN products USING (productid) WHERE productline = 'lanterns')"""

PATH_JOIN = """
SELECT d.* FROM customers c
JOIN customer_orders o ON o.customerid = c.customerid
JOIN orderdetails d ON d.orderid = o.orderid
WHERE c.segment = 'trade'"""

RETAINED_ROWS = """
SELECT * FROM orderdetails d WHERE NOT EXISTS (
  SELECT 1 FROM products p WHERE p.productid = d.productid AND productline = 'lanterns')"""

RELATED_ROWS_COMPOSITE = """
SELECT * FROM refunds r WHERE EXISTS (
  SELECT 1 FROM orderdetails d JOIN products USING (productid)
  WHERE productline = 'globes' AND d.orderid = r.orderid AND d.linenumber = r.linenumber)"""

RELATED_ROWS_MULTIPATH = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "segment = 'trade'"))},
{shortest_cascade_cte("direct", "customers", "segment = 'trade'")}
SELECT * EXCLUDE (rid), rid IN (SELECT rid FROM direct WHERE table_name = 'refunds') AS by_shortest
FROM numbered_refunds WHERE rid IN (SELECT rid FROM picked WHERE table_name = 'refunds')"""

IMPACT_REPORT = f"""{SHOP_CTES},
{routes("reached", "customers")},
{cascade_cte("picked", seed_rows_sql("customers", in_list_predicate("erase")))}, {MARKED_CTE}
SELECT table_name, table_name IN (SELECT table_name FROM reached) AS reachable,
  count(rid) AS n_total, count(*) FILTER (hit) AS n_selected, count(*) FILTER (NOT hit) AS n_retained
FROM marked GROUP BY table_name"""

RUN_LOG_CTES = f"""{SHOP_CTES},
{shortest_cascade_cte("vouchers", "payments", "paymethod = 'voucher'")},
{shortest_cascade_cte("lanterns", "products", "productline = 'lanterns'")},
named(table_name) AS (SELECT parent_table FROM declared UNION SELECT child_table FROM declared),
entries AS (
  SELECT 1 AS run_id, 'payments' AS source, table_name, hops, count(rid) AS n_selected
  FROM named FULL JOIN vouchers_routes USING (table_name) LEFT JOIN vouchers USING (table_name)
  GROUP BY ALL
  UNION ALL
  SELECT 2, 'products', table_name, hops, count(rid)
  FROM named FULL JOIN lanterns_routes USING (table_name) LEFT JOIN lanterns USING (table_name)
  GROUP BY ALL)
SELECT run_id, table_name, if(hops IS NULL, 'warning', 'info') AS severity, n_selected,
  if(hops IS NULL, 'no path from ' || source || ' to ', 'selected ' || n_selected || ' rows of ')
    || table_name AS message
FROM entries WHERE table_name IS NOT NULL"""

EXPLAIN_SELECTION = f"""{SHOP_CTES},
chains(table_name, rid, origin, hops, referenceid) USING KEY (table_name, rid, origin) AS (
  SELECT 'customers', rid, customerid, 0, NULL::BIGINT
  FROM numbered_customers WHERE territory = 'highlands'
  UNION ALL
  SELECT child_table, child_rid, c.origin, min(c.hops) + 1, min(l.referenceid)
  FROM chains c JOIN links l ON parent_table = c.table_name AND parent_rid = c.rid
  ANTI JOIN recurring.chains seen
    ON seen.table_name = child_table AND seen.rid = child_rid AND seen.origin = c.origin
  WHERE child_table <> 'customers' GROUP BY child_table, child_rid, c.origin)
SELECT table_name, row_key, count(DISTINCT origin) AS n_seeds, min(hops) AS hops,
  first(origin ORDER BY hops, origin) AS seed_customerid,
  first(referenceid ORDER BY hops, origin, referenceid) AS referenceid
FROM chains JOIN stored USING (table_name, rid) GROUP BY ALL"""

CUSTOMER_FOOTPRINTS = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "true", label="customerid"))}
SELECT label AS customerid,
  count(*) FILTER (table_name = 'customers') AS n_customers,
  count(*) FILTER (table_name = 'customer_orders') AS n_orders,
  count(*) FILTER (table_name = 'orderdetails') AS n_lines,
  count(*) FILTER (table_name = 'payments') AS n_payments,
  count(*) FILTER (table_name = 'refunds') AS n_refunds
FROM picked GROUP BY label"""
