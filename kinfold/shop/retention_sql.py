"""Reference SQL that defines the expected results of the jobs in `retention`."""

from kinfold.shop.cascade_sql import (
    ROWS_PER_KEY,
    SHOP_CTES,
    key_sum_sql,
    in_list_predicate,
    seed_rows_sql,
    cascade_cte,
)

_DORMANT_PREDICATE = """createdat < '2022-01-01' AND customerid NOT IN (
  SELECT customerid FROM active WHERE customerid IS NOT NULL)"""
_BATCH_SEEDS = """SELECT batch, 'customers', rid
  FROM numbered_customers JOIN batches USING (customerid) WHERE territory = 'lowlands'"""
_TOTALS_BY_MIN_LABEL = f"""count(*) AS n_rows, {key_sum_sql()} AS key_sum
FROM (SELECT table_name, rid, min(label) AS label FROM picked GROUP BY ALL)
JOIN stored USING (table_name, rid) GROUP BY table_name, label"""

ARCHIVE_WITH_HOLDS = f"""{SHOP_CTES},
{cascade_cte("erased", seed_rows_sql("customers", in_list_predicate("erase")))},
{cascade_cte("held", seed_rows_sql("customers", in_list_predicate("hold")))},
blocked(table_name, rid, is_blocked) AS (
  SELECT table_name, rid, true FROM erased SEMI JOIN held USING (table_name, rid)
  UNION
  SELECT e.table_name, e.rid, true FROM blocked b
  JOIN links ON child_table = b.table_name AND child_rid = b.rid
  JOIN erased e ON e.table_name = parent_table AND e.rid = parent_rid)
SELECT table_name, row_key, count(*) - count(is_blocked) AS n_archived, count(is_blocked) AS n_blocked
FROM erased JOIN stored USING (table_name, rid) LEFT JOIN blocked USING (table_name, rid)
GROUP BY table_name, row_key"""

ARCHIVE_AGED_ORDERS = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customer_orders", "orderedat < '2021-01-01'", label="year(orderedat)"))}
SELECT table_name, label::INT AS order_year, {_TOTALS_BY_MIN_LABEL}"""

ARCHIVE_DORMANT_CUSTOMERS = f"""{SHOP_CTES},
active AS (
  SELECT customerid FROM customer_orders WHERE orderedat >= '2022-01-01'
  UNION SELECT customerid FROM payments WHERE paidat >= '2022-01-01'),
{cascade_cte("picked", seed_rows_sql("customers", _DORMANT_PREDICATE))} {ROWS_PER_KEY}"""

ARCHIVE_EMPTIED_PARENTS = f"""{SHOP_CTES},
{cascade_cte("stage1", seed_rows_sql("products", "productline = 'lanterns'", label="1"))},
emptied AS (
  SELECT orderid FROM numbered_orderdetails GROUP BY orderid
  HAVING bool_and(rid IN (SELECT rid FROM stage1 WHERE table_name = 'orderdetails'))),
{cascade_cte("stage2", seed_rows_sql("customer_orders", "orderid IN (FROM emptied)", "2"), without="stage1")},
picked AS (FROM stage1 UNION ALL FROM stage2)
SELECT label AS stage, table_name, {_TOTALS_BY_MIN_LABEL}"""

ARCHIVE_IN_BATCHES = f"""{SHOP_CTES},
weights AS (
  SELECT customerid, 1 + count(orderid) AS weight
  FROM (SELECT DISTINCT customerid FROM customers WHERE territory = 'lowlands')
  LEFT JOIN customer_orders USING (customerid) GROUP BY customerid),
batches AS (
  SELECT customerid,
    1 + 4 * (sum(weight) OVER (ORDER BY customerid) - weight) // sum(weight) OVER () AS batch
  FROM weights),
{cascade_cte("picked", _BATCH_SEEDS)}
SELECT label::INT AS batch, table_name, {_TOTALS_BY_MIN_LABEL}"""

ARCHIVE_CUSTOMER_HIERARCHY = f"""{SHOP_CTES},
walks(customerid, trail) AS (
  SELECT customerid, [customerid] FROM customers WHERE customernumber = 181
  UNION
  SELECT c.customerid, list_append(trail, c.customerid)
  FROM walks w JOIN customers c ON c.parentcustomerid = w.customerid
  WHERE NOT list_contains(trail, c.customerid)),
relatives AS (SELECT customerid, (min(len(trail)) - 1)::INT AS depth FROM walks GROUP BY customerid),
{cascade_cte("picked", seed_rows_sql("customers", "customerid IN (SELECT customerid FROM relatives)"))}
SELECT customerid, depth, count(*) FILTER (table_name = 'customers') AS n_customers,
  count(*) FILTER (table_name = 'customer_orders') AS n_orders
FROM picked JOIN cells USING (table_name, rid)
JOIN relatives ON column_name = 'customerid' AND value = customerid GROUP BY customerid, depth"""

SWEEP_ORPHANS = f"""{SHOP_CTES},
orphans AS (
  SELECT DISTINCT 0 AS is_orphan, table_name, rid
  FROM child_cells SEMI JOIN relations USING (referenceid)
  ANTI JOIN parent_cells USING (referenceid, value) WHERE value IS NOT NULL),
moved(table_name, rid, hit) AS (
  SELECT table_name, rid, true FROM orphans
  UNION
  SELECT child_table, child_rid, true
  FROM moved JOIN links ON parent_table = table_name AND parent_rid = rid)
SELECT table_name, count(is_orphan) AS n_orphans, count(hit) - count(is_orphan) AS n_dependants,
  count(rid) - count(hit) AS n_retained, {key_sum_sql("hit")} AS key_sum
FROM business LEFT JOIN stored USING (table_name) LEFT JOIN moved USING (table_name, rid)
LEFT JOIN orphans USING (table_name, rid) GROUP BY table_name"""

SWEEP_LATE_CHILDREN = """
WITH gone AS (
  SELECT orderid, max(runid) AS runid
  FROM archived_orders ANTI JOIN customer_orders USING (orderid) GROUP BY orderid),
paid AS (SELECT paymentid, runid FROM payments JOIN gone USING (orderid)),
moved(table_name, row_key, runid) AS (
  SELECT 'orderdetails', orderid, runid FROM orderdetails JOIN gone USING (orderid)
  UNION ALL SELECT 'payments', * FROM paid
  UNION ALL SELECT 'refunds', refundid, greatest(
    (SELECT runid FROM gone WHERE orderid = r.orderid),
    (SELECT max(runid) FROM paid WHERE paymentid = r.paymentid)) FROM refunds r)
SELECT table_name, row_key, runid, count(*) AS n_rows FROM moved WHERE runid IS NOT NULL GROUP BY ALL"""

SCAN_TABLE = (
    "SELECT * REPLACE (list_sort(map_entries(consents)) AS consents) FROM customers"
)

EXTRACT_WITH_PARENTS = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customer_orders", "status = 'disputed'"))},
included(table_name, rid) AS (
  SELECT table_name, rid FROM picked
  UNION
  SELECT parent_table, parent_rid
  FROM included JOIN links ON child_table = table_name AND child_rid = rid)
SELECT table_name, row_key, count(master) AS n_selected, count(*) - count(master) AS n_added
FROM included JOIN stored USING (table_name, rid) LEFT JOIN picked USING (table_name, rid)
GROUP BY table_name, row_key"""

# The rows each exported document must contain; the exact document text is unspecified.
EXPORTED_ROWS = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", in_list_predicate("erase"), label="customerid"))}
SELECT label AS customerid, table_name, row_key FROM picked JOIN stored USING (table_name, rid)"""

# Expected row counts for any customer included in a sample.
ROWS_PER_CUSTOMER = """
SELECT customerid, count(*) AS n_customers,
  (SELECT count(*) FROM customer_orders WHERE customerid = c.customerid) AS n_orders,
  (SELECT count(*) FROM orderdetails JOIN (SELECT DISTINCT customerid, orderid FROM customer_orders) o
   USING (orderid) WHERE o.customerid = c.customerid) AS n_lines
FROM customers c GROUP BY customerid"""
