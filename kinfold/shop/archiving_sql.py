"""Reference queries that define the expected results of the jobs in `archiving`."""

from kinfold.shop.cascade_sql import (
    MARKED_CTE,
    ROWS_PER_KEY,
    SHOP_CTES,
    key_sum_sql,
    seed_rows_sql,
    cascade_cte,
    shortest_cascade_cte,
)

_CANCELLED_SEEDS = seed_rows_sql("customer_orders", "status = 'cancelled'")
_ARCHIVED_RETAINED_TOTALS = f"""count(*) FILTER (hit) AS n_archived, count(*) FILTER (NOT hit) AS n_retained,
  {key_sum_sql("hit")} AS archived_key_sum"""

ARCHIVE_SCHEMA = f"""{SHOP_CTES},
{shortest_cascade_cte("picked", "customers", "customernumber = 181")}, {MARKED_CTE}
SELECT table_name, hops, count(rid) AS n_before, {_ARCHIVED_RETAINED_TOTALS}
FROM marked LEFT JOIN picked_routes USING (table_name) GROUP BY table_name, hops"""

ARCHIVE_SCHEMA_ALL_ROUTES = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "territory = 'islands'"))} {ROWS_PER_KEY}"""

ARCHIVE_BETWEEN_SCHEMAS = f"""{SHOP_CTES},
{shortest_cascade_cte("picked", "customer_orders", "status = 'cancelled'")}, {MARKED_CTE}
SELECT table_name, if(hops IS NULL, 'no_path', 'archived') AS status, {_ARCHIVED_RETAINED_TOTALS}
FROM marked LEFT JOIN picked_routes USING (table_name) GROUP BY table_name, hops"""

ARCHIVE_TABLE = """
SELECT * FROM orderdetails WHERE orderid IN (
  SELECT orderid FROM customer_orders JOIN customers USING (customerid) WHERE segment = 'trial')"""

CASCADE_DELETE = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "segment = 'wholesale'"))}, {MARKED_CTE}
SELECT table_name, count(rid) AS n_before, count(*) FILTER (hit) AS n_deleted,
  count(*) FILTER (NOT hit) AS n_retained, {key_sum_sql("NOT hit")} AS retained_key_sum
FROM marked GROUP BY table_name"""

ARCHIVE_RESUME = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "territory = 'coast'"))}, {MARKED_CTE}
SELECT table_name, row_key, count(*) FILTER (hit) AS n_archived,
  count(*) FILTER (NOT hit) AS n_retained
FROM marked GROUP BY table_name, row_key HAVING n_archived > 0"""

ARCHIVE_TABLE_ROLLBACK = """
WITH disputed AS (SELECT orderid FROM customer_orders WHERE status = 'disputed'),
counts(table_name, n_rows, n_moved) AS (
  SELECT 'refunds', count(*), count(*) FILTER (orderid IN (FROM disputed)) FROM refunds
  UNION ALL
  SELECT 'orderdetails', count(*), count(*) FILTER (orderid IN (FROM disputed)) FROM orderdetails),
stages AS (
  SELECT 'after_failure' AS stage, *, if(table_name = 'refunds', n_moved, 0) AS n_archived FROM counts
  UNION ALL SELECT 'after_retry', *, n_moved FROM counts)
SELECT stage, table_name, n_rows - n_archived AS n_live, n_archived FROM stages"""

ARCHIVE_SUCCESSIVE_RUNS = f"""{SHOP_CTES},
{cascade_cte("run1", seed_rows_sql("payments", "paymethod = 'voucher'"))},
{cascade_cte("run2", _CANCELLED_SEEDS, without="run1")},
after2 AS (SELECT 1 AS run_id, * FROM run1 UNION ALL SELECT 2, * FROM run2),
{cascade_cte("run3", seed_rows_sql("customers", "territory = 'highlands'"), without="after2")},
after3 AS (FROM after2 UNION ALL SELECT 3, * FROM run3),
{cascade_cte("run4", _CANCELLED_SEEDS, without="after3")},
after4 AS (FROM after3 UNION ALL SELECT 4, * FROM run4)
SELECT run_id, table_name, row_key, count(*) AS n_rows
FROM after4 JOIN stored USING (table_name, rid) GROUP BY ALL"""

RESTORE_RUN = f"""{SHOP_CTES},
{cascade_cte("undone", seed_rows_sql("customers", "segment = 'trial'"))},
{cascade_cte("picked", _CANCELLED_SEEDS, without="undone")}, {MARKED_CTE}
SELECT table_name, count(master) AS n_restored, count(*) FILTER (NOT hit) AS n_live,
  count(*) FILTER (hit) AS n_archived, {key_sum_sql("NOT hit")} AS live_key_sum
FROM marked LEFT JOIN undone USING (table_name, rid) GROUP BY table_name"""

ARCHIVE_SMALL_CUSTOMER = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "customernumber = 207"))}, {MARKED_CTE},
remaining AS (SELECT table_name, count(*) FILTER (NOT hit) AS n FROM marked GROUP BY table_name)
SELECT table_name, row_key, count(*) AS n_archived, n AS n_table_retained
FROM marked JOIN remaining USING (table_name) WHERE hit GROUP BY ALL"""

ARCHIVE_NATION = f"""
WITH n AS (SELECT n_nationkey AS row_key, n_nationkey = 3 AS hit FROM nation),
c AS (SELECT c_custkey AS row_key, c_nationkey IN (SELECT row_key FROM n WHERE hit) AS hit FROM customer),
s AS (SELECT s_suppkey AS row_key, s_nationkey IN (SELECT row_key FROM n WHERE hit) AS hit FROM supplier),
o AS (SELECT o_orderkey AS row_key, o_custkey IN (SELECT row_key FROM c WHERE hit) AS hit FROM orders),
e AS (SELECT event_id, user_id IN (SELECT row_key FROM c WHERE hit) FROM events),
l AS (
  SELECT l_orderkey, l_orderkey IN (SELECT row_key FROM o WHERE hit)
    OR l_suppkey IN (SELECT row_key FROM s WHERE hit)
  FROM lineitem),
stacked(table_name, row_key, maybe) AS (
  SELECT 'nation', * FROM n UNION ALL SELECT 'customer', * FROM c
  UNION ALL SELECT 'supplier', * FROM s UNION ALL SELECT 'orders', * FROM o
  UNION ALL SELECT 'events', * FROM e UNION ALL SELECT 'lineitem', * FROM l)
SELECT table_name, {_ARCHIVED_RETAINED_TOTALS}
FROM (SELECT *, maybe IS TRUE AS hit FROM stacked) GROUP BY table_name"""

WRITE_RETAINED = (
    "SELECT * FROM customer_orders WHERE channel IS DISTINCT FROM 'counter'"
)
