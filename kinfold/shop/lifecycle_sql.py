"""Reference SQL for the expected output of the jobs in `lifecycle`."""

from kinfold.shop.cascade_sql import (
    SHOP_CTES,
    key_sum_sql,
    in_list_predicate,
    routes,
    seed_rows_sql,
    cascade_cte,
    shortest_cascade_cte,
)

_CANCELLED_SEEDS = seed_rows_sql("customer_orders", "status = 'cancelled'")

# The shop CTEs with archived orders unioned into the orders, plus an `old` CTE that identifies them.
_SHOP_CTES_WITH_ARCHIVED_ORDERS = (
    SHOP_CTES.replace(
        "* FROM customer_orders)",
        "* FROM (FROM customer_orders UNION ALL BY NAME FROM archived_orders))",
    )
    + """,
old AS (SELECT 'customer_orders' AS table_name, rid FROM numbered_customer_orders WHERE runid IS NOT NULL)"""
)

ARCHIVE_WITH_PREFIX = f"""{SHOP_CTES},
{shortest_cascade_cte("run1", "customers", "customernumber = 181")}, {routes("run2_routes", "customer_orders")},
{cascade_cte("run2", _CANCELLED_SEEDS, "referenceid IN (SELECT referenceid FROM run2_routes)", without="run1")},
moved AS (SELECT 'archive_' AS prefix, * FROM run1 UNION ALL SELECT '', * FROM run2),
stages AS (
  SELECT 'archived' AS stage, prefix, table_name, row_key FROM stored LEFT JOIN moved USING (table_name, rid)
  UNION ALL
  SELECT 'restored', nullif(prefix, 'archive_'), table_name, row_key
  FROM stored LEFT JOIN moved USING (table_name, rid))
SELECT stage, if(prefix IS NULL, 'live', 'archive') AS place, concat(prefix, table_name) AS stored_name,
  count(*) AS n_rows, {key_sum_sql()} AS key_sum
FROM stages GROUP BY 1, 2, 3"""

_CIRCULAR_LINKS = "\n  UNION ALL ".join(
    f"SELECT '{parent}', p.rid, '{child}', c.rid "
    f"FROM numbered_{parent} p JOIN numbered_{child} c USING ({join_keys})"
    for parent, child, join_keys in (
        ("customers", "customer_orders", "customerid"),
        ("customer_orders", "orderdetails", "orderid"),
        ("customer_orders", "payments", "orderid"),
        ("orderdetails", "refunds", "orderid, linenumber"),
        ("payments", "refunds", "paymentid"),
        ("refunds", "customer_orders", "orderid"),
    )
)

ARCHIVE_CIRCULAR_CATALOGUE = f"""{SHOP_CTES},
circular(parent_table, parent_rid, child_table, child_rid) AS MATERIALIZED ({_CIRCULAR_LINKS}),
picked(table_name, rid) AS (
  SELECT 'customers', rid FROM numbered_customers WHERE segment = 'retail'
  UNION
  SELECT child_table, child_rid FROM picked JOIN circular ON parent_table = table_name AND parent_rid = rid)
SELECT table_name, row_key, count(*) AS n_rows FROM stored JOIN picked USING (table_name, rid) GROUP BY ALL"""

RESTORE_CASCADE = f"""{SHOP_CTES},
{cascade_cte("run1", _CANCELLED_SEEDS)}, {cascade_cte("run2", seed_rows_sql("customers", "territory = 'coast'"), without="run1")},
{cascade_cte("picked", seed_rows_sql("customers", "segment = 'wholesale'"))},
included(table_name, rid, returns) AS (
  SELECT table_name, rid, true FROM picked
  UNION
  SELECT parent_table, parent_rid, true FROM included JOIN links ON child_table = table_name AND child_rid = rid)
SELECT run_id, table_name, row_key, count(returns) AS n_restored, count(*) - count(returns) AS n_still_archived
FROM (SELECT 1 AS run_id, * FROM run1 UNION ALL SELECT 2, * FROM run2)
JOIN stored USING (table_name, rid) LEFT JOIN included USING (table_name, rid) GROUP BY 1, 2, 3"""

COMPACT_ARCHIVE = """
WITH largest AS (SELECT runid FROM archived_orders GROUP BY runid ORDER BY count(*) DESC, runid LIMIT 1)
SELECT if(is_restored, 'live', 'archive') AS place, if(is_restored, NULL, runid) AS runid, orderid,
  customerid, status, orderedat, total, comments, if(is_restored, NULL, archivedat) AS archivedat
FROM (SELECT *, runid IN (FROM largest) AS is_restored FROM archived_orders)"""

FINISH_ERASURE = f"""{_SHOP_CTES_WITH_ARCHIVED_ORDERS},
{cascade_cte("moved", _CANCELLED_SEEDS, without="old")}, {cascade_cte("picked", seed_rows_sql("customers", in_list_predicate("erase")))},
archived AS (SELECT *, 'archive' AS place FROM (FROM old UNION ALL SELECT table_name, rid FROM moved)),
placed AS (
  SELECT coalesce(place, 'live') AS place, table_name, row_key, master IS NOT NULL AS hit
  FROM stored LEFT JOIN archived USING (table_name, rid) LEFT JOIN picked USING (table_name, rid))
SELECT place, table_name, count(*) FILTER (hit) AS n_erased, count(*) FILTER (NOT hit) AS n_left,
  {key_sum_sql("NOT hit")} AS left_key_sum
FROM (SELECT unnest(['live', 'archive']) AS place, table_name FROM business)
LEFT JOIN placed USING (place, table_name) GROUP BY place, table_name"""

AUDIT_STORED_COPIES = f"""{_SHOP_CTES_WITH_ARCHIVED_ORDERS},
{cascade_cte("deleted", seed_rows_sql("customers", in_list_predicate("erase")), without="old")},
{cascade_cte("picked", seed_rows_sql("customers", in_list_predicate("erase"), label="customerid"))},
earlier AS (SELECT table_name, rid FROM stored ANTI JOIN old USING (table_name, rid)),
copies AS (
  SELECT 'archive' AS copy_name, * FROM old
  UNION ALL SELECT 'superseded', * FROM earlier
  UNION ALL SELECT 'live', * FROM earlier ANTI JOIN deleted USING (table_name, rid))
SELECT label AS customerid, copy_name, table_name, count(*) AS n_rows
FROM picked JOIN copies USING (table_name, rid) GROUP BY ALL"""
