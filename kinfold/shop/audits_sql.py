"""Reference queries that define the expected results of the jobs in `audits`."""

from kinfold.shop.cascade_sql import (
    SHOP_CTES,
    in_list_predicate,
    seed_rows_sql,
    cascade_cte,
    shortest_cascade_cte,
    union_all_sql,
    total,
)

_ORPHAN_SELECT = "SELECT referenceid, value AS missing_value, table_name AS child_table, count(*) AS n_rows"
_ARCHIVED_VALUES = union_all_sql(
    "SELECT '{table}.{column}', {column} FROM {table}",
    {"archived_orders": ("orderid", "customerid", "runid")},
)

RELATION_KEY_COUNTS_CTE = f"""{SHOP_CTES},
families AS (
  SELECT referenceid, value, count(*) FILTER (is_parent) AS parents,
    count(*) FILTER (NOT is_parent) AS children
  FROM (
    SELECT *, true AS is_parent FROM parent_cells WHERE value IS NOT NULL
    UNION ALL SELECT *, false FROM child_cells)
  SEMI JOIN relations USING (referenceid) GROUP BY referenceid, value)"""

ORPHAN_ROWS = f"""{SHOP_CTES}
{_ORPHAN_SELECT} FROM child_cells ANTI JOIN parent_cells USING (referenceid, value)
WHERE value IS NOT NULL GROUP BY ALL"""

STRANDED_ROWS = f"""{SHOP_CTES},
{shortest_cascade_cte("picked", "customers", "segment = 'retail'")},
remaining AS (SELECT * FROM parent_cells ANTI JOIN picked USING (table_name, rid))
{_ORPHAN_SELECT} FROM child_cells SEMI JOIN relations USING (referenceid)
ANTI JOIN picked USING (table_name, rid)
SEMI JOIN parent_cells USING (referenceid, value)
ANTI JOIN remaining USING (referenceid, value) GROUP BY ALL"""

RELATION_PROFILE = f"""{RELATION_KEY_COUNTS_CTE}
SELECT referenceid, count(*) FILTER (parents > 0) AS n_parent_keys,
  count(*) FILTER (parents > 1) AS n_repeated_keys,
  count(*) FILTER (children = 0) AS n_childless_keys,
  {total("children")} AS n_child_rows,
  {total("if(value IS NULL, children, 0)")} AS n_null_children,
  {total("if(value IS NOT NULL AND parents = 0, children, 0)")} AS n_orphans,
  max(if(parents > 0, children, 0)) AS max_children,
  {total("parents * children")} AS n_pairs
FROM relations LEFT JOIN families USING (referenceid) GROUP BY referenceid"""

TOPOLOGY_ORDER_AUDIT = f"""{SHOP_CTES},
ranks AS (
  SELECT table_name, coalesce(max(topologyordernum), 0) AS rank
  FROM business LEFT JOIN relations ON child_table = table_name GROUP BY table_name)
SELECT referenceid, p.rank AS parent_rank, c.rank AS child_rank, c.rank > p.rank AS safe,
  (SELECT count(DISTINCT child_rid) FROM links l
   WHERE l.referenceid = r.referenceid AND c.rank <= p.rank) AS n_at_risk
FROM relations r
JOIN ranks p ON p.table_name = parent_table JOIN ranks c ON c.table_name = child_table"""

DISCOVER_RELATIONS = f"""{SHOP_CTES},
held AS (
  SELECT DISTINCT * FROM (
    SELECT table_name || '.' || column_name AS name, value FROM cells UNION ALL {_ARCHIVED_VALUES})
  WHERE value IS NOT NULL),
sizes AS (SELECT name, count(*) AS n_values FROM held GROUP BY name),
pairs AS (
  SELECT p.name AS parent, c.name AS child, n_values, count(*) AS n_found
  FROM held c JOIN sizes USING (name) JOIN held p ON p.value = c.value AND p.name <> c.name
  WHERE p.name IN ('customers.customerid', 'customer_orders.orderid', 'payments.paymentid',
    'refunds.refundid', 'products.productid')
  GROUP BY ALL)
SELECT *, EXISTS (
  SELECT 1 FROM declared WHERE parent_table || '.' || parent_column = parent
    AND child_table || '.' || child_column = child) AS declared
FROM pairs WHERE n_found * 10 >= n_values * 9"""

REFUNDS_WITHOUT_LINE = """
SELECT * FROM refunds ANTI JOIN orderdetails USING (orderid, linenumber)
WHERE orderid IS NOT NULL AND linenumber IS NOT NULL"""

ERASURE_LEFTOVERS = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", in_list_predicate("erase")))},
remaining(name, value) AS (
  SELECT table_name || '.' || column_name, value FROM cells ANTI JOIN picked USING (table_name, rid)
  UNION ALL {_ARCHIVED_VALUES})
SELECT split_part(name, '.', 1) AS table_name, split_part(name, '.', 2) AS column_name,
  count(DISTINCT value) AS n_values, count(*) AS n_rows
FROM remaining WHERE value IN (SELECT customerid FROM customers WHERE {in_list_predicate("erase")})
GROUP BY name"""
