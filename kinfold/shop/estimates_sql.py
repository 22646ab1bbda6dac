"""Ground-truth SQL for the values that the jobs in `estimates` approximate or predict."""

from kinfold.shop.audits_sql import RELATION_KEY_COUNTS_CTE
from kinfold.shop.cascade_sql import MARKED_CTE, SHOP_CTES, seed_rows_sql, cascade_cte

RETAIL_IMPACT = f"""{SHOP_CTES},
{cascade_cte("picked", seed_rows_sql("customers", "segment = 'retail'"))}, {MARKED_CTE}
SELECT table_name, count(rid) AS n_total, count(*) FILTER (hit) AS n_selected
FROM marked GROUP BY table_name"""

RELATION_KEYS = f"""{RELATION_KEY_COUNTS_CTE}
SELECT referenceid, parent_table, child_table, count(value) FILTER (parents > 0) AS n_parent_keys,
  count(value) FILTER (children > 0) AS n_child_keys,
  count(value) FILTER (parents > 0 AND children > 0) AS n_shared_keys
FROM relations LEFT JOIN families USING (referenceid) GROUP BY ALL"""

SORTED_FANOUTS = f"""{RELATION_KEY_COUNTS_CTE}
SELECT referenceid, list(children ORDER BY children) AS fanouts
FROM families WHERE parents > 0 GROUP BY referenceid"""

CHILDREN_PER_KEY = f"""{RELATION_KEY_COUNTS_CTE}
SELECT referenceid, value, children, sum(children) OVER (PARTITION BY referenceid) AS n_rows
FROM families WHERE value IS NOT NULL AND children > 0"""

LINES_PER_ORDER = """
SELECT orderid, count(*) AS n_lines, orderid IN (SELECT orderid FROM archived_orders) AS is_archived
FROM orderdetails WHERE orderid IS NOT NULL GROUP BY orderid"""

COPY_DURATIONS = """
SELECT DISTINCT logid, regexp_extract(logmessage, 'table=([a-z_]+)', 1) AS table_name,
  regexp_extract(logmessage, 'rows=([0-9]+)', 1)::BIGINT AS n_rows,
  regexp_extract(logmessage, 'ms=([0-9]+)', 1)::BIGINT AS ms, loggedat < '2024-01-01' AS is_past
FROM run_messages
WHERE loggedat IS NOT NULL
  AND logmessage SIMILAR TO 'copied table=[a-z_]+ rows=[0-9]{1,9} ms=[0-9]{1,9}'"""

CUSTOMER_DORMANCY = """
WITH placed AS (
  SELECT orderid, customerid, orderedat FROM customer_orders
  UNION SELECT orderid, customerid, orderedat FROM archived_orders)
SELECT customerid, count(*) FILTER (orderedat < '2024-01-01') AS n_orders,
  max(orderedat) FILTER (orderedat < '2024-01-01') AS last_orderedat,
  count(*) FILTER (year(orderedat) = 2024) = 0 AS dormant
FROM placed WHERE customerid IS NOT NULL GROUP BY customerid HAVING n_orders > 0"""
