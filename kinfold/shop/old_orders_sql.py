"""Reference SQL for the expected output of the jobs in `old_orders`."""

from kinfold.shop.cascade_sql import SHOP_CTES, in_list_predicate

_SUMMARY_COLUMNS = "orderid, customerid, status, orderedat, total"


def _qualify_latest_sql(*recency_columns: str) -> str:
    sort_columns = (*recency_columns, "status", "total", "customerid", "orderedat")
    order_by_sql = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return (
        f"QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {order_by_sql}) = 1"
    )


def _current_orders_cte(live_condition: str) -> str:
    return f"""
WITH newest AS (SELECT {_SUMMARY_COLUMNS} FROM customer_orders WHERE {live_condition} {_qualify_latest_sql("loadedat")}),
copies AS (SELECT {_SUMMARY_COLUMNS} FROM archived_orders {_qualify_latest_sql("archivedat", "runid")}),
chosen AS (
  SELECT *, true AS is_live FROM newest
  UNION ALL SELECT *, false FROM copies ANTI JOIN newest USING (orderid))"""


def _customer_in_list_predicate(list_name: str) -> str:
    return f"(customerid IN (SELECT customerid FROM customers WHERE {in_list_predicate(list_name)})) IS TRUE"


WRITE_ARCHIVE = """
SELECT *, (SELECT coalesce(max(runid), 0) + 1 FROM archived_orders) AS runid
FROM customer_orders WHERE status = 'resolved'
UNION ALL BY NAME SELECT * EXCLUDE (archivedat) FROM archived_orders"""

MERGE_ARCHIVE = f"""{_current_orders_cte("status = 'shipped'")}
SELECT {_SUMMARY_COLUMNS}, CASE WHEN NOT is_live THEN 'kept'
  WHEN orderid IN (SELECT orderid FROM copies) THEN 'updated' ELSE 'inserted' END AS action
FROM chosen"""

PURGE_ARCHIVE = f"""{SHOP_CTES}
SELECT runid, count(*) AS n_before, count(*) FILTER (purged) AS n_purged,
  count(*) FILTER (NOT purged) AS n_left
FROM (
  SELECT runid, {_customer_in_list_predicate("erase")} AND NOT {_customer_in_list_predicate("hold")} AS purged FROM archived_orders)
GROUP BY runid"""

EXPIRE_ARCHIVED_YEARS = """
SELECT year(orderedat)::INT AS order_year, count(*) AS n_left
FROM archived_orders WHERE orderedat IS NULL OR orderedat >= '2021-01-01' GROUP BY 1"""

RESTORE_LISTED_CUSTOMERS = f"""{SHOP_CTES}
SELECT {_SUMMARY_COLUMNS}, runid,
  if(orderid IN (SELECT orderid FROM customer_orders), 'already_live', 'restored') AS action
FROM archived_orders WHERE {_customer_in_list_predicate("restore")} {_qualify_latest_sql("archivedat", "runid")}"""

ROLLBACK_UNFINISHED_RUNS = """
WITH unfinished AS (
  SELECT runid FROM run_messages EXCEPT SELECT runid FROM run_messages WHERE logmessage = 'finished'),
kept AS (SELECT orderid FROM archived_orders ANTI JOIN unfinished USING (runid))
SELECT orderid, count(*) AS n_withdrawn, max(runid) AS runid,
  CASE WHEN orderid IN (SELECT orderid FROM customer_orders) THEN 'still_live'
    WHEN orderid IN (FROM kept) THEN 'still_archived' ELSE 'restored' END AS action
FROM archived_orders SEMI JOIN unfinished USING (runid) GROUP BY orderid"""

HALF_MOVED_ORDERS = """
WITH live AS (
  SELECT orderid, NOT EXISTS (
    SELECT 1 FROM archived_orders a WHERE a.orderid = o.orderid
      AND a.customerid IS NOT DISTINCT FROM o.customerid AND a.status IS NOT DISTINCT FROM o.status
      AND a.orderedat IS NOT DISTINCT FROM o.orderedat AND a.total IS NOT DISTINCT FROM o.total
      AND a.comments IS NOT DISTINCT FROM o.comments) AS uncopied
  FROM customer_orders o),
copies AS (
  SELECT orderid, count(*) AS n_archived, max(runid) AS last_runid FROM archived_orders GROUP BY 1)
SELECT orderid, count(*) AS n_live, n_archived, last_runid, count(*) FILTER (uncopied) AS n_uncopied
FROM live JOIN copies USING (orderid) GROUP BY ALL"""

AUDIT_LOGGED_COUNTS = """
WITH logged AS (
  SELECT runid, sum(regexp_extract(logmessage, 'rows=([0-9]+)', 1)::BIGINT)::BIGINT AS n_logged
  FROM (SELECT DISTINCT * FROM run_messages)
  WHERE runid IS NOT NULL
    AND logmessage SIMILAR TO 'copied table=customer_orders rows=[0-9]{1,9} ms=[0-9]{1,9}'
  GROUP BY runid),
runs AS (
  SELECT runid, n_logged, count(orderid) AS n_stored, count(DISTINCT orderid) AS n_orders
  FROM logged FULL JOIN archived_orders USING (runid) GROUP BY ALL)
SELECT *, CASE WHEN n_logged IS NULL THEN 'unlogged' WHEN n_orders < n_logged THEN 'missing'
  WHEN n_orders > n_logged THEN 'extra' WHEN n_stored > n_orders THEN 'doubled' ELSE 'ok' END
  AS verdict
FROM runs"""

ORDER_HISTORY = f"""{_current_orders_cte("true")}
SELECT customerid, year(orderedat)::INT AS order_year, count(*) FILTER (is_live) AS n_live,
  count(*) FILTER (NOT is_live) AS n_archived, coalesce(sum(total), 0)::DECIMAL(22,2) AS total
FROM chosen WHERE customerid IS NOT NULL AND orderedat IS NOT NULL GROUP BY 1, 2"""

LIVE_ORDERS_AS_OF = """
WITH lifetimes AS (
  SELECT min(orderedat) AS placed_at, if(bool_or(is_live), NULL, max(archivedat)) AS left_at
  FROM (
    SELECT orderid, orderedat, archivedat, false AS is_live FROM archived_orders
    UNION ALL SELECT orderid, orderedat, NULL, true FROM customer_orders)
  GROUP BY orderid)
SELECT month_start::DATE AS as_of, count(placed_at) - count(*) FILTER (left_at < month_start) AS n_live,
  count(*) FILTER (left_at < month_start) AS n_archived
FROM generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(month_start)
LEFT JOIN lifetimes ON placed_at < month_start GROUP BY month_start"""
