"""Reference SQL for the expected output of the jobs in `streams` once all input is processed."""

from kinfold.shop.cascade_sql import key_sum_sql, total
from kinfold.shop.links_sql import SHORTEST_PATH_TREE_CTES
from kinfold.shop.requests_sql import CASCADE_REQUESTS

_NUMBER_PATTERN = "[0-9]{1,9}"


def _regexp_extract_sql(pattern: str) -> str:
    return f"nullif(regexp_extract(logmessage, '^{pattern}$', 1), '')"


# A row matched by both archive and delete requests is archived only if an archive request arrives before it is deleted.
SERVED_REQUEST_BOUNDS = f"""{CASCADE_REQUESTS}
SELECT table_name, count(n_archive) AS n_removed, count(rid) - count(n_archive) AS n_retained,
  {key_sum_sql("n_archive IS NULL")} AS retained_key_sum,
  count(*) FILTER (n_delete = 0) AS least_archived, count(*) FILTER (n_archive > 0) AS most_archived
FROM business LEFT JOIN stored USING (table_name) LEFT JOIN claims USING (table_name, rid)
GROUP BY table_name"""

STREAM_ROUTE_DETAILS = """
SELECT CASE WHEN orderid IS NULL OR orderid IN (SELECT orderid FROM customer_orders) THEN 'live'
  WHEN orderid IN (SELECT orderid FROM archived_orders) THEN 'archive'
  ELSE 'quarantine' END AS destination, *
FROM orderdetails"""

STREAM_ORPHAN_WATCH = """
SELECT orderid, count(*) AS n_lines, min(loadedat) AS first_loadedat FROM orderdetails d
WHERE orderid IS NOT NULL AND loadedat IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM customer_orders o WHERE o.orderid = d.orderid
    AND o.loadedat BETWEEN d.loadedat - INTERVAL 24 HOUR AND d.loadedat + INTERVAL 24 HOUR)
GROUP BY orderid"""

STREAM_ARCHIVE_INVENTORY = """
SELECT customerid, count(*) AS n_copies, count(DISTINCT orderid) AS n_orders,
  count(DISTINCT runid) AS n_runs,
  min(archivedat) AS first_archivedat, max(archivedat) AS last_archivedat
FROM archived_orders WHERE customerid IS NOT NULL GROUP BY customerid"""

STREAM_RUN_STATUS = f"""
WITH messages AS (
  SELECT DISTINCT *, {_regexp_extract_sql("started master=([a-z_]+)")} AS master,
    {_regexp_extract_sql(f"copied table=[a-z_]+ rows=({_NUMBER_PATTERN}) ms={_NUMBER_PATTERN}")}::BIGINT AS copied,
    {_regexp_extract_sql(f"removed table=[a-z_]+ rows=({_NUMBER_PATTERN})")}::BIGINT AS removed
  FROM run_messages WHERE runid IS NOT NULL)
SELECT runid, count(*) AS n_messages, min(loggedat) AS first_at, max(loggedat) AS last_at,
  min(master) AS master_table, {total("copied")} AS rows_copied, {total("removed")} AS rows_removed,
  CASE WHEN bool_or(logmessage = 'finished') THEN 'finished'
    WHEN bool_or(regexp_matches(logmessage, '^failed code={_NUMBER_PATTERN} ')) THEN 'failed'
    ELSE 'open' END AS state
FROM messages GROUP BY runid"""

STREAM_PATH_WARNINGS = f"""
SELECT date_trunc('week', loggedat)::DATE AS week_start,
  {_regexp_extract_sql("no path from=([a-z_]+) to=[a-z_]+")} AS master_table,
  {_regexp_extract_sql("no path from=[a-z_]+ to=([a-z_]+)")} AS table_name,
  count(DISTINCT logid) AS n_warnings
FROM run_messages WHERE loggedat IS NOT NULL AND master_table IS NOT NULL GROUP BY ALL"""

STREAM_SHORTEST_PATHS = f"{SHORTEST_PATH_TREE_CTES} SELECT node, dist FROM best"
