"""Reference SQL for the expected output of the jobs in `requests`."""

from kinfold.shop.cascade_sql import SHOP_CTES, key_sum_sql, cascade_cte, union_all_sql

# The STRING columns of the business tables.
_TEXT_COLUMNS = {
    "customers": ("customername", "email", "segment", "territory"),
    "customer_orders": ("status", "channel", "comments"),
    "orderdetails": ("remark",),
    "payments": ("paymethod",),
    "refunds": ("reason",),
    "products": ("productcode", "productname", "productline", "description"),
}
_TEXT_NAMES_SQL = union_all_sql("SELECT '{table}', '{column}', false", _TEXT_COLUMNS)
_TEXT_VALUES_SQL = union_all_sql(
    "SELECT '{table}', '{column}', {column}, rid FROM numbered_{table}", _TEXT_COLUMNS
)


def _typed_requests_cte(table_path: str, column_path: str, value_path: str) -> str:
    """Build the CTEs `typed` (distinct requests with parsed seeds) and `seed_cells` (values to join on)."""
    return f"""{SHOP_CTES},
seed_columns(master_table, key_column, is_number) AS (
  SELECT *, true FROM key_columns UNION ALL {_TEXT_NAMES_SQL}),
seed_cells(master_table, key_column, key_value, rid) AS (
  SELECT table_name, column_name, value::VARCHAR, rid FROM cells UNION ALL {_TEXT_VALUES_SQL}),
documents AS MATERIALIZED (
  SELECT DISTINCT requestid, entrypoint,
    coalesce(greatest(length(srcjson), length(archjson)), 0) > 32000 AS too_long,
    CASE WHEN json_valid(srcjson) AND srcjson SIMILAR TO '(?s)\\s*[{{].*' THEN srcjson END AS src,
    CASE WHEN json_valid(archjson) AND archjson SIMILAR TO '(?s)\\s*[{{].*' THEN archjson END AS arch
  FROM move_requests),
fields AS (
  SELECT *, nullif(lower(src ->> '{table_path}'), '') AS master_table,
    nullif(lower(src ->> '{column_path}'), '') AS key_column,
    nullif(src ->> '{value_path}', '') AS given, json_type(src, '{value_path}') AS given_type,
    nullif(arch ->> '$.schema', '') AS archive_schema
  FROM documents),
typed AS MATERIALIZED (
  SELECT *, CASE WHEN given_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') OR is_number IS NULL THEN NULL
    WHEN is_number THEN
      if(given SIMILAR TO '[0-9]{{1,18}}', TRY_CAST(given AS BIGINT)::VARCHAR, NULL)
    WHEN given LIKE '''%''' THEN replace(given[2:-2], '''''', '''')
    ELSE given END AS key_value
  FROM fields LEFT JOIN seed_columns USING (master_table, key_column))"""


_SEED_ROWS_SQL = """SELECT requestid, master_table, rid
  FROM accepted JOIN seed_cells USING (master_table, key_column, key_value)"""

CASCADE_REQUESTS = f"""{_typed_requests_cte("$.mastertable", "$.masterkeycolumn", "$.masterkeyval")},
judged AS (
  SELECT *, coalesce(nullif(src ->> '$.operation', ''), 'archive') AS operation,
    CASE WHEN entrypoint IS DISTINCT FROM 'schema' THEN 'bad_entrypoint'
      WHEN too_long THEN 'too_long'
      WHEN src IS NULL OR arch IS NULL THEN 'bad_json'
      WHEN operation NOT IN ('archive', 'delete') THEN 'bad_operation'
      WHEN master_table || key_column || given || archive_schema IS NULL THEN 'missing_field'
      WHEN greatest(length(master_table), length(key_column)) > 100 THEN 'long_name'
      WHEN master_table NOT IN (FROM business) THEN 'unknown_table'
      WHEN is_number IS NULL THEN 'unknown_column'
      WHEN key_value IS NULL THEN 'bad_value'
      ELSE 'valid' END AS status
  FROM typed WHERE entrypoint IS DISTINCT FROM 'table'),
accepted AS MATERIALIZED (
  SELECT requestid, operation, master_table, key_column, key_value, archive_schema
  FROM judged WHERE status = 'valid'),
{cascade_cte("picked", _SEED_ROWS_SQL)},
claims AS (
  SELECT table_name, rid, count(*) FILTER (operation = 'archive') AS n_archive,
    count(*) FILTER (operation = 'delete') AS n_delete,
    arg_min(archive_schema, requestid) FILTER (operation = 'archive') AS first_schema
  FROM picked JOIN accepted ON requestid = label GROUP BY table_name, rid)"""

VALIDATE_REQUESTS = f"""{CASCADE_REQUESTS}
SELECT * FROM (SELECT requestid, status FROM judged) LEFT JOIN accepted USING (requestid)"""

ARCHIVE_REQUESTS = f"""{CASCADE_REQUESTS},
reached(label, table_name) AS (
  SELECT requestid, master_table FROM accepted
  UNION SELECT label, child_table FROM reached JOIN relations ON parent_table = table_name)
SELECT requestid, table_name, operation, count(rid) AS n_rows, 'valid' AS status
FROM accepted JOIN reached ON label = requestid LEFT JOIN picked USING (label, table_name)
GROUP BY requestid, table_name, operation
UNION ALL
SELECT requestid, 'none', NULL, NULL, 'invalid'
FROM judged WHERE entrypoint = 'schema' AND status <> 'valid'"""

REQUEST_OVERLAP = f"""{CASCADE_REQUESTS}
SELECT requestid, operation, count(rid) AS n_rows,
  count(*) FILTER (n_archive + n_delete = 1) AS n_exclusive,
  count(*) FILTER (if(operation = 'archive', n_delete, n_archive) > 0) AS n_contested
FROM accepted LEFT JOIN picked ON label = requestid LEFT JOIN claims USING (table_name, rid)
GROUP BY requestid, operation"""

APPLY_REQUESTS = f"""{CASCADE_REQUESTS}
SELECT table_name,
  CASE WHEN n_archive > 0 THEN 'archived' WHEN n_delete > 0 THEN 'deleted' ELSE 'retained' END
    AS outcome,
  coalesce(first_schema, '') AS archive_schema, count(*) AS n_rows, {key_sum_sql()} AS key_sum
FROM stored LEFT JOIN claims USING (table_name, rid) GROUP BY 1, 2, 3"""

_TABLE_SEED_JSON_PATHS = (
    f"$.masterkeydetails.{name}" for name in ("keytable", "keycolumn", "keyvalue")
)

TABLE_REQUESTS = f"""{_typed_requests_cte(*_TABLE_SEED_JSON_PATHS)},
asked AS (
  SELECT *, lower(src ->> '$.archtabledetails.tablename') AS target_table,
    nullif(arch ->> '$.tablename', '') AS archive_table,
    string_split(lower(coalesce(src ->> '$.tablerelationpath', '')), ' and ') AS pieces
  FROM typed WHERE entrypoint = 'table'),
steps AS (
  SELECT parent_table, child_table, min(referenceid) AS referenceid,
    parent_table || '.' || parent_column || '=' || child_table || '.' || child_column AS term
  FROM relations GROUP BY ALL),
chains(master_table, target_table, stops, terms, route) AS (
  SELECT table_name, table_name, [table_name], []::VARCHAR[], []::BIGINT[] FROM business
  UNION ALL
  SELECT master_table, child_table, stops || [child_table], terms || [term], route || [referenceid]
  FROM chains JOIN steps ON parent_table = target_table WHERE NOT list_contains(stops, child_table)),
accepted AS MATERIALIZED (
  SELECT requestid, master_table, key_column, key_value, target_table, route,
    archive_schema || '.' || archive_table AS archive_name
  FROM asked JOIN chains USING (master_table, target_table)
  WHERE NOT too_long AND key_value || archive_schema IS NOT NULL AND length(archive_table) <= 100
    AND pieces[1] = '' AND list_sort(pieces[2:]) = list_sort(terms)),
walk(requestid, remaining, table_name, rid) AS (
  SELECT requestid, route, master_table, rid
  FROM accepted JOIN seed_cells USING (master_table, key_column, key_value)
  UNION
  SELECT requestid, remaining[2:], child_table, child_rid
  FROM walk JOIN links ON referenceid = remaining[1] AND parent_rid = rid)"""

ARCHIVE_TABLE_REQUESTS = f"""{TABLE_REQUESTS},
arrived AS (
  SELECT requestid, requestid = min(requestid) OVER (PARTITION BY table_name, rid) AS wins
  FROM walk WHERE len(remaining) = 0)
SELECT requestid, 'valid' AS status, target_table, archive_name, len(route)::INT AS hops,
  count(wins) AS n_selected, count(*) FILTER (wins) AS n_moved
FROM accepted LEFT JOIN arrived USING (requestid) GROUP BY ALL
UNION ALL
SELECT requestid, 'invalid', NULL, NULL, NULL, NULL, NULL
FROM asked ANTI JOIN accepted USING (requestid)"""
