"""Common table expressions (CTEs) shared by this package's reference queries.

They implement a naive cascade to validate the Spark jobs against: every stored row gets a row ID,
matching parent and child rows are linked, and a recursive query traverses the links.
"""

# The BIGINT columns of each business table, starting with the table's first column.
KEY_COLUMNS = {
    "customers": ("customerid", "customernumber", "parentcustomerid"),
    "customer_orders": ("orderid", "customerid"),
    "orderdetails": ("orderid", "productid"),
    "payments": ("paymentid", "customerid", "orderid"),
    "refunds": ("refundid", "orderid", "paymentid"),
    "products": ("productid",),
}


def union_all_sql(template: str, columns: dict[str, tuple[str, ...]]) -> str:
    """Render the template for every `{table}` and `{column}` and combine the results with UNION ALL."""
    return "\n  UNION ALL ".join(
        template.format(table=table, column=name)
        for table in columns
        for name in columns[table]
    )


_NUMBERED_CTES = ",\n".join(
    f"numbered_{table} AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {table})"
    for table in KEY_COLUMNS
)
_FIRST_COLUMNS = {table: names[:1] for table, names in KEY_COLUMNS.items()}
_STORED_ROWS_SQL = union_all_sql(
    "SELECT '{table}', rid, {column} FROM numbered_{table}", _FIRST_COLUMNS
)
_KEY_NAMES_SQL = union_all_sql("SELECT '{table}', '{column}'", KEY_COLUMNS)
_KEY_VALUES_SQL = union_all_sql(
    "SELECT '{table}', '{column}', rid, {column} FROM numbered_{table}", KEY_COLUMNS
)

SHOP_CTES = f"""
WITH RECURSIVE {_NUMBERED_CTES},
stored(table_name, rid, row_key) AS MATERIALIZED ({_STORED_ROWS_SQL}),
key_columns(table_name, column_name) AS ({_KEY_NAMES_SQL}),
business AS (SELECT DISTINCT table_name FROM key_columns),
cells(table_name, column_name, rid, value) AS MATERIALIZED ({_KEY_VALUES_SQL}),
declared AS (
  SELECT referenceid, lower(tablename) AS parent_table, lower(columnname) AS parent_column,
    lower(referredtablename) AS child_table, lower(referredcolumnname) AS child_column,
    topologyordernum
  FROM table_relations),
known AS (
  SELECT d.* FROM declared d
  JOIN key_columns p ON p.table_name = parent_table AND p.column_name = parent_column
  JOIN key_columns c ON c.table_name = child_table AND c.column_name = child_column),
relations AS (SELECT * FROM known WHERE parent_table <> child_table),
parent_cells AS (
  SELECT referenceid, table_name, rid, value
  FROM known JOIN cells ON table_name = parent_table AND column_name = parent_column),
child_cells AS (
  SELECT referenceid, table_name, rid, value
  FROM known JOIN cells ON table_name = child_table AND column_name = child_column),
links AS MATERIALIZED (
  SELECT referenceid, p.table_name AS parent_table, p.rid AS parent_rid,
    c.table_name AS child_table, c.rid AS child_rid
  FROM parent_cells p JOIN child_cells c USING (referenceid, value)
  WHERE p.table_name <> c.table_name),
listed AS (
  SELECT listname, TRY_CAST(trim(keyvalue, ' ') AS BIGINT) AS number FROM key_lists
  WHERE regexp_full_match(trim(keyvalue, ' '), '[0-9]{{1,18}}'))"""


def in_list_predicate(list_name: str) -> str:
    """Build a predicate that matches customer numbers in the given key list."""
    return (
        f"customernumber IN (SELECT number FROM listed WHERE listname = '{list_name}')"
    )


def seed_rows_sql(table: str, condition: str, label: str = "0") -> str:
    """Build a query that selects a table's seed rows, each with a label."""
    return f"SELECT {label}, '{table}', rid FROM numbered_{table} WHERE {condition}"


def cascade_cte(
    name: str, seed_query: str, link_filter: str = "true", without: str | None = None
) -> str:
    """Build the recursive CTE `name(label, master, table_name, rid)` of reachable rows per seed label.

    `link_filter` restricts the links to follow. `without` names a table of already removed rows to exclude.
    """

    def build_exclusion_filter(table: str, rid: str) -> str:
        removed_sql = f"SELECT 1 FROM {without} gone WHERE gone.table_name = {table} AND gone.rid = {rid}"
        return f"NOT EXISTS ({removed_sql})" if without else "true"

    return f"""
{name}(label, master, table_name, rid) AS (
  SELECT label, table_name, table_name, rid FROM ({seed_query}) s(label, table_name, rid)
  WHERE {build_exclusion_filter("s.table_name", "s.rid")}
  UNION
  SELECT label, master, child_table, child_rid
  FROM {name} JOIN links ON parent_table = table_name AND parent_rid = rid
  WHERE child_table <> master AND {link_filter} AND {build_exclusion_filter("child_table", "child_rid")})"""


def routes(name: str, master_table: str) -> str:
    """Build the CTE `name(table_name, hops, referenceid)` with the last hop of each shortest route."""
    return f"""
{name}_walks(table_name, hops, referenceid) AS (
  SELECT '{master_table}', 0, NULL::BIGINT
  UNION
  SELECT child_table, hops + 1, r.referenceid
  FROM {name}_walks JOIN relations r ON parent_table = table_name WHERE hops < {len(KEY_COLUMNS)}),
{name} AS (
  SELECT * FROM {name}_walks
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY hops, referenceid) = 1)"""


def shortest_cascade_cte(name: str, master_table: str, condition: str) -> str:
    """Build a `cascade_cte` restricted to the shortest routes, which are defined as `<name>_routes`."""
    link_filter = f"referenceid IN (SELECT referenceid FROM {name}_routes)"
    return (
        routes(f"{name}_routes", master_table)
        + ","
        + cascade_cte(name, seed_rows_sql(master_table, condition), link_filter)
    )


def key_sum_sql(condition: str = "true") -> str:
    """Build an expression that sums `row_key` (a table's first column) over rows matching `condition`."""
    return f"coalesce(sum(row_key) FILTER ({condition}), 0)::DECIMAL(38,0)"


def total(expression: str) -> str:
    """Build a BIGINT sum of `expression` that returns 0 instead of null."""
    return f"coalesce(sum({expression}), 0)::BIGINT"


# Flags whether each stored row is in the `picked` CTE; an empty table yields one row of nulls.
MARKED_CTE = """
marked AS (
  SELECT table_name, rid, row_key, CASE WHEN rid IS NOT NULL THEN master IS NOT NULL END AS hit
  FROM business LEFT JOIN stored USING (table_name) LEFT JOIN picked USING (table_name, rid))"""

ROWS_PER_KEY = """
SELECT table_name, row_key, count(*) AS n_rows
FROM stored SEMI JOIN picked USING (table_name, rid) GROUP BY ALL"""
