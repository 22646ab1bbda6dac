"""Reference SQL for the expected output of the jobs in `links`."""

_GRAPH_CTES = """
WITH RECURSIVE edges AS (SELECT fromnode AS src, tonode AS dst, costs::BIGINT AS cost FROM row_links),
priced AS (SELECT * FROM edges WHERE cost >= 1),
arcs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""

_TRANSITIVE_CLOSURE_CTE = """
closure(src, dst) AS (
  SELECT src, dst FROM edges UNION SELECT c.src, e.dst FROM closure c JOIN edges e ON e.src = c.dst)"""


def _shortest_distances_cte(origins_sql: str) -> str:
    """Build the `best` CTE with the shortest distance from each origin to each reachable node."""
    return f"""
best(origin, node, dist) USING KEY (origin, node) AS (
  SELECT node, node, 0::BIGINT FROM ({origins_sql})
  UNION ALL
  SELECT b.origin, e.dst, min(b.dist + e.cost)
  FROM best b JOIN priced e ON e.src = b.node
  LEFT JOIN recurring.best known ON known.origin = b.origin AND known.node = e.dst
  WHERE known.dist IS NULL OR b.dist + e.cost < known.dist GROUP BY b.origin, e.dst)"""


SHORTEST_PATH_TREE_CTES = f"""{_GRAPH_CTES}, {_shortest_distances_cte("SELECT 'org:1' AS node")},
tree AS (
  SELECT b.node, b.dist, min(a.src) AS pred FROM best b
  LEFT JOIN (SELECT src, dst, dist + cost AS dist FROM priced JOIN best ON node = src) a
    ON a.dst = b.node AND a.dist = b.dist
  GROUP BY b.node, b.dist)"""

GRAPH_LEVELS = f"""{_GRAPH_CTES},
below(src, dst) AS (FROM arcs UNION SELECT b.src, a.dst FROM below b JOIN arcs a ON a.src = b.dst),
unranked AS (SELECT dst FROM below WHERE src IN (SELECT src FROM below WHERE src = dst)),
acyclic AS (SELECT * FROM arcs ANTI JOIN unranked USING (dst)),
depths(node, level) AS (
  SELECT node, 0 FROM nodes WHERE node NOT IN (SELECT dst FROM arcs)
  UNION SELECT dst, level + 1 FROM depths JOIN acyclic ON src = node)
SELECT node, max(level) AS level FROM nodes LEFT JOIN depths USING (node) GROUP BY node"""

SHORTEST_PATHS = f"{SHORTEST_PATH_TREE_CTES} SELECT * FROM tree"

TRACE_PATHS = f"""{SHORTEST_PATH_TREE_CTES},
trails(target, stops) AS (
  SELECT 'org:1', ['org:1']
  UNION ALL SELECT node, stops || [node] FROM trails JOIN tree ON pred = target),
hops AS (
  SELECT *, unnest(range(1, len(stops))) AS hop
  FROM trails WHERE target NOT IN (SELECT src FROM priced))
SELECT target, hop::INT AS hop, pred AS src, node AS dst, dist, array_to_string(stops, '>') AS route
FROM hops JOIN tree ON node = stops[hop + 1]"""

UNREACHABLE_NODES = (
    f"{SHORTEST_PATH_TREE_CTES} SELECT node FROM nodes ANTI JOIN best USING (node)"
)

NEAREST_ROOT = f"""{_GRAPH_CTES},
{_shortest_distances_cte("FROM nodes WHERE node NOT IN (SELECT dst FROM priced WHERE src <> dst)")}
SELECT node, first(origin ORDER BY dist, origin) AS root, min(dist) AS dist
FROM nodes LEFT JOIN best USING (node) GROUP BY node"""

EXCLUSIVE_DEPENDANTS = f"""{_GRAPH_CTES},
inside(node, hops) USING KEY (node) AS (
  SELECT 'org:1', 0
  UNION ALL
  SELECT DISTINCT dst, hops + 1 FROM inside JOIN arcs ON src = node
  WHERE dst NOT IN (SELECT node FROM recurring.inside)),
held(node) AS (
  SELECT node FROM nodes ANTI JOIN inside USING (node)
  UNION SELECT dst FROM held JOIN arcs ON src = node WHERE dst <> 'org:1')
SELECT node, hops, node NOT IN (FROM held) AS exclusive FROM inside"""

LINK_COMPONENTS = f"""{_GRAPH_CTES},
both_ways AS (FROM arcs UNION SELECT dst, src FROM arcs),
smallest(node, component) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION ALL
  SELECT dst, min(s.component) FROM smallest s JOIN both_ways ON src = s.node
  JOIN recurring.smallest known ON known.node = dst AND s.component < known.component GROUP BY dst)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes FROM smallest"""

LINK_CYCLES = f"""{_GRAPH_CTES}, {_TRANSITIVE_CLOSURE_CTE}
SELECT there.src AS node, min(there.dst) AS cycle_group, count(*) AS n_nodes
FROM closure there JOIN closure back ON back.src = there.dst AND back.dst = there.src GROUP BY 1"""

# The exact counts that `approx_dependant_counts` estimates.
DEPENDANT_COUNTS = f"""{_GRAPH_CTES}, {_TRANSITIVE_CLOSURE_CTE}
SELECT node, (SELECT count(*) FROM arcs WHERE src = node) AS n_children,
  1 + (SELECT count(*) FROM closure WHERE src = node AND dst <> src) AS n_reached
FROM nodes"""
