"""Jobs over an exported co-like edge list and a saved community assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.operators import graph as go
from plume.operators.influence import influence
from plume.session import new_scratch_dir
from plume.sources.readers import read_table
from plume.sources.writers import write_json_lines


def edges_table(spark: SparkSession, base: str) -> DataFrame:
    return go.clean_edges(read_table(spark, base, "blog_edges"))


def membership_table(spark: SparkSession, base: str) -> DataFrame:
    return go.first_membership(read_table(spark, base, "blog_groups"))


# Clean edges and first-listed membership, as SQL.
SQL_EDGES = "(SELECT trim(v1) AS v1, trim(v2) AS v2, weight FROM blog_edges WHERE weight IS NOT NULL)"
SQL_MEMBERSHIP = "(SELECT vertex, arg_min(community, row_no) AS community FROM blog_groups GROUP BY vertex)"
SQL_LABELLED = f"""(SELECT m1.community AS c1, m2.community AS c2, e.weight FROM {SQL_EDGES} e
  JOIN {SQL_MEMBERSHIP} m1 ON e.v1 = m1.vertex JOIN {SQL_MEMBERSHIP} m2 ON e.v2 = m2.vertex)"""
SQL_CONTRACTED = f"(SELECT c1 AS v1, c2 AS v2, avg(weight) AS weight FROM {SQL_LABELLED} l GROUP BY c1, c2)"


def load_edge_list(spark: SparkSession, base: str) -> DataFrame:
    """The edge list with ids trimmed; rows without a weight are left out."""
    return edges_table(spark, base)


LOAD_EDGE_LIST_SQL = f"SELECT v1, v2, weight FROM {SQL_EDGES} e"


def load_edge_list_job(spark: SparkSession, base: str, output_path: str, quarantine_path: str) -> None:
    """Writes clean edges as Parquet and rows with a NULL weight to quarantine."""
    raw = read_table(spark, base, "blog_edges")
    go.clean_edges(raw).write.mode("errorifexists").parquet(output_path)
    write_json_lines(go.null_weight_edges(raw).withColumn("reason", F.lit("null_weight")), quarantine_path)


def graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct endpoints of the edge list."""
    return go.graph_vertices(edges_table(spark, base))


GRAPH_VERTICES_SQL = f"SELECT v1 AS vertex FROM {SQL_EDGES} a UNION SELECT v2 FROM {SQL_EDGES} b"


def vertex_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted degree per vertex; a self-loop adds 2."""
    return go.vertex_degrees(edges_table(spark, base))


VERTEX_DEGREES_SQL = f"""SELECT vertex, count(*) AS degree FROM
  (SELECT v1 AS vertex FROM {SQL_EDGES} a UNION ALL SELECT v2 FROM {SQL_EDGES} b) x GROUP BY vertex"""


def simplify_graph(spark: SparkSession, base: str) -> DataFrame:
    """Directed edges without self-loops, parallel weights summed."""
    return go.simplify_directed(edges_table(spark, base))


SIMPLIFY_GRAPH_SQL = f"SELECT v1, v2, sum(weight) AS weight FROM {SQL_EDGES} e WHERE v1 <> v2 GROUP BY v1, v2"


def weighted_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Sparse symmetric weighted adjacency matrix."""
    return go.weighted_adjacency(edges_table(spark, base))


WEIGHTED_ADJACENCY_SQL = f"""SELECT row_id, col_id, sum(weight) AS weight FROM (
  SELECT v1 AS row_id, v2 AS col_id, weight FROM {SQL_EDGES} a
  UNION ALL SELECT v2, v1, weight FROM {SQL_EDGES} b WHERE v1 <> v2) x GROUP BY row_id, col_id"""


def strong_edges(spark: SparkSession, base: str, min_weight: float = 10) -> DataFrame:
    """Unordered pairs whose total weight reaches ``min_weight``."""
    return go.strong_edges(edges_table(spark, base), min_weight)


STRONG_EDGES_SQL = f"""SELECT greatest(v1, v2) AS v1, least(v1, v2) AS v2, sum(weight) AS weight
FROM {SQL_EDGES} e WHERE v1 <> v2 GROUP BY 1, 2 HAVING sum(weight) >= 10"""


def load_membership(spark: SparkSession, base: str) -> DataFrame:
    """One community per vertex, from its earliest row."""
    return membership_table(spark, base)


LOAD_MEMBERSHIP_SQL = f"SELECT vertex, community FROM {SQL_MEMBERSHIP} m"


def label_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every edge with the saved community of both ends (NULL when unknown)."""
    return go.label_edges(edges_table(spark, base), membership_table(spark, base), "left")


LABEL_EDGES_SQL = f"""SELECT m1.community AS c1, m2.community AS c2, e.weight FROM {SQL_EDGES} e
  LEFT JOIN {SQL_MEMBERSHIP} m1 ON e.v1 = m1.vertex LEFT JOIN {SQL_MEMBERSHIP} m2 ON e.v2 = m2.vertex"""


def contract_graph(spark: SparkSession, base: str) -> DataFrame:
    """Mean edge weight per ordered pair of saved communities, loops kept."""
    return go.contract_graph(edges_table(spark, base), membership_table(spark, base), directed=True)


CONTRACT_GRAPH_SQL = f"SELECT v1, v2, weight FROM {SQL_CONTRACTED} c"


def contract_graph_undirected(spark: SparkSession, base: str) -> DataFrame:
    """Mean edge weight per unordered pair of saved communities."""
    return go.contract_graph(edges_table(spark, base), membership_table(spark, base), directed=False)


CONTRACT_GRAPH_UNDIRECTED_SQL = f"""SELECT least(c1, c2) AS v1, greatest(c1, c2) AS v2, avg(weight) AS weight
FROM {SQL_LABELLED} l GROUP BY 1, 2"""


def saved_community_graph_of(edges: DataFrame, membership: DataFrame) -> DataFrame:
    return go.drop_loops(go.contract_graph(edges, membership, directed=True))


def saved_community_graph(spark: SparkSession, base: str) -> DataFrame:
    """The community graph as drawn: loops and isolated communities removed."""
    return saved_community_graph_of(edges_table(spark, base), membership_table(spark, base))


SAVED_COMMUNITY_GRAPH_SQL = f"SELECT v1, v2, weight FROM {SQL_CONTRACTED} c WHERE v1 <> v2"


def community_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Degree of each community over distinct directed pairs, loop-only ones at 0."""
    return go.community_degrees(edges_table(spark, base), membership_table(spark, base))


COMMUNITY_DEGREES_SQL = f"""WITH p AS (SELECT DISTINCT c1 AS v1, c2 AS v2 FROM {SQL_LABELLED} l),
v AS (SELECT v1 AS community FROM p UNION SELECT v2 FROM p),
d AS (SELECT c, count(*) AS degree FROM (SELECT v1 AS c FROM p WHERE v1 <> v2 UNION ALL
      SELECT v2 FROM p WHERE v1 <> v2) x GROUP BY c)
SELECT community, coalesce(degree, 0) AS degree FROM v LEFT JOIN d ON v.community = d.c"""


def drop_isolated(spark: SparkSession, base: str) -> DataFrame:
    """Communities still touching an edge once community loops are removed."""
    return go.drop_isolated(edges_table(spark, base), membership_table(spark, base))


DROP_ISOLATED_SQL = f"SELECT community FROM ({COMMUNITY_DEGREES_SQL}) d WHERE degree > 0"


def prune_low_degree_edges(spark: SparkSession, base: str, max_degree: int = 2) -> DataFrame:
    """Community-graph edges left after removing those whose ends both have degree <= 2."""
    return go.prune_low_degree(saved_community_graph(spark, base), max_degree)


PRUNE_LOW_DEGREE_EDGES_SQL = f"""WITH g AS (SELECT * FROM {SQL_CONTRACTED} c WHERE v1 <> v2),
d AS (SELECT x, count(*) AS d FROM (SELECT v1 AS x FROM g UNION ALL SELECT v2 FROM g) e GROUP BY x)
SELECT g.v1, g.v2, g.weight FROM g JOIN d d1 ON g.v1 = d1.x JOIN d d2 ON g.v2 = d2.x
WHERE NOT (d1.d <= 2 AND d2.d <= 2)"""


def edge_display_table(spark: SparkSession, base: str) -> DataFrame:
    """Community-graph edges with the drawing width weight / 2."""
    g = saved_community_graph(spark, base)
    return g.withColumn("width", F.col("weight") / 2)


EDGE_DISPLAY_TABLE_SQL = f"SELECT v1, v2, weight, weight / 2 AS width FROM {SQL_CONTRACTED} c WHERE v1 <> v2"


def filter_source_communities(spark: SparkSession, base: str, below: int = 12) -> DataFrame:
    """Community-graph edges (loops kept) whose source community is below ``below``."""
    g = go.contract_graph(edges_table(spark, base), membership_table(spark, base), directed=True)
    return g.where(F.col("v1") < below)


FILTER_SOURCE_COMMUNITIES_SQL = f"SELECT v1, v2, weight FROM {SQL_CONTRACTED} c WHERE v1 < 12"


def membership_modularity(spark: SparkSession, base: str) -> DataFrame:
    """Modularity of the saved assignment on the edge list."""
    return go.modularity(edges_table(spark, base), membership_table(spark, base))


MEMBERSHIP_MODULARITY_SQL = f"""WITH l AS (SELECT * FROM {SQL_LABELLED} x WHERE c1 IS NOT NULL),
e AS (SELECT m1.community AS c1, m2.community AS c2, x.weight FROM {SQL_EDGES} x
  JOIN {SQL_MEMBERSHIP} m1 ON x.v1 = m1.vertex JOIN {SQL_MEMBERSHIP} m2 ON x.v2 = m2.vertex WHERE x.v1 <> x.v2),
k AS (SELECT c, sum(w) AS K FROM (SELECT c1 AS c, weight AS w FROM e UNION ALL SELECT c2, weight FROM e) y GROUP BY c),
t AS (SELECT sum(weight) AS W, sum(weight) FILTER (WHERE c1 = c2) AS inside FROM e)
SELECT t.inside / t.W - (SELECT sum(K * K) FROM k) / (4 * t.W * t.W) AS modularity,
       (SELECT count(*) FROM k) AS n_communities, t.W AS total_weight FROM t"""


def community_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Members per saved community, members in the graph, and internal weight."""
    return go.community_sizes(edges_table(spark, base), membership_table(spark, base))


COMMUNITY_SIZES_SQL = f"""WITH v AS (SELECT v1 AS vertex FROM {SQL_EDGES} a UNION SELECT v2 FROM {SQL_EDGES} b),
m AS {SQL_MEMBERSHIP},
i AS (SELECT m1.community AS c, sum(e.weight) AS w FROM {SQL_EDGES} e JOIN m m1 ON e.v1 = m1.vertex
      JOIN m m2 ON e.v2 = m2.vertex WHERE e.v1 <> e.v2 AND m1.community = m2.community GROUP BY 1)
SELECT m.community, count(*) AS members, count(v.vertex) AS in_graph, coalesce(max(i.w), 0.0) AS internal_weight
FROM m LEFT JOIN v ON m.vertex = v.vertex LEFT JOIN i ON m.community = i.c GROUP BY m.community"""


def influential_blogs(spark: SparkSession, base: str) -> DataFrame:
    """Each blog's standing in the co-like graph: high for those liked together with others that stand high."""
    found = influence(edges_table(spark, base), new_scratch_dir(spark, "influence"))
    return found.scores.withColumnRenamed("vertex", "blog")
