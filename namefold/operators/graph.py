"""Connected components and density clustering over similarity pairs, within blocks.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (SoCC 2014): each round is a pair of aggregations and joins over the
edge list, the number of rounds grows with the logarithm of the component
size, and the result names every component by its smallest node. Each
round's edges are written to a fresh folder under the shared checkpoint
folder and read back, so the plan never grows and a lost executor
recomputes at most one round.

Nodes are numbered in the order of their names first. The rounds then move
pairs of numbers, a fraction of the size of the names, and the smallest number
is the smallest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.operators.setjoin import shuffled, spread
from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = spread(d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m")))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    # Duplicates are harmless here: the small-star step takes minima and de-duplicates its output.
    return out.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = spread(d.groupBy("u").agg(F.min("v").alias("m")))
    leaves = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centers = m.select("u", F.col("m").alias("v"))
    return _canonical(leaves.unionByName(centers))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when the edges (u < v) form disjoint stars: every leaf (v) has exactly
    one edge and no leaf is also a centre (u). That is the fixed point, where
    each star's centre is the smallest node of its component."""
    ends = (edges.select(F.col("v").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
            .unionByName(edges.select(F.col("u").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    roles = ends.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    broken = roles.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return broken.limit(1).count() == 0


def joined_numbers(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(n, component) for each number at an end of the edges (u, v) between different
    numbers: the smallest number joined to it by a chain of edges."""
    run_dir = new_run_dir(edges.sparkSession, "components")
    current = save_stage(_canonical(edges), f"{run_dir}/round-0")
    for step in range(1, max_rounds + 1):
        current = save_stage(_small_star(_large_star(current)), f"{run_dir}/round-{step}")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: each component is a star around its smallest node.
    return (_both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
            .select(F.col("u").alias("n"), F.least("u", "m").alias("component")))


def _numbered(names: DataFrame, by: str, folder: str) -> DataFrame:
    """The distinct names (by, name), stored with numbers ``n`` that rise in their order."""
    return save_stage(names.distinct().orderBy(by, "name").withColumn("n", F.monotonically_increasing_id()), folder)


def _number_ends(pairs: DataFrame, names: DataFrame, by: str) -> DataFrame:
    """(u, v): the numbers of both names in ``pairs`` (by, a, b), null for a name that has none."""
    number = lambda end, n: shuffled(names.select(by, F.col("name").alias(end), F.col("n").alias(n)))
    return (pairs.select(by, "a", "b").join(number("a", "u"), [by, "a"], "left").drop("a")
            .join(number("b", "v"), [by, "b"], "left").select("u", "v"))


def _named(clusters: DataFrame, names: DataFrame, cluster: str) -> DataFrame:
    """``clusters`` (by, name, cluster, ...) with the name of each cluster in place of its number."""
    own = names.select(F.col("n").alias(cluster), F.col("name").alias("cluster name"))
    return clusters.join(shuffled(own), cluster).drop(cluster).withColumnRenamed("cluster name", cluster)


def connected_components(nodes: DataFrame, edges: DataFrame, by: str = "area", node: str = "key",
                         max_rounds: int = 64) -> DataFrame:
    """(by, node, component): component is the smallest node joined to it by a chain of edges.

    ``edges`` has columns (by, a, b). Nodes without edges are their own component."""
    folder = f"{new_run_dir(edges.sparkSession, 'numbered')}/names"
    names = _numbered(edges.select(by, F.explode(F.array("a", "b")).alias("name")), by, folder)
    joined = joined_numbers(_number_ends(edges, names, by), max_rounds)
    labels = _named(names.join(shuffled(joined), "n").select(by, "name", "component"), names, "component")
    return (nodes.select(by, F.col(node).alias("name")).distinct()
            .join(shuffled(labels), [by, "name"], "left")
            .select(by, F.col("name").alias(node), F.coalesce("component", "name").alias("component")))


def density_clusters(nodes: DataFrame, links: DataFrame, min_pts: int = 3) -> DataFrame:
    """Density clusters (n, cluster, role) of numbered nodes (n) from similarity links (u, v).

    A core has at least ``min_pts - 1`` neighbours. Cores linked by core-core
    pairs form a cluster named by its smallest core. A non-core with a core
    neighbour is a border and joins the smallest cluster among its core
    neighbours; every other node is noise and its own cluster. The result
    does not depend on any processing order. A null end of a link is a
    neighbour that is no node itself."""
    run_dir = new_run_dir(links.sparkSession, "density")
    ends = _both_ways(links).where(F.col("u").isNotNull())
    degree = ends.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    cores = save_stage(nodes.select(F.col("n").alias("u")).join(shuffled(degree), "u", "left")
                       .where(F.coalesce("degree", F.lit(0)) >= min_pts - 1).select("u"), f"{run_dir}/cores")
    core_links = (links.select("u", "v").join(shuffled(cores), "u", "left_semi")
                  .join(shuffled(cores.withColumnRenamed("u", "v")), "v", "left_semi"))
    joined = joined_numbers(core_links).withColumnRenamed("n", "u")
    core_rows = (cores.join(shuffled(joined), "u", "left")
                 .select("u", F.coalesce("component", "u").alias("cluster"), F.lit("core").alias("role")))
    # Borders: the smallest cluster among core neighbours.
    border = (ends.join(shuffled(cores), "u", "left_anti")
              .join(shuffled(core_rows.select(F.col("u").alias("v"), "cluster")), "v")
              .groupBy("u").agg(F.min("cluster").alias("cluster")).withColumn("role", F.lit("border")))
    return nodes.select("n").join(shuffled(core_rows.unionByName(border).withColumnRenamed("u", "n")), "n", "left").select(
        "n", F.coalesce("cluster", "n").alias("cluster"), F.coalesce("role", F.lit("noise")).alias("role"))


def dbscan(nodes: DataFrame, pairs: DataFrame, min_pts: int = 3, by: str = "area", node: str = "key") -> DataFrame:
    """Density clusters (by, node, cluster, role) from similarity pairs (by, a, b), by the rules of :func:`density_clusters`."""
    run_dir = new_run_dir(pairs.sparkSession, "numbered")
    names = _numbered(nodes.select(by, F.col(node).alias("name")), by, f"{run_dir}/names")
    links = save_stage(_number_ends(pairs, names, by), f"{run_dir}/links")
    placed = names.join(shuffled(density_clusters(names, links, min_pts)), "n").select(by, F.col("name").alias(node), "cluster", "role")
    return _named(placed, names, "cluster").select(by, node, "cluster", "role")
