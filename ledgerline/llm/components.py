"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root``.

    ``links`` has two columns of node numbers; links to a node itself and repeated
    links change nothing, and nodes without a link to another are not returned.

    Every pass hangs each node's neighbours below the smallest of them, first the
    larger neighbours, then the smaller ones, until all nodes of a component hang
    below its smallest. A component of n nodes takes about log n passes. Minima are
    formed before the shuffle, so a node with very many links costs no task more
    than one row for each task before it.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi != lo").distinct()
    edges = materialize(edges, "links")
    mark = _mark(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        hung = materialize(hung, "links")
        lowest = hung.groupBy("hi").agg(F.min("lo").alias("m"))
        up = hung.join(lowest, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = materialize(up.union(lowest.select("hi", "m")).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _mark(edges: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())
