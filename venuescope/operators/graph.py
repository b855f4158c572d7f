"""Connected components by minimum-label propagation with pointer jumping.

Every vertex starts labelled with its own id. A round (1) hands each vertex
the smallest label among its neighbours (a join plus a map-side-combined
`min`), then (2) replaces each label by the label of the vertex it names
(pointer jumping), which shortens label chains geometrically, so the number
of rounds grows with the logarithm of the component diameter rather than the
diameter itself. The loop stops when no label changes (one scalar check per
round) and checkpoints the labels every round: short lineage, and a lost
executor costs one round. Labels are vertex ids, so the component id is the
smallest vertex id in the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.session import checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """vertices: (id); edges: (src, dst), undirected, ids comparable.
    Returns (id, component) with component = smallest id in the component."""
    checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("id").distinct().withColumn("comp", F.col("id")).checkpoint(eager=True)
    while True:
        # neighbour step: the smallest label offered by any neighbour
        offers = both.join(labels.withColumnRenamed("id", "src"), "src")
        best = offers.groupBy(F.col("dst").alias("id")).agg(F.min("comp").alias("offer"))
        step = labels.join(best, "id", "left").select(
            "id", F.col("comp").alias("_was"), F.least(F.col("comp"), F.coalesce(F.col("offer"), F.col("comp"))).alias("new")
        )
        # pointer jump through the previous (materialised) labels: any vertex's
        # label is an id of the same component, so taking it is always safe
        target = labels.select(F.col("id").alias("new"), F.col("comp").alias("_jump"))
        nxt = step.join(target, "new", "left").select(
            "id", F.least(F.col("new"), F.coalesce(F.col("_jump"), F.col("new"))).alias("comp"), "_was"
        ).checkpoint(eager=True)
        changed = nxt.filter(F.col("comp") != F.col("_was")).limit(1).count()
        labels = nxt.select("id", "comp")
        if not changed:
            return labels.withColumnRenamed("comp", "component")
