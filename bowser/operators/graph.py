"""Connected components of an edge list, by min-label propagation with pointer jumping.

Every vertex starts labelled with itself.  Each round (1) takes the least label
among a vertex and its neighbours, then (2) replaces each label by the label of
the vertex it names, which halves chains, so rounds grow with the logarithm of
a component's diameter rather than the diameter.  Labels are checkpointed each
round to cut the lineage; the loop ends when a round changes nothing, counted
as one number on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bowser.session import ensure_checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component = least id of the vertex's connected component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction suffices).
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        via_edges = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "label"
        )
        spread = labels.unionByName(via_edges).groupBy("id").agg(F.min("label").alias("label"))
        jumped = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")
        )
        new = jumped.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
