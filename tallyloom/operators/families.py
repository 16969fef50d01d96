"""Connected components of documents linked through shared keys.

Documents and keys form a bipartite graph (a key is, for instance, a base name
or a content fingerprint).  Labels propagate doc -> key -> doc as minimum
labels until nothing changes; each round is two hash aggregates with
map-side partial minima, so a key shared by a third of all documents costs
one row per task, never a gathered group.  Each round then jumps every label
to its own label's label (a label is a document of the same component), so a
long chain of documents converges in far fewer rounds than its length.
Every round's labels are written as a table in the shared folder, so lineage stays
short and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.storage import materialize


def components(edges: DataFrame, doc: str = "doc", key: str = "key", max_rounds: int | None = None) -> DataFrame:
    """(doc, label): label is the smallest doc (by UTF-8 bytes / natural order) of its component.

    Runs until no label changes.  ``max_rounds`` is a guard only: reaching it
    raises rather than returning labels that have not converged.
    """
    # the edges are read in every round: compute them once
    e = materialize(edges.select(F.col(doc).alias("doc"), F.col(key).alias("key")).distinct())
    labels = e.select("doc").distinct().withColumn("label", F.col("doc"))
    rounds = 0
    while True:
        key_min = e.join(labels, "doc").groupBy("key").agg(F.min("label").alias("label"))
        new = e.join(key_min, "key").groupBy("doc").agg(F.min("label").alias("label"))
        hop = new.select(F.col("doc").alias("_l"), F.col("label").alias("_ll"))
        new = new.join(hop, new["label"] == hop["_l"], "left").select(
            "doc", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        new = materialize(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "doc").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        rounds += 1
        if changed == 0:
            return labels.withColumnRenamed("doc", doc)
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
