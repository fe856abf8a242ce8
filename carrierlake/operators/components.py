"""Connected components of a bipartite graph of entities and shared tokens.

Entities (for example customer ids) are linked when they share a token (a
normalised SSN or e-mail).  Labels start as each entity's own id and the
smallest label flows through shared tokens until nothing changes.  Each round
is two aggregations (per token, then per entity) that combine map-side, and
the labels are checkpointed every round so the plan does not grow with the
number of rounds.  Tokens of one entity link nothing, so they take no part in
the rounds.  Each round also replaces a label by that label's own label,
so a long chain needs far fewer rounds than it has links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.session import checkpoint_root


def connected_components(edges: DataFrame, entity: str, token: str) -> DataFrame:
    """``(entity, component)`` where component is the smallest entity id of its component.

    ``edges`` holds ``(entity, token)`` pairs.  Entities without tokens are
    not in ``edges``; callers add them as components of their own.
    """
    checkpoint_root(edges.sparkSession)
    held = edges.select(entity, token).where(F.col(token).isNotNull()).distinct().checkpoint(eager=True)
    shared = held.groupBy(token).agg(F.min(entity).alias("_first"), F.max(entity).alias("_last")).where("_first < _last")
    links = held.join(shared.select(token), token, "left_semi").checkpoint(eager=True)
    labels = links.select(entity).distinct().withColumn("label", F.col(entity)).checkpoint(eager=True)
    while True:
        token_label = links.join(labels, entity).groupBy(token).agg(F.min("label").alias("tl"))
        proposed = links.join(token_label, token).groupBy(entity).agg(F.min("tl").alias("pl"))
        updated = (
            labels.join(proposed, entity, "left")
            .select(entity, F.least("label", F.coalesce("pl", "label")).alias("label"),
                    (F.coalesce("pl", "label") < F.col("label")).alias("_changed"))
            .checkpoint(eager=True)
        )
        if updated.where("_changed").isEmpty():
            labels = updated.drop("_changed")
            break
        above = updated.select(F.col(entity).alias("label"), F.col("label").alias("_above"))
        labels = (updated.drop("_changed").join(above, "label", "left")
                  .select(entity, F.least("label", F.coalesce("_above", "label")).alias("label"))
                  .checkpoint(eager=True))
    return held.select(entity).distinct().join(labels, entity, "left").select(entity, F.coalesce("label", entity).alias("component"))
