"""Scores for the nodes of a network that grow with the scores of their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.checkpoints import materialise, require_checkpoint_dir

#: Links of a node that one task follows; nodes with more are dealt over several.
HUB_LINKS = 100_000


def influence(links: DataFrame, a: str, b: str, damping: float = 0.85, error: float = 0.005, hub_links: int = HUB_LINKS) -> DataFrame:
    """(node, contacts, score) of every node in an undirected network without regard to repeated links.

    A node's score is (1 - damping) / nodes, plus ``damping`` times the sum of its neighbours' scores, each divided by
    their number of contacts. Scores sum to 1. Links from a node to itself and NULLs are left out.

    A round sends one number for each node along all links and sums them before the shuffle. The links stay where they
    are, dealt by node, those of a hub over several tasks. Rounds follow the conjugate gradient method, which needs few
    where the network is well connected. By how much a score still breaks its own equation bounds its error, so rounds
    end once every score is right within the relative ``error``.
    """
    require_checkpoint_dir(links)
    one, other = F.least(a, b).alias("one"), F.greatest(a, b).alias("other")
    pairs = materialise(links.where(F.col(a) != F.col(b)).select(one, other).distinct())
    way = lambda x, y: F.struct(F.col(x).alias("node"), F.col(y).alias("other"))
    both = pairs.select(F.inline(F.array(way("one", "other"), way("other", "one"))))
    nodes = both.groupBy("node").agg(F.count("*").alias("contacts"))
    nodes = materialise(nodes.withColumn("parts", F.ceil(F.col("contacts") / hub_links).cast("int")))
    n, total = nodes.agg(F.count("*"), F.sum("contacts")).first()
    if n == 0:
        return nodes.select("node", "contacts", F.lit(0.0).alias("score"))
    hubs = F.broadcast(nodes.where("parts > 1").select("node", "parts"))  # at most one for every ``hub_links`` links
    part = F.coalesce(F.pmod(F.xxhash64("other"), F.col("parts")), F.lit(0)).cast("int")
    both = both.join(hubs, "node", "left").select("node", part.alias("part"), "other").repartition("node", "part")
    both = materialise(both.sortWithinPartitions("node", "part", "other"))  # in this order, what is sent compresses well

    # Scores are kept divided by contacts: then each is its base plus a damped mean of its neighbours', and equal ones
    # break their equations by what is known without a round. ``gap`` is what a score lacks to fulfil its equation.
    contacts, now, gap, step = map(F.col, ("contacts", "now", "gap", "step"))
    lacking = (1 - damping) * (1 / (n * contacts) - 1 / total)
    state = nodes.withColumns({"now": F.lit(1 / total), "gap": lacking, "step": F.lit(0.0)})
    before = None
    while True:
        left, most, least = state.agg(F.sum(contacts * gap * gap), F.max(F.abs(gap)), F.min(now + gap)).first()
        if most / (1 - damping) <= error * least:
            return state.select("node", "contacts", ((now + gap) * contacts).alias("score"))
        state = state.withColumn("step", gap + (left / before if before else 0.0) * step)
        sent = state.select("node", "step", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        got = both.join(sent, ["node", "part"]).groupBy(F.col("other").alias("node")).agg(F.sum("step").alias("got"))
        state = materialise(state.join(got, "node").withColumn("closes", step - damping * F.col("got") / contacts).drop("got"))
        length = left / state.agg(F.sum(contacts * step * F.col("closes"))).first()[0]
        state = state.select("node", "contacts", "parts", (now + length * step).alias("now"), (gap - length * F.col("closes")).alias("gap"), "step")
        before = left
