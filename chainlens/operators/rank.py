"""Rank of addresses by the traffic that leads to them, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

# Receivers of one sender that a task passes rank to at a time.
RECEIVERS = 10_000
# Steps between two checkpoints, each of which also looks whether the ranks have settled.
STEPS = 4
# A step's largest relative change bounds that of all later steps, and they fade with the damping.
SETTLED = 1e-5
MAX_STEPS = 1000


def transfer_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``address, rank`` of every address with an edge ``from_address, to_address``; ranks sum to 1.

    An address passes ``damping`` of its rank on along its edges, in equal
    parts; repeated rows are edges of their own. The remainder, and all that
    addresses without outgoing edges hold, is shared out equally. Such shares
    are the same for everyone, so they only scale the result: the ranks are
    worked out without them and divided by their sum at the end.

    Edges between the same two addresses are merged first, and the receivers
    of a hub are spread over tasks. Edges without a sender or receiver are
    left out.
    """
    known = edges.filter(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
    pairs = cut_lineage(known.groupBy("from_address", "to_address").agg(F.count("*").alias("n")))
    senders = pairs.groupBy(F.col("from_address").alias("address")).agg(
        F.sum("n").alias("out"), F.ceil(F.count("*") / RECEIVERS).cast("int").alias("parts")
    )
    addresses = pairs.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct()
    ranks = cut_lineage(addresses.join(senders, "address", "left").select("address", "out", "parts", F.lit(1.0).alias("rank")))
    part = F.pmod(F.xxhash64("to_address"), F.col("parts")).cast("int")
    links = pairs.join(senders, F.col("from_address") == F.col("address")).select("address", part.alias("part"), "to_address", "n")
    links = cut_lineage(links)

    for _ in range(0, MAX_STEPS, STEPS):
        for _ in range(STEPS):
            passed = ranks.select("address", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), (damping * F.col("rank") / F.col("out")).alias("each"))
            received = links.join(passed, ["address", "part"]).groupBy(F.col("to_address").alias("address")).agg(F.sum(F.col("n") * F.col("each")).alias("received"))
            ranks = ranks.join(received, "address", "left").select(
                "address", "out", "parts", (1 + F.coalesce("received", F.lit(0.0))).alias("rank"), F.col("rank").alias("before")
            )
        ranks = cut_lineage(ranks)
        passing = F.sum(F.when(F.col("out").isNotNull(), F.col("rank")))
        change = F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))
        n, total, passing, change = ranks.agg(F.count("*"), F.sum("rank"), passing, change).first()
        if (change or 0) <= SETTLED:
            return ranks.select("address", (F.col("rank") / F.lit(total)).alias("rank"))
        # Settled ranks sum to one for each address plus what is passed on. Scaling to that sum leaves out most steps.
        ranks = ranks.withColumn("rank", F.col("rank") * (n / (total - damping * passing)))
    raise RuntimeError(f"ranks did not settle in {MAX_STEPS} steps")
