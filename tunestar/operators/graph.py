"""Graph algorithms on DataFrames of edges: random-surfer rank and connected components.

Both iterate a join of the edge list with the current vertex values followed
by a grouped aggregate.  Each round's values are written to the checkpoint
folder and read back, which cuts the lineage (a lost executor recomputes one
round, not all of them) and keeps plans small.  The driver only receives one
convergence number per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.config import stored
from tunestar.functions.ids import with_sequential_ids
from tunestar.functions.timeparts import utc_date


def _dealt(edges: DataFrame, by: str) -> DataFrame:
    """``edges`` kept on the workers' disks, dealt by ``by``, so that no round has to shuffle them."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(n, by).persist(StorageLevel.DISK_ONLY)


def session_transitions(plays: DataFrame) -> DataFrame:
    """Counts of one song directly followed by another within a session.

    ``plays`` carries session_id, ts, item_in_session and song_id; a session's
    plays are ordered by ts, item_in_session, then song_id with nulls last.
    Windows run per (session, UTC day), so even a session holding a large
    share of all plays is split by day; the step from a day's last play to
    the session's next day's first play comes from one summary row per
    (session, day).
    """
    order_key = F.struct(
        "ts", "item_in_session", F.col("song_id").isNull().alias("_no_song"), F.col("song_id")
    )
    keyed = plays.select("session_id", "ts", "item_in_session", "song_id", utc_date("ts").alias("_day"))
    in_day = Window.partitionBy("session_id", "_day").orderBy(
        "ts", "item_in_session", F.col("song_id").asc_nulls_last()
    )
    within = keyed.select(
        F.col("song_id").alias("from_song_id"), F.lead("song_id").over(in_day).alias("to_song_id")
    )
    days = keyed.groupBy("session_id", "_day").agg(
        F.min(order_key.alias("k")).alias("_first"), F.max(order_key.alias("k")).alias("_last")
    )
    by_day = Window.partitionBy("session_id").orderBy("_day")
    across = days.select(
        F.col("_last.song_id").alias("from_song_id"), F.lead("_first").over(by_day)["song_id"].alias("to_song_id")
    )
    pairs = within.unionByName(across)
    return (
        pairs.where(F.col("from_song_id").isNotNull() & F.col("to_song_id").isNotNull())
        .groupBy("from_song_id", "to_song_id")
        .agg(F.count("*").alias("transitions"))
    )


DAMPING = 0.85


def random_surfer_rank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = DAMPING,
                       tolerance: float = 1e-10, max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank with uniform teleport and uniform redistribution of dangling mass.

    score(v) = (1-d)/N + d * (sum_a score(a) w(a,v)/W(a) + sum over dangling a of score(a)/N).
    Returns vertex ids (column ``id``) with ``score``; scores are positive and sum to 1.
    Rounds stop when the L1 change falls below ``tolerance``.
    """
    spark: SparkSession = edges.sparkSession
    e = stored(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")), "rank-edges")
    ends = e.select(F.col("src").alias("name"), F.col("w").alias("_w")).union(e.select("dst", F.lit(None).cast("double")))
    # Numbers are smaller to shuffle in every round than names.
    vertices = with_sequential_ids(ends.groupBy("name").agg(F.sum("_w").alias("_W")), "id", 0, "rank-vertices").select(
        "id", "name", "_W", F.col("_W").isNull().alias("dangling"))
    from_id = vertices.select(F.col("name").alias("src"), F.col("id").alias("_src"), "_W")
    to_id = vertices.select(F.col("name").alias("dst"), F.col("id").alias("_dst"))
    probs = _dealt(e.join(from_id, "src").join(to_id, "dst").select(
        F.col("_src").alias("src"), F.col("_dst").alias("dst"), (F.col("w") / F.col("_W")).alias("p")), "src")
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id string, score double")
    scores = stored(vertices.select("id", "dangling", F.lit(1.0 / n).alias("score")), "rank-scores")
    dangling_mass = scores.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        # Incoming flow and each vertex's previous score meet in one grouped
        # aggregation (a union, not a join): one shuffle per round, combined
        # map-side.
        contributions = probs.join(scores.select(F.col("id").alias("src"), "score"), "src").select(
            F.col("dst").alias("id"), (F.col("score") * F.col("p")).alias("_in"),
            F.lit(0.0).alias("_old"), F.lit(None).cast("boolean").alias("dangling"),
        )
        previous = scores.select("id", F.lit(0.0).alias("_in"), F.col("score").alias("_old"), "dangling")
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = (
            contributions.unionByName(previous)
            .groupBy("id")
            .agg(F.sum("_in").alias("_in"), F.sum("_old").alias("_old"), F.max("dangling").alias("dangling"))
            .select("id", "dangling", "_old", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("score"))
        )
        # The round's change and its dangling mass are observed while the
        # round is written, so each round is one job; the written scores
        # cut the lineage.
        stats = Observation()
        observed = nxt.observe(
            stats,
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        )
        scores = stored(observed.drop("_old"), "rank-scores")
        dangling_mass = stats.get["dangling"]
        if stats.get["change"] is None or stats.get["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    probs.unpersist()
    return scores.join(vertices.select("id", "name"), "id").select(F.col("name").alias("id"), "score")


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 1000) -> DataFrame:
    """Label every vertex with the smallest vertex id of its undirected component.

    Each round, every vertex takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), so labels
    travel along long chains in a logarithmic number of rounds instead of one
    hop per round.  Returns ``id`` and ``component``.
    """
    both = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "cc-edges")
    adjacency = _dealt(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where(F.col("a") != F.col("b")).distinct(), "b")
    labels = stored(
        both.select(F.col("a").alias("id")).union(both.select(F.col("b").alias("id"))).distinct()
        .withColumn("component", F.col("id")),
        "cc-labels",
    )
    for _ in range(max_rounds):
        offers = adjacency.join(labels.select(F.col("id").alias("b"), F.col("component").alias("_l")), "b").groupBy(
            "a"
        ).agg(F.min("_l").alias("_best"))
        hopped = labels.join(offers.withColumnRenamed("a", "id"), "id", "left").select(
            "id",
            F.col("component").alias("_old"),
            F.least(F.col("component"), F.coalesce(F.col("_best"), F.col("component"))).alias("_hop"),
        )
        jumped = hopped.join(
            labels.select(F.col("id").alias("_hop"), F.col("component").alias("_via")), "_hop", "left"
        ).select("id", "_old", F.least(F.col("_hop"), F.coalesce(F.col("_via"), F.col("_hop"))).alias("component"))
        changed = Observation()
        nxt = stored(
            jumped.observe(changed, F.count_if(F.col("_old") != F.col("component")).alias("n")).drop("_old"),
            "cc-labels",
        )
        labels = nxt
        if changed.get["n"] == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_rounds} rounds")
    adjacency.unpersist()
    return labels
