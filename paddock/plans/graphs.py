"""Graph analyses over drivers: teammate components and a dominance score.

Both are iterative Spark jobs over edge lists. Neither emits every pair of
a race's field: teammates are linked through each team-race's smallest
driver id, and the dominance score sums over finishing order with windows.
Each iteration is checkpointed to the session's checkpoint folder, so the
plan stays short and a lost executor recomputes one step, not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import CAR, current_results
from paddock.plans.seasons import championship_races
from paddock.session import use_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction). Min-label propagation with pointer jumping: each round takes
    the smallest label among a node and its neighbours, then the label of
    that label, which roughly halves the distance labels still have to
    travel. Stops when a round changes nothing.
    """
    use_checkpoint_dir(nodes.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_iterations):
        sent = und.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        # Written first, so that Spark can split the many rows that join on one label.
        best = labels.unionByName(sent).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id"), "left")
        new = hop.select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.col("b.label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_iterations} rounds")


def teammate_components(results: DataFrame) -> DataFrame:
    """Groups of drivers linked by ever sharing a team in a race."""
    cur = current_results(results).select("race_id", "constructor_id", "driver_id").distinct()
    anchor = cur.groupBy("race_id", "constructor_id").agg(F.min("driver_id").alias("dst"))
    edges = cur.join(anchor, ["race_id", "constructor_id"]).select(F.col("driver_id").alias("src"), "dst").distinct()
    nodes = cur.select(F.col("driver_id").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("driver_id"), F.col("label").alias("component_id"), "component_size"
    )


def dominance_rank(
    results: DataFrame,
    races: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    check_every: int = 3,
    extrapolate_every: int = 4,
) -> DataFrame:
    """PageRank over "finished behind" edges of championship races.

    Each race adds weight 1 to the edge a -> b for every b finishing ahead
    of a. A driver's out-weight is the number of cars ahead of them summed
    over races. In a race, a driver receives s(u) / out(u) from every car u
    behind them: a range window over finishing order sums those shares, so
    no pair of drivers is ever listed. Drivers never behind anyone spread
    their score evenly; that term is the same for every driver, so the
    scores are the iteration without it, scaled to sum 1, and the loop needs
    no global sum.

    Each step joins the scores to the starts, runs the window race by race
    and sums per driver. The joins are merge joins by choice: a broadcast
    would send every driver's score through the driver process at every
    step. Iterates until the L1 change over ``check_every`` steps is below
    ``tolerance``, and raises if ``max_iterations`` steps don't get there.
    The last three checked scores stand side by side, so that comparing them
    needs no join. Every ``extrapolate_every`` checks they are extrapolated
    (Aitken's delta-squared, per driver) to jump ahead along the
    slowest-decaying error; iteration continues from there, so the stopping
    test still applies to true steps.
    """
    use_checkpoint_dir(results.sparkSession)
    champ = championship_races(races).select("race_id")
    s = current_results(results).join(champ, "race_id", "left_semi").groupBy(*CAR).agg(F.min("position_order").alias("o"))
    ahead = Window.partitionBy("race_id").orderBy("o")
    s = s.withColumn("_ahead", F.rank().over(ahead) - 1)
    out = s.groupBy("driver_id").agg(F.sum("_ahead").cast("double").alias("_out"))
    inv = out.select("driver_id", F.when(F.col("_out") > 0, 1.0 / F.col("_out")).otherwise(0.0).alias("_inv"))
    s = s.join(inv, "driver_id").select("race_id", "driver_id", "o", "_inv").checkpoint()
    drivers = out.select("driver_id").checkpoint()
    n = drivers.count()
    if n == 0:
        return drivers.select("driver_id", F.lit(None).cast("double").alias("score"))
    behind = Window.partitionBy("race_id").orderBy(F.col("o").desc()).rangeBetween(Window.unboundedPreceding, -1)
    unknown = F.lit(None).cast("double")
    checked = drivers.select("driver_id", F.lit(1.0 / n).alias("score"), unknown.alias("_before"))
    scores, known, checks = checked, 1, 0
    for step in range(1, max_iterations + 1):
        shares = s.join(scores.select("driver_id", "score").hint("merge"), "driver_id").withColumn("_x", F.col("score") * F.col("_inv"))
        received = shares.select("driver_id", F.coalesce(F.sum("_x").over(behind), F.lit(0.0)).alias("_in"))
        got = received.groupBy("driver_id").agg(F.sum("_in").alias("_in"))
        new = (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")
        if step % check_every:
            scores = got.select("driver_id", new)
            continue
        last = checked.select("driver_id", F.col("score").alias("_before"), F.col("_before").alias("_earlier"))
        scores = last.join(got.hint("merge"), "driver_id", "left").select("driver_id", new, "_before", "_earlier").checkpoint()
        delta = scores.agg(F.sum(F.abs(F.col("score") - F.col("_before")))).first()[0]
        if delta is not None and delta < tolerance:
            break
        known, checks = known + 1, checks + 1
        if extrapolate_every and checks % extrapolate_every == 0 and known >= 3:
            checked, known = scores.select("driver_id", _aitken("_earlier", "_before", "score").alias("score"), unknown.alias("_before")), 1
        else:
            checked = scores.select("driver_id", "score", "_before")
        scores = checked
    else:
        raise RuntimeError(f"scores did not settle in {max_iterations} steps")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("driver_id", (F.col("score") / F.lit(total)).alias("score"))


def _aitken(first: str, second: str, third: str) -> Column:
    """Aitken extrapolation of three equally spaced iterates of a driver's score.

    Where the second difference is tiny or the step would change sign the
    latest iterate is kept.
    """
    a, b, c = F.col(first), F.col(second), F.col(third)
    d1, d2 = c - b, c - 2 * b + a
    jump = c - d1 * d1 / d2
    safe = (F.abs(d2) > F.lit(1e-300)) & (jump > 0) & (F.abs(jump - c) <= 10 * F.abs(d1) / (1 - 0.85))
    return F.when(safe, jump).otherwise(c)
