"""Mixing a corpus to target weights: raking token counts to several margins, then a calibrated sample."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .runtime import stored

log = logging.getLogger("apilens.mixing")


def text_form(text: Column) -> Column:
    """A topic for corpora that have none: the form of the text."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(F.contains(text, F.lit("!!")), "shouted")
            .when(F.length(text) < 400, "note").otherwise("prose"))


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares for a margin, (margin, share): each value's share of the tokens to a power, so small ones gain."""
    sizes = stored(cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size")), "margin")
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(margin, (F.col("size") / F.lit(total)).alias("share"))


def within_reach(cells: DataFrame, margin: str, target: DataFrame, budget: float) -> DataFrame:
    """Tokens wanted of each value of a margin, (margin, wanted): its share of ``budget``, or all it has if that is less.

    What such scarce values leave of the budget goes to the others in proportion to their shares.
    """
    sizes = stored(cells.groupBy(margin).agg(F.sum("tokens").alias("have")).join(target.select(margin, "share"), margin, "left")
                   .na.fill(0.0, ["share"]), "margin")
    level, before = budget, 0.0
    while level > before * (1 + 1e-9):
        scarce = F.col("have") <= F.lit(level) * F.col("share")
        taken, free = sizes.agg(F.sum(F.when(scarce, F.col("have"))), F.sum(F.when(~scarce, F.col("share")))).first()
        before, level = level, (budget - (taken or 0.0)) / free if free else level
    return sizes.select(margin, F.least("have", F.lit(level) * F.col("share")).alias("wanted"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, rounds: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """``cells`` (one row per combination, with tokens) with a ``weight``: the tokens to take, ``budget`` in all.

    Weights start in proportion to the cells' token counts.  Each round scales
    them to one margin after the other, until every margin is within
    ``tolerance`` of the budget from its target.  No cell gives more than it
    has: one that is taken whole stays so while the others are raised.
    Values without a target end with no weight.  Targets that no weights can meet together are reported in the log.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    wanted = {m: within_reach(cells, m, target, budget) for m, target in targets.items()}
    for margin, tokens in wanted.items():
        cells = cells.join(tokens.withColumnRenamed("wanted", f"_{margin}"), margin)
    cells = stored(cells.withColumn("weight", F.col("tokens") * F.lit(budget / total)), "cells")
    room = F.col("weight") < F.col("tokens") * (1 - 1e-9)
    for _ in range(rounds):
        off = []
        for margin in targets:
            want, now, free = F.col(f"_{margin}"), F.col("_total"), F.col("_free")
            sums = cells.groupBy(margin).agg(F.sum("weight").alias("_total"), F.sum(F.when(room, F.col("weight")).otherwise(0.0)).alias("_free"))
            cells = (cells.join(sums, margin).withColumn(f"_off_{margin}", F.abs(now - want))
                     .withColumn("weight", F.when(now > want, F.col("weight") * want / now)
                                 .when(room & (free > 0), F.least("tokens", F.col("weight") * (want - now + free) / free))
                                 .otherwise(F.col("weight"))).drop("_total", "_free"))
            off.append(F.max(f"_off_{margin}"))
        cells = stored(cells, "cells")
        worst = cells.agg(reduce(F.greatest, off) if len(off) > 1 else off[0]).first()[0]
        cells = cells.drop(*(f"_off_{m}" for m in targets))
        if worst is None or worst <= tolerance * budget:
            break
    else:
        log.warning("targets contradict each other: after %d rounds one value is still %.2g of the budget off", rounds, worst / budget)
    return cells.drop(*(f"_{m}" for m in targets))


def mix(docs: DataFrame, margins: Mapping[str, Column], powers: Mapping[str, float] | None = None,
        targets: Mapping[str, DataFrame] | None = None, tokens: Column | None = None, seed: int = 11,
        id_col: str = "doc_id", text_col: str = "text", share: float = 0.25) -> DataFrame:
    """``docs`` with the probability that a document joins the mix, and whether it does: (tokens, probability, kept).

    ``margins`` names what is balanced, for example source, language and
    topic.  A margin's target shares come from ``targets``, a table (margin,
    share), or else from its own token counts to the power in ``powers`` (1.0:
    as they are).  The combinations' token counts are raked to all targets;
    a combination's probability is its raked weight over its tokens, so that
    the mix holds about ``share`` of all tokens.  The draw is a
    hash of id, text and seed, so a repeated run draws the same documents.

    ``tokens`` may give true counts; otherwise four bytes count as one token,
    and an empty text as one.  A null in a margin is a value of its own, null
    and empty alike.  Rows that repeat id and text share their fate; an empty
    table gives an empty result.  Columns of ``docs`` named like a result
    column are replaced.
    """
    powers, targets = powers or {}, dict(targets or {})
    added = ("tokens", "probability", "kept")
    count = tokens if tokens is not None else F.greatest(F.octet_length(F.coalesce(text_col, F.lit(""))) / 4, F.lit(1.0))
    names = {m: f"_margin_{k}" for k, m in enumerate(margins)}
    rows = docs.select(*(c for c in docs.columns if c.lower() not in added), count.cast("double").alias("tokens"),
                       *(F.coalesce(c.cast("string"), F.lit("")).alias(names[m]) for m, c in margins.items()))
    cells = stored(rows.groupBy(*names.values()).agg(F.sum("tokens").alias("tokens")), "cells")
    wanted = {names[m]: targets[m].select(F.coalesce(F.col(m).cast("string"), F.lit("")).alias(names[m]), "share")
              if m in targets else tempered(cells, names[m], powers.get(m, 1.0)) for m in margins}
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    chances = stored(rake(cells, wanted, budget).select(*names.values(), (F.col("weight") / F.col("tokens")).alias("probability")),
                     "chances")
    even = F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (rows.join(chances, [*names.values()], "left").withColumn("kept", even < F.col("probability"))
            .drop(*names.values()))
