"""Temperature mixing of sources, in DataFrame operations alone.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mixture, and 0 makes all
sources equal. The exponent is found by bisection. Each source then fills its part of the token budget with
whole passes over its documents (*epochs*) and the beginning of one more pass. A pass visits the source's blocks
of documents in an order of its own.

The plan has one row per source, from which every document can tell by itself how often it is taken. So the
texts are not sorted, and no task ever holds a whole source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.bounded import MAX_BROADCAST_ROWS
from ridelake.operators.keyed import lookup_join
from ridelake.scratch import materialize, scratch_tables

MIXTURE_COLUMNS = ("n_tokens", "epoch", "block", "block_order", "weight", "exponent")

_BISECTION_JOBS, _HALVINGS_PER_JOB = 5, 8
# A source's order of blocks is searched band by band first, so that no task has to sort all its blocks.
_BAND_BITS = 16


@dataclass(frozen=True)
class MixTarget:
    """What a mixture should achieve.

    ``budget`` is the number of tokens to take, as a multiple of the corpus. ``entropy`` is the least entropy of
    the weights, from 0 to 1, where 1 means equal weights; the mixture is flattened no further than that.
    ``max_epochs`` limits how often any source is repeated, and wins if the two conflict.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "the budget must be above 0 and at most max_epochs, and the entropy from 0 to 1"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """One row for each time that a document is taken: its own columns and :data:`MIXTURE_COLUMNS`.

    Tokens are the runs between ASCII white space in the whole ``text``. A source never exceeds its budget, and
    falls short of it by less than one document. To interleave the sources, read the blocks by ``block_order``.
    The result depends only on the rows and the seed.

    A null ``source`` is a source like any other. Rows whose text is null or blank have no tokens and are not
    taken. Repeated rows each count; rows that agree in source, id (null or not) and length are taken or left
    together. Input columns named like the added ones are replaced. No rows give no rows.
    """
    added = {name: F.col(name) for name in MIXTURE_COLUMNS}
    kept = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    ]
    return _taken(docs, target, block_tokens, seed).select(*kept, *added)


def resample_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 16,
    seed: int = 0,
    order_path: str | None = None,
) -> DataFrame:
    """The rows of :func:`mix_sources` exactly as they came in, without added columns.

    At ``order_path``, a new table gets each row's ``doc_id``, ``epoch`` and ``block_order``.
    """
    taken = _taken(docs, target, block_tokens, seed)
    if order_path:
        taken.select("row.doc_id", "epoch", "block_order").write.parquet(order_path)
    return taken.select("row.*")


def solve_exponent(sizes: DataFrame, target: MixTarget) -> float:
    """The exponent for sources with the given token totals, one ``size`` per row.

    It is the largest that reaches the target entropy, raised if need be to the smallest that keeps within the
    repetition limit. Entropy and repetition both fall as the exponent grows, so it can be bisected. To save jobs,
    each one judges all the midpoints that the next several halvings could ask for.
    """
    histogram = sizes.groupBy("size").agg(F.count("*").alias("sources"))
    slack = 1e-12
    sources = F.col("sources")
    size = F.col("size")
    exponent = F.col("exponent")
    mass = sources * F.pow(size, exponent)
    entropy = F.log(F.sum(mass)) - exponent * F.sum(mass * F.log(size)) / F.sum(mass)
    most_epochs = (
        F.pow(F.min(size), exponent - 1)
        / F.sum(mass)
        * F.sum(sources * size)
        * target.budget
    )
    is_too_peaked = entropy < target.entropy * F.log(F.sum(sources)) - slack
    is_high_enough = (is_too_peaked & (most_epochs <= target.max_epochs + slack)).alias(
        "is_high_enough"
    )

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / 2**_HALVINGS_PER_JOB
        midpoints = F.transform(
            F.sequence(F.lit(1), F.lit(2**_HALVINGS_PER_JOB)),
            lambda number: low + number * step,
        )
        judged = (
            histogram.withColumn("exponent", F.explode(midpoints))
            .groupBy("exponent")
            .agg(is_high_enough)
        )
        lowest = judged.filter("is_high_enough").agg(F.min("exponent")).first()[0]
        if lowest is None:
            break
        low, high = lowest - step, lowest
    return high


def _taken(
    docs: DataFrame, target: MixTarget, block_tokens: int, seed: int
) -> DataFrame:
    rows = docs.filter(F.col("text").rlike(r"\S")).select(
        "source",
        F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")).alias("place"),
        F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    plan = _build_sampling_plan(rows.drop("row"), target, block_tokens, seed)
    is_early = F.struct(
        _block_order("full_epochs", seed).alias("block_order"), "place"
    ) < F.col("stop")
    times = F.col("full_epochs") + is_early.cast("int")
    return (
        lookup_join(rows, plan, ["source"])
        .withColumn("block", _block_id())
        .withColumn(
            "epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)))
        )
        .withColumn("block_order", _block_order("epoch", seed))
    )


def _build_sampling_plan(
    rows: DataFrame, target: MixTarget, block_tokens: int, seed: int
) -> DataFrame:
    """Per source: its weight, its number of blocks and whole epochs, and the first document left out after them."""
    with scratch_tables(rows.sparkSession) as step_table:
        rows = step_table(rows)
        sizes = step_table(rows.groupBy("source").agg(F.sum("n_tokens").alias("size")))
        are_few = sizes.count() <= MAX_BROADCAST_ROWS

        def per_source(table: DataFrame) -> DataFrame:
            return F.broadcast(table) if are_few else table

        budgets = _compute_token_budgets(sizes, target, block_tokens)
        placed = (
            lookup_join(rows, per_source(budgets), ["source"])
            .withColumn("block", _block_id())
            .withColumn("block_order", _block_order("full_epochs", seed))
            .withColumn("band", F.shiftright("block_order", 64 - _BAND_BITS))
        )
        narrowed = placed
        for level in ("band", "block_order"):
            last = per_source(_find_budget_cutoff(narrowed, [level]))
            narrowed = lookup_join(placed.drop("left"), last, ["source", level])
        stops = _find_budget_cutoff(narrowed, ["block_order", "place"])
        stops = stops.select("source", F.struct("block_order", "place").alias("stop"))
        return per_source(
            materialize(
                lookup_join(budgets, per_source(stops), ["source"]).drop("left")
            )
        )


def _compute_token_budgets(
    sizes: DataFrame, target: MixTarget, block_tokens: int
) -> DataFrame:
    exponent = solve_exponent(sizes, target)
    mass, tokens = sizes.agg(F.sum(F.pow("size", exponent)), F.sum("size")).first()
    weight = F.pow("size", exponent) / mass
    wanted = F.round(weight * target.budget * tokens)
    return sizes.withColumn(
        "budget", F.floor(F.least(wanted, F.col("size") * target.max_epochs))
    ).select(
        "source",
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        F.ceil(F.col("size") / block_tokens).alias("blocks"),
        F.expr("int(budget div size)").alias("full_epochs"),
        (F.col("budget") % F.col("size")).alias("left"),
    )


def _find_budget_cutoff(placed: DataFrame, order: list[str]) -> DataFrame:
    """Per source, the first step in this order that no longer fits, and the tokens ``left`` on reaching it."""
    steps = placed.groupBy("source", "left", *order).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    before = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy(*order)
    ) - F.col("n_tokens")
    reached = steps.withColumn("left", F.col("left") - before)
    return reached.filter(F.col("left").between(0, F.col("n_tokens") - 1)).select(
        "source", *order, "left"
    )


def _block_id() -> Column:
    return F.pmod("place", "blocks").cast("int")


def _block_order(epoch: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "source", epoch, "block")
