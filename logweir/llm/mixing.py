"""Temperature sampling: rebalance the sources' token shares to meet a target, then sample a training stream.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. Exponent 1 keeps the original
distribution, and 0 makes it uniform. Lowering the exponent increases both the entropy of the weights and the
oversampling of the smallest source, so a single bisection handles either constraint. All steps are DataFrame
operations and sources are never collected to the driver, so this scales to one source per web host.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.frames import temp_column_name, stored
from logweir.operators.arguments import require_positive
from logweir.operators.lookup import broadcast_if_small, join_summary
from logweir.operators.ordering import with_running_totals
from logweir.operators.totals import count_rows, sum_of

# Each pass over the sources evaluates every exponent that the next seven bisection steps could need.
BISECTIONS_PER_PASS = 7
BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Constraints and sampling settings for the mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps the passes over any source and takes precedence, so an ``entropy`` of 1.0 requests the most
    uniform mix within that cap. ``budget`` is the number of tokens to sample and defaults to the corpus total.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        require_positive(
            max_epochs=self.max_epochs,
            budget=self.budget,
            block_tokens=self.block_tokens,
        )
        if not 0 <= self.entropy <= 1:
            raise ValueError(f"entropy must lie between 0 and 1, not {self.entropy}")


@dataclass(frozen=True)
class MixResult:
    """Source weights and the training stream sampled from them.

    ``weights`` has one row per source: ``source``, ``source_tokens``, ``exponent``, ``weight`` and ``budget``.
    ``draws`` has one row per sampled occurrence of a document: ``doc_id``, ``source``, ``n_tokens``, ``epoch``,
    ``block``, the source's ``weight`` and ``exponent``, and ``position``, a contiguous index into the stream.
    """

    weights: DataFrame
    draws: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per time it was sampled, without adding columns."""
        key_col = temp_column_name()
        count_col = temp_column_name()
        join_key = F.struct("doc_id", "source")
        counts = stored(
            self.draws.groupBy(join_key.alias(key_col)).agg(
                F.count("*").cast("int").alias(count_col)
            )
        )
        sampled = docs.join(broadcast_if_small(counts), join_key == F.col(key_col))
        return sampled.withColumn(
            count_col, F.explode(F.array_repeat(F.lit(0), F.col(count_col)))
        ).drop(key_col, count_col)


def word_count(text: Column) -> Column:
    """Estimate the token count without a tokenizer: the word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> MixResult:
    """Compute a weight for each ``source`` and sample whole documents to fill its token budget.

    ``tokens`` defaults to `word_count` of ``text``. Each source's documents are hash-partitioned into blocks, whose
    order is randomized every epoch. Sampling stops at the document boundary nearest the budget, so sample counts
    within a source differ by at most one. Blocks from all sources are interleaved by the fraction of budget consumed.

    Null is treated as its own source. Every document counts as at least one token, even if null or empty. Rows with
    the same ``doc_id`` and ``source`` count as one document, with their tokens summed. Empty input yields no draws.
    """
    tokens = F.greatest(
        (word_count(F.col("text")) if tokens is None else tokens).cast("bigint"),
        F.lit(1),
    )
    doc_sizes = stored(
        docs.groupBy("doc_id", "source").agg(F.sum(tokens).alias("n_tokens"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("row_count")
    )
    weights = stored(_compute_source_weights(stored(sources), target))

    num_blocks = F.ceil(F.col("source_tokens") / target.block_tokens)
    block_docs = join_summary(
        doc_sizes, weights, ["source"], ["doc_id"], is_stored=True
    )
    block_docs = block_docs.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(target.seed), "doc_id"), num_blocks)
    )
    sampled = stored(
        _fill_budgets(
            block_docs, _schedule_block_visits(block_docs, target.seed), target.seed
        )
    )
    stream = with_running_totals(
        sampled, ["progress", "source", "spent"], {"rank": count_rows()}
    )
    draws = stream.selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "rank - 1 AS position",
        "weight",
        "exponent",
    )
    return MixResult(weights.drop("row_count"), draws)


def _compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    num_sources, total, min_tokens = sources.agg(
        F.count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    budget = target.budget or total or 0
    if num_sources and budget > target.max_epochs * total:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total} within {target.max_epochs} epochs"
        )
    share = F.col("source_tokens") / (total or 1)
    exponent, normalizer = 1.0, 1.0
    if num_sources > 1:
        shares = sources.select(share.alias("share"))
        weight_cap = target.max_epochs * min_tokens / budget
        exponent, normalizer = _bisect_exponent(
            shares,
            target.entropy * math.log(num_sources),
            min_tokens / total,
            weight_cap,
        )
    weight = F.pow(share, exponent) / normalizer
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": F.round(weight, 12),
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def _bisect_exponent(
    shares: DataFrame, min_entropy: float, min_share: float, weight_cap: float
) -> tuple[float, float]:
    """Return the sampling exponent and its normalizing constant, the sum of ``share ** exponent``.

    Chooses the largest exponent that reaches ``min_entropy``, unless that would push the smallest source's weight
    above ``weight_cap``.
    """

    def exceeds_cap(trial) -> bool:
        return min_share**trial.exponent / trial.scale > weight_cap

    low = 0.0
    high = 1.0
    steps = 1 << BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        step_indices = F.explode(F.sequence(F.lit(0), F.lit(steps)))
        trials = sorted(
            shares.withColumn("step", step_indices)
            .withColumn("exponent", low + (high - low) * F.col("step") / steps)
            .withColumn("raised", F.pow("share", "exponent"))
            .groupBy("exponent")
            .agg(
                F.sum("raised").alias("scale"),
                F.sum(F.col("raised") * F.log("raised")).alias("information"),
            )
            .selectExpr(
                "exponent", "scale", "ln(scale) - information / scale AS entropy"
            )
            .collect()
        )
        index = bisect_left(
            trials,
            True,
            1,
            steps,
            key=lambda t: t.entropy < min_entropy and not exceeds_cap(t),
        )
        lower, upper = trials[index - 1], trials[index]
        low, high = lower.exponent, upper.exponent
    best = upper if upper.entropy >= min_entropy or exceeds_cap(lower) else lower
    return best.exponent, best.scale


def _schedule_block_visits(block_docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch. ``spent`` is the source's running token total before the block."""
    blocks = block_docs.groupBy("source", "block", "source_tokens", "budget").agg(
        F.sum("n_tokens").alias("size")
    )
    schedule = (
        stored(blocks.where("budget > 0"))
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((budget - 1) DIV source_tokens)))")
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "block", "epoch"))
    )
    schedule = with_running_totals(
        schedule, ["epoch", "turn", "block"], {"spent": sum_of("size")}, ["source"]
    )
    return schedule.withColumn("spent", F.expr("spent - size")).where("spent < budget")


def _fill_budgets(block_docs: DataFrame, schedule: DataFrame, seed: int) -> DataFrame:
    """Expand the scheduled blocks into documents, randomizing their order every epoch.

    A document is kept if at least half of its tokens fit within its source's budget.
    """
    block_key = F.struct("source", "block").alias("place")
    window = Window.partitionBy("place", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    return (
        block_docs.select("*", block_key)
        .join(
            schedule.select(
                block_key, "epoch", "spent", F.expr("spent / budget AS progress")
            ),
            "place",
        )
        .withColumn(
            "spent",
            F.col("spent")
            + F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .where("2 * spent - n_tokens <= 2 * budget")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "weight",
            "exponent",
            "progress",
            "spent",
        )
    )
