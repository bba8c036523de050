"""Mix sources to target weights by allocating token budgets over a tree of domains, languages and sources.

A node's budget is split among its children by weight. Each child is capped at its capacity, and any shortfall is
redistributed to its siblings. Only when they are also exhausted does the shortfall propagate to the parent's
siblings. Each leaf is sampled in epochs, each with its own seeded order, until its budget is reached.

The tree stays in Spark, with one row per leaf. To avoid sorting a whole leaf, tokens are summed per sort key range,
and only the range in which the budget is reached is sorted to find the last document. Selection then filters on that
cutoff, so texts are not shuffled as long as the leaf table is small enough for Spark to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.llm.frames import join_results, temp_column_name
from voltrail.llm.text import word_count
from voltrail.sources.workspace import stage

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a data mixture.

    `weights` maps paths such as `("web",)`, `("web", "en")` or `("web", "en", "news")` to a weight relative to sibling
    nodes. Weights default to 1, and a weight of 0 excludes the node. `domains` maps sources to domains; unmapped
    sources use `default_domain`. The budget is `total_tokens` if set, otherwise `corpus_share` times the input token
    count. No document is used more than `max_epochs` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.max_epochs < 1
            or min([self.corpus_share, self.total_tokens or 0, *self.weights.values()])
            < 0
        ):
            raise ValueError(
                "weights and budgets cannot be negative, and there must be at least one epoch"
            )
        if any(
            not 1 <= len(path) <= len(LEVELS) or isinstance(path, str)
            for path in self.weights
        ):
            raise ValueError(
                f"weights are keyed by tuples that start at the top of {LEVELS}"
            )


def mix_sources(
    docs_df: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the sampled rows with all their columns and the zero-based `epoch` in which each was selected.

    `docs_df` must have `doc_id`, `lang` and `source`. `token_count` defaults to the word count of `text`. Each leaf
    contributes the shortest prefix of its epochs that reaches its budget, so it overshoots by less than one document.
    A null language or source is treated as a regular node. Null or empty texts and null or negative counts are treated
    as zero tokens and never selected. Rows in a leaf with the same id, including null, share a sort key and are
    selected together.
    """
    return select_mixture(
        docs_df, plan_mixture(docs_df, config, token_count), config, token_count
    )


def plan_mixture(
    docs_df: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's `documents`, `tokens`, `budget`, `full_epochs` and partial-epoch cutoff (`cut`)."""
    doc_length = F.greatest(
        word_count("text") if token_count is None else token_count.cast("long"),
        F.lit(0),
    )
    leaf_cols = [
        column.alias(level) for level, column in _leaf_key_columns(config).items()
    ]
    lengths_df = stage(docs_df.select(*leaf_cols, "doc_id", doc_length.alias("length")))
    leaves_df = lengths_df.groupBy(*LEVELS).agg(
        F.count("*").alias("documents"), F.sum("length").alias("tokens")
    )

    tokens_per_epoch = F.greatest("tokens", F.lit(1))
    budgets_df = stage(
        allocate_token_budgets(stage(leaves_df), config)
        .withColumn("remainder", F.col("budget") % tokens_per_epoch)
        .withColumn(
            "full_epochs",
            F.round((F.col("budget") - F.col("remainder")) / tokens_per_epoch).cast(
                "int"
            ),
        )
    )
    cutoffs_df = _compute_epoch_cutoffs(
        lengths_df, budgets_df.filter(F.col("remainder") > 0), config
    )
    return stage(
        join_results(budgets_df.drop("remainder"), cutoffs_df, _key_columns(LEVELS))
    )


def select_mixture(
    docs_df: DataFrame,
    plan_df: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Apply a mixture plan, returning each row once per `epoch` in which it is selected."""
    plan_col = temp_column_name()
    leaf_plan = F.col(plan_col)
    in_partial_epoch = F.coalesce(
        _place(leaf_plan["full_epochs"], config) <= leaf_plan["cut"], F.lit(False)
    )
    n_epochs = leaf_plan["full_epochs"] + in_partial_epoch.cast("int")
    has_tokens = (
        F.col("text").rlike(r"\S")
        if token_count is None
        else token_count.cast("long") > 0
    )
    joined_df = join_results(
        docs_df.filter(has_tokens),
        plan_df.select(*LEVELS, "full_epochs", "cut"),
        _leaf_key_columns(config),
        into=plan_col,
    )
    return (
        joined_df.filter(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .drop(plan_col)
    )


def allocate_token_budgets(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer `budget` to leaves with a `tokens` column. Budgets sum to the target, capped at total capacity."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0)
        )

    is_included = (
        F.least(*(_node_weight(depth, config) for depth in range(1, len(LEVELS) + 1)))
        > 0
    )
    capacity = F.sum(
        F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0)
    )
    budgets_df = None
    for depth in range(1, len(LEVELS) + 1):
        node_keys = LEVELS[:depth]
        parent_keys = LEVELS[: depth - 1]
        nodes_df = (
            leaves_df.groupBy(*node_keys)
            .agg(capacity.alias("capacity"))
            .withColumn("weight", _node_weight(depth, config))
        )
        nodes_df = (
            join_results(nodes_df, budgets_df, _key_columns(parent_keys))
            if parent_keys
            else nodes_df.withColumn("budget", F.lit(total_budget))
        )
        budgets_df = _allocate_child_budgets(nodes_df, node_keys)
    return join_results(leaves_df, budgets_df, _key_columns(LEVELS))


def source_domain(config: MixtureConfig) -> Column:
    """Map `source` to its domain, falling back to `default_domain`."""
    sources, domains = (
        F.lit([*names]).cast("array<string>")
        for names in (config.domains, config.domains.values())
    )
    mapped_domain = F.try_element_at(
        F.map_from_arrays(sources, domains), F.col("source")
    )
    return F.coalesce(mapped_domain, F.lit(config.default_domain))


def _allocate_child_budgets(nodes_df: DataFrame, node_keys: list[str]) -> DataFrame:
    """Split the parent's `budget` by water-filling: each child gets `weight` times a common level, up to `capacity`.

    Children are sorted by capacity-to-weight ratio. Each yields a candidate level: the remaining budget divided by the
    remaining weight, assuming all preceding children are at capacity. The common level is the largest candidate.
    """
    sibling_window = Window.partitionBy(*node_keys[:-1])
    saturation_window = sibling_window.orderBy(
        F.try_divide("capacity", "weight"), node_keys[-1]
    )
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(
            F.try_divide("capacity", "weight").desc(), F.desc(node_keys[-1])
        )
    )
    exact_budget = F.least(
        "capacity", F.col("weight") * F.zeroifnull(F.max("level").over(sibling_window))
    )

    # Distribute the tokens left after rounding down using the largest remainder method.
    remainder_window = sibling_window.orderBy(
        F.col("whole") - F.col("exact"), node_keys[-1]
    )
    should_round_up = F.row_number().over(remainder_window) <= F.col("budget") - F.sum(
        "whole"
    ).over(sibling_window)
    return (
        nodes_df.withColumn(
            "level",
            F.try_divide(F.col("budget") - preceding_capacity, remaining_weight),
        )
        .withColumn("exact", exact_budget)
        .withColumn("whole", F.floor("exact"))
        .select(
            *node_keys,
            F.least("capacity", F.col("whole") + should_round_up.cast("long")).alias(
                "budget"
            ),
        )
    )


def _compute_epoch_cutoffs(
    lengths_df: DataFrame, leaves_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the sort key at which each leaf's partial epoch reaches its `remainder` of tokens."""
    range_keys = [*LEVELS, "range"]
    n_ranges = F.ceil(F.sqrt("documents"))
    bucketed_df = (
        join_results(lengths_df, leaves_df, _key_columns(LEVELS))
        .filter(F.col("remainder").isNotNull())
        .withColumn("place", _place(F.col("full_epochs"), config))
        .withColumn("range", F.floor((F.col("place") / 2.0**64 + 0.5) * n_ranges))
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Return the `order_col` group that exhausts each leaf's remainder, and the remainder at its start."""
        totals_df = df.groupBy(*LEVELS, order_col, "remainder").agg(
            F.sum("length").alias("length")
        )
        preceding_tokens = F.sum("length").over(
            Window.partitionBy(*LEVELS).orderBy(order_col)
        ) - F.col("length")
        remaining_df = totals_df.withColumn(
            "remainder", F.col("remainder") - preceding_tokens
        )
        return remaining_df.filter(F.col("remainder").between(1, F.col("length"))).drop(
            "length"
        )

    cutoff_ranges_df = stage(find_cutoff(bucketed_df, "range"))
    candidates_df = join_results(
        bucketed_df, cutoff_ranges_df, _key_columns(range_keys)
    ).filter(F.col("remainder").isNotNull())
    return find_cutoff(candidates_df, "place").select(
        *LEVELS, F.col("place").alias("cut")
    )


def _leaf_key_columns(config: MixtureConfig) -> dict[str, Column]:
    return {
        "domain": source_domain(config),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def _node_weight(depth: int, config: MixtureConfig) -> Column:
    """Return the weight of a row's node at the given depth, defaulting to 1."""
    overrides = [
        (path, weight) for path, weight in config.weights.items() if len(path) == depth
    ]
    if not overrides:
        return F.lit(1.0)
    map_args = (
        arg
        for path, weight in overrides
        for arg in (F.lit([*path]).cast("array<string>"), F.lit(float(weight)))
    )
    return F.coalesce(
        F.try_element_at(F.create_map(*map_args), F.array(*LEVELS[:depth])), F.lit(1.0)
    )


def _place(epoch: Column, config: MixtureConfig) -> Column:
    """Return a document's seeded pseudorandom sort key for an epoch."""
    return F.xxhash64(F.lit(config.seed), epoch, "doc_id")


def _key_columns(names: list[str]) -> dict[str, Column]:
    return {name: F.col(name) for name in names}
