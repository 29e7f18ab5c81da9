"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in random order, reshuffled for every allowed repeat. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the
source's weight. All queues are range-sorted by finish time and truncated at the budget. Every
prefix of the mix therefore approximates the weights, and the share of an exhausted source is
redistributed to the others.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal, quoted
from loanloom.llm.rows import ROW_KEY, join_documents, select_with_row_key
from loanloom.llm.words import WORD_PATTERN
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.ordered import (
    group_sum,
    ordered_groups,
    ordered_table,
    running_sum,
)
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

_IDENTITY_COLUMNS = "doc_id, source"
# Non-null key that sorts sources in code point order, with the null source last.
_QUEUE_KEY = "coalesce('0' || source, '1')"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a
    sequence assigned round-robin to the sources in code point order, null last. The budget is
    ``budget_share`` times the total word count. Each document is sampled at most ``max_repeats``
    times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and max_repeats >= 1"
            )

    def weight_sql(self) -> str:
        """Return a SQL expression for the weight, given ``source`` and its 1-based ``rank``."""
        if isinstance(self.weights, Mapping):
            cases = (
                f"WHEN source <=> {literal(s)} THEN {w}D"
                for s, w in self.weights.items()
            )
            return f"CASE {' '.join(cases)} ELSE 0D END"
        return f"{literal(list(map(float, self.weights)))}[(rank - 1) % {len(self.weights)}]"


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, source and positions for each input row.

    Sizes are in words. ``target`` is the source's share of the budget, ``taken`` is the number of
    words the document contributes, and ``positions`` holds the word offsets of its copies in the
    mix. Null counts as its own source, duplicate rows are queued separately, and texts without
    words are never sampled. Ties in finish time are broken by source order, so the plan does not
    depend on the partitioning.
    """
    return _build_plan(docs, config).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), position_column: str | None = None
) -> DataFrame:
    """Return each document, with all its columns, once per copy selected by :func:`plan_mix`.

    If ``position_column`` is set, sort by it to recover the order of the mix. Rows with the same
    id, source and text are all represented by one of them.
    """
    selected = _build_plan(docs, config).selectExpr(
        *ROW_KEY, "explode(positions) AS position"
    )
    extra_cols = [f"position AS {quoted(position_column)}"] if position_column else []
    return join_documents(selected, docs, _IDENTITY_COLUMNS).selectExpr(
        "document.*", *extra_cols
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = materialize(
        select_with_row_key(
            docs,
            "doc_id",
            "source",
            f"{_QUEUE_KEY} AS queue",
            f"coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0L) AS size",
            "monotonically_increasing_id() AS row",
            identity=_IDENTITY_COLUMNS,
        )
    )
    sources, budget = _compute_targets(doc_sizes, config)
    schedule = ordered_table(
        _compute_finish_times(doc_sizes, sources, config), ["finish", "queue"]
    )
    selected = (
        schedule.add(words=running_sum("size"))
        .rows()
        .where(f"words - size / 2 <= {budget}D")
    )
    allocations = aggregate(
        selected,
        ["row"],
        taken="sum(size)",
        positions="sort_array(collect_list(words - size))",
    )
    return with_columns(
        sources.attach(doc_sizes, spread_by="row").join(allocations, "row", "left"),
        taken="coalesce(taken, 0)",
        positions="coalesce(positions, array())",
    )


def _compute_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[LookupTable, float]:
    """Return a lookup of each source's size, weight, target and word offset, and the budget."""
    totals = aggregate(
        doc_sizes, ["queue", "source"], source_size="sum(size)", _rows="count(*)"
    )
    ranked = ordered_groups(materialize(totals), [], ["queue"]).add(
        rank=running_sum("1"), words_so_far=running_sum("source_size")
    )
    sources = with_columns(
        ranked.rows(),
        weight=config.weight_sql(),
        most=f"{config.max_repeats} * source_size",
    ).selectExpr("*", "coalesce(try_divide(most, weight), double('inf')) AS dry_at")

    # Water-filling: assume all earlier sources are exhausted and the rest split the remaining
    # budget by weight. Each estimate is a lower bound on words per unit weight; the max is exact.
    cumulative = ordered_groups(sources, [], ["dry_at", "queue"]).add(
        most_so_far=running_sum("most"),
        weight_so_far=running_sum("weight"),
        all_weight=group_sum("weight"),
        all_words=group_sum("source_size"),
    )
    budget = f"all_words * {config.budget_share}D"
    estimate = f"try_divide({budget} - (most_so_far - most), all_weight - weight_so_far + weight)"
    words_per_weight, budget = aggregate(
        cumulative.rows().where("weight > 0"),
        [],
        level=f"coalesce(max({estimate}), 0D)",
        budget=f"coalesce(max({budget}), 0D)",
    ).first()
    targets = sources.selectExpr(
        "queue",
        "source_size",
        "weight",
        f"least(most, weight * {words_per_weight}D) AS target",
        "words_so_far - source_size AS words_before",
        "_rows",
    )
    return LookupTable(targets, ["queue"]), budget


def _compute_finish_times(
    doc_sizes: DataFrame, sources: LookupTable, config: MixConfig
) -> DataFrame:
    """Return one row per allowed copy of a document, with its virtual ``finish`` time."""
    random_key = f"xxhash64({config.seed}, copy, id_hash, text_hash) AS draw"
    copies = (
        doc_sizes.where("size > 0")
        .selectExpr("*", f"explode(sequence(1, {config.max_repeats})) AS copy")
        .selectExpr("queue", "copy", random_key, "row", "size")
    )
    # Use one running sum across all queues so that large sources are also split into blocks.
    queued = ordered_table(copies, ["queue", "copy", "draw", "row"]).add(
        words=running_sum("size")
    )
    finish_time = f"(words - {config.max_repeats} * words_before) / weight AS finish"
    weighted = sources.attach(queued.rows(), spread_by="row").where("weight > 0")
    return weighted.selectExpr(finish_time, "queue", "row", "size")
