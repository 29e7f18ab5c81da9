from collections import Counter

import pytest

from loanloom.llm import jobs
from loanloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    table_rows,
    tokenize,
)

ROWS = [
    (i, generate_text(i, 5 + i % 23), None, "hot" if i % 3 else f"s{i % 12}")
    for i in range(300)
]


def reference_targets(sizes, weights, budget, max_repeats):
    targets, uncapped = dict.fromkeys(sizes, 0), {s for s in sizes if weights.get(s)}
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(weights[s] for s in uncapped)
        capped = {s for s in uncapped if scale * weights[s] > max_repeats * sizes[s]}
        if not capped:
            return targets | {s: scale * weights[s] for s in uncapped}
        targets |= {s: max_repeats * sizes[s] for s in capped}
        uncapped -= capped
    return targets


def assert_plan_matches_mix(plan, rows, mix):
    sizes, weights = Counter(), mix.weights
    for row in rows:
        sizes[row[3]] += len(tokenize(row[1]))
    if not isinstance(weights, dict):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    budget = mix.budget_share * sizes.total()
    targets = reference_targets(sizes, weights, budget, mix.max_repeats)
    assert Counter((p.doc_id, p.size, p.source) for p in plan) == Counter(
        (row[0], len(tokenize(row[1])), row[3]) for row in rows
    )
    for p in plan:
        assert (p.source_size, p.target) == (
            sizes[p.source],
            pytest.approx(targets[p.source]),
        )
        assert p.taken == p.size * len(p.positions) <= mix.max_repeats * p.size

    # Document copies are contiguous and ordered by virtual finish time.
    sampled_sizes, finish_times = Counter(), []
    copies = [(position, p.size, p.source) for p in plan for position in p.positions]
    for position, size, source in sorted(copies):
        assert position == sampled_sizes.total()
        sampled_sizes[source] += size
        finish_times.append(sampled_sizes[source] / weights[source])
    assert finish_times == sorted(finish_times)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(p.size for p in plan)
        repeats = {len(p.positions) for p in plan if p.source == source and p.size} or {
            0
        }
        assert max(repeats) - min(repeats) <= 1


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig((1, 2, 3)),
        MixConfig({"hot": 0.1, "s3": 2.5, None: 1}, 0.5, 2),
        MixConfig((1, 0), budget_share=9),
    ],
    ids=["dealt weights", "named weights", "more than there is"],
)
def test_plan_meets_source_targets_in_weighted_fair_order(spark, at_scale, mix):
    rows = [*ROWS, *EDGE_CASE_DOCS, (500, " ", None, "wordless")]
    assert_plan_matches_mix(plan_mix(documents(spark, rows), mix).collect(), rows, mix)


def test_mixed_rows_match_plan_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS + EDGE_CASE_DOCS)
    mix = MixConfig((3, 1))
    plan = plan_mix(docs.coalesce(1), mix).collect()
    mixed = mix_documents(docs.repartition(3), mix, position_column="at")
    assert mixed.dtypes[:-1] == docs.dtypes
    assert Counter(
        (row.at, row.doc_id, row.source, row.position) for row in mixed.collect()
    ) == (
        Counter(
            (pos, p.doc_id, p.source, "position") for p in plan for pos in p.positions
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_plan_mix_handles_empty_input(spark, rows):
    plan = plan_mix(documents(spark, rows)).collect()
    assert [p[:5] for p in plan] == [(1, 0, 0, 0, 0)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))


def test_source_mixing_job_matches_reference_without_python_udfs(spark, sample_dir):
    plan = jobs.source_mixing(spark, sample_dir)
    rows = table_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    assert_plan_matches_mix(plan.collect(), rows, jobs.SOURCE_MIX)
    assert "Python" not in get_executed_plan(plan) and "Arrow" not in get_executed_plan(
        plan
    )
