from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
)
from tillflow.llm.apportionment import allocate_capped_shares, sainte_lague
from tillflow.llm.mixing import (
    MixConfig,
    fixed_weights,
    mix_documents,
    plan_mix,
    repeating_weights,
)

MIX = MixConfig(
    repeating_weights(5, 2, 1), budget=1.5, max_passes=2, shard_documents=20
)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        document(100 + n, generate_text(n, 5 * n), source="abccc"[n % 5])
        for n in range(120)
    ),
]


@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30)), max_size=7),
)
@settings(deadline=None, database=None, max_examples=300)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(seats, parties):
    weights = [weight for weight, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible_parties := [
            party
            for party, cap in enumerate(caps)
            if weights[party] and allocated[party] < cap
        ]:
            allocated[
                max(
                    eligible_parties,
                    key=lambda party: Fraction(
                        weights[party], 2 * allocated[party] + 1
                    ),
                )
            ] += 1
    assert sainte_lague(seats, weights, caps) == allocated


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(80, [5, 2, 1, 0], [20, 30, 100, 100]) == [
        20,
        30,
        30,
        0,
    ]
    assert allocate_capped_shares(80, [1, 1], [10, 20]) == [10, 20]


def test_plan_meets_source_targets_and_samples_each_word_at_most_twice(spark):
    plan_rows = plan_mix(make_documents_df(spark, ROWS), MIX).collect()
    source_sizes = Counter()
    for row in ROWS:
        source_sizes[row["source"]] += len((row["text"] or "").encode().split())
    sources = ["Web", "a", "b", "c", "web", "ü", None]
    targets = allocate_capped_shares(
        Fraction(3, 2) * source_sizes.total(),
        [5, 2, 1, 5, 2, 1, 5],
        [2 * source_sizes[name] for name in sources],
    )

    assert len(plan_rows) == len(ROWS)
    for source, target in zip(sources, targets):
        source_rows = [row for row in plan_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_sizes[source], float(target))
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            float(target), abs=2 * MIX.block_words
        )
    for row in plan_rows:
        sample_counts = Counter(
            offset
            for span in row.spans
            for offset in range(span.start, span.start + span.length)
        )
        assert sample_counts.total() == row.taken
        assert all(
            0 <= offset < row.size and count <= 2
            for offset, count in sample_counts.items()
        )
    assert len({row.shard for row in plan_rows if row.source == "c"}) == 4


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_documents_df(spark, ROWS)
    config = replace(MIX, budget=0.5)
    cases = [
        (docs_df, config),
        (docs_df.repartition(5), config),
        (docs_df, replace(config, seed=1)),
    ]
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(plan_mix(*case), "doc_id", "taken") for case in cases
    )
    assert baseline == repartitioned != reseeded


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    sources = ["small"] * 5 + ["large"] * 30 + ["out"] * 5
    rows = [
        document(n, generate_text(n, 16), source=source)
        for n, source in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, [*rows, document(99, None, source="small")])
    mixed_df = mix_documents(
        docs_df,
        MixConfig(fixed_weights({"small": 1, "large": 1}), budget=0.5, max_passes=3),
    )
    assert mixed_df.columns == docs_df.columns
    assert mixed_df.subtract(docs_df).isEmpty()
    counts_df = mixed_df.groupBy("source", "doc_id").count()
    assert (
        collect_sorted_rows(counts_df, "source", "count")
        == [("large", 1)] * 10 + [("small", 2)] * 5
    )


def test_mix_is_empty_when_input_has_no_documents_or_no_words(spark):
    assert plan_mix(make_documents_df(spark, []), MIX).isEmpty()
    assert collect_sorted_rows(
        plan_mix(make_documents_df(spark, [document(1, None)]), MIX), "target", "taken"
    ) == [(0.0, 0)]
