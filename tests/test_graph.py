import itertools
import random
from collections import Counter

import pytest

from tests.builders import (
    make_df,
    collect_sorted_rows,
    session,
    make_stored_event,
    make_stored_purchase,
)
from tests.compare import run_sql
from tillflow.operators.audience import find_linked_user_groups
from tillflow.operators.graph import page_rank
from tillflow.operators.products import find_co_purchased_products
from tillflow.plans.audience import linked_user_groups


def reference_components(events):
    components = {event["user_id"]: {event["user_id"]} for event in events}
    first_user_by_session = {}
    for event in events:
        if event["session_id"] is not None:
            linked_user = first_user_by_session.setdefault(
                event["session_id"], event["user_id"]
            )
            if components[linked_user] is not components[event["user_id"]]:
                merged = components[linked_user] | components[event["user_id"]]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )


def test_linked_user_groups_match_reference_on_sample_data(spark, sample_shop):
    events = run_sql(
        "SELECT user_id, session_id FROM stored_events", sample_shop
    ).to_pylist()
    assert collect_sorted_rows(
        linked_user_groups(spark, sample_shop)
    ) == reference_components(events)


def test_linked_user_groups_handle_long_chains_hubs_and_large_sessions(spark, sliced):
    chain = [f"link{n}" for n in random.Random(0).sample(range(100), 100)]
    sessions = [
        *itertools.pairwise(chain),
        *(("guest", f"fan{n}") for n in range(60)),
        [f"crowd{n}" for n in range(60)],
        ("alone", "alone"),
        ("\U0001f6d2", "～"),
    ]
    events = [
        make_stored_event(user_id=u, session_id=session(n))
        for n, users in enumerate(sessions)
        for u in users
    ]
    events += [
        make_stored_event(user_id=user, session_id=None)
        for user in ("guest", "alone", "no session")
    ]
    assert collect_sorted_rows(
        find_linked_user_groups(make_df(spark, "stored_events", events))
    ) == reference_components(events)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param({("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1}, id="dead ends"),
        pytest.param(
            {("a", "b"): 1, ("b", "c"): 2, ("c", "a"): 1, ("d", "a"): 5},
            id="no dead end",
        ),
        pytest.param({}, id="no edges"),
    ],
)
def test_page_rank_matches_reference_power_iteration(spark, monkeypatch, edges):
    monkeypatch.setattr("tillflow.operators.graph._MAX_BROADCAST_NODES", 4)
    scores = dict.fromkeys("abcd", 1 / 4)
    out_weights = {
        node: sum(weight for (source, _), weight in edges.items() if source == node)
        for node in scores
    }
    for _ in range(7):
        scores = {
            node: 0.15 / 4
            + 0.85
            * sum(
                s
                * (
                    edges.get((n, node), 0) / out_weights[n]
                    if out_weights[n]
                    else 1 / 4
                )
                for n, s in scores.items()
            )
            for node in scores
        }
    ranks_df = page_rank(
        make_df(spark, {"node": "string"}, [{"node": node} for node in scores]),
        make_df(
            spark,
            {"source": "string", "target": "string", "weight": "bigint"},
            [
                {"source": a, "target": b, "weight": weight}
                for (a, b), weight in edges.items()
            ],
        ),
        iterations=7,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores)


def test_baskets_exceeding_block_size_count_each_pair_once(spark, sliced):
    baskets = ["abcdefghijklmnopq", "abcdefghijklmnopq", "acegikmo", "ab", "ab", "z"]
    purchases = [
        make_stored_purchase(session_id=session(n), product_id=product)
        for n, basket in enumerate(baskets)
        for product in basket * 2
    ]
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    pairs_df = find_co_purchased_products(
        make_df(spark, "stored_purchases", purchases), block_size=4
    )
    assert collect_sorted_rows(
        pairs_df, "product_a", "product_b", "pair_baskets"
    ) == sorted((*pair, count) for pair, count in expected.items())
