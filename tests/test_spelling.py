import random
from itertools import combinations, pairwise

from regionrisk.operators.components import connected_components
from regionrisk.operators.spelling import (
    group_spelling_variants,
    find_spelling_edges,
    with_stable_ids,
)
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import collect_sorted_rows

TOTALS_SCHEMA = "state string, district string, total bigint"


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_spelling_groups_match_brute_force(spark):
    rng, names = random.Random(5), set()
    for length in (4, 5, 6, 9, 62, 63, 64, 65, 66, 127, 128, 129, 200):
        variants = ["".join(rng.choices("AB Ā\U0001d400", k=length))]
        for _ in range(40):
            name = rng.choice(variants)
            position = rng.choice([0, 63, 64, len(name), rng.randrange(len(name) + 1)])
            variants.append(
                name[:position]
                + rng.choice(["", "A", "Ā"])
                + name[position + rng.randrange(2) :]
            )
        names.update(rng.sample(variants, 25))
    totals = {
        (rng.choice("GGGH"), name): rng.randrange(-1, 3) for name in sorted(names)
    }
    eligible_keys = [key for key in totals if len(key[1]) >= 5]
    edges = [
        (a, b)
        for a, b in combinations(eligible_keys, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    groups = find_connected_components(totals, edges)

    result_df = group_spelling_variants(
        create_local_dataframe(
            spark, [(*key, total) for key, total in totals.items()], TOTALS_SCHEMA
        )
    )
    assert collect_sorted_rows(result_df) == sorted(
        (
            *key,
            min(group, key=lambda member: (-totals[member], member))[1],
            len(group),
            sum(map(totals.get, group)),
        )
        for key, group in groups.items()
    )


def test_edge_count_is_linear_for_names_differing_at_same_position(spark):
    rows = [("Goa", f"NORTH {chr(0x4E00 + offset)}", 1) for offset in range(2000)]
    assert (
        find_spelling_edges(
            with_stable_ids(create_local_dataframe(spark, rows, TOTALS_SCHEMA))
        ).count()
        == 1999
    )


def test_connected_components_handles_long_chains_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *[(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)],
    ]
    roots = {
        node: min(component)
        for node, component in find_connected_components(range(900), edges).items()
    }
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, root in roots.items() if node != root
    ]
