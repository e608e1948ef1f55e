import random

from tests.support import rows, settings
from voltmart.operators.components import COMPONENT, with_components
from voltmart.sources.tables import create_literal_table


def brute_force_components(memberships):
    components = []
    for token in {token for _, token in memberships}:
        members = {
            entity for entity, entity_token in memberships if entity_token == token
        }
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if component not in overlapping
        ] + [members.union(*overlapping)]
    return {frozenset(component) for component in components}


def test_finds_components_for_chains_hubs_and_isolated_nodes_across_partitions(spark):
    rng = random.Random(0)
    names = [f'{rng.choice("aÉ😀")}"{n}' for n in rng.sample(range(10_000), 700)]
    chain_edges = [
        (names[n + offset], f"chain {n}") for n in range(299) for offset in (0, 1)
    ]
    hub_edges = [(name, "hub") for name in names[300:500]]
    random_edges = [
        (rng.choice(names[500:]), f"token {rng.randrange(150)}") for _ in range(220)
    ]
    memberships = chain_edges + hub_edges + random_edges + hub_edges[:5]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_literal_table(spark, memberships, "entity string, token string")
        labeled_rows = rows(
            with_components(df, ["entity"], ["token"]), COMPONENT, "entity"
        )

    actual = {
        frozenset(
            entity for entity_label, entity in labeled_rows if entity_label == label
        )
        for label, _ in labeled_rows
    }
    assert len(labeled_rows) == len(memberships)
    assert actual == brute_force_components(memberships)
