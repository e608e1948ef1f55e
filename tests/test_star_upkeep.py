"""Tests for in-place star schema maintenance: change feed updates, era backfills and dimension deduplication."""

from datetime import timedelta

import pytest

from tests.support import make_change, feed, rows, staged, stopped_at_update, values
from voltmart.incremental.backfill import backfill
from voltmart.incremental.revised import FACTS
from voltmart.incremental.star_changes import update_star
from voltmart.incremental.star_load import append_facts
from voltmart.incremental.star_repair import repair_star
from voltmart.plans.publish import export_analyses
from voltmart.plans.rebuild import rebuild, write_dimensions_and_fact
from voltmart.quality.keys import validate_keys
from voltmart.schema import (
    CLEAN,
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    FACT,
    VEHICLE_ID,
)
from voltmart.sources.tables import INPUT_SCHEMAS, STORED_STAR, create_literal_table
from voltmart.warehouse.cleaning import clean_rows
from voltmart.warehouse.eras import parse_eras
from voltmart.warehouse.star import Star

EXTENDED_ERAS = parse_eras(["Recent (2020-2024)", "Vintage (1998-2010)"])


def folders(store):
    snapshot = store.current()
    return {name: snapshot.folders(name) for name in snapshot.names()}


def test_change_feed_upserts_and_deletes_facts_regardless_of_batching(spark, store):
    with store.update() as transaction:
        write_dimensions_and_fact(
            transaction,
            clean_rows(staged(spark, *({VEHICLE_ID: n} for n in [1, *range(1, 200)]))),
        )
    initial_folders = store.current().folders(FACT)
    changes_df = feed(
        spark,
        make_change(10, "2023-03-01", dol_vehicle_id=1, make="Bolt"),
        make_change(11, "2023-03-01", "cancel", dol_vehicle_id=2),
        make_change(12, "2023-03-01", dol_vehicle_id=3, postal_code=None),
        make_change(20, "2023-02-01", published="2023-04-01", dol_vehicle_id=1),
        make_change(21, "2023-02-01", published="2023-04-01", dol_vehicle_id=2),
        make_change(
            22,
            "2023-02-01",
            published="2023-04-01",
            dol_vehicle_id=0,
            make=" BOLT",
            city="Dale",
        ),
    )
    with stopped_at_update(2):
        update_star(store, changes_df)
    facts_df = update_star(store, changes_df)

    actual = rows(
        facts_df.where(f"{VEHICLE_ID} < 5"),
        VEHICLE_ID,
        "vehicle_key",
        "new_members",
        "change_id",
    )
    assert actual == [(0, 2, 2, 22), (1, 2, 1, 10), (4, 1, None, None)]
    assert rows(update_star(store, changes_df, timedelta(days=3650))) == rows(facts_df)
    assert store.current().folders(FACT) == initial_folders

    assert values(
        append_facts(store, staged(spark, {VEHICLE_ID: 0}, {VEHICLE_ID: 500})),
        VEHICLE_ID,
    ) == [500]
    rows_before_compaction = rows(FACTS.read(store.current()))
    with store.update() as transaction:
        FACTS.compact(transaction)
        validate_keys(transaction)
    assert (
        rows(store.read(FACT)) == rows_before_compaction
        and len(rows_before_compaction) == 199
    )


def test_rebuild_with_custom_eras_loads_their_years_and_sorts_chronologically(
    spark, store, tmp_path
):
    rebuild(
        store,
        staged(spark, *({"model_year": year} for year in (1999, 2015, 2024, 2025))),
        EXTENDED_ERAS,
    )
    rebuild(store)
    export_analyses(Star.stored(store.current()), str(tmp_path))
    by_era_csv = (tmp_path / "adoption_by_era.csv").read_text()
    assert (
        by_era_csv
        == "Vintage (1998-2010),1990s,1,200,1,0\nRecent (2020-2024),2020s,1,200,1,0\n"
    )


def test_backfill_adds_newly_covered_years_and_preserves_existing_keys(spark, store):
    backfill_records = [
        {"model_year": 2024, "make": "AAA", "electric_range": 1},
        {"model_year": 2024, "make": " arc"},
        {"model_year": 1998, "postal_code": None},
    ]
    rebuild(
        store, staged(spark, {"make": "Arc"}, *backfill_records, {"model_year": 1997})
    )
    initial_facts = rows(store.read(FACT))
    initial_folders = folders(store)
    with stopped_at_update(1):
        backfill(store, EXTENDED_ERAS)
    assert folders(store) == initial_folders

    assert rows(backfill(store, EXTENDED_ERAS)) == [
        (19980101, 1998, "1990s", "Vintage (1998-2010)", None, 0, 0, None),
        (
            20200101,
            2020,
            "2020s",
            "Recent (2020-2024)",
            "Mass Market (2020-2023)",
            1,
            0,
            200,
        ),
        (20240101, 2024, "2020s", "Recent (2020-2024)", None, 2, 1, 100),
    ]
    assert rows(store.read(FACT))[:1] == initial_facts
    assert values(store.read(CLEAN), "clean_id") == [1, 2, 3, 4]
    assert rows(store.read(DIM_VEHICLE), "vehicle_key", "make") == [
        (1, "Arc"),
        (2, "AAA"),
    ]

    folders_after_backfill = folders(store)
    backfill(store, EXTENDED_ERAS)
    with pytest.raises(ValueError, match=r"leave out loaded model years: \[1998\]"):
        backfill(store, EXTENDED_ERAS[1:])
    with pytest.raises(ValueError, match="overlap"):
        backfill(store, [*EXTENDED_ERAS, *parse_eras(["Between (2010-2019)"])])
    assert folders(store) == folders_after_backfill


def test_repair_merges_only_valid_keys_and_is_idempotent(spark, store):
    vehicles = [
        (7, "ARC", "ONE"),
        (3, " Arc", "one"),
        (3, "ARC", "ONE"),
        (1, "ARC", "ONE"),
        (1, "BOLT", "ONE"),
    ]
    dimensions = {
        DIM_VEHICLE: [*vehicles, (None, "ARC", "ONE")],
        DIM_LOCATION: [
            (5, "Brook", None, "WA", None),
            (4, "BROOK", None, "WA", None),
            (2, "Brook", "", "WA", None),
        ],
        DIM_UTILITY: [(1, None), (2, ""), (3, "Unknown")],
    }
    facts = [(7, 5, 1), (7, 2, 2), (1, 4, 3), (None, 99, None)]
    with store.update() as transaction:
        transaction.replace_all(
            {
                table: create_literal_table(
                    spark, members, INPUT_SCHEMAS[STORED_STAR[table]]
                )
                for table, members in dimensions.items()
            }
        )
        transaction.replace(
            FACT,
            create_literal_table(
                spark, facts, "vehicle_key long, location_key long, utility_key long"
            ),
        )
    with stopped_at_update(1):
        repair_star(store)

    repaired_facts = rows(repair_star(store))
    assert repaired_facts == [
        (None, 99, None, 0),
        (1, 4, 3, 0),
        (3, 2, 2, 1),
        (3, 4, 1, 2),
    ]
    assert rows(store.read(FACT)) == [fact[:3] for fact in repaired_facts]
    assert values(store.read(DIM_VEHICLE), "vehicle_key") == [None, 1, 1, 3]
    assert values(store.read(DIM_LOCATION), "location_key") == [2, 4]
    folders_after_repair = folders(store)
    assert set(values(repair_star(store), "repointed_keys")) == {0}
    assert folders(store) == folders_after_repair
