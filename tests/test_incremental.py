"""Test that merges and incremental loads produce the same tables despite late data, replays and interruptions."""

from datetime import date, timedelta

from tests.support import (
    make_change,
    executed_plans,
    feed,
    rows,
    staged,
    stopped_at_update,
    parse_utc,
    values,
)
from voltmart.incremental.history import (
    build_address_history,
    compute_month_end_fleet,
    count_moves_between_counties,
)
from voltmart.incremental.make_summary import (
    MAKE_SUMMARY,
    STAGED_CONTRIBUTIONS,
    initialize_summary,
    update_summary,
)
from voltmart.incremental.members import extend_dimension
from voltmart.incremental.register import current_register, merge_changes
from voltmart.incremental.star_load import append_facts
from voltmart.incremental.upserts import UpsertTable, compact_small_folders
from voltmart.plans.rebuild import rebuild, write_dimensions_and_fact
from voltmart.quality.keys import validate_keys
from voltmart.schema import DIM_DATE, DIM_VEHICLE, FACT, STAGING, VEHICLE_ID
from voltmart.sources.tables import (
    INPUT_SCHEMAS,
    STORED_LOCATIONS,
    create_literal_table,
)
from voltmart.warehouse.cleaning import clean_rows
from voltmart.warehouse.dimensions import LOCATION

INITIAL_REGISTRATIONS = [
    {VEHICLE_ID: 1},
    {VEHICLE_ID: 1},
    {VEHICLE_ID: 2, "electric_range": 330},
    {VEHICLE_ID: None},
]
ON_TIME_CHANGES = [
    make_change(10, "2023-03-01", dol_vehicle_id=1, make="Bolt", electric_range=90),
    make_change(11, "2023-03-01", "cancel", dol_vehicle_id=2),
]
LATE_STALE_CHANGES = [
    make_change(
        20, "2023-02-01", published="2023-04-01", dol_vehicle_id=1, make="STALE"
    ),
    make_change(
        21, "2023-02-01", published="2023-04-01", dol_vehicle_id=2, make="STALE"
    ),
    make_change(
        22,
        "2023-02-01",
        "new",
        published="2023-04-01",
        dol_vehicle_id=3,
        electric_range=101,
    ),
]
EXPECTED_MERGED_ROWS = [(None, "ARC"), (1, "Bolt"), (3, "ARC")]
EXPECTED_SUMMARY = [("ARC", 2, 150, 200), ("BOLT", 1, 90, 90)]


def test_stale_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, store):
    store.replace(STAGING, staged(spark, *INITIAL_REGISTRATIONS))
    merge_changes(store, feed(spark, *ON_TIME_CHANGES))
    merge_changes(store, feed(spark, *LATE_STALE_CHANGES))
    assert rows(store.read(STAGING), VEHICLE_ID, "make") == EXPECTED_MERGED_ROWS

    all_changes_df = feed(spark, *ON_TIME_CHANGES, *LATE_STALE_CHANGES)
    assert merge_changes(store, all_changes_df) == 0
    assert merge_changes(store, all_changes_df, timedelta(days=3650)) == 1
    assert rows(store.read(STAGING), VEHICLE_ID, "make") == EXPECTED_MERGED_ROWS


def test_interrupted_merge_keeps_committed_batches_and_resumes(spark, store):
    store.replace(STAGING, staged(spark, *INITIAL_REGISTRATIONS))
    all_changes_df = feed(spark, *ON_TIME_CHANGES, *LATE_STALE_CHANGES)
    with stopped_at_update(2):
        merge_changes(store, all_changes_df)
    assert (
        rows(current_register(store.current()), VEHICLE_ID, "make")
        == EXPECTED_MERGED_ROWS[:2]
    )
    with stopped_at_update(2):
        merge_changes(store, all_changes_df)
    assert merge_changes(store, all_changes_df) == 0
    assert rows(store.read(STAGING), VEHICLE_ID, "make") == EXPECTED_MERGED_ROWS


def test_staging_reload_discards_merged_changes(spark, store):
    store.replace(STAGING, staged(spark, *INITIAL_REGISTRATIONS))
    merge_changes(store, feed(spark, *ON_TIME_CHANGES))
    store.replace(STAGING, staged(spark, {VEHICLE_ID: 2}))
    merge_changes(store, feed(spark, LATE_STALE_CHANGES[-1]))
    assert values(store.read(STAGING), VEHICLE_ID) == [2, 3]


def test_summary_updates_per_batch_and_max_can_decrease(spark, store):
    initialize_summary(store, staged(spark, *INITIAL_REGISTRATIONS))
    assert rows(store.read(MAKE_SUMMARY)) == [("ARC", 4, 232, 330)]
    all_changes_df = feed(spark, *ON_TIME_CHANGES, *LATE_STALE_CHANGES)
    with stopped_at_update(2):
        update_summary(store, all_changes_df)
    assert rows(store.read(MAKE_SUMMARY)) == [("ARC", 1, 200, 200), ("BOLT", 1, 90, 90)]
    update_summary(store, all_changes_df)
    assert rows(store.read(MAKE_SUMMARY)) == EXPECTED_SUMMARY
    update_summary(store, all_changes_df, timedelta(days=3650))
    assert rows(store.read(MAKE_SUMMARY)) == EXPECTED_SUMMARY


def test_multi_batch_summary_update_scans_register_once(spark, store):
    initialize_summary(store, staged(spark, *({VEHICLE_ID: n} for n in range(20))))
    daily_changes = [
        make_change(
            day, f"2023-01-{day:02}", dol_vehicle_id=day % 15, electric_range=day
        )
        for day in range(1, 31)
    ]
    with executed_plans(spark) as plans:
        update_summary(store, feed(spark, *daily_changes))
    assert sum(STAGED_CONTRIBUTIONS in plan for plan in plans) == 1
    assert rows(store.read(MAKE_SUMMARY)) == [
        ("ARC", 20, (sum(range(16, 31)) + 5 * 200) // 20, 200)
    ]


def test_small_merge_does_not_rewrite_staging_before_rebuild(spark, store):
    store.replace(STAGING, staged(spark, *({VEHICLE_ID: n} for n in range(100))))
    original_folders = store.current().folders(STAGING)
    merge_changes(store, feed(spark, ON_TIME_CHANGES[1]))
    assert store.current().folders(STAGING) == original_folders
    assert (
        current_register(store.current()).count()
        == rebuild(store).row_counts[FACT]
        == 99
    )


def test_small_updates_are_compacted_without_rewriting_base_table(spark, store):
    table = UpsertTable("numbers", lambda df: df.coalesce(1))
    with store.update() as txn:
        txn.replace_all({"numbers": spark.range(1000), "appended": spark.range(1)})
        base_folders = [txn.origin(name) for name in txn.names()]
        for i in range(70):
            table.upsert(txn, spark.range(1000 + i, 1001 + i))
        for i in range(1, 20):
            txn.append("appended", spark.range(i, i + 1, numPartitions=1))
            compact_small_folders(txn, "appended")
    assert [txn.origin(name) for name in txn.names()] == base_folders
    assert all(len(txn.folders(name)) <= 8 for name in txn.names())
    assert values(table.read(txn), "id") == list(range(1070))
    assert values(txn.read("appended"), "id") == list(range(20))


def test_upserts_are_appended_until_they_exceed_base_table_size(spark, store):
    table = UpsertTable("totals", lambda df: df.groupBy("id").sum("n").toDF("id", "n"))
    table_states = []
    with store.update() as txn:
        for num_keys in (5, 3, 3):
            table.upsert(txn, spark.range(num_keys).selectExpr("id", "1 AS n"))
            table_states.append(
                (txn.folder_row_counts(table.name), values(table.read(txn), "n"))
            )
    assert table_states == [
        ([5], [1] * 5),
        ([5, 3], [1, 1, 2, 2, 2]),
        ([5], [1, 1, 3, 3, 3]),
    ]


def test_extend_dimension_preserves_surrogate_keys_on_rerun(spark):
    existing_df = create_literal_table(
        spark,
        [
            (7, "brook ", "Alder", "WA", None),
            (4, "Brook", "Alder", "WA", None),
            (None, "Dale", "Alder", "WA", 98001),
        ],
        INPUT_SCHEMAS[STORED_LOCATIONS],
    )
    clean_df = clean_rows(staged(spark, {"postal_code": None}, {"city": "Dale"}))
    first_run_df = extend_dimension(LOCATION, existing_df, clean_df)
    assert rows(first_run_df, "location_key", "stored_key", "city") == [
        (4, 4, "BROOK"),
        (8, None, "DALE"),
    ]
    second_run_df = extend_dimension(LOCATION, first_run_df, clean_df)
    assert rows(second_run_df, "location_key", "stored_key", "city") == [
        (4, 4, "BROOK"),
        (8, 8, "DALE"),
    ]


def test_append_facts_is_idempotent_and_adds_missing_dimension_members(spark, store):
    with store.update() as txn:
        write_dimensions_and_fact(txn, clean_rows(staged(spark, {VEHICLE_ID: 1})))
    existing_facts = rows(store.read(FACT))
    new_vehicle = {VEHICLE_ID: 2, "make": "Aaa", "model_year": 2011}
    staging_df = staged(
        spark,
        {VEHICLE_ID: 1, "make": "IGNORED"},
        {VEHICLE_ID: None},
        new_vehicle,
        new_vehicle,
    )

    with stopped_at_update(1):
        append_facts(store, staging_df)
    appended_df = append_facts(store, staging_df)

    assert rows(
        appended_df, "ev_fact_key", "vehicle_key", "location_key", "new_members"
    ) == [(2, 2, 1, 1), (3, 2, 1, 1)]
    assert append_facts(store, staging_df).isEmpty()
    assert rows(store.read(FACT)) == existing_facts + rows(
        appended_df.drop("new_members")
    )
    assert rows(store.read(DIM_VEHICLE), "vehicle_key", "vehicle_label") == [
        (1, "ARC ONE"),
        (2, "Aaa ONE"),
    ]
    assert values(store.read(DIM_DATE), "model_year") == [2011, 2020]
    validate_keys(store.current())


def test_address_period_ends_on_move_or_cancellation(spark):
    changes_df = feed(
        spark,
        make_change(1, "2023-01-01", "new"),
        make_change(2, "2023-02-01", city=" brook", electric_range=5),
        make_change(3, "2023-03-01", city="Overruled"),
        make_change(4, "2023-03-01", "cancel"),
        make_change(5, "2023-05-01", city="Dale"),
        make_change(6, "2023-04-01", published="2023-09-01"),
    )
    assert rows(
        build_address_history(changes_df), "period_no", "city", "valid_from", "valid_to"
    ) == [
        (1, "BROOK", parse_utc("2023-01-01"), parse_utc("2023-03-01")),
        (2, "BROOK", parse_utc("2023-04-01"), parse_utc("2023-05-01")),
        (3, "DALE", parse_utc("2023-05-01"), None),
    ]


def test_moves_are_not_counted_across_cancellations_or_blank_counties(spark):
    counties = ["Alder", "Birch", "Alder", "Birch", None, "Cedar", " ", "Alder"]
    changes = [
        make_change(
            day, f"2023-01-0{day}", "update" if county else "cancel", county=county
        )
        for day, county in enumerate(counties, 1)
    ]
    actual = rows(
        count_moves_between_counties(build_address_history(feed(spark, *changes)))
    )
    assert actual == [
        ("WA", "ALDER", "WA", "BIRCH", 2, 1),
        ("WA", "BIRCH", "WA", "ALDER", 1, 1),
    ]


def test_month_end_fleet_includes_months_without_changes_and_omits_empty_states(spark):
    changes_df = feed(
        spark,
        make_change(1, "2023-01-31T23:59:59", dol_vehicle_id=None),
        make_change(2, "2023-03-01", state="or "),
    )
    assert rows(
        compute_month_end_fleet(staged(spark, {}, {}), changes_df),
        "month_start",
        "state",
        "registrations",
    ) == [
        (date(2023, 1, 1), "WA", 2),
        (date(2023, 2, 1), "WA", 2),
        (date(2023, 3, 1), "OR", 1),
    ]
