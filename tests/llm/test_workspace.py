from tests.support import values
from voltmart.llm.workspace import short_lived_results, stored, workspace
from voltmart.sources.files import Location
from voltmart.sources.scratch import get_shared_folder


def is_on_disk(df):
    return all(
        Location.from_uri(df.sparkSession, file).exists() for file in df.inputFiles()
    )


def test_tables_are_stored_in_shared_folder_and_deleted_on_context_exit(spark):
    with workspace(spark) as materialize:
        with short_lived_results(spark):
            temp_df = stored(spark.range(3).repartition(2))
            workspace_df = materialize(temp_df)
        result_df = stored(workspace_df)
        assert (is_on_disk(temp_df), is_on_disk(workspace_df)) == (False, True)
    assert not is_on_disk(workspace_df) and values(result_df, "id") == [0, 1, 2]
    assert Location(spark, get_shared_folder(spark)).holds(
        Location.from_uri(spark, result_df.inputFiles()[0])
    )
