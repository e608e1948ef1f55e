"""Streaming ranking of the top counties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from voltmart.domain import ERAS, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import fleet_totals
from voltmart.functions.text import fold
from voltmart.reports.analyses import TOP_COUNTIES
from voltmart.sources.store import Transaction
from voltmart.streaming.job import StreamJob
from voltmart.warehouse.cleaning import fact_rows

COUNTY_RANKING = "county_ranking"


def county_ranker(
    staged_stream: DataFrame, top: int = TOP_COUNTIES.top, eras: Eras = ERAS
) -> StreamJob:
    """Build a streaming job that overwrites the ranking of the top counties after each micro-batch.

    The streaming state holds one aggregate row per county name variant, regardless of the number of registrations.
    """
    totals_df = (
        fact_rows(staged_stream, eras=eras)
        .groupBy("county", "state")
        .agg(*alias_columns(**fleet_totals()))
    )

    def write_ranking(txn: Transaction, batch_df: DataFrame) -> None:
        sort_columns = TOP_COUNTIES.order()
        counties_df = TOP_COUNTIES.summarise(
            batch_df.withColumns({name: fold(name) for name in ("county", "state")})
        )
        rank = row_number().over(Window.orderBy(*sort_columns)).alias("county_rank")
        txn.replace(
            COUNTY_RANKING,
            counties_df.orderBy(*sort_columns)
            .limit(top)
            .select(rank, *TOP_COUNTIES.columns),
        )

    return StreamJob("top_counties", totals_df, write_ranking, output_mode="complete")
