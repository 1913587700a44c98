"""Every query with an SQL definition returns exactly the same result as that SQL."""

import pytest

from ledgerlight.queries import get_all_queries, get_sql_definition
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_on_sample_data(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), get_sql_definition(query), sample_folder
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_skew_handling_in_non_utc_time_zone(
    spark, configure, odd_folder, query
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    row_count = assert_matches_sql(
        query(spark, odd_folder), get_sql_definition(query), odd_folder
    )
    assert row_count > 0


def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(
        query(spark, empty_folder), get_sql_definition(query), empty_folder
    )
