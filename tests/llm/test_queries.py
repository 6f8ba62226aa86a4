import duckdb
import pytest

from tests.support import assert_same_rows
from tillstar.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_duplicates", "nearest_vectors", "near_duplicates"],
)
def test_query_matches_duckdb_reference_sql(spark, data_root, query, statement):
    sf_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{sf_dir}/{table}.parquet')"
        )
    actual_df = query(spark, str(sf_dir))
    expected = connection.execute(statement)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df, expected.fetchall())
