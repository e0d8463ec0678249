"""Each query with reference SQL returns exactly the rows DuckDB computes from the SQL."""

import pytest

import compare as C
from tessera import jobs

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(C.reference_sql()))
def test_query_matches_sql(spark, data_dir, scale, name):
    root = str(data_dir / scale)
    cols, expected = C.rows_of_duck(C.duck(root), C.reference_sql()[name])
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = C.rows_of_spark(df)
    assert got == expected, C.diff(expected, got)
