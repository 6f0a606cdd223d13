import pytest
from pyspark.sql import DataFrame

from coatcast import limits
from tests.llm.corpora import make_dataframe, make_edge_case_documents


@pytest.fixture
def docs(spark) -> DataFrame:
    return make_dataframe(spark, make_edge_case_documents())


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_dataframe(spark, [])


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark, set_limits):
    """Run with both the default plan and the large-data plan: no broadcasts, salted hot keys, many range partitions."""
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    if request.param == "large":
        set_limits({limits.BROADCAST_BYTES: 0, limits.GROUP_ROWS: 4})
        spark.conf.set(coalesce_key, False)
    yield
    spark.conf.unset(coalesce_key)
