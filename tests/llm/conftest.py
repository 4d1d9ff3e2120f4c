import re

import pytest

from stockloom.llm import corpus
from stockloom.operators import skew


@pytest.fixture
def without_broadcasts(monkeypatch, as_on_a_cluster):
    """Force the code paths used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def most_shards(monkeypatch, without_broadcasts):
    """Record the shard count of the hottest key in each skew-aware join."""
    max_shard_counts = []
    get_hot_key_shards = skew._shards_of_hot_keys

    def record_max_shards(*args):
        shards_df = get_hot_key_shards(*args)
        max_shard_counts.append(
            max((row["_shards"] for row in shards_df.collect()), default=1)
        )
        return shards_df

    monkeypatch.setattr(skew, "_shards_of_hot_keys", record_max_shards)
    return max_shard_counts


@pytest.fixture
def only_in_the_jvm(monkeypatch):
    """Fail if a materialized step runs Python on the executors or joins without a join key."""
    materialize = corpus.materialize_as_table

    def check_plan_and_materialize(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize_as_table", check_plan_and_materialize)
