"""Test recovery from executor loss, where Spark recomputes only the lost shuffle outputs.

The result then combines original and recomputed outputs, so it is correct only if rows are
partitioned deterministically.
"""

import pytest

from starmart.jobs import all_jobs
from starmart.sources.schemas import TABLE_SCHEMAS
from starmart.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def source_in_many_files(spark, messy_source, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("many-files")
    for name in TABLE_SCHEMAS:
        df = read_table(spark, messy_source, name)
        df.repartition(4).write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def drop_first_shuffle_outputs(spark, first_shuffle_id: int) -> int:
    """Unregister the first map output of every shuffle from `first_shuffle_id` onward.

    Return the number of shuffles affected.
    """
    sc = spark._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    return len(shuffle_ids)


@pytest.mark.parametrize(
    "name",
    [
        "order_sequence",
        "order_value_ranks",
        "revenue_by_historic_territory",
        "freight_tax_allocation",
        "product_affinity",
        "stream_order_line_upsert",
    ],
)
def test_result_is_unchanged_after_recomputing_lost_shuffle_output(
    spark, source_in_many_files, as_if_large, name
):
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    result_df = all_jobs()[name](spark, source_in_many_files)
    expected = result_df.collect()
    assert drop_first_shuffle_outputs(spark, first_shuffle_id) > 0
    assert_same_rows(result_df.collect(), expected)
    assert spark._jsc.getPersistentRDDs().isEmpty()
