"""Test that a scratch scope cleans up only its own intermediate results on exit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmart.runtime.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)


def exists(address):
    return Path(urlparse(address).path).exists()


def test_scope_cleans_up_only_its_own_results(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        export_dir = create_scratch_folder(spark, "export")
        with scratch_scope(spark):
            inner_file = materialize(existing_df).inputFiles()[0]
        outer_file = materialize(existing_df).inputFiles()[0]
        assert exists(outer_file) and not exists(inner_file)
    assert exists(export_dir) and not exists(outer_file)
    assert materialize(existing_df).count() == 3


def test_scope_cleans_up_on_failure(spark):
    with pytest.raises(RuntimeError), scratch_scope(spark):
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        raise RuntimeError
    assert not exists(scratch_file)


def test_materialize_result_keeps_output_and_deletes_intermediates(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(spark.range(10))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id < 4")

    assert materialize_result(spark, build_result).count() == 4
    assert intermediate_files and not any(map(exists, intermediate_files))
