from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger import scratch
from skyledger.concurrency import run_concurrently
from skyledger.session import default_settings

MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


def make_session_without_shared_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    assert all(
        checkpoint_dir in file.parents
        for file in get_input_files(scratch.materialise(spark.range(3)))
    )
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.truncate_lineage(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://example.org", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_explicit_checkpoint_dir(master):
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(make_session_without_shared_folder(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    assert Path(
        scratch.get_checkpoint_dir(make_session_without_shared_folder("local[2]"))
    ).is_dir()


def test_workspace_deletes_tables_on_replacement_and_on_exit(spark):
    with scratch.Workspace() as workspace:
        first_df = workspace.store(spark.range(3))
        files = get_input_files(first_df)
        second_df = workspace.advance(first_df, first_df.filter("id > 0"))
        assert second_df.count() == 2 and not any(file.exists() for file in files)
        files = get_input_files(second_df)
    assert not any(file.exists() for file in files)


def test_staged_files_are_deleted_on_success_and_kept_on_failure(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_files = get_input_files(staged_df)
    with pytest.raises(OSError, match="staged rows are kept"), scratch.staged(
        spark.range(3)
    ) as staged_df:
        raise OSError("made-up failure")
    assert not any(file.exists() for file in staged_files) and staged_df.count() == 3


def test_default_settings_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {MAX_RECORDS_PER_FILE_KEY: "5"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_RECORDS_PER_FILE_KEY) == "5"
    assert spark.conf.get(MAX_RECORDS_PER_FILE_KEY, None) is None


def test_default_settings_do_not_override_session_config(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
