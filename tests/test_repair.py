import pytest

from skyledger.jobs.repair import get_quarantine_table, repair_table
from skyledger.operators.quality import table_checks
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.datasets import read_dataset
from skyledger.sources.tables import Table
from tests.support import assert_same_rows, data_files, collect_dicts


def test_repair_recovers_from_crash_without_data_loss_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_df = read_dataset(spark, awkward_dir, "stored_observations")
    checks = table_checks()[0]
    table = Table(spark, str(tmp_path / "observations"), OBSERVATION_SCHEMA)
    original_overwrite = Table.overwrite
    table.replace(original_df)

    def truncate_and_raise(table, df):
        original_overwrite(table, df.limit(0))
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "overwrite", truncate_and_raise)
        repair_table(table, checks)
    assert repair_table(table, checks)["failed_checks_after"] == 0
    quarantined_df = get_quarantine_table(table).read()
    assert_same_rows(
        table.read().unionByName(quarantined_df.select(*OBSERVATION_SCHEMA.names)),
        original_df,
    )
    assert {
        label for row in collect_dicts(quarantined_df) for label in row["offences"]
    } == {*checks.faults, *checks.unique}

    files_before = data_files(tmp_path)
    assert (
        repair_table(table, checks)["surplus_rows"] == 0
        and data_files(tmp_path) == files_before
    )
