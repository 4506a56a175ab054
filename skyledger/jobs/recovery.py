"""A recovery drill, and the reconciliation that shows whether any row was lost or doubled."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from skyledger.jobs.warehouse import Warehouse, append_observations, ingest
from skyledger.operators.keyed import aggregate_tables_by_key


class PlannedInterruption(RuntimeError):
    """Raised on purpose, to stop a stream where a crash would do the most harm."""


def interrupt_refresh(warehouse: Warehouse, landing: str) -> None:
    """Start a refresh and break it off after observations are written but before that is recorded.

    The next refresh receives the same batch again. Any other failure is raised as usual.
    """

    def break_off() -> None:
        raise PlannedInterruption("recovery drill")

    ingest(warehouse, landing)
    try:
        append_observations(warehouse, after_write=break_off)
    except StreamingQueryException as failure:
        if PlannedInterruption.__name__ not in str(failure):
            raise


def count_rows_per_aircraft(warehouse: Warehouse) -> DataFrame:
    """Per address, null included: its rows in the raw, observation, positions and aircraft tables."""
    tables = {
        "raw_rows": warehouse.raw,
        "observations": warehouse.observations,
        "positions": warehouse.positions,
        "aircraft_rows": warehouse.aircraft,
    }
    return aggregate_tables_by_key(
        ["icao24"],
        **{name: (table.read(), count("*")) for name, table in tables.items()}
    )
