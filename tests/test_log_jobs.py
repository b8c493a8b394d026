"""Request-log jobs and timetable generation against SQL statements of their rules."""

from pathlib import Path

import pytest
from conftest import assert_same_rows, sf_dir

import faregrid

OPERATORS = Path(faregrid.__file__).parent / "operators"


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_ingest_accounting_matches_sql(spark, sf, scratch_dir):
    from faregrid.plans import ingest

    location = sf_dir(sf) if sf != "odd" else str(Path(sf_dir("0.01")).parent / "odd")
    sql = (OPERATORS.parent / "plans" / "ingest_tables.sql").read_text()
    assert_same_rows(ingest.ingest_tables(spark, location, scratch_dir + "/out"), location, sql)
