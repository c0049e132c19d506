"""Every job with a reference statement returns the same rows as that statement."""

import pytest

from netcadastre.plans import  switches
from netcadastre.plans.reference import REFERENCE_SQL
from tests.compare import as_multiset, duckdb_with_tables, first_difference

# Jobs whose row order is part of the result.
ORDERED = {"report_csv_export"}


# The switch update job runs these steps in this order, each on the result of the last.
SWITCH_UPDATE_STEPS = ["switch_sync_snapshot", "switch_unplace_misplaced", "switch_placement",
                       "switch_parent_attributes", "switch_address_lookup",
                       "switch_aggregation_root"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_switch_update_matches_reference_steps_in_order(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    con = duckdb_with_tables(base)
    for i, name in enumerate(SWITCH_UPDATE_STEPS):
        con.execute(f"CREATE TABLE step_{i} AS {REFERENCE_SQL[name]}")
        con.execute(f"CREATE OR REPLACE VIEW switch_register AS SELECT * FROM step_{i}")
    want = as_multiset(con.execute("SELECT * FROM switch_register").fetchall())
    got = as_multiset(switches.switch_update(spark, base).collect())
    assert got == want, first_difference(got, want)
