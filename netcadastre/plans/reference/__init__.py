"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their table names.  The tests run it next to the Spark job and
compare the results.  Where a job may pick any one of several matching rows,
the statement picks the same one as the job: the smallest by the assigned
values in their declared order, nulls first.
"""

from netcadastre.plans.reference import buildings, ducts, equipment, reports, switches

REFERENCE_SQL: dict[str, str] = {
    **buildings.SQL,
    **ducts.SQL,
    **equipment.SQL,
    **switches.SQL,
    **reports.SQL,
}
