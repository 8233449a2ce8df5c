"""ledgerspark: project budget, funding and labor reconciliation on Apache Spark.

The library loads four finance tables (projects, employees, time entries and
funding agreements), checks their keys and references as distributed
data-quality jobs, publishes them as all-or-nothing snapshots and produces
reconciliation reports with exact decimal arithmetic. Every report is a
DataFrame built from Spark SQL built-ins, so Catalyst plans it and the work
scales with the cluster.
"""

from ledgerspark.schema import Tables, TABLE_SCHEMAS
from ledgerspark.session import build_session, work_root

__all__ = ["Tables", "TABLE_SCHEMAS", "build_session", "work_root"]
