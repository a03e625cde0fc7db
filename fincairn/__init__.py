"""fincairn: financial planning and analysis jobs on Apache Spark.

The package turns general-ledger, budget and revenue-cycle tables into
current-state tables, P&L statements, dashboard query sets, catalogue and
profiling reports.  Every job is a DataFrame plan that Spark distributes; the
Python side only declares plans and small specifications.

Subpackages:

* ``functions``  column expressions shared by all jobs (money and date parsing,
  period labels, key transforms, name cleaning).
* ``sources``    readers and writers: table folders, CSV import and export,
  scoped scans, extract slicing, versioned managed tables.
* ``operators``  reusable DataFrame operators: current-state selection, upsert,
  hierarchy closure, links and joins, profiling and catalogue diffs.
* ``plans``      the reports and jobs built from those operators.
* ``streaming``  Structured Streaming jobs that keep state tables current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
