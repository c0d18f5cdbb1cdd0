"""tessera: relational analytics and data-integrity jobs on Spark DataFrames.

The package turns the classic relational toolbox into plain DataFrame
functions that Catalyst can optimise: quantified comparisons (``ALL``,
``ANY``, ``NOT IN``) with SQL null semantics, "all of / only / none of"
entity questions, top-k with ties, snapshot-producing inserts, updates and
deletes, key and check-constraint validation, rule-based admission of rows,
incrementally maintained counters (batch and streaming) and ordered text
reports.

Layout:

``sources``    declared table schemas, typed reads, conforming loads, sinks
``functions``  column-expression helpers (text keys, exact decimals, dates)
``operators``  reusable DataFrame-to-DataFrame operators
``plans``      the named jobs over the dealer, staff and power-grid tables
``streaming``  Structured Streaming versions of the snapshot jobs
"""

__version__ = "0.1.0"
