"""shelfwise: curate multi-source book ratings and catalog records with Spark.

The library stages raw CSV rows with provenance, validates them into an
auditable rejection ledger, resolves duplicates and conflicting metadata
deterministically, publishes a normalized model as repeatable snapshots, reports
on integrity, reconciliation and coverage, and answers rating statistics and
co-occurrence questions.  Every step is a DataFrame plan built from Spark's own
functions, so it partitions, shuffles and spills the way Spark does.
"""

__version__ = "0.1.0"
