"""Housing-operations analytics on Apache Spark.

The package loads and validates the operational tables of a portfolio of
apartment buildings (buildings, apartments, parking, contractors, services,
monthly bills, residents, community events, attendance, guest visits,
activities and recreation rooms), protects resident SSNs, derives billing
measures and produces billing, service, event and facility reports.  All work
is expressed with the DataFrame API and Spark SQL so that Catalyst plans it and
it runs distributed over whole tables.

Layout:
    estate.model        table specs: schemas, keys, length and time rules, references
    estate.sources      typed table scans and versioned outputs
    estate.functions    column expressions: rules, SSN protection
    estate.operators    reusable distributed operators: ranks, ids, components
    estate.plans        the jobs: billing, reports, checks, loading, analytics
    estate.streaming    Structured Streaming intake and running totals
    estate.jobs         one function per named job, taking (spark, data_root)
"""

__all__ = ["model", "jobs"]
