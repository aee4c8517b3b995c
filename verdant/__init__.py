"""verdant: sustainability-report analytics on Spark.

Workbook grids of environmental, social and governance disclosures are loaded
as typed facts, classified with replaceable keyword rules, reconciled against
stored tables and shaped into yearly marts, dashboard cards, data-quality
reports and column profiles. Every step is a DataFrame transformation, so
Catalyst plans the whole chain and the work scales with the cluster.

Subpackages:
    functions  column expressions: number parsing, keyword rules, text keys
    operators  generic DataFrame operators: reconcile, keep-latest, top-k,
               header detection, quality reports, profiling
    sources    table readers, the workbook (xlsx) scan and table publishing
    plans      the domain jobs (water, emissions, social, governance,
               catalog, grid, release, profiles, workbooks)
    streaming  incremental ingest and incremental water collapse
"""

__version__ = "0.1.0"
