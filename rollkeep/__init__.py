"""Keep per-customer order rollups current from nested order documents.

Orders arrive as nested documents (a header plus an array of line items),
either as a columnar table of parsed documents or as raw JSON Lines that
land in files over time. The package unnests the line items and keeps a
per-customer table of orders placed, lines bought and money spent, either
recomputed in batch or maintained from a stream in one of three ways:
rewriting the whole result, upserting changed customers, or adding each
micro-batch's own rollup to the stored totals with no streaming state.

Subpackages:

* ``sources``   - declared layouts and readers (tables, JSON Lines, landed feed)
* ``functions`` - column expressions for the measures
* ``operators`` - DataFrame -> DataFrame transforms (unnest, rollup, merge, review)
* ``plans``     - batch jobs that read the order tables and return results
* ``streaming`` - streaming sources, batch-keyed result tables and maintenance jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
