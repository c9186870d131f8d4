"""General-ledger analytics on Spark.

The library stacks actuals, budgets, opening balances and orders into one
ledger, links it to its dimensions and computes the financial reports a
property company runs on it: period comparisons, rule-based reporting
segments, investment and result statements, income statements and the
monthly contract periods of the workforce.

Layout:

* ``sources``   -- declared source schemas, readers, type coercion, sinks.
* ``functions`` -- column expressions: blank-aware comparisons and sums,
  date arithmetic.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- the report jobs, each a function of a session and the
  folder that holds the source tables.
"""

__all__ = ["sources", "functions", "operators", "plans"]
