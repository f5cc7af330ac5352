"""Spark jobs that build a pharmacology knowledge graph.

The package turns raw compound, drug, protein-target and organism tables into
node, attribute and edge tables of a property graph:

* ``sources``    -- declared input schemas, the drug XML parser and CSV exchange.
* ``functions``  -- small column helpers shared by the operators.
* ``operators``  -- DataFrame-to-DataFrame steps (structures, compounds, targets,
  interactions, hierarchies, profiling, audits).
* ``plans``      -- end-to-end jobs: one function per published query, and the
  full graph build that writes every table.
* ``streaming``  -- incremental extraction of enzyme actions from a landing
  folder of drug records.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
