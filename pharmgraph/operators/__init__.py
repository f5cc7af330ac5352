"""DataFrame-to-DataFrame steps of the graph build.

Modules: ``structures`` (molfiles → atoms, bonds, circular fingerprints),
``natural_products``, ``compounds``, ``targets``, ``drugs`` (drug export →
enzyme actions), ``interactions`` (edges), ``hierarchies`` (ATC, taxonomy),
``profiling`` (spot checks) and ``audit`` (integrity rules).
"""
