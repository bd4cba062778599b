"""DataFrame-to-DataFrame steps: parsing, projections, aggregations, lookups, exports, monitors and reports."""
