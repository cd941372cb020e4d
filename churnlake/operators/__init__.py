"""Pure DataFrame operators: ingestion, warehouse merges, reports, metrics, features, labels and audits."""
