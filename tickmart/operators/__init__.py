"""DataFrame -> DataFrame operators: staging, bars, metrics, dimensions,
fact, reports, quality checks and audits."""
