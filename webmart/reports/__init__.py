"""Reports for analysts. Each takes staged events or a mart, materialized or not."""
