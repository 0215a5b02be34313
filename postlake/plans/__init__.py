"""The jobs and reports. Each public job is a function of (spark, tables folder) returning a DataFrame."""
