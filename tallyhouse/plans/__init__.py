"""Jobs for golden table loads, published reports, analyses and the full refresh.

Every job is a function `(spark, landing, **options) -> DataFrame`. The options (`warehouse`,
`settings` and `since`) are passed to `Workspace`.
"""
