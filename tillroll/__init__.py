"""tillroll: retail sales analytics on Apache Spark.

The package turns raw shop tables (customers, a product catalogue and the
order-line extract) into checked, typed tables and answers the shop's
reporting questions with the DataFrame API and Spark SQL: best sellers,
revenue by month, region and category, customer rankings and segments,
repeat buying, order value, trends, data-quality checks, table maintenance
jobs, seeded stand-in data, and streaming versions of the headline reports.

Layout
------
functions/  column expressions: strict dates, exact money, seeded draws
sources/    explicit-schema readers for the raw tables and other inputs
operators/  reusable relational building blocks (valid lines, revenue,
            distributed ranking, sketches, k-means, trend fitting)
plans/      the reports and jobs themselves, one function per question
streaming/  Structured Streaming versions of the reports and upserts
jobs.py     one entry point per job, each taking (spark, tables_dir)
__main__.py command line: ``python -m tillroll <job> <tables_dir>``
"""

__all__ = ["jobs"]
