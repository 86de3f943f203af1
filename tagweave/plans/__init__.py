"""Complete jobs: tag models, profile builds, catalog audits and feed reports.

Each job module offers functions of ``(spark, base_dir, **parameters)`` that
read the tables kept in ``base_dir`` and return the job's result DataFrame.
"""
