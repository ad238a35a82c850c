"""plaudit: Spark jobs for product review analytics.

Review tables (typed, raw TSV lines, saved word counts, numeric CSV lines)
go in; product reports, rating word counts, numeric profiles, data-quality
reports and streaming upkeep of the same results come out.  Every job is a
DataFrame plan that Spark optimizes and distributes; see ``plaudit.jobs``.
"""
