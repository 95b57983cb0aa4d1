"""hitlens: web, app and e-mail analytics of an online shop as Spark jobs.

Clickstream hits, landed report pages, app attribution extracts, e-mail
campaign data and a commerce catalogue go in; daily report tables come out.
Every job is a DataFrame plan: deduplication, visit assignment, URL
classification, distinct-user windows, catalogue joins and incremental
table maintenance all run on the cluster.
"""

__all__ = ["session"]
