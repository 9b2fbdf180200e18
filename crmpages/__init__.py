"""crmpages: turn CRM activity logs into per-entity history reports on Spark.

Activities (e-mails, calls, tasks, appointments, campaign items) are joined to
the contacts or sales opportunities they regard, decoded and filtered, their
e-mail bodies are stripped of markup, and each entity's history is laid out
newest first in paged wide rows, with a row for every eligible entity that has
no activity and a one-row summary of the run.  Everything is expressed as
DataFrame plans so Catalyst and AQE choose the physical strategy.
"""

from crmpages.config import ReportSettings

__all__ = ["ReportSettings"]
