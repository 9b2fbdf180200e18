"""Code tables and run settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Activity type codes and their display labels, as shown in the reports.
ACTIVITY_TYPE_LABELS: dict[int, str] = {
    4201: "Appointment",
    4202: "E-mail",
    4204: "Fax",
    4206: "Incident Resolution",
    4207: "Letter",
    4210: "Phone Call",
    4212: "Task",
    4214: "Service Appointment",
    4251: "Recurring Appointment",
    4400: "Campaign",
    4401: "Campaign Response",
    4402: "Campaign Activity",
    4403: "Campaign Item",
    4404: "Campaign Activity Item",
}

# Activity state codes and their labels.
ACTIVITY_STATE_LABELS: dict[int, str] = {
    0: "Open",
    1: "Completed",
    2: "Canceled",
    3: "Scheduled",
}

# Opportunity state codes and their status labels; other codes show as text.
OPPORTUNITY_STATUS_LABELS: dict[int, str] = {
    0: "Open",
    1: "Won",
    2: "Lost",
}

UNKNOWN_LABEL = "Unknown"
EMAIL_TYPE_CODE = 4202

# Style selector tokens left over in e-mail bodies once tags are gone, removed
# in this order as plain text.
EMAIL_STYLE_TOKENS: tuple[str, ...] = ("v\\:*", "o\\:*", "w\\:*", ".shape")


@dataclass(frozen=True)
class ReportSettings:
    """Knobs of the report jobs.

    ``excluded_author_prefixes`` drops activities whose author name starts with
    one of the prefixes (routing accounts and people who asked to be left out);
    ``author_aliases`` rewrites author names in report slots.  ``hot_key_rows``
    is the history length above which one entity is ranked and joined by a
    distributed path instead of a single task; ``rows_per_task`` sizes the parts
    into which the histories of such entities are split.
    """

    excluded_author_prefixes: tuple[str, ...] = ("CRM Router", "Excluded User")
    author_aliases: tuple[tuple[str, str], ...] = (("Service Account", "System"),)
    page_size: int = 50
    ignore_case: bool = True
    allowed_type_codes: tuple[int, ...] = tuple(ACTIVITY_TYPE_LABELS)
    hot_key_rows: int = 2_000_000
    rows_per_task: int = 1_000_000
    type_labels: dict[int, str] = field(default_factory=lambda: dict(ACTIVITY_TYPE_LABELS))
    state_labels: dict[int, str] = field(default_factory=lambda: dict(ACTIVITY_STATE_LABELS))
    status_labels: dict[int, str] = field(default_factory=lambda: dict(OPPORTUNITY_STATUS_LABELS))

    def with_(self, **changes) -> "ReportSettings":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT_SETTINGS = ReportSettings()
