"""Updates of a stored target between or after migrations.

Each function brings rows that are already stored up to date and rewrites only the
blocks in which something changes. Running one again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from recordshift.plans import people, schedule
from recordshift.plans.config import MigrationConfig
from recordshift.sources.stored_tables import StoredTables


def refresh_statuses(tables: StoredTables, as_of: dt.date, cfg: MigrationConfig) -> None:
    """Restate the status of every appointment and surgery against ``as_of``; repair missing surgery dates."""
    tables.restate("appointments", lambda rows: schedule.refresh_appointments(rows, as_of, cfg), ["appointment_status_id"])
    tables.restate("surgeries", lambda rows: schedule.refresh_surgeries(rows, as_of, cfg), ["surgery_date", "surgery_status_id"])


def complete_contacts(tables: StoredTables, src: Mapping[str, DataFrame], contact_types: DataFrame, cfg: MigrationConfig) -> None:
    """Give contacts their county and the type that their referral type names; links follow, with new primary flags."""
    tables.update("contacts", people.complete_contacts(src, tables["contacts"], contact_types, cfg), ["contact_type_id", "county"])
    links = people.retype_links(tables["patient_contact_details"], tables["contacts"])
    tables.update("patient_contact_details", people.set_primary_contacts(links, cfg), ["contact_type_id", "primary"])


def complete_patients(tables: StoredTables, src: Mapping[str, DataFrame]) -> None:
    """Fill in county and allergies of every patient that the source knows."""
    tables.update("patients", people.complete_patients(src, tables["patients"]), ["county", "allergies"])


def link_descriptions(tables: StoredTables, current: DataFrame, descriptions: DataFrame) -> None:
    """Give every appointment the description of its current version's type."""
    tables.update("appointments", schedule.link_descriptions(tables["appointments"], current, descriptions), ["appointment_description_id"])
