"""Parameters of the clinic migration, with the values the practice uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class MigrationConfig:
    # Audit time written on every migrated row, fixed once per run.
    run_ts: dt.datetime = dt.datetime(2026, 1, 1, 0, 0, 0)
    # Reference date for schedule statuses: on or after -> upcoming, before -> past.
    as_of: dt.date = dt.date(2026, 1, 1)
    # User recorded as creator and updater of migrated rows.
    user_id: int = 1
    # order_by of titles created by the migration.
    title_order_by: int = 100
    # Referral type -> target contact type (GP, referrer, solicitor); others get the default.
    contact_type_map: dict = field(default_factory=lambda: {1: 3, 2: 11, 3: 4})
    default_contact_type: int = 1
    default_contact_title: int = 1
    # Fixed doctor, patient type and locations of migrated rows.
    doctor_id: int = 1
    shared_doctor: int = 1
    patient_type_id: int = 1
    service_location_id: int = 5
    service_hospital_id: int = 5
    # Appointment type that marks a surgery.
    surgery_type_id: int = 193
    # Schedule status left alone when restating statuses, and the two it sets.
    kept_status: int = 3
    upcoming_status: int = 1
    past_status: int = 4
    # Contact types that get one primary link per patient (GP, referrer, solicitor).
    primary_contact_types: tuple = (3, 11, 4)
    # Fixed settings of migrated letters and scans.
    letter_extension: str = "doc"
    letter_type: str = "word"
    letter_status: int = 3
    scan_file_extension: str = ".pdf"
    scan_status: int = 4
    # Whether a whole run also migrates note images, radiographs and patient photos.
    clinical_images: bool = False
    # Roots of the attachment store and of the patients' document folders.
    source_root: str = "/data/attachments"
    # Files are copied in chunks of at most this size; a stopped run repeats one chunk at most.
    copy_chunk_bytes: int = 1 << 40
    target_root: str = "/data/patients"

    def with_roots(self, source_root: str, target_root: str) -> "MigrationConfig":
        """The same parameters with other attachment-store and patient-folder roots."""
        return replace(self, source_root=source_root, target_root=target_root)


DEFAULT_CONFIG = MigrationConfig()
