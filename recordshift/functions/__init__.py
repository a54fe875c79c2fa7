"""Column expressions (no UDFs): text cleaning, dates and file naming."""

from recordshift.functions.dates import anchor_time, date_part, status_by_date
from recordshift.functions.files import (
    correct_extension,
    document_kind,
    file_extension,
    shard_of,
    sharded_path,
    split_path,
    target_filename,
    target_path,
)
from recordshift.functions.text import (
    clean_title,
    cleaned_title,
    contact_names,
    label,
    name_key,
    normalize_key,
    patient_names,
    strip_text,
)

__all__ = [
    "anchor_time",
    "clean_title",
    "cleaned_title",
    "contact_names",
    "correct_extension",
    "date_part",
    "document_kind",
    "file_extension",
    "label",
    "name_key",
    "normalize_key",
    "patient_names",
    "shard_of",
    "sharded_path",
    "split_path",
    "status_by_date",
    "strip_text",
    "target_filename",
    "target_path",
]
