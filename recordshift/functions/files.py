"""Expressions that name, classify and place attachment files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordshift.functions.text import WHITESPACE_CLASS

# Extensions an attached image may keep; any other attached image is renamed '.png'.
IMAGE_KEPT_EXTENSIONS = (".pdf", ".doc", ".docx", ".dcm", ".rtf", ".htm", ".html")

# Extensions filed as scanned documents; every other extension is a letter.
SCAN_EXTENSIONS = (".pdf", ".jpg", ".jp2", ".jpeg", ".png", ".tif", ".tiff", ".html", ".htm", ".dcm")

# Source branch whose files are renamed by IMAGE_KEPT_EXTENSIONS.
IMAGE_ATTACHMENT = "image_attachment"

# The last '.' and what follows it, provided some character other than '.'
# comes before that dot. Dots match line breaks; \z is the true end of text.
_EXTENSION_PATTERN = r"(?s)[^.].*(\.[^.]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_extension(name: Column | str) -> Column:
    """Lower-cased last suffix with its dot, spaces kept.

    '' for a NULL or blank name and for a name whose only dots lead it
    ('x.tar.GZ' -> '.gz', 'a.' -> '.', '.rc' -> '').
    """
    name = _col(name)
    blank = F.regexp_replace(name, f"{WHITESPACE_CLASS}+", "") == F.lit("")
    return (
        F.when(name.isNull() | blank, F.lit(""))
        .otherwise(F.lower(F.regexp_extract(name, _EXTENSION_PATTERN, 1)))
    )


def correct_extension(ext: Column | str, source: Column | str) -> Column:
    """Extension under which a file is migrated.

    Attached images outside IMAGE_KEPT_EXTENSIONS become '.png', and an empty
    extension becomes '.png' for every source.
    """
    ext, source = _col(ext), _col(source)
    return (
        F.when((source == F.lit(IMAGE_ATTACHMENT)) & ~ext.isin(*IMAGE_KEPT_EXTENSIONS), F.lit(".png"))
        .when(ext == F.lit(""), F.lit(".png"))
        .otherwise(ext)
    )


def document_kind(ext: Column | str) -> Column:
    """'scan' for SCAN_EXTENSIONS, 'letter' for everything else."""
    return F.when(_col(ext).isin(*SCAN_EXTENSIONS), F.lit("scan")).otherwise(F.lit("letter"))


def target_filename(doc_id: Column | str, ext: Column | str) -> Column:
    """New document id in decimal followed by the extension."""
    return F.concat(_col(doc_id).cast("string"), _col(ext))


def shard_of(hash_: Column | str) -> Column:
    """Shard folder of a stored file: the first three characters of its hash."""
    return F.substring(_col(hash_), 1, 3)


def sharded_path(root: str, hash_: Column | str) -> Column:
    """root/<first three characters of hash>/<hash>."""
    h = _col(hash_)
    return F.concat(F.lit(root.rstrip("/") + "/"), shard_of(h), F.lit("/"), h)


# Sub-folders of a patient's folder for each document kind.
KIND_FOLDERS = {"letter": "letters", "scan": "scans/verified"}


def target_path(root: str, patient_id: Column | str, kind: Column | str, file: Column | str) -> Column:
    """root/<patient>/letters/<file> or root/<patient>/scans/verified/<file>."""
    kind = _col(kind)
    folder = F.when(kind == F.lit("letter"), F.lit(KIND_FOLDERS["letter"])).when(
        kind == F.lit("scan"), F.lit(KIND_FOLDERS["scan"])
    )
    return F.concat(
        F.lit(root.rstrip("/") + "/"), _col(patient_id).cast("string"), F.lit("/"), folder, F.lit("/"), _col(file)
    )


def split_path(path: Column | str) -> tuple[Column, Column]:
    """(folder, base_name): the text before and after the last '/'."""
    p = _col(path)
    base = F.substring_index(p, "/", -1)
    folder = F.when(
        F.instr(p, "/") > 0, F.substring(p, F.lit(1), F.length(p) - F.length(base) - F.lit(1))
    ).otherwise(F.lit(""))
    return folder, base


def fallback_filename(name: Column | str, alt: Column | str, suffix: str = ".png") -> Column:
    """An empty file name becomes ``alt`` + suffix; NULL stays NULL."""
    name = _col(name)
    return F.when(name == F.lit(""), F.concat(_col(alt), F.lit(suffix))).otherwise(name)
