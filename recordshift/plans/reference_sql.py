"""Reference SQL (DuckDB dialect) stating what each migration report returns.

These statements restate the rules of the Spark pipelines as plain SQL over the
source tables registered as views under their own names, with a fresh target
and the default parameters (run time 2026-01-01 00:00:00, status date
2026-01-01). The tests run them with DuckDB and compare row for row with the
Spark jobs.
"""

from __future__ import annotations

from recordshift.sources.extract import OPTIONAL_SCHEMAS, REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES

# Characters stripped from the ends of titles: Python's str.isspace set.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

MIGRATION_CTES = rf"""
WITH
raw_titles AS (
    SELECT salute AS raw_title FROM person
    UNION
    SELECT professional_title FROM referrals
),
title_names AS (
    SELECT raw_title,
           regexp_replace(
               coalesce(CASE WHEN raw_title LIKE '%.' THEN replace(raw_title, '.', '') ELSE raw_title END, ''),
               '^{_WS}+|{_WS}+$', '', 'g') AS cleaned_name
    FROM raw_titles
),
initial_titles(id, name) AS (VALUES (1::BIGINT, 'Unknown'), (2::BIGINT, 'Mr'), (3::BIGINT, 'Dr')),
new_titles AS (
    SELECT 3 + row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT DISTINCT cleaned_name AS name FROM title_names
          WHERE cleaned_name NOT IN (SELECT name FROM initial_titles)) t
),
all_titles AS (SELECT id, name FROM initial_titles UNION ALL SELECT id, name FROM new_titles),
title_map AS (
    SELECT n.raw_title, n.cleaned_name,
           CASE WHEN n.raw_title IS NOT NULL THEN (SELECT min(t.id) FROM all_titles t WHERE t.name = n.cleaned_name) END
               AS title_id
    FROM title_names n
),
primary_ins AS (
    SELECT person_id, insurance_id, plan_id FROM (
        SELECT person_id, insurance_id, plan_id,
               row_number() OVER (PARTITION BY person_id ORDER BY insurance_id NULLS LAST, plan_id NULLS LAST) AS rn
        FROM person_ins_tie) x
    WHERE rn = 1
),
company_rows AS (
    SELECT row_number() OVER (ORDER BY i.insurance_id) AS id, i.carrier AS name, a.address1, a.address2,
           c.city AS town, c.zip AS postcode, 0 AS is_archive, 0 AS is_default, i.insurance_id AS src_insurance_id,
           lower(rtrim(i.carrier)) AS k
    FROM insurance i
    LEFT JOIN address a ON i.address_id = a.address_id
    LEFT JOIN citystatezip c ON a.citystatezip_id = c.citystatezip_id
),
company_low AS (SELECT k, min(id) AS sid FROM company_rows WHERE k IS NOT NULL GROUP BY k),
companies AS (
    SELECT r.* FROM company_rows r LEFT JOIN company_low l ON r.k = l.k
    WHERE l.sid IS NULL OR r.id = l.sid
),
company_removed AS (
    SELECT r.id AS removed_id, r.src_insurance_id AS removed_src_insurance_id, l.sid AS surviving_id,
           s.src_insurance_id AS surviving_src_insurance_id
    FROM company_rows r JOIN company_low l ON r.k = l.k JOIN company_rows s ON s.id = l.sid
    WHERE r.id <> l.sid
),
company_walk AS (
    SELECT i.insurance_id AS src_insurance_id,
           coalesce((SELECT min(c.id) FROM companies c WHERE c.src_insurance_id = i.insurance_id),
                    (SELECT min(m.surviving_id) FROM company_removed m WHERE m.removed_src_insurance_id = i.insurance_id))
               AS company_id
    FROM (SELECT DISTINCT insurance_id FROM insurance) i
),
contacts AS (
    SELECT row_number() OVER (ORDER BY r.referrals_id) AS id,
           CASE r.referral_type_id WHEN 1 THEN 3 WHEN 2 THEN 11 WHEN 3 THEN 4 ELSE 1 END::BIGINT AS contact_type_id,
           coalesce(tm.title_id, 1)::BIGINT AS title_id,
           regexp_replace(coalesce(r."first", '') || ' ' || coalesce(r.middle, ''), '^ +| +$', '', 'g') AS first_name,
           r."last" AS sur_name,
           regexp_replace(coalesce(r."first", '') || ' ' || coalesce(r.middle, '') || ' ' || coalesce(r."last", ''),
                          '^ +| +$', '', 'g') AS display_name,
           a.address1, a.address2, c.city AS town, c.zip AS postcode,
           r.phone1 AS work_phone, r.phone2 AS home_phone, r.phone3 AS mobile, r.email, r.web_site AS website,
           0 AS is_archive, r.referrals_id AS src_referral_id
    FROM referrals r
    LEFT JOIN address a ON r.address_id = a.address_id
    LEFT JOIN citystatezip c ON a.citystatezip_id = c.citystatezip_id
    LEFT JOIN title_map tm ON tm.raw_title = r.professional_title
),
patients AS (
    SELECT row_number() OVER (ORDER BY p.patient_id) AS id, tm.title_id,
           regexp_replace(pe."first" || ' ' || coalesce(pe.middle, ''), '^ +| +$', '', 'g') AS first_name,
           pe."last" AS surname,
           regexp_replace(pe."first" || ' ' || coalesce(pe.middle, ''), '^ +| +$', '', 'g') || ' ' || pe."last" AS display_name,
           regexp_replace(pe."first" || ' ' || coalesce(pe.middle, ''), '^ +| +$', '', 'g') || ' ' || pe."last" AS display_first_sur_name,
           pe.birthday AS dob,
           CASE WHEN pe.pop_sex = 1 THEN 1 ELSE 2 END AS gender,
           CASE WHEN pe.death_date IS NOT NULL THEN 1 ELSE 0 END AS rip,
           pe.death_date AS deceased_date,
           a.address1, a.address2, c.city AS address4, c.zip AS postcode,
           pe.phone1 AS home_phone, pe.phone2 AS work_phone, pe.phone3 AS mobile, pe.email AS emails,
           p.patient_notes AS notes,
           cw.company_id AS primary_insurance_company_id, pi.plan_id AS primary_insurance_plan_id,
           1::BIGINT AS doctor_id, 1::BIGINT AS shared_doctor, 1::BIGINT AS patient_type_id,
           p.patient_id AS src_patient_id, pe.person_id AS src_person_id
    FROM patient p
    JOIN person pe ON p.person_id = pe.person_id
    LEFT JOIN address a ON pe.address_id = a.address_id
    LEFT JOIN citystatezip c ON a.citystatezip_id = c.citystatezip_id
    LEFT JOIN primary_ins pi ON pi.person_id = pe.person_id
    LEFT JOIN company_walk cw ON cw.src_insurance_id = pi.insurance_id
    LEFT JOIN title_map tm ON tm.raw_title = pe.salute
),
patient_links AS (
    SELECT row_number() OVER (ORDER BY t.patient_referrals_tie_id) AS id, pt.id AS patient_id, ct.id AS contact_id,
           ct.contact_type_id, 1 AS "primary", t.patient_referrals_tie_id AS src_tie_id,
           TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
    FROM patient_referrals_tie t
    JOIN patients pt ON pt.src_patient_id = t.patient_id
    JOIN contacts ct ON ct.src_referral_id = t.referrals_id
),
current_appointments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY last_updated DESC) AS rn FROM appointment) x
    WHERE rn = 1
),
appointments AS (
    SELECT row_number() OVER (ORDER BY a.appointment_id) AS id, pt.id AS patient_id, 1::BIGINT AS doctor_id,
           5::BIGINT AS service_location_id, NULL::BIGINT AS appointment_description_id,
           CAST(a."start" AS DATE) AS appointment_date,
           TIMESTAMP '1970-02-01 00:00:00' + (a."start" - CAST(CAST(a."start" AS DATE) AS TIMESTAMP)) AS start_time,
           TIMESTAMP '1970-02-01 00:00:00' + (a."end" - CAST(CAST(a."end" AS DATE) AS TIMESTAMP)) AS end_time,
           a.notes AS appointment_notes,
           CASE WHEN a.appointmentstatus_id IS NULL OR a.appointmentstatus_id = 3 OR a."start" IS NULL
                THEN a.appointmentstatus_id
                WHEN CAST(a."start" AS DATE) >= DATE '2026-01-01' THEN 1 ELSE 4 END AS appointment_status_id,
           a.autoremind_status_id AS reminders, a.appointment_id AS src_appointment_id
    FROM current_appointments a
    LEFT JOIN patients pt ON pt.src_patient_id = a.patient_id
),
surgeries AS (
    SELECT row_number() OVER (ORDER BY a.appointment_id) AS id, pt.id AS patient_id, 1::BIGINT AS doctor_id,
           5::BIGINT AS service_hospital_id, CAST(a."start" AS DATE) AS admission_date,
           TIMESTAMP '1970-02-01 00:00:00' + (a."start" - CAST(CAST(a."start" AS DATE) AS TIMESTAMP)) AS admission_time,
           TIMESTAMP '1970-02-01 00:00:00' + (a."start" - CAST(CAST(a."start" AS DATE) AS TIMESTAMP)) AS start_time,
           TIMESTAMP '1970-02-01 00:00:00' + (a."end" - CAST(CAST(a."end" AS DATE) AS TIMESTAMP)) AS end_time,
           a.notes AS surgery_notes, CAST(a."start" AS DATE) AS surgery_date,
           CASE WHEN a.appointmentstatus_id IS NULL OR a.appointmentstatus_id = 3 OR a."start" IS NULL
                THEN a.appointmentstatus_id
                WHEN CAST(a."start" AS DATE) >= DATE '2026-01-01' THEN 1 ELSE 4 END AS surgery_status_id,
           a.appointment_id AS src_appointment_id
    FROM current_appointments a
    LEFT JOIN patients pt ON pt.src_patient_id = a.patient_id
    WHERE a.appointment_type_id = 193
),
catalog AS (
    SELECT DISTINCT i.attached_file_id, f.file_name AS filename, f.hash, i.patient_id AS src_patient_id,
           CAST(i."date" AS DATE) AS document_date, 'image_attachment' AS source_table
    FROM image_attachments i JOIN attached_file f ON i.attached_file_id = f.attached_file_id
    WHERE i.patient_id IS NOT NULL
),
listing AS (
    SELECT path,
           CASE WHEN strpos(path, '/') = 0 THEN ''
                ELSE left(path, length(path) - length(string_split(path, '/')[-1]) - 1) END AS folder,
           string_split(path, '/')[-1] AS base_name, size_bytes
    FROM file_store
),
reconciled AS (
    SELECT coalesce(c.hash, s.hash) AS hash, coalesce(c.n, 0)::BIGINT AS catalog_rows,
           coalesce(s.n, 0)::BIGINT AS store_files,
           CASE WHEN c.n > 0 AND s.n > 0 THEN 'matched' WHEN s.n > 0 THEN 'orphan_file' ELSE 'missing_file' END AS status
    FROM (SELECT hash, count(*) AS n FROM catalog WHERE hash IS NOT NULL GROUP BY hash) c
    FULL OUTER JOIN (SELECT base_name AS hash, count(*) AS n FROM listing GROUP BY base_name) s ON c.hash = s.hash
),
ext AS (
    SELECT *,
           CASE WHEN filename IS NULL OR regexp_full_match(filename, '{_WS}*') THEN ''
                ELSE lower(regexp_extract(filename, '(?s)[^.].*(\.[^.]*)\z', 1)) END AS raw_extension
    FROM catalog
),
classified AS (
    SELECT attached_file_id, filename, hash, src_patient_id, document_date, source_table, raw_extension, file_extension,
           CASE WHEN file_extension IN ('.pdf', '.jpg', '.jp2', '.jpeg', '.png', '.tif', '.tiff', '.html', '.htm', '.dcm')
                THEN 'scan' ELSE 'letter' END AS kind
    FROM (
        SELECT *,
               CASE WHEN source_table = 'image_attachment'
                         AND raw_extension NOT IN ('.pdf', '.doc', '.docx', '.dcm', '.rtf', '.htm', '.html') THEN '.png'
                    WHEN raw_extension = '' THEN '.png'
                    ELSE raw_extension END AS file_extension
        FROM ext) x
),
manifest_rows AS (
    SELECT c.*, pt.id AS tgt_patient_id
    FROM classified c
    JOIN patients pt ON pt.src_patient_id = c.src_patient_id
    WHERE c.hash IN (SELECT hash FROM reconciled WHERE status = 'matched')
),
manifests AS (
    SELECT kind,
           row_number() OVER (PARTITION BY kind ORDER BY attached_file_id NULLS FIRST, tgt_patient_id NULLS FIRST,
                              source_table NULLS FIRST, document_date NULLS FIRST, filename NULLS FIRST) AS id,
           attached_file_id, filename, hash, tgt_patient_id, document_date, source_table, file_extension
    FROM manifest_rows
),
manifests_named AS (SELECT *, CAST(id AS VARCHAR) || file_extension AS target_file FROM manifests),
categories AS (
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY name) AS id, name, 1 AS system_generated,
           0 AS is_default, 0 AS is_archive
    FROM (SELECT DISTINCT kind, source_table AS name FROM manifests) x
),
copy_plan AS (
    SELECT kind, id, '/data/attachments/' || left(hash, 3) || '/' || hash AS source_path,
           '/data/patients/' || CAST(tgt_patient_id AS VARCHAR)
               || CASE WHEN kind = 'letter' THEN '/letters/' ELSE '/scans/verified/' END || target_file AS target_path,
           left(hash, 3) AS shard, tgt_patient_id
    FROM manifests_named
),
copy_sized AS (
    SELECT p.*, s.size_bytes, s.path IS NOT NULL AS stored
    FROM copy_plan p LEFT JOIN file_store s ON p.source_path = '/data/attachments/' || s.path
)
"""

LOAD_TITLES_SQL = MIGRATION_CTES + """
SELECT id, name, 100 AS order_by, TIMESTAMP '2026-01-01 00:00:00' AS created_at,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM new_titles
"""

TITLE_LOOKUP_MAP_SQL = MIGRATION_CTES + "SELECT raw_title, cleaned_name, title_id FROM title_map"

PRIMARY_INSURANCE_SQL = MIGRATION_CTES + "SELECT person_id, insurance_id, plan_id FROM primary_ins"

INSURANCE_COMPANIES_SQL = MIGRATION_CTES + """
SELECT id, name, address1, address2, town, postcode, is_archive, is_default, src_insurance_id FROM companies
"""

MERGED_COMPANIES_SQL = MIGRATION_CTES + "SELECT * FROM company_removed"

COMPANY_CROSSWALK_SQL = MIGRATION_CTES + "SELECT src_insurance_id, company_id FROM company_walk"

CONTACTS_SQL = MIGRATION_CTES + "SELECT * FROM contacts"

PATIENTS_SQL = MIGRATION_CTES + "SELECT * FROM patients"

PATIENT_HISTORIES_SQL = MIGRATION_CTES + """
SELECT h.child_table, p.id, p.id AS patient_id, 1 AS src_marker, 1::BIGINT AS created_user_id,
       1::BIGINT AS updated_user_id
FROM patients p
CROSS JOIN (VALUES ('medical_histories'), ('personal_histories'), ('episodes')) h(child_table)
"""

PATIENT_CONTACTS_SQL = MIGRATION_CTES + "SELECT * FROM patient_links"

UNRESOLVED_LINKS_SQL = MIGRATION_CTES + """
SELECT t.patient_referrals_tie_id, t.patient_id, t.referrals_id,
       CASE WHEN t.patient_id IS NULL THEN 'patient_null'
            WHEN t.patient_id NOT IN (SELECT src_patient_id FROM patients) THEN 'patient_unknown'
            WHEN t.referrals_id IS NULL THEN 'referrer_null'
            ELSE 'referrer_unknown' END AS reason
FROM patient_referrals_tie t
WHERE t.patient_referrals_tie_id NOT IN (SELECT src_tie_id FROM patient_links)
"""

PRIMARY_CONTACTS_SQL = MIGRATION_CTES + """
SELECT id, patient_id, contact_type_id,
       CASE WHEN eligible AND created_at IS NOT DISTINCT FROM updated_at
            THEN CASE WHEN row_number() OVER (PARTITION BY patient_id, contact_type_id, eligible ORDER BY id) = 1
                      THEN 1 ELSE 0 END
            ELSE "primary" END AS "primary"
FROM (SELECT *, (contact_type_id IN (3, 11, 4) AND patient_id IS NOT NULL AND contact_id IS NOT NULL) AS eligible
      FROM patient_links) l
"""

CURRENT_APPOINTMENTS_SQL = MIGRATION_CTES + "SELECT * FROM current_appointments"

APPOINTMENTS_SQL = MIGRATION_CTES + "SELECT * FROM appointments"

SURGERIES_SQL = MIGRATION_CTES + "SELECT * FROM surgeries"

REFRESHED_STATUSES_SQL = MIGRATION_CTES + """
SELECT 'appointment' AS kind, id,
       CASE WHEN appointment_status_id IS NULL OR appointment_status_id = 3 OR appointment_date IS NULL
            THEN appointment_status_id WHEN appointment_date >= DATE '2026-07-01' THEN 1 ELSE 4 END AS status
FROM appointments
UNION ALL
SELECT 'surgery', id,
       CASE WHEN surgery_status_id IS NULL OR surgery_status_id = 3 OR coalesce(surgery_date, admission_date) IS NULL
            THEN surgery_status_id WHEN coalesce(surgery_date, admission_date) >= DATE '2026-07-01' THEN 1 ELSE 4 END
FROM surgeries
"""

UNRESOLVED_APPOINTMENTS_SQL = MIGRATION_CTES + """
SELECT a.appointment_id, a.patient_id,
       CASE WHEN a.patient_id IS NULL THEN 'patient_null'
            WHEN a.patient_id NOT IN (SELECT patient_id FROM patient) THEN 'patient_unknown'
            ELSE 'person_missing' END AS reason
FROM current_appointments a
WHERE a.patient_id IS NULL OR a.patient_id NOT IN (SELECT src_patient_id FROM patients)
"""

CATALOG_SQL = MIGRATION_CTES + "SELECT * FROM catalog"

LISTING_SQL = MIGRATION_CTES + "SELECT * FROM listing"

MISPLACED_FILES_SQL = MIGRATION_CTES + """
SELECT l.path, l.folder, l.base_name, left(l.base_name, 3) AS expected_folder,
       EXISTS (SELECT 1 FROM listing o WHERE o.base_name = l.base_name AND o.folder = left(l.base_name, 3))
           AS has_proper_copy
FROM listing l
WHERE l.folder <> left(l.base_name, 3)
"""

RECONCILED_FILES_SQL = MIGRATION_CTES + "SELECT * FROM reconciled"

CLASSIFIED_DOCUMENTS_SQL = MIGRATION_CTES + "SELECT * FROM classified"

EXTENSION_LIST_SQL = MIGRATION_CTES + """
SELECT file_extension, kind, count(*) AS "rows"
FROM classified
WHERE hash IN (SELECT hash FROM reconciled WHERE status = 'matched')
GROUP BY file_extension, kind
"""

MANIFESTS_SQL = MIGRATION_CTES + "SELECT * FROM manifests_named"

DROPPED_DOCUMENTS_SQL = MIGRATION_CTES + """
SELECT c.attached_file_id, c.filename, c.hash, c.src_patient_id, c.document_date,
       CASE WHEN c.hash IS NULL THEN 'hash_null'
            WHEN c.hash NOT IN (SELECT hash FROM reconciled WHERE status = 'matched') THEN 'no_stored_file'
            ELSE 'patient_not_migrated' END AS reason
FROM classified c
WHERE c.hash IS NULL
   OR c.hash NOT IN (SELECT hash FROM reconciled WHERE status = 'matched')
   OR c.src_patient_id IS NULL
   OR c.src_patient_id NOT IN (SELECT src_patient_id FROM patients)
"""

CATEGORIES_SQL = MIGRATION_CTES + "SELECT * FROM categories"

LETTERS_SQL = MIGRATION_CTES + """
SELECT m.id, m.tgt_patient_id AS patient_id, m.filename AS description, c.id AS letter_category_id, m.document_date,
       m.attached_file_id AS src_file_id, m.hash AS src_hash, 'doc' AS extension, 'word' AS type, 3 AS status,
       1::BIGINT AS doctor_id, 1::BIGINT AS created_user_id, 1::BIGINT AS updated_user_id
FROM manifests_named m JOIN categories c ON c.kind = 'letter' AND c.name = m.source_table
WHERE m.kind = 'letter'
"""

SCANS_SQL = MIGRATION_CTES + """
SELECT m.id, m.tgt_patient_id AS patient_id, m.filename AS description, c.id AS scan_category_id, m.document_date,
       m.attached_file_id AS src_file_id, m.hash AS src_hash, '.pdf' AS file_extension, 4 AS status,
       1::BIGINT AS doctor_id, 1 AS visible, 1::BIGINT AS created_user_id, 1::BIGINT AS updated_user_id
FROM manifests_named m JOIN categories c ON c.kind = 'scan' AND c.name = m.source_table
WHERE m.kind = 'scan'
"""

COPY_PLAN_SQL = MIGRATION_CTES + "SELECT kind, id, source_path, target_path FROM copy_plan"

COPY_WORKLOAD_SQL = MIGRATION_CTES + """
SELECT shard, count(*) AS copies, count(DISTINCT source_path) AS sources,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes, count(*) FILTER (WHERE NOT stored) AS missing
FROM copy_sized GROUP BY shard
"""

PATIENT_VOLUME_SQL = MIGRATION_CTES + """
SELECT tgt_patient_id, count(*) FILTER (WHERE kind = 'letter') AS letters,
       count(*) FILTER (WHERE kind = 'scan') AS scans, coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM copy_sized GROUP BY tgt_patient_id
"""

SOURCE_REFERENCES_SQL = """
WITH refs AS (
    SELECT 'address.citystatezip_id' AS reference, citystatezip_id AS v,
           citystatezip_id IN (SELECT citystatezip_id FROM citystatezip) AS ok FROM address
    UNION ALL SELECT 'insurance.address_id', address_id, address_id IN (SELECT address_id FROM address) FROM insurance
    UNION ALL SELECT 'person.address_id', address_id, address_id IN (SELECT address_id FROM address) FROM person
    UNION ALL SELECT 'referrals.address_id', address_id, address_id IN (SELECT address_id FROM address) FROM referrals
    UNION ALL SELECT 'patient.person_id', person_id, person_id IN (SELECT person_id FROM person) FROM patient
    UNION ALL SELECT 'person_ins_tie.person_id', person_id, person_id IN (SELECT person_id FROM person) FROM person_ins_tie
    UNION ALL SELECT 'person_ins_tie.insurance_id', insurance_id, insurance_id IN (SELECT insurance_id FROM insurance)
        FROM person_ins_tie
    UNION ALL SELECT 'patient_referrals_tie.patient_id', patient_id, patient_id IN (SELECT patient_id FROM patient)
        FROM patient_referrals_tie
    UNION ALL SELECT 'appointment.patient_id', patient_id, patient_id IN (SELECT patient_id FROM patient) FROM appointment
    UNION ALL SELECT 'image_attachments.patient_id', patient_id, patient_id IN (SELECT patient_id FROM patient)
        FROM image_attachments
    UNION ALL SELECT 'patient_referrals_tie.referrals_id', referrals_id,
        referrals_id IN (SELECT referrals_id FROM referrals) FROM patient_referrals_tie
    UNION ALL SELECT 'image_attachments.attached_file_id', attached_file_id,
        attached_file_id IN (SELECT attached_file_id FROM attached_file) FROM image_attachments
)
SELECT reference, count(*) AS "rows", count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND ok) AS resolved,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS dangling
FROM refs GROUP BY reference
"""


def _columns_of(types: tuple[str, ...]) -> list[tuple[str, str]]:
    from recordshift.sources.extract import OPTIONAL_SCHEMAS, REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES

    return [
        (table, f.name)
        for table, schema in SOURCE_SCHEMAS.items()
        for f in schema.fields
        if f.dataType.simpleString() in types
    ]


def _search_sql(types: tuple[str, ...], predicate: str) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name WHERE EXISTS (SELECT 1 FROM {t} WHERE {predicate.format(col=f'\"{c}\"')})"
        for t, c in _columns_of(types)
    ]
    return "\nUNION ALL\n".join(parts)


# Integer columns holding 193 exactly.
FIND_VALUE_SQL = _search_sql(("int", "bigint"), "{col} = 193")

# Integer columns whose decimal text contains '0019'.
FIND_VALUE_PARTIAL_SQL = _search_sql(("int", "bigint"), "CAST({col} AS VARCHAR) LIKE '%0019%'")

# Text columns holding 'Dr.' exactly.
FIND_TEXT_VALUE_SQL = _search_sql(("string",), "{col} = 'Dr.'")


def _validate_sql() -> str:
    from recordshift.sources.extract import OPTIONAL_SCHEMAS, REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES

    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        key = schema.fields[0].name
        parts.append(
            f"""SELECT '{table}' AS table_name, TRUE AS schema_matches,
       (SELECT count(*) FROM {table}) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows,
       (SELECT count(*) FROM {table} WHERE "{key}" IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT "{key}" FROM {table} WHERE "{key}" IS NOT NULL
                              GROUP BY "{key}" HAVING count(*) > 1) r) AS repeated_keys"""
        )
    return "\nUNION ALL\n".join(parts)


# Rows, distinct rows, null and repeated first-column keys per source table (declared schemas match).
VALIDATE_EXTRACT_SQL = _validate_sql()

# Rows added and total rows per target table after a full run into the fresh target.
MIGRATION_REPORT_SQL = MIGRATION_CTES + """
SELECT table_name, rows_added, initial_rows + rows_added AS total_rows FROM (
    SELECT 'titles' AS table_name, (SELECT count(*) FROM new_titles) AS rows_added, 3 AS initial_rows
    UNION ALL SELECT 'insurance_companies', (SELECT count(*) FROM companies), 0
    UNION ALL SELECT 'contacts', (SELECT count(*) FROM contacts), 0
    UNION ALL SELECT 'patients', (SELECT count(*) FROM patients), 0
    UNION ALL SELECT 'medical_histories', (SELECT count(*) FROM patients), 0
    UNION ALL SELECT 'personal_histories', (SELECT count(*) FROM patients), 0
    UNION ALL SELECT 'episodes', (SELECT count(*) FROM patients), 0
    UNION ALL SELECT 'patient_contact_details', (SELECT count(*) FROM patient_links), 0
    UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments), 0
    UNION ALL SELECT 'surgeries', (SELECT count(*) FROM surgeries), 0
    UNION ALL SELECT 'letter_categories', (SELECT count(*) FROM categories WHERE kind = 'letter'), 0
    UNION ALL SELECT 'scan_categories', (SELECT count(*) FROM categories WHERE kind = 'scan'), 0
    UNION ALL SELECT 'letters', (SELECT count(*) FROM manifests WHERE kind = 'letter'), 0
    UNION ALL SELECT 'scan_documents', (SELECT count(*) FROM manifests WHERE kind = 'scan'), 0
) r
"""

# Total rows per target table after a stopped and resumed run: those of an uninterrupted run.
RESUMED_TOTALS_SQL = f"SELECT table_name, total_rows FROM ({MIGRATION_REPORT_SQL}) t"

# Hashes shared by several attached files, with owners and stored copies.
SHARED_CONTENT_SQL = MIGRATION_CTES + """
SELECT f.hash, count(DISTINCT f.attached_file_id) AS attached_files,
       (SELECT count(DISTINCT i.patient_id) FROM image_attachments i JOIN attached_file g
            ON i.attached_file_id = g.attached_file_id WHERE g.hash = f.hash AND i.patient_id IS NOT NULL) AS owners,
       (SELECT count(*) FROM listing l WHERE l.base_name = f.hash) AS stored_copies
FROM attached_file f
WHERE f.hash IS NOT NULL AND f.hash <> ''
GROUP BY f.hash
HAVING count(DISTINCT f.attached_file_id) > 1
"""

# Stored files whose name is not a 32-character lower-case hex hash, by kind.
STORE_DEBRIS_SQL = MIGRATION_CTES + """
SELECT path, base_name,
       CASE WHEN starts_with(base_name, '._') THEN 'resource_fork'
            WHEN base_name LIKE '%.part' THEN 'partial_copy'
            WHEN base_name IN ('Thumbs.db', '.DS_Store', 'desktop.ini') THEN 'system_file'
            ELSE 'other' END AS kind,
       size_bytes
FROM listing
WHERE NOT regexp_full_match(base_name, '[0-9a-f]{32}')
"""

# Lineage columns of every target table after the step that adds them.
LINEAGE_COLUMNS_SQL = """
SELECT * FROM (VALUES
    ('insurance_companies', 'src_insurance_id', 'bigint', TRUE),
    ('contacts', 'src_referral_id', 'bigint', TRUE),
    ('patients', 'src_patient_id', 'bigint', TRUE),
    ('patients', 'src_person_id', 'bigint', TRUE),
    ('patient_contact_details', 'src_tie_id', 'bigint', TRUE),
    ('appointments', 'src_appointment_id', 'bigint', TRUE),
    ('surgeries', 'src_appointment_id', 'bigint', TRUE),
    ('letters', 'src_file_id', 'bigint', TRUE),
    ('letters', 'src_hash', 'string', TRUE),
    ('scan_documents', 'src_file_id', 'bigint', TRUE),
    ('scan_documents', 'src_hash', 'string', TRUE),
    ('medical_histories', 'src_marker', 'int', TRUE),
    ('personal_histories', 'src_marker', 'int', TRUE),
    ('episodes', 'src_marker', 'int', TRUE)
) AS t(table_name, column_name, data_type, nullable)
"""

# The attachment store listed from its folder: exactly the listing table.
STORE_INVENTORY_SQL = "SELECT path, size_bytes, modified FROM file_store"

REFERENCE_CTES = MIGRATION_CTES + """,
initial_types(id, name) AS (VALUES (1::BIGINT, 'Other'), (3::BIGINT, 'GP'), (4::BIGINT, 'Solicitor'), (11::BIGINT, 'Referrer')),
type_names AS (SELECT referral_type_id, trim(upper(a_description)) AS name FROM referral_type),
new_types AS (
    SELECT 11 + row_number() OVER (ORDER BY min(t.referral_type_id)) AS id, t.name, min(t.referral_type_id) AS src_referral_type_id
    FROM type_names t
    WHERE NOT EXISTS (SELECT 1 FROM initial_types i WHERE trim(upper(i.name)) IS NOT DISTINCT FROM t.name)
    GROUP BY t.name
),
all_types AS (SELECT id, trim(upper(name)) AS name FROM initial_types UNION ALL SELECT id, name FROM new_types),
new_descriptions AS (
    SELECT 1 + row_number() OVER (ORDER BY appointment_type_id) AS id, appointment_desc AS name,
           flag_active AS is_default, appointment_type_id AS src_appointment_type_id,
           row_number() OVER (ORDER BY appointment_type_id) AS link_id
    FROM appointment_type
),
typed_contacts AS (
    SELECT c.id, r.referrals_id, coalesce(t.id, 1) AS contact_type_id, z.state AS county
    FROM contacts c JOIN referrals r ON c.src_referral_id = r.referrals_id
    LEFT JOIN type_names n ON r.referral_type_id = n.referral_type_id
    LEFT JOIN all_types t ON n.referral_type_id IS NOT NULL AND t.name IS NOT DISTINCT FROM n.name
    LEFT JOIN address a ON r.address_id = a.address_id
    LEFT JOIN citystatezip z ON a.citystatezip_id = z.citystatezip_id
),
typed_links AS (
    SELECT l.id, l.patient_id, l.src_tie_id, c.contact_type_id, l."primary",
           c.contact_type_id IN (3, 4, 11) AND l.patient_id IS NOT NULL AS eligible
    FROM patient_links l JOIN typed_contacts c ON l.contact_id = c.id
)
"""

CONTACT_TYPES_SQL = REFERENCE_CTES + """
SELECT id, name, src_referral_type_id, TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM new_types
"""

APPOINTMENT_DESCRIPTIONS_SQL = REFERENCE_CTES + """
SELECT id, name, name AS code, name AS short_name, is_default, src_appointment_type_id, link_id, 15 AS minutes, 1 AS doctor_id,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM new_descriptions
"""

PROCEDURES_SQL = REFERENCE_CTES + """
SELECT row_number() OVER (ORDER BY f.fee_id) AS id, f.short_description AS name, f.code, f.code AS short_name, f.unit_fee AS rate,
       f.min_per_unit_0_4 AS minutes, f.archived AS is_archive, d.id AS appointment_description_id, d.link_id, f.fee_id AS src_fee_id
FROM fee f LEFT JOIN new_descriptions d ON d.src_appointment_type_id = f.fee_id
"""

LINKED_DESCRIPTIONS_SQL = REFERENCE_CTES + """
SELECT a.id, a.src_appointment_id, d.id AS appointment_description_id
FROM appointments a JOIN current_appointments c ON a.src_appointment_id = c.appointment_id
LEFT JOIN new_descriptions d ON c.appointment_type_id = d.src_appointment_type_id
"""

COMPLETED_CONTACTS_SQL = REFERENCE_CTES + """
SELECT 'contact' AS kind, referrals_id AS src_id, contact_type_id, county, NULL AS "primary" FROM typed_contacts
UNION ALL
SELECT 'link', src_tie_id, contact_type_id, NULL,
       CASE WHEN NOT eligible THEN "primary"
            WHEN id = min(id) OVER (PARTITION BY patient_id, contact_type_id, eligible) THEN 1 ELSE 0 END
FROM typed_links
"""

CLINICAL_IMAGES_SQL = """
WITH roles AS (
    SELECT *, 'image_notes' AS source_table, attached_file_id AS file FROM clinical_image WHERE kind = 'note'
    UNION ALL SELECT *, 'image_digirad_final', attached_file_id FROM clinical_image WHERE kind = 'radiograph'
    UNION ALL SELECT *, 'image_digirad_original', original_attached_file_id FROM clinical_image WHERE kind = 'radiograph'
    UNION ALL SELECT *, 'image_digirad_dicom', dicom_attached_file_id FROM clinical_image WHERE kind = 'radiograph'
    UNION ALL SELECT *, 'patient_photo', attached_file_id FROM clinical_image WHERE kind = 'photo'
)
SELECT DISTINCT f.attached_file_id,
       CASE WHEN source_table = 'image_notes' AND f.file_name = '' THEN name || '.png' ELSE f.file_name END AS filename,
       f.hash, patient_id AS src_patient_id, CAST(date AS DATE) AS document_date, source_table
FROM roles JOIN attached_file f ON roles.file = f.attached_file_id
"""


def _references_sql() -> str:
    schemas = {name: SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name] for name in (*SOURCE_TABLES, *REFERENCE_TABLES)}
    cells = " UNION ALL ".join(
        f"SELECT '{name}' AS t, '{f.name}' AS c, CAST(\"{f.name}\" AS BIGINT) AS v FROM {name}"
        for name, schema in schemas.items() for f in schema if f.dataType.simpleString() in ("int", "bigint"))
    return f"""
WITH cells AS ({cells}),
cols AS (SELECT t, c, count(DISTINCT v) AS n, count(*) = count(DISTINCT v) AS is_key FROM cells GROUP BY t, c),
vals AS (SELECT DISTINCT t, c, v FROM cells WHERE v IS NOT NULL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS key_table, b.c AS key_column, max(cols.n) AS distinct_values, count(*) AS found_values
FROM vals a JOIN vals b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c)
JOIN cols k ON k.t = b.t AND k.c = b.c AND k.is_key
JOIN cols ON cols.t = a.t AND cols.c = a.c
GROUP BY a.t, a.c, b.t, b.c
"""


DISCOVERED_REFERENCES_SQL = _references_sql()

# New letters and scans of clinical images, after those of attached documents.
LOADED_IMAGES_SQL = MIGRATION_CTES + f"""
, images AS ({CLINICAL_IMAGES_SQL}),
named AS (
    SELECT i.*, p.id AS patient_id,
           coalesce(nullif(CASE WHEN trim(i.filename) = '' OR i.filename IS NULL THEN ''
                                ELSE lower(regexp_extract(i.filename, '(?s)[^.].*(\\.[^.]*)$', 1)) END, ''), '.png') AS ext
    FROM images i JOIN patients p ON i.src_patient_id = p.src_patient_id
    WHERE i.hash IN (SELECT base_name FROM listing)
),
kinds AS (
    SELECT *, CASE WHEN ext IN ('.pdf', '.jpg', '.jp2', '.jpeg', '.png', '.tif', '.tiff', '.html', '.htm', '.dcm') THEN 'scan' ELSE 'letter' END AS kind
    FROM named
),
fresh AS (
    SELECT * FROM kinds k WHERE NOT EXISTS (
        SELECT 1 FROM manifests m WHERE m.kind = k.kind AND m.attached_file_id = k.attached_file_id AND m.hash = k.hash)
),
types AS (
    SELECT kind, source_table, (SELECT count(*) FROM categories c WHERE c.kind = f.kind) + row_number() OVER (PARTITION BY kind ORDER BY source_table) AS category_id
    FROM (SELECT DISTINCT kind, source_table FROM fresh) f
),
numbered AS (
    SELECT f.*, (SELECT count(*) FROM manifests m WHERE m.kind = f.kind) + row_number() OVER (
        PARTITION BY kind ORDER BY attached_file_id, patient_id, source_table, document_date NULLS FIRST, filename NULLS FIRST) AS id
    FROM fresh f
)
SELECT kind, id, patient_id, filename AS description, category_id, document_date, attached_file_id AS src_file_id, hash AS src_hash,
       id || ext AS target_file
FROM numbered JOIN types USING (kind, source_table)
"""


def _settings_sql() -> str:
    from recordshift.plans import documents
    from recordshift.plans.config import DEFAULT_CONFIG

    tables = {"letters": ("letter", documents.letter_settings), "scan_documents": ("scan", documents.scan_settings)}
    rows = [f"('{table}', '{column}', '{value}', '{kind}')"
            for table, (kind, settings) in tables.items() for column, value in settings(DEFAULT_CONFIG).items()]
    return MIGRATION_CTES + f"""
SELECT table_name, column_name, expected, n AS "rows", n AS matching
FROM (VALUES {", ".join(rows)}) s(table_name, column_name, expected, kind)
JOIN (SELECT k AS kind, (SELECT count(*) FROM manifests m WHERE m.kind = k) AS n FROM (VALUES ('letter'), ('scan')) t(k)) c USING (kind)
"""


# Every fixed setting of letters and scans, held by all of their rows.
DOCUMENT_SETTINGS_SQL = _settings_sql()
