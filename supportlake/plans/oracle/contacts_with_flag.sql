-- Silver contacts: trimmed fields and a boolean current-contact flag.
SELECT trim(domain_name) AS domain, trim(contact_name) AS contact_name, trim(email) AS email,
       trim(phone) AS phone, trim(job_title) AS title,
       CASE WHEN lower(trim(current_flag)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
            WHEN lower(trim(current_flag)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE
       END AS is_current_contact
FROM contact_sheet
WHERE trim(domain_name) IS NOT NULL AND trim(domain_name) <> ''
