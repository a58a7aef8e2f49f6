-- Total and current contacts per domain (used inside the customer master SQL).
SELECT domain, count(*) AS total_contacts, count(*) FILTER (WHERE is_current_contact) AS active_contacts
FROM ({contacts}) GROUP BY domain
