WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(strip_accents(trim(email, ' '))) AS contact
    FROM customers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, regexp_replace(telephone, '[^0-9]', '', 'g') AS digits FROM customers WHERE length(digits) >= 7
), links AS (
    SELECT one.customer_id AS here, other.customer_id AS there FROM contacts one JOIN contacts other USING (contact)
), reach(customer_id, here) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, there FROM reach JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
