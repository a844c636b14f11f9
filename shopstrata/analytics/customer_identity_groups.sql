WITH RECURSIVE accounts AS MATERIALIZED ${current_customers},
contacts AS (
    SELECT * FROM (
        SELECT customer_id, 'email ' || email AS contact FROM accounts
        UNION ALL
        SELECT customer_id, 'phone ' || lower(nullif(trim(phone_hash, ' '), '')) FROM accounts)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
