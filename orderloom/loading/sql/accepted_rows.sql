-- The rows that a load accepts, as one common table expression per table. Keys are compared among all offered rows,
-- so the other rules stand in QUALIFY and not in WHERE. A length limit on a required column also rules out null.
-- include: loading/timed_inventory
, ok_locations AS (
    FROM master_data WHERE entity = 'locations'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY postal_code)
        AND length(postal_code) <= 5 AND length(city) <= 50 AND state IN ('Berlin', 'Hamburg', 'Brandenburg')
), codes AS (
    SELECT postal_code FROM ok_locations
), ok_statuses AS (
    FROM master_data WHERE entity IN ('order_status', 'payment_status', 'shipment_status', 'return_status')
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY entity, status_name) AND length(status_name) <= 50
), ok_customers AS (
    FROM customers
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY lower(strip_accents(telephone)))
        AND customer_id = min(customer_id) OVER (PARTITION BY lower(strip_accents(email)))
        AND length(first_name) <= 100 AND length(last_name) <= 100 AND length(telephone) <= 50 AND length(email) <= 75
        AND (address IS NULL OR length(address) <= 200) AND (postal_code IS NULL OR postal_code IN (FROM codes))
), ok_warehouses AS (
    FROM master_data WHERE entity = 'warehouses'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY lower(strip_accents(warehouse_name)))
        AND length(warehouse_name) <= 100
        AND (address IS NULL OR length(address) <= 200) AND (postal_code IS NULL OR postal_code IN (FROM codes))
), ok_teams AS (
    FROM master_data WHERE entity = 'teams'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY lower(strip_accents(team_name)))
        AND length(team_name) <= 50 AND team_type IN ('Sales', 'HR', 'IT', 'Logistics') AND postal_code IN (FROM codes)
        AND (warehouse_id IS NULL OR warehouse_id IN (SELECT entry_id FROM ok_warehouses))
), ok_employees AS (
    FROM master_data WHERE entity = 'employees'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY lower(strip_accents(telephone)))
        AND entry_id = min(entry_id) OVER (PARTITION BY lower(strip_accents(email)))
        AND length(first_name) <= 100 AND length(last_name) <= 100 AND length(telephone) <= 50 AND length(email) <= 75
        AND (address IS NULL OR length(address) <= 200) AND (postal_code IS NULL OR postal_code IN (FROM codes))
        AND team_id IN (SELECT entry_id FROM ok_teams)
), ok_departments AS (
    FROM master_data WHERE entity = 'prod_department'
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY lower(strip_accents(department_name)))
        AND length(department_name) <= 50
), ok_master_data AS (
    FROM ok_locations UNION ALL FROM ok_statuses UNION ALL FROM ok_warehouses
    UNION ALL FROM ok_teams UNION ALL FROM ok_employees UNION ALL FROM ok_departments
), ok_products AS (
    FROM products WHERE length(product_name) <= 100 AND department_id IN (SELECT entry_id FROM ok_departments)
), ok_orders AS (
    FROM customer_orders
    WHERE customer_id IN (SELECT customer_id FROM ok_customers) AND employee_id IN (SELECT entry_id FROM ok_employees)
        AND current_status IN (SELECT status_name FROM ok_statuses WHERE entity = 'order_status')
), ok_orderitems AS (
    FROM orderitems
    QUALIFY orderitem_id = min(orderitem_id) OVER (PARTITION BY order_id, product_id)
        AND order_id IN (SELECT order_id FROM ok_orders) AND product_id IN (SELECT product_id FROM ok_products)
), ok_inventory AS (
    FROM timed_inventory
    QUALIFY write_id = min(write_id) OVER (PARTITION BY product_id, warehouse_id)
        AND quantity_on_hand IS NOT NULL AND reorder_threshold IS NOT NULL AND (updated_at IS NULL OR time IS NOT NULL)
        AND product_id IN (SELECT product_id FROM ok_products) AND warehouse_id IN (SELECT entry_id FROM ok_warehouses)
), ok_payments AS (
    SELECT DISTINCT * FROM payments
    WHERE length(payment_method) <= 50 AND created_at IS NOT NULL AND amount IS NOT NULL
        AND order_id IN (SELECT order_id FROM ok_orders)
        AND current_status IN (SELECT status_name FROM ok_statuses WHERE entity = 'payment_status')
), ok_shipments AS (
    FROM shipments
    WHERE order_id IN (SELECT order_id FROM ok_orders) AND warehouse_id IN (SELECT entry_id FROM ok_warehouses)
        AND current_status IN (SELECT status_name FROM ok_statuses WHERE entity = 'shipment_status')
), ok_reviews AS (
    SELECT DISTINCT * FROM reviews
    QUALIFY write_id = min(write_id) OVER (PARTITION BY review_id)
        AND write_id = min(write_id) OVER (PARTITION BY customer_id, product_id)
        AND review_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND created_at IS NOT NULL AND updated_at IS NOT NULL
        AND (review_comment IS NULL OR strlen(review_comment) <= 65535)
        AND customer_id IN (SELECT customer_id FROM ok_customers) AND product_id IN (SELECT product_id FROM ok_products)
), ok_returns AS (
    FROM order_returns
    QUALIFY return_id = min(return_id) OVER (PARTITION BY order_id)
        AND order_id IN (SELECT order_id FROM ok_orders) AND warehouse_id IN (SELECT entry_id FROM ok_warehouses)
        AND return_status IN (SELECT status_name FROM ok_statuses WHERE entity = 'return_status')
), ok_returnitems AS (
    SELECT r.*
    FROM (SELECT DISTINCT *
          FROM returnitems QUALIFY write_id = min(write_id) OVER (PARTITION BY return_id, orderitem_id)) r
    JOIN ok_orderitems l USING (orderitem_id)
    WHERE r.quantity <= l.quantity AND (reason IS NULL OR length(reason) <= 200)
        AND return_id IN (SELECT return_id FROM ok_returns)
)
