"""The batch load written as plain SQL over the three feed tables (DuckDB dialect).

It states what the load keeps, independently of the DataFrame code, so tests can
compare the Spark jobs with it. The feeds are read as tables named ``customer_feed``,
``product_feed`` and ``transaction_feed``. ``WAREHOUSE_LOAD_CTES`` ends in a ``WITH``
list; a query appends its final ``SELECT`` over the CTEs ``sales``, ``products``,
``stores``, ``suppliers``, ``customers``, ``quarantine``, ``lines`` and ``staged``.
"""

WAREHOUSE_LOAD_CTES = r"""
WITH
lines AS (
    SELECT DISTINCT
        t.order_id, t.product_id, t.quantity, t.customer_id, t.feed_file, t.line_no, t.received_at,
        CASE WHEN regexp_matches(trim(t.order_date, ' '),
                 '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$')
             THEN t.order_date END AS raw_date
    FROM transaction_feed t
),
lines_parts AS (
    SELECT *,
        CAST(regexp_extract(trim(raw_date, ' '), '^([0-9]{4})-', 1) AS INTEGER) AS y,
        CAST(regexp_extract(trim(raw_date, ' '), '^[0-9]{4}-([0-9]{1,2})-', 1) AS INTEGER) AS mo,
        CAST(regexp_extract(trim(raw_date, ' '), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}) ', 1) AS INTEGER) AS d,
        CAST(regexp_extract(trim(raw_date, ' '), ' ([0-9]{1,2}):', 1) AS INTEGER) AS h,
        CAST(regexp_extract(trim(raw_date, ' '), ':([0-9]{1,2}):', 1) AS INTEGER) AS mi,
        CAST(regexp_extract(trim(raw_date, ' '), ':([0-9]{1,2})$', 1) AS INTEGER) AS se
    FROM lines
),
parsed AS (
    SELECT order_id, product_id, quantity, customer_id, feed_file, line_no, received_at,
        CASE WHEN raw_date IS NOT NULL AND h < 24 AND mi < 60 AND se < 60
             THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', y, mo, d, h, mi, se) AS TIMESTAMP)
        END AS order_date
    FROM lines_parts
),
staged AS (
    SELECT DISTINCT order_id, order_date, product_id, quantity, customer_id FROM parsed
),
sp AS (
    SELECT product_id,
        NULLIF(trim(product_name, ' '), '') AS product_name,
        NULLIF(trim(product_price, ' '), '') AS product_price,
        supplier_id,
        NULLIF(trim(supplier_name, ' '), '') AS supplier_name,
        store_id,
        NULLIF(trim(store_name, ' '), '') AS store_name
    FROM product_feed
),
sp_price AS (
    SELECT *, trim(replace(product_price, '$', ''), ' ') AS price_text FROM sp
),
built_products AS (
    SELECT product_id, product_name,
        CASE WHEN regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]+)?$')
              AND abs(round(TRY_CAST(price_text AS DECIMAL(38,10)), 2)) <= 99999999.99
             THEN CAST(round(TRY_CAST(price_text AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS product_price,
        supplier_id, store_id
    FROM sp_price
),
built_stores AS (
    SELECT DISTINCT store_id, store_name FROM sp WHERE store_id IS NOT NULL
),
built_suppliers AS (
    SELECT supplier_id, min(supplier_name) AS supplier_name FROM sp WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
built_customers AS (
    SELECT customer_id, customer_name,
        CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Unknown' END AS gender
    FROM customer_feed
),
stores_q AS (
    SELECT *, CASE WHEN store_id IS NULL OR count(*) OVER (PARTITION BY store_id) >= 2 THEN 'repeated_key'
                   WHEN store_name IS NULL OR length(store_name) > 255 THEN 'column_rule' END AS reason
    FROM (SELECT DISTINCT * FROM built_stores)
),
suppliers_q AS (
    SELECT *, CASE WHEN supplier_id IS NULL OR count(*) OVER (PARTITION BY supplier_id) >= 2 THEN 'repeated_key'
                   WHEN supplier_name IS NULL OR length(supplier_name) > 255 THEN 'column_rule' END AS reason
    FROM (SELECT DISTINCT * FROM built_suppliers)
),
customers_q AS (
    SELECT *, CASE WHEN customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) >= 2 THEN 'repeated_key'
                   WHEN customer_name IS NULL OR length(customer_name) > 255 THEN 'column_rule' END AS reason
    FROM (SELECT DISTINCT * FROM built_customers)
),
stores AS (SELECT store_id, store_name FROM stores_q WHERE reason IS NULL),
suppliers AS (SELECT supplier_id, supplier_name FROM suppliers_q WHERE reason IS NULL),
customers AS (SELECT customer_id, customer_name, gender FROM customers_q WHERE reason IS NULL),
products_q AS (
    SELECT p.*,
        CASE WHEN p.product_id IS NULL OR count(*) OVER (PARTITION BY p.product_id) >= 2 THEN 'repeated_key'
             WHEN p.product_name IS NULL OR length(p.product_name) > 255 OR p.product_price IS NULL THEN 'column_rule'
             WHEN (p.store_id IS NOT NULL AND p.store_id NOT IN (SELECT store_id FROM stores))
               OR (p.supplier_id IS NOT NULL AND p.supplier_id NOT IN (SELECT supplier_id FROM suppliers))
             THEN 'orphan' END AS reason
    FROM (SELECT DISTINCT * FROM built_products) p
),
products AS (
    SELECT product_id, product_name, product_price, supplier_id, store_id FROM products_q WHERE reason IS NULL
),
repeated_orders AS (
    SELECT order_id FROM staged WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
),
tx_q AS (
    SELECT s.*, p.store_id, p.product_price, s.quantity * p.product_price AS amount,
        CASE WHEN s.order_id IS NULL OR s.order_id IN (SELECT order_id FROM repeated_orders) THEN 'repeated_key'
             WHEN s.order_date IS NULL OR s.quantity IS NULL
               OR coalesce(abs(s.quantity * p.product_price) > 99999999.99, false) THEN 'column_rule'
             WHEN s.product_id IS NOT NULL AND p.product_id IS NULL THEN 'orphan' END AS reason
    FROM staged s
    LEFT JOIN products p ON s.product_id = p.product_id
    WHERE s.customer_id IN (SELECT customer_id FROM customers)
),
sales AS (
    SELECT order_id, order_date, customer_id, product_id, store_id, quantity,
        CAST(CASE WHEN product_id IS NULL THEN 0 ELSE amount END AS DECIMAL(10,2)) AS total_sale
    FROM tx_q WHERE reason IS NULL
),
quarantine AS (
    SELECT 'stores' AS table_name, CAST(store_id AS BIGINT) AS key_value, reason, count(*) AS n_rows
        FROM stores_q WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'suppliers', CAST(supplier_id AS BIGINT), reason, count(*) FROM suppliers_q WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'products', CAST(product_id AS BIGINT), reason, count(*) FROM products_q WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'customers', CAST(customer_id AS BIGINT), reason, count(*) FROM customers_q WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'transactions', CAST(order_id AS BIGINT), reason, count(*) FROM tx_q WHERE reason IS NOT NULL GROUP BY ALL
)
"""

# The sales fact the batch load writes.
WAREHOUSE_BATCH_LOAD_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM sales"

# The rows the batch load keeps out of the warehouse, with reasons.
LOAD_QUARANTINE_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM quarantine"

# Dimensions as built, before quarantine.
BUILD_STORES_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM built_stores"
BUILD_SUPPLIERS_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM built_suppliers"
BUILD_PRODUCTS_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM built_products"
BUILD_CUSTOMERS_SQL = WAREHOUSE_LOAD_CTES + "SELECT * FROM built_customers"

# The narrow fact without quarantine: lines of known customers, left
# joined to every product row of their id; total 0 when there is no price.
BUILD_SALES_FACT_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
SELECT l.order_id, l.order_date, l.customer_id, l.product_id, p.store_id, l.quantity,
    CAST(coalesce(l.quantity * p.product_price, 0) AS DECIMAL(10,2)) AS total_sale
FROM parsed l LEFT JOIN built_products p ON l.product_id = p.product_id
WHERE l.customer_id IN (SELECT customer_id FROM built_customers)
"""
)

# Null or repeated keys of the keyed tables as built.
CHECK_PRIMARY_KEYS_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
SELECT * FROM (
    SELECT 'stores' AS table_name, CAST(store_id AS BIGINT) AS key_value, count(*) AS n_rows
        FROM (SELECT DISTINCT * FROM built_stores) GROUP BY 2
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM built_suppliers) GROUP BY 2
    UNION ALL SELECT 'products', CAST(product_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM built_products) GROUP BY 2
    UNION ALL SELECT 'customers', CAST(customer_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM built_customers) GROUP BY 2
    UNION ALL SELECT 'transactions', CAST(order_id AS BIGINT), count(*) FROM staged GROUP BY 2
) WHERE key_value IS NULL OR n_rows >= 2
"""
)

# Counts of transaction lines through the load.
LOAD_AUDIT_COUNTS_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
SELECT 'landed' AS stage, (SELECT count(*) FROM transaction_feed) AS n_rows
UNION ALL SELECT 'lines', (SELECT count(*) FROM (SELECT DISTINCT feed_file, line_no FROM transaction_feed))
UNION ALL SELECT 'staged_rows', (SELECT count(*) FROM staged)
UNION ALL SELECT 'no_known_customer', (SELECT count(*) FROM staged
    WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers))
UNION ALL SELECT 'quarantined', (SELECT coalesce(sum(n_rows), 0) FROM quarantine WHERE table_name = 'transactions')
UNION ALL SELECT 'loaded', (SELECT count(*) FROM sales)
"""
)

_NARROW_CTE = """
, narrow AS (
    SELECT l.order_id, l.order_date, l.customer_id, l.product_id, p.store_id, l.quantity,
        l.quantity * p.product_price AS amount,
        CAST(coalesce(l.quantity * p.product_price, 0) AS DECIMAL(10,2)) AS total_sale
    FROM parsed l LEFT JOIN built_products p ON l.product_id = p.product_id
    WHERE l.customer_id IN (SELECT customer_id FROM built_customers)
)
"""

# Dangling references of the five relationships over the tables as built.
CHECK_FOREIGN_KEYS_SQL = (
    WAREHOUSE_LOAD_CTES
    + _NARROW_CTE
    + """
, bp AS (SELECT DISTINCT * FROM built_products),
ns AS (SELECT DISTINCT order_id, order_date, customer_id, product_id, store_id, quantity, total_sale FROM narrow)
SELECT 'products.supplier_id' AS relationship, CAST(supplier_id AS BIGINT) AS ref_value, count(*) AS n_rows
    FROM bp WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM built_suppliers) GROUP BY 2
UNION ALL SELECT 'products.store_id', CAST(store_id AS BIGINT), count(*)
    FROM bp WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM built_stores) GROUP BY 2
UNION ALL SELECT 'sales.customer_id', CAST(customer_id AS BIGINT), count(*)
    FROM ns WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM built_customers) GROUP BY 2
UNION ALL SELECT 'sales.product_id', CAST(product_id AS BIGINT), count(*)
    FROM ns WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM built_products) GROUP BY 2
UNION ALL SELECT 'sales.store_id', CAST(store_id AS BIGINT), count(*)
    FROM ns WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM built_stores) GROUP BY 2
"""
)

# Rows breaking the column rules over the tables as built.
CHECK_COLUMN_RULES_SQL = (
    WAREHOUSE_LOAD_CTES
    + _NARROW_CTE
    + """
, bs AS (SELECT DISTINCT * FROM built_stores), bsu AS (SELECT DISTINCT * FROM built_suppliers),
bp AS (SELECT DISTINCT * FROM built_products), bc AS (SELECT DISTINCT * FROM built_customers),
np AS (SELECT DISTINCT order_id, order_date, customer_id, product_id, store_id, quantity, amount FROM narrow)
SELECT 'stores' AS table_name, 'null_name' AS rule, CAST(store_id AS BIGINT) AS key_value, count(*) AS n_rows
    FROM bs WHERE store_name IS NULL GROUP BY 3
UNION ALL SELECT 'stores', 'long_name', store_id, count(*) FROM bs WHERE length(store_name) > 255 GROUP BY 3
UNION ALL SELECT 'suppliers', 'null_name', supplier_id, count(*) FROM bsu WHERE supplier_name IS NULL GROUP BY 3
UNION ALL SELECT 'suppliers', 'long_name', supplier_id, count(*) FROM bsu WHERE length(supplier_name) > 255 GROUP BY 3
UNION ALL SELECT 'products', 'null_name', product_id, count(*) FROM bp WHERE product_name IS NULL GROUP BY 3
UNION ALL SELECT 'products', 'long_name', product_id, count(*) FROM bp WHERE length(product_name) > 255 GROUP BY 3
UNION ALL SELECT 'products', 'bad_price', product_id, count(*) FROM bp WHERE product_price IS NULL GROUP BY 3
UNION ALL SELECT 'customers', 'null_name', customer_id, count(*) FROM bc WHERE customer_name IS NULL GROUP BY 3
UNION ALL SELECT 'customers', 'long_name', customer_id, count(*) FROM bc WHERE length(customer_name) > 255 GROUP BY 3
UNION ALL SELECT 'transactions', 'null_order_date', order_id, count(*) FROM staged WHERE order_date IS NULL GROUP BY 3
UNION ALL SELECT 'transactions', 'null_quantity', order_id, count(*) FROM staged WHERE quantity IS NULL GROUP BY 3
UNION ALL SELECT 'transactions', 'total_overflow', order_id, count(*) FROM np WHERE abs(amount) > 99999999.99 GROUP BY 3
"""
)

# One row per order, taken from its valid line that arrived last.
SALES_CORRECTIONS_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
SELECT order_id, order_date, customer_id, product_id, store_id, quantity, total_sale, received_at FROM (
    SELECT l.*, p.store_id, CAST(CASE WHEN l.product_id IS NULL THEN 0 ELSE l.quantity * p.product_price END AS DECIMAL(10,2)) AS total_sale,
        row_number() OVER (PARTITION BY l.order_id ORDER BY l.received_at DESC, l.feed_file DESC, l.line_no DESC) AS version
    FROM parsed l LEFT JOIN products p ON l.product_id = p.product_id
    WHERE l.order_id IS NOT NULL AND l.order_date IS NOT NULL AND l.quantity IS NOT NULL
      AND l.customer_id IN (SELECT customer_id FROM customers)
      AND (l.product_id IS NULL OR (p.product_id IS NOT NULL AND abs(l.quantity * p.product_price) <= 99999999.99))
) WHERE version = 1
"""
)
