"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the raw extracts, registered as views under
their table names.  The tests run them in DuckDB and compare the results
with the Spark jobs; they are an independent statement of the rules, not
used by the jobs themselves.  A few shared fragments (white-space
normalisation, title casing, label mapping, money parsing, date keys) are
built by the helper functions below.
"""

from __future__ import annotations

WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def norm(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{WS}', ' ', 'g'))"


def unknown(x: str) -> str:
    return f"(CASE WHEN {norm(x)} = '' THEN 'Unknown' ELSE {norm(x)} END)"


def title(x: str) -> str:
    s = norm(x)
    upper = f"(upper({s}) = {s} AND lower({s}) <> {s})"
    lower = f"(lower({s}) = {s} AND upper({s}) <> {s})"
    runs = (f"array_to_string(list_transform(regexp_extract_all({s}, '\\pL+|\\PL+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")
    return f"(CASE WHEN {upper} AND length({s}) <= 3 THEN {s} WHEN {upper} OR {lower} THEN {runs} ELSE {s} END)"


def label(x: str, labels: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in labels)
    return f"(CASE lower({norm(x)}) {whens} END)"


def money(x: str) -> str:
    t = f"regexp_replace(CAST({x} AS VARCHAR), '^{WS}|{WS}$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN "
            f"try_cast(round_even(try_cast({t} AS DECIMAL(38,28)), 2) AS DECIMAL(12,2)) END)")


def dkey(ts: str) -> str:
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"


ORDER = ("Pending", "Processed", "Shipped", "Delivered", "Cancelled")
METHOD = ("Credit Card", "Wallet", "Transfer")
PSTATUS = ("Success", "Failed", "Pending")
SSTATUS = ("Preparing", "In_Transit", "Delivered", "Returned")
RSTATUS = ("Requested", "Approved", "Rejected", "Refunded")
DTYPE = ("Percentage", "Fixed")

DATE_KEY = f"""
SELECT DISTINCT id, CAST(order_date AS DATE) AS order_day, {dkey('order_date')} AS date_key FROM shop_orders
"""

NORMALIZE_TEXT = f"""
SELECT DISTINCT id, {norm('ship_city')} AS city, {norm('ship_state')} AS state,
       {norm('ship_postal_code')} AS postal_code, {norm('ship_country')} AS country
FROM shop_orders
"""

SMART_TITLE = f"""
SELECT DISTINCT id, {title('ship_city')} AS city, {title('ship_state')} AS state, {title('ship_country')} AS country
FROM shop_orders
"""

CANONICAL_LABEL = f"""
SELECT DISTINCT id, {label('payment_method', METHOD)} AS method, {label('status', PSTATUS)} AS status
FROM shop_payments
"""

PARSE_MONEY = f"""
SELECT DISTINCT discount_applied AS raw, {money('discount_applied')} AS amount FROM shop_order_coupons
"""

DEFAULT_AND_FOLD = f"""
SELECT DISTINCT 'user' AS kind, id, extracted_at AS ts, lower({norm('email')}) AS value,
       {unknown('full_name')} AS label
FROM shop_users
UNION ALL
SELECT DISTINCT 'coupon', coupon_id, CAST(NULL AS TIMESTAMP), upper({norm('code')}), CAST(NULL AS VARCHAR)
FROM shop_order_coupons
"""

MILESTONE_LAGS = """
WITH s AS (SELECT DISTINCT * FROM shop_shipments), o AS (SELECT DISTINCT id, order_date FROM shop_orders)
SELECT s.id AS shipment_id,
       date_diff('day', CAST(o.order_date AS DATE), CAST(s.shipped_date AS DATE)) AS days_to_ship,
       date_diff('day', CAST(s.shipped_date AS DATE), CAST(s.actual_delivery_date AS DATE)) AS days_to_deliver,
       date_diff('day', CAST(s.estimated_delivery_date AS DATE), CAST(s.actual_delivery_date AS DATE)) AS days_late
FROM s LEFT JOIN o ON o.id = s.order_id
"""

QUARANTINE = """
WITH r AS (SELECT DISTINCT id, rating, created_at FROM shop_reviews)
SELECT id,
       CASE WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'rating_rule'
            WHEN created_at IS NULL THEN 'type_cast' ELSE 'accepted' END AS outcome,
       CASE WHEN rating IS NULL OR rating < 1 OR rating > 5
                 THEN 'rating ' || coalesce(CAST(rating AS VARCHAR), 'None') || ' not in 1..5'
            WHEN created_at IS NULL THEN 'missing review date' END AS reason
FROM r
"""

DEDUP_FIRST_SEEN = """
SELECT product_id, tag_id, min(tag_name) AS tag_name, count(*) AS copies, count(*) - 1 AS dedup_rejects
FROM shop_product_tags GROUP BY product_id, tag_id
"""

USER_GROUPS = f"""
g AS (SELECT id, extracted_at, count(*) AS n,
             bool_or(position('@' IN lower({norm('email')})) > 0) AS valid
      FROM shop_users GROUP BY id, extracted_at),
c AS (SELECT id, min(extracted_at) AS claim FROM g WHERE valid GROUP BY id)
"""

DEDUP_FIRST_VALID = f"""
WITH {USER_GROUPS}
SELECT g.id, g.extracted_at,
       CASE WHEN g.extracted_at = c.claim THEN 1 ELSE 0 END AS accepted,
       CASE WHEN c.claim IS NULL OR g.extracted_at < c.claim THEN n ELSE 0 END AS email_format,
       CASE WHEN g.extracted_at = c.claim THEN n - 1 WHEN g.extracted_at > c.claim THEN n ELSE 0 END AS dedup
FROM g LEFT JOIN c ON c.id = g.id
"""

LATEST_CART = """
latest AS (
  SELECT cart_id, product_id, user_id, quantity, added_at FROM (
    SELECT *, row_number() OVER (PARTITION BY cart_id, product_id
                                 ORDER BY added_at DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM shop_cart_items) WHERE rn = 1)
"""

DEDUP_LATEST = f"WITH {LATEST_CART} SELECT * FROM latest"

CLEAN_CART_ITEMS = f"""
WITH {LATEST_CART}
SELECT cart_id, product_id, {dkey('added_at')} AS date_key, user_id AS customer_user_id,
       CAST(quantity AS INTEGER) AS quantity
FROM latest WHERE user_id IS NOT NULL AND added_at IS NOT NULL AND quantity > 0
"""

REJECT_OUTSIDE_CALENDAR = f"""
SELECT DISTINCT id AS order_id, {dkey('order_date')} AS date_key, 'date_not_in_dim' AS rule_name,
       'date outside dim_date range' AS reason
FROM shop_orders WHERE {dkey('order_date')} NOT BETWEEN 20200101 AND 20301231
"""

OVERLAY_PARENTS = """
WITH ranked AS (
  SELECT DISTINCT id, email, full_name, extracted_at, extracted_at >= TIMESTAMP '2026-01-01 00:00:00' AS from_batch
  FROM shop_users),
pick AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY from_batch DESC, extracted_at DESC) AS rn FROM ranked)
SELECT id, email, full_name, extracted_at, from_batch FROM pick WHERE rn = 1
"""

LATEST_PRODUCT = """
lp AS (SELECT id, seller_id FROM (
         SELECT id, seller_id, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn
         FROM shop_products) WHERE rn = 1)
"""

ENRICH_FROM_PARENTS = f"""
WITH i AS (SELECT DISTINCT id, order_id, product_id FROM shop_order_items),
o AS (SELECT DISTINCT id, user_id, shipping_address_id, order_date, status FROM shop_orders),
{LATEST_PRODUCT}
SELECT i.id AS order_item_id, i.order_id, i.product_id, o.user_id AS customer_user_id,
       o.shipping_address_id AS address_id, o.order_date, o.status AS order_status, lp.seller_id AS seller_user_id,
       (o.id IS NULL OR lp.id IS NULL) AS orphan
FROM i LEFT JOIN o ON o.id = i.order_id LEFT JOIN lp ON lp.id = i.product_id
"""

FLATTEN = f"""
walk AS (
  SELECT id AS category_id, parent_category_id AS next_id, [{norm('name')}] AS names, [id] AS visited
  FROM shop_categories
  UNION ALL
  SELECT w.category_id, c.parent_category_id, list_append(w.names, {norm('c.name')}), list_append(w.visited, c.id)
  FROM walk w JOIN shop_categories c ON c.id = w.next_id AND NOT list_contains(w.visited, c.id)),
flat AS (
  SELECT category_id, list_reverse(arg_max(names, len(names))) AS path, max(len(names)) AS depth
  FROM walk GROUP BY category_id)
"""

FLATTEN_HIERARCHY = f"""
WITH RECURSIVE {FLATTEN}
SELECT category_id, coalesce(path[1], 'N/A') AS level1, coalesce(path[2], 'N/A') AS level2,
       coalesce(path[3], 'N/A') AS level3, CAST(depth AS INTEGER) AS depth
FROM flat
"""

CLEAN_TAGS = f"""
SELECT DISTINCT tag_id, lower({norm('tag_name')}) AS name FROM shop_product_tags
"""

CLEAN_PRODUCT_TAGS = "SELECT DISTINCT product_id, tag_id FROM shop_product_tags"

CLEAN_CUSTOMERS = f"""
WITH {USER_GROUPS}, u AS (SELECT DISTINCT id, extracted_at, email, full_name, created_at FROM shop_users)
SELECT u.id AS user_id, lower({norm('u.email')}) AS email, {unknown('u.full_name')} AS full_name,
       u.created_at AS registered_at
FROM u JOIN c ON c.id = u.id AND c.claim = u.extracted_at
"""

DERIVE_SELLERS = f"""
WITH s AS (SELECT DISTINCT seller_id FROM shop_products),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn
                      FROM shop_users) WHERE rn = 1)
SELECT lu.id AS user_id, lower({norm('lu.email')}) AS email, {unknown('lu.full_name')} AS full_name
FROM s JOIN lu ON lu.id = s.seller_id
"""

CLEAN_GEOGRAPHY = f"""
WITH first AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY shipping_address_id ORDER BY id) AS rn FROM shop_orders) WHERE rn = 1)
SELECT shipping_address_id AS address_id, {title('ship_city')} AS city, {title('ship_state')} AS state,
       {norm('ship_postal_code')} AS postal_code, {title('ship_country')} AS country
FROM first
"""

CLEAN_COUPONS = f"""
WITH c AS (SELECT * FROM (
  SELECT coupon_id, code, discount_type, discount_value, valid_from, valid_until,
         row_number() OVER (PARTITION BY coupon_id ORDER BY code NULLS FIRST, discount_type NULLS FIRST,
                            discount_value NULLS FIRST, valid_from NULLS FIRST, valid_until NULLS FIRST) AS rn
  FROM shop_order_coupons) WHERE rn = 1)
SELECT coupon_id, upper({norm('code')}) AS code, {label('discount_type', DTYPE)} AS discount_type, discount_value,
       valid_from, valid_until
FROM c
WHERE {label('discount_type', DTYPE)} IS NOT NULL AND discount_value >= 0
  AND NOT coalesce(valid_until < valid_from, false)
"""

ORDERS1 = "o AS (SELECT DISTINCT id, user_id, shipping_address_id, order_date, status FROM shop_orders)"

CLEAN_PAYMENTS = f"""
WITH p AS (SELECT DISTINCT * FROM shop_payments), {ORDERS1}
SELECT p.id AS payment_id, p.order_id, {norm('p.provider_transaction_id')} AS provider_transaction_id,
       {dkey('p.payment_date')} AS date_key, o.user_id AS customer_user_id,
       {label('p.payment_method', METHOD)} AS payment_method, {label('p.status', PSTATUS)} AS payment_status,
       p.amount
FROM p JOIN o ON o.id = p.order_id
WHERE {label('p.payment_method', METHOD)} IS NOT NULL AND {label('p.status', PSTATUS)} IS NOT NULL
  AND p.amount >= 0 AND p.payment_date IS NOT NULL AND {norm('p.provider_transaction_id')} <> ''
"""

CLEAN_SHIPMENTS = f"""
WITH s AS (SELECT DISTINCT * FROM shop_shipments), {ORDERS1}
SELECT s.id AS shipment_id, s.order_id, {norm('s.tracking_number')} AS tracking_number,
       o.user_id AS customer_user_id, o.shipping_address_id AS address_id,
       CASE WHEN {title('s.carrier_name')} = '' THEN 'Unknown' ELSE {title('s.carrier_name')} END AS carrier_name,
       {label('s.status', SSTATUS)} AS shipment_status,
       {dkey('s.shipped_date')} AS shipped_date_key, {dkey('s.estimated_delivery_date')} AS estimated_delivery_date_key,
       {dkey('s.actual_delivery_date')} AS actual_delivery_date_key,
       date_diff('day', CAST(o.order_date AS DATE), CAST(s.shipped_date AS DATE)) AS days_to_ship,
       date_diff('day', CAST(s.shipped_date AS DATE), CAST(s.actual_delivery_date AS DATE)) AS days_to_deliver,
       date_diff('day', CAST(s.estimated_delivery_date AS DATE), CAST(s.actual_delivery_date AS DATE)) AS days_late
FROM s JOIN o ON o.id = s.order_id
WHERE {label('s.status', SSTATUS)} IS NOT NULL
  AND NOT coalesce(CAST(s.actual_delivery_date AS DATE) < CAST(s.shipped_date AS DATE), false)
"""

CLEAN_REVIEWS = f"""
SELECT DISTINCT id AS review_id, order_item_id, {dkey('created_at')} AS date_key, user_id AS customer_user_id,
       product_id, rating
FROM shop_reviews WHERE rating BETWEEN 1 AND 5 AND created_at IS NOT NULL
"""

CLEAN_INVENTORY = f"""
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn FROM shop_products
  WHERE CAST(extracted_at AS DATE) <= DATE '2026-12-31') WHERE rn = 1)
SELECT 20261231 AS date_key, DATE '2026-12-31' AS snapshot_date, id AS product_id, seller_id AS seller_user_id,
       CAST(stock_quantity AS INTEGER) AS stock_quantity
FROM l WHERE stock_quantity >= 0
"""

CLEAN_ORDER_COUPONS = f"""
WITH k AS (SELECT order_id, coupon_id, min(discount_applied) AS raw FROM shop_order_coupons GROUP BY 1, 2
           HAVING count(*) = count(discount_applied)
           UNION ALL
           SELECT order_id, coupon_id, NULL FROM shop_order_coupons GROUP BY 1, 2
           HAVING count(*) > count(discount_applied)), {ORDERS1}
SELECT k.order_id, k.coupon_id, {dkey('o.order_date')} AS date_key, o.user_id AS customer_user_id,
       {money('k.raw')} AS discount_applied
FROM k JOIN o ON o.id = k.order_id
WHERE o.order_date IS NOT NULL AND {money('k.raw')} >= 0
"""

ORDER_DISCOUNT_TOTAL = f"""
SELECT order_id, CAST(sum(coalesce({money('discount_applied')}, 0)) AS DECIMAL(14,2)) AS discount, count(*) AS uses
FROM shop_order_coupons GROUP BY order_id
"""

VALID_LINES = f"""
i AS (SELECT DISTINCT * FROM shop_order_items), {ORDERS1}, {LATEST_PRODUCT},
v AS (
  SELECT i.id AS order_item_id, i.order_id, {dkey('o.order_date')} AS date_key, CAST(o.order_date AS DATE) AS order_day,
         o.user_id AS customer_user_id, lp.seller_id AS seller_user_id, i.product_id,
         o.shipping_address_id AS address_id, {label('o.status', ORDER)} AS order_status, i.quantity, i.unit_price,
         i.subtotal
  FROM i JOIN o ON o.id = i.order_id JOIN lp ON lp.id = i.product_id
  WHERE i.unit_price IS NOT NULL AND i.subtotal IS NOT NULL AND i.quantity IS NOT NULL
    AND {label('o.status', ORDER)} IS NOT NULL AND o.order_date IS NOT NULL
    AND i.subtotal = i.quantity * i.unit_price),
d AS (SELECT order_id, CAST(sum(coalesce({money('discount_applied')}, 0)) * 100 AS HUGEINT) AS dc
      FROM shop_order_coupons GROUP BY order_id),
t AS (SELECT order_id, CAST(sum(subtotal) * 100 AS HUGEINT) AS tc, max(order_item_id) AS last_id
      FROM v GROUP BY order_id),
sh AS (
  SELECT v.*, coalesce(d.dc, 0) AS dc, t.tc, t.last_id,
         coalesce(d.dc, 0) * CAST(v.subtotal * 100 AS HUGEINT) AS n
  FROM v JOIN t USING (order_id) LEFT JOIN d USING (order_id)),
q AS (
  SELECT *, abs(n) // abs(tc) AS q0, abs(n) % abs(tc) AS r0 FROM sh WHERE dc <> 0 AND tc <> 0),
r AS (
  SELECT order_item_id, order_id, last_id, dc,
         sign(n) * sign(tc) * (q0 + CASE WHEN 2 * r0 > abs(tc) OR (2 * r0 = abs(tc) AND q0 % 2 = 1) THEN 1 ELSE 0 END)
           AS share
  FROM q),
o2 AS (SELECT order_id, sum(share) AS others FROM r WHERE order_item_id <> last_id GROUP BY order_id),
alloc AS (
  SELECT r.order_item_id,
         CAST(CASE WHEN r.order_item_id = r.last_id THEN r.dc - coalesce(o2.others, 0) ELSE r.share END AS DECIMAL(38,0))
           / 100 AS allocated
  FROM r LEFT JOIN o2 USING (order_id)),
sales AS (
  SELECT v.*, CAST(coalesce(alloc.allocated, 0) AS DECIMAL(12,2)) AS allocated_discount
  FROM v LEFT JOIN alloc USING (order_item_id))
"""

ALLOCATE_DISCOUNT = f"""
WITH {VALID_LINES}
SELECT order_item_id, order_id, subtotal, allocated_discount FROM sales
"""

CLEAN_SALES = f"""
WITH {VALID_LINES}
SELECT order_item_id, order_id, date_key, customer_user_id, seller_user_id, product_id, address_id, order_status,
       quantity, unit_price, subtotal, allocated_discount FROM sales
"""

CLEAN_RETURNS = f"""
WITH r AS (SELECT DISTINCT * FROM shop_returns), i AS (SELECT DISTINCT * FROM shop_order_items), {ORDERS1},
{LATEST_PRODUCT}
SELECT r.id AS return_id, r.order_item_id, {dkey('r.return_date')} AS date_key, o.user_id AS customer_user_id,
       i.product_id, lp.seller_id AS seller_user_id, {label('r.status', RSTATUS)} AS return_status,
       {norm('r.reason')} AS reason, r.refund_amount
FROM r JOIN i ON i.id = r.order_item_id JOIN o ON o.id = i.order_id JOIN lp ON lp.id = i.product_id
WHERE {label('r.status', RSTATUS)} IS NOT NULL AND r.refund_amount IS NOT NULL AND r.return_date IS NOT NULL
  AND r.refund_amount >= 0 AND i.subtotal IS NOT NULL AND r.refund_amount <= i.subtotal
"""

AUDIT_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS fk, count(*) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_values "
    f"FROM {c} x WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in [
        ("shop_orders", "user_id", "shop_users", "id"), ("shop_order_items", "order_id", "shop_orders", "id"),
        ("shop_order_items", "product_id", "shop_products", "id"), ("shop_payments", "order_id", "shop_orders", "id"),
        ("shop_shipments", "order_id", "shop_orders", "id"),
        ("shop_returns", "order_item_id", "shop_order_items", "id"),
        ("shop_reviews", "order_item_id", "shop_order_items", "id"), ("shop_reviews", "user_id", "shop_users", "id"),
        ("shop_reviews", "product_id", "shop_products", "id"), ("shop_products", "seller_id", "shop_users", "id"),
        ("shop_products", "category_id", "shop_categories", "id"),
        ("shop_categories", "parent_category_id", "shop_categories", "id"),
        ("shop_cart_items", "user_id", "shop_users", "id"), ("shop_cart_items", "product_id", "shop_products", "id"),
        ("shop_product_tags", "product_id", "shop_products", "id"),
        ("shop_order_coupons", "order_id", "shop_orders", "id"),
    ])

AUDIT_UNIQUE_KEYS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'pk' AS kind, '{','.join(k)}' AS check_name, "
     f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS violations FROM {t}"
     for t, k in [("shop_orders", ["id"]), ("shop_order_items", ["id"]), ("shop_payments", ["id"]),
                  ("shop_shipments", ["id"]), ("shop_returns", ["id"]), ("shop_reviews", ["id"]),
                  ("shop_categories", ["id"]), ("shop_product_tags", ["product_id", "tag_id"]),
                  ("shop_order_coupons", ["order_id", "coupon_id"])]]
    + [f"SELECT '{t}', 'unique', '{c}', (SELECT count(*) FROM (SELECT DISTINCT {i}, {c} FROM {t} WHERE {c} IS NOT NULL))"
       f" - (SELECT count(DISTINCT {c}) FROM {t})"
       for t, i, c in [("shop_payments", "id", "provider_transaction_id"), ("shop_reviews", "id", "order_item_id")]]
    + [f"SELECT '{t}', 'not_null', '{c}', count(*) - count({c}) FROM {t}"
       for t, c in [("shop_orders", "status"), ("shop_order_items", "quantity"), ("shop_order_items", "unit_price"),
                    ("shop_order_items", "subtotal"), ("shop_payments", "payment_method"), ("shop_payments", "amount"),
                    ("shop_shipments", "carrier_name"), ("shop_returns", "reason"), ("shop_returns", "refund_amount"),
                    ("shop_products", "current_price"), ("shop_products", "stock_quantity")]])

BACKLOG_MANIFEST = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, count(*) AS pending_rows, coalesce(max(id), 0) AS max_id FROM {t}"
    for t in ("shop_users", "shop_orders", "shop_payments", "shop_shipments", "shop_returns", "shop_reviews"))

SCAN_SOURCE = "SELECT id, email, full_name, created_at, extracted_at FROM shop_users"
EXTRACT_NEW_ROWS = SCAN_SOURCE
EXTRACT_CAPPED_BATCH = """
SELECT * FROM shop_orders WHERE id IN (SELECT DISTINCT id FROM shop_orders ORDER BY id LIMIT 5000)
"""
EXTRACT_LOOKBACK = "SELECT cart_id, product_id, user_id, quantity, added_at FROM shop_cart_items"
EXTRACT_CHILDREN = """
WITH b AS (SELECT DISTINCT id FROM shop_orders ORDER BY id LIMIT 5000)
SELECT 'order_items' AS table_name, order_id, id AS child_id FROM shop_order_items WHERE order_id IN (SELECT id FROM b)
UNION ALL
SELECT 'order_coupons', order_id, coupon_id FROM shop_order_coupons WHERE order_id IN (SELECT id FROM b)
"""
FETCH_MISSING_PARENTS = """
WITH b AS (SELECT DISTINCT id FROM shop_returns ORDER BY id LIMIT 5000),
nl AS (SELECT DISTINCT order_item_id AS id FROM shop_returns WHERE id IN (SELECT id FROM b) AND order_item_id IS NOT NULL),
fl AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE id IN (SELECT id FROM nl))
SELECT 'order_items' AS parent_table, id AS parent_id, id IN (SELECT id FROM shop_order_items) AS found FROM nl
UNION ALL
SELECT DISTINCT 'orders', order_id, order_id IN (SELECT id FROM shop_orders) FROM fl WHERE order_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'products', product_id, product_id IN (SELECT id FROM shop_products) FROM fl
WHERE product_id IS NOT NULL
"""
FINGERPRINT_DIFF = """
WITH p AS (SELECT DISTINCT id, extracted_at, category_id, seller_id, current_price, stock_quantity, version, name,
                           description FROM shop_products),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS rn,
             lag(struct_pack(category_id, seller_id, current_price, stock_quantity, version, name, description))
               OVER (PARTITION BY id ORDER BY extracted_at) AS prev
      FROM p)
SELECT id AS product_id, extracted_at,
       CASE WHEN rn = 1 THEN 'new'
            WHEN prev.category_id IS DISTINCT FROM category_id OR prev.seller_id IS DISTINCT FROM seller_id
              OR prev.current_price IS DISTINCT FROM current_price
              OR prev.stock_quantity IS DISTINCT FROM stock_quantity OR prev.version IS DISTINCT FROM version
              OR prev.name IS DISTINCT FROM name OR prev.description IS DISTINCT FROM description
            THEN 'changed' ELSE 'same' END AS change
FROM w
"""
CAPPED_BACKLOG_DRAIN = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT id) AS ids_read, CAST(ceil(count(DISTINCT id) / 5000.0) AS BIGINT)"
    f" AS runs FROM {t}"
    for t in ("shop_orders", "shop_payments", "shop_shipments", "shop_returns", "shop_reviews"))

LOAD_CARRIER_DIMENSION = f"""
WITH s AS ({CLEAN_SHIPMENTS})
SELECT min(carrier_name) AS carrier_name, count(*) AS shipments
FROM s GROUP BY strip_accents(lower(carrier_name))
"""

REFERENCE_SQL = {
    
    
    "quarantine": QUARANTINE, "dedup_first_seen": DEDUP_FIRST_SEEN,
    "dedup_first_valid": DEDUP_FIRST_VALID, "dedup_latest": DEDUP_LATEST, "clean_cart_items": CLEAN_CART_ITEMS,
    "reject_outside_calendar": REJECT_OUTSIDE_CALENDAR, "overlay_parents": OVERLAY_PARENTS,
    "enrich_from_parents": ENRICH_FROM_PARENTS, "flatten_hierarchy": FLATTEN_HIERARCHY, "clean_tags": CLEAN_TAGS,
    "clean_product_tags": CLEAN_PRODUCT_TAGS, "clean_customers": CLEAN_CUSTOMERS, "derive_sellers": DERIVE_SELLERS,
    "clean_geography": CLEAN_GEOGRAPHY, "clean_coupons": CLEAN_COUPONS, "clean_payments": CLEAN_PAYMENTS,
    "clean_shipments": CLEAN_SHIPMENTS, "clean_reviews": CLEAN_REVIEWS, "clean_inventory": CLEAN_INVENTORY,
    "clean_order_coupons": CLEAN_ORDER_COUPONS, "order_discount_total": ORDER_DISCOUNT_TOTAL,
    "allocate_discount": ALLOCATE_DISCOUNT, "clean_sales": CLEAN_SALES, "clean_returns": CLEAN_RETURNS,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS, "audit_unique_keys": AUDIT_UNIQUE_KEYS,
    "backlog_manifest": BACKLOG_MANIFEST, "scan_source": SCAN_SOURCE, "extract_new_rows": EXTRACT_NEW_ROWS,
    "extract_capped_batch": EXTRACT_CAPPED_BATCH, "extract_lookback": EXTRACT_LOOKBACK,
    "extract_children": EXTRACT_CHILDREN, "fetch_missing_parents": FETCH_MISSING_PARENTS,
    "fingerprint_diff": FINGERPRINT_DIFF, "capped_backlog_drain": CAPPED_BACKLOG_DRAIN,
    "load_carrier_dimension": LOAD_CARRIER_DIMENSION,
}

PRODUCT_VERSIONS = f"""
polls AS (
  SELECT DISTINCT p.id, p.extracted_at, {norm('p.name')} AS name, {norm('p.description')} AS description,
         coalesce(f.path[1], 'N/A') AS l1, coalesce(f.path[2], 'N/A') AS l2, coalesce(f.path[3], 'N/A') AS l3,
         p.current_price AS price
  FROM shop_products p LEFT JOIN flat f ON f.category_id = p.category_id
  WHERE p.current_price >= 0),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS rn,
         lag(struct_pack(name, description, l1, l2, l3, price)) OVER (PARTITION BY id ORDER BY extracted_at) AS prev
  FROM polls),
firsts AS (SELECT id, DATE '1900-01-01' AS vfrom, l1 FROM seq WHERE rn = 1),
change_days AS (
  SELECT DISTINCT id, CAST(extracted_at AS DATE) AS vfrom FROM seq
  WHERE rn > 1 AND (prev.name IS DISTINCT FROM name OR prev.description IS DISTINCT FROM description
                    OR prev.l1 IS DISTINCT FROM l1 OR prev.l2 IS DISTINCT FROM l2 OR prev.l3 IS DISTINCT FROM l3
                    OR prev.price IS DISTINCT FROM price)),
day_last AS (SELECT id, CAST(extracted_at AS DATE) AS vfrom, arg_max(l1, extracted_at) AS l1 FROM polls GROUP BY 1, 2),
vers AS (SELECT * FROM firsts UNION ALL SELECT c.id, c.vfrom, d.l1 FROM change_days c JOIN day_last d USING (id, vfrom)),
versions AS (
  SELECT id, vfrom, coalesce(lead(vfrom) OVER (PARTITION BY id ORDER BY vfrom) - INTERVAL 1 DAY,
                             DATE '9999-12-31') AS vto, l1
  FROM vers)
"""

NET_SALES_BY_MONTH_CATEGORY = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {USER_GROUPS}, {PRODUCT_VERSIONS},
sellers AS (SELECT DISTINCT seller_id AS id FROM shop_products WHERE seller_id IN (SELECT id FROM shop_users)),
fact AS (
  SELECT s.*, v.l1 FROM sales s
  JOIN versions v ON v.id = s.product_id AND s.order_day BETWEEN v.vfrom AND v.vto
  WHERE s.customer_user_id IN (SELECT id FROM c)
    AND s.seller_user_id IN (SELECT id FROM sellers)
    AND s.address_id IN (SELECT shipping_address_id FROM shop_orders)
    AND s.date_key BETWEEN 20200101 AND 20301231)
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_num,
       l1 AS category_level1, count(*) AS lines, sum(subtotal) AS gross, sum(allocated_discount) AS discount,
       sum(subtotal) - sum(allocated_discount) AS net
FROM fact GROUP BY 1, 2, 3
"""

FULL_VERSIONS = f"""
vpolls AS (
  SELECT DISTINCT p.id, p.extracted_at, {norm('p.name')} AS name, {norm('p.description')} AS description,
         coalesce(f.path[1], 'N/A') AS l1, coalesce(f.path[2], 'N/A') AS l2, coalesce(f.path[3], 'N/A') AS l3,
         p.current_price AS price
  FROM shop_products p LEFT JOIN flat f ON f.category_id = p.category_id
  WHERE p.current_price >= 0),
vseq AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS rn,
         lag(struct_pack(name, description, l1, l2, l3, price)) OVER (PARTITION BY id ORDER BY extracted_at) AS prev
  FROM vpolls),
vfirst AS (SELECT id, DATE '1900-01-01' AS vfrom, struct_pack(name, description, l1, l2, l3, price) AS val
           FROM vseq WHERE rn = 1),
vchange AS (
  SELECT DISTINCT id, CAST(extracted_at AS DATE) AS vfrom FROM vseq
  WHERE rn > 1 AND prev IS DISTINCT FROM struct_pack(name, description, l1, l2, l3, price)),
vlast AS (SELECT id, CAST(extracted_at AS DATE) AS vfrom,
                 arg_max(struct_pack(name, description, l1, l2, l3, price), extracted_at) AS val
          FROM vpolls GROUP BY 1, 2),
vall AS (SELECT * FROM vfirst UNION ALL SELECT c.id, c.vfrom, l.val FROM vchange c JOIN vlast l USING (id, vfrom)),
full_versions AS (
  SELECT id, vfrom, coalesce(lead(vfrom) OVER (PARTITION BY id ORDER BY vfrom) - INTERVAL 1 DAY,
                             DATE '9999-12-31') AS vto,
         lead(vfrom) OVER (PARTITION BY id ORDER BY vfrom) IS NULL AS is_current, val
  FROM vall)
"""

LOAD_SCD2 = f"""
WITH RECURSIVE {FLATTEN}, {FULL_VERSIONS}
SELECT id AS product_id, vfrom AS effective_from, CAST(vto AS DATE) AS effective_to, is_current, val.name AS name,
       val.description AS description, val.l1 AS category_level1, val.l2 AS category_level2,
       val.l3 AS category_level3, val.price AS current_price
FROM full_versions
"""

POINT_IN_TIME_JOIN = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {PRODUCT_VERSIONS}
SELECT v.order_item_id, v.product_id, v.order_day, x.vfrom AS version_from
FROM v LEFT JOIN versions x ON x.id = v.product_id AND v.order_day BETWEEN x.vfrom AND x.vto
"""

SALES_FACT = f"""
sellers AS (SELECT DISTINCT seller_id AS id FROM shop_products WHERE seller_id IN (SELECT id FROM shop_users)),
fact AS (
  SELECT s.*, v.l1, v.vfrom AS version_from FROM sales s
  JOIN versions v ON v.id = s.product_id AND s.order_day BETWEEN v.vfrom AND v.vto
  WHERE s.customer_user_id IN (SELECT id FROM c)
    AND s.seller_user_id IN (SELECT id FROM sellers)
    AND s.address_id IN (SELECT shipping_address_id FROM shop_orders)
    AND s.date_key BETWEEN 20200101 AND 20301231)
"""

LOAD_FACT_SALES = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {SALES_FACT}
SELECT order_item_id, order_id, date_key, customer_user_id, seller_user_id, product_id, version_from, address_id,
       order_status, CAST(quantity AS INTEGER) AS quantity, unit_price, subtotal, allocated_discount
FROM fact
"""

SALES_BY_DIMENSION = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {SALES_FACT},
geo AS (SELECT shipping_address_id AS address_id, {title('ship_country')} AS country FROM (
          SELECT *, row_number() OVER (PARTITION BY shipping_address_id ORDER BY id) AS rn FROM shop_orders)
        WHERE rn = 1)
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100 % 100 + 2) // 3 AS INTEGER) AS quarter,
       l1 AS category_level1, geo.country, count(*) AS lines, sum(subtotal) AS gross,
       sum(allocated_discount) AS discount, sum(subtotal) - sum(allocated_discount) AS net
FROM fact JOIN geo USING (address_id) GROUP BY 1, 2, 3, 4
"""

INVENTORY_FACT = f"""
run_dates AS (SELECT CAST(last_day(d) AS DATE) AS r FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
snap AS (
  SELECT * FROM (
    SELECT rd.r, p.id, p.seller_id, p.stock_quantity,
           row_number() OVER (PARTITION BY rd.r, p.id ORDER BY p.extracted_at DESC) AS rn
    FROM run_dates rd JOIN shop_products p ON CAST(p.extracted_at AS DATE) <= rd.r) WHERE rn = 1),
inv AS (
  SELECT CAST(strftime(s.r, '%Y%m%d') AS INTEGER) AS date_key, s.id AS product_id, v.vfrom AS version_from,
         s.seller_id AS seller_user_id, CAST(s.stock_quantity AS INTEGER) AS stock_quantity
  FROM snap s JOIN versions v ON v.id = s.id AND s.r BETWEEN v.vfrom AND v.vto
  WHERE s.stock_quantity >= 0
    AND s.seller_id IN (SELECT DISTINCT seller_id FROM shop_products WHERE seller_id IN (SELECT id FROM shop_users)))
"""

LOAD_FACT_INVENTORY = f"""
WITH RECURSIVE {FLATTEN}, {PRODUCT_VERSIONS}, {INVENTORY_FACT}
SELECT * FROM inv
"""

INVENTORY_CLOSING_STOCK = f"""
WITH RECURSIVE {FLATTEN}, {PRODUCT_VERSIONS}, {INVENTORY_FACT},
last AS (SELECT date_key // 10000 AS y, date_key // 100 % 100 AS m, product_id,
                arg_max(stock_quantity, date_key) AS stock FROM inv GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month_num, count(*) AS products,
       CAST(sum(stock) AS BIGINT) AS closing_stock
FROM last GROUP BY 1, 2
"""

REFERENCE_SQL.update({
    "load_scd2": LOAD_SCD2, "point_in_time_join": POINT_IN_TIME_JOIN, "load_fact_sales": LOAD_FACT_SALES,
    "load_fact_inventory": LOAD_FACT_INVENTORY,
})

CUSTOMER_IDS = "cust AS (SELECT id FROM c)"
SELLER_IDS = "sel AS (SELECT DISTINCT seller_id AS id FROM shop_products WHERE seller_id IN (SELECT id FROM shop_users))"

LOAD_FACT_PAYMENT = f"""
WITH {USER_GROUPS}, p0 AS ({CLEAN_PAYMENTS})
SELECT * FROM p0 WHERE customer_user_id IN (SELECT id FROM c) AND date_key BETWEEN 20200101 AND 20301231
"""

LOAD_FACT_ORDER_COUPON = f"""
WITH {USER_GROUPS}, oc AS ({CLEAN_ORDER_COUPONS}), cp AS ({CLEAN_COUPONS})
SELECT * FROM oc WHERE customer_user_id IN (SELECT id FROM c) AND coupon_id IN (SELECT coupon_id FROM cp)
  AND date_key BETWEEN 20200101 AND 20301231
"""

LOAD_FACT_SHIPMENT = f"""
WITH {USER_GROUPS}, s AS ({CLEAN_SHIPMENTS}),
members AS (SELECT min(carrier_name) AS member, strip_accents(lower(carrier_name)) AS k FROM s GROUP BY k)
SELECT s.shipment_id, s.order_id, s.tracking_number, s.customer_user_id, s.address_id, m.member AS carrier_name,
       s.shipment_status, s.shipped_date_key, s.estimated_delivery_date_key, s.actual_delivery_date_key,
       s.days_to_ship, s.days_to_deliver, s.days_late
FROM s JOIN members m ON m.k = strip_accents(lower(s.carrier_name))
WHERE s.customer_user_id IN (SELECT id FROM c)
  AND coalesce(s.shipped_date_key BETWEEN 20200101 AND 20301231, true)
  AND coalesce(s.estimated_delivery_date_key BETWEEN 20200101 AND 20301231, true)
  AND coalesce(s.actual_delivery_date_key BETWEEN 20200101 AND 20301231, true)
"""

LOAD_FACT_RETURN = f"""
WITH RECURSIVE {FLATTEN}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {SELLER_IDS}, r0 AS ({CLEAN_RETURNS}),
rd AS (SELECT DISTINCT id, CAST(return_date AS DATE) AS day FROM shop_returns)
SELECT r0.return_id, r0.order_item_id, r0.date_key, r0.customer_user_id, r0.product_id, v.vfrom AS version_from,
       r0.seller_user_id, r0.return_status, r0.reason, r0.refund_amount
FROM r0 JOIN rd ON rd.id = r0.return_id
JOIN versions v ON v.id = r0.product_id AND rd.day BETWEEN v.vfrom AND v.vto
WHERE r0.customer_user_id IN (SELECT id FROM c) AND r0.seller_user_id IN (SELECT id FROM sel)
  AND r0.date_key BETWEEN 20200101 AND 20301231
"""

LOAD_FACT_REVIEW = f"""
WITH RECURSIVE {FLATTEN}, {USER_GROUPS}, {PRODUCT_VERSIONS},
r0 AS (SELECT DISTINCT id, order_item_id, user_id, product_id, rating, created_at FROM shop_reviews
       WHERE rating BETWEEN 1 AND 5 AND created_at IS NOT NULL)
SELECT r0.id AS review_id, r0.order_item_id, {dkey('r0.created_at')} AS date_key, r0.user_id AS customer_user_id,
       r0.product_id, v.vfrom AS version_from, r0.rating
FROM r0 JOIN versions v ON v.id = r0.product_id AND CAST(r0.created_at AS DATE) BETWEEN v.vfrom AND v.vto
WHERE r0.user_id IN (SELECT id FROM c) AND {dkey('r0.created_at')} BETWEEN 20200101 AND 20301231
"""

LOAD_FACT_CART_ITEM = f"""
WITH RECURSIVE {FLATTEN}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {LATEST_CART}
SELECT l.cart_id, l.product_id, v.vfrom AS version_from, {dkey('l.added_at')} AS date_key,
       l.user_id AS customer_user_id, CAST(l.quantity AS INTEGER) AS quantity
FROM latest l JOIN versions v ON v.id = l.product_id AND CAST(l.added_at AS DATE) BETWEEN v.vfrom AND v.vto
WHERE l.user_id IS NOT NULL AND l.added_at IS NOT NULL AND l.quantity > 0 AND l.user_id IN (SELECT id FROM c)
  AND {dkey('l.added_at')} BETWEEN 20200101 AND 20301231
"""

LOAD_BRIDGE = f"""
WITH RECURSIVE {FLATTEN}, {PRODUCT_VERSIONS}
SELECT DISTINCT pt.product_id, v.vfrom AS version_from, pt.tag_id
FROM shop_product_tags pt JOIN versions v ON v.id = pt.product_id AND v.vto = DATE '9999-12-31'
"""

SHIPMENT_PERFORMANCE = f"""
WITH f AS ({LOAD_FACT_SHIPMENT})
SELECT carrier_name, CAST(shipped_date_key // 10000 AS INTEGER) AS year,
       CAST(shipped_date_key // 100 % 100 AS INTEGER) AS month_num, count(*) AS shipments,
       avg(days_to_ship) AS avg_days_to_ship, avg(days_to_deliver) AS avg_days_to_deliver,
       count(*) FILTER (WHERE days_late > 0) / nullif(count(days_late), 0) AS late_share
FROM f WHERE shipped_date_key IS NOT NULL GROUP BY 1, 2, 3
"""

REFERENCE_SQL.update({
    "load_fact_payment": LOAD_FACT_PAYMENT, "load_fact_order_coupon": LOAD_FACT_ORDER_COUPON,
    "load_fact_shipment": LOAD_FACT_SHIPMENT, "load_fact_return": LOAD_FACT_RETURN,
    "load_fact_review": LOAD_FACT_REVIEW, "load_fact_cart_item": LOAD_FACT_CART_ITEM, "load_bridge": LOAD_BRIDGE,
})

SALES_BY_TAG = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {SALES_FACT},
links AS (SELECT DISTINCT pt.product_id, v.vfrom AS version_from, pt.tag_id
          FROM shop_product_tags pt JOIN versions v ON v.id = pt.product_id AND v.vto = DATE '9999-12-31'),
tags AS (SELECT DISTINCT tag_id, lower({norm('tag_name')}) AS tag_name FROM shop_product_tags)
SELECT l.tag_id, t.tag_name, count(*) AS lines, sum(f.subtotal) AS gross,
       sum(f.subtotal - f.allocated_discount) AS net
FROM fact f JOIN links l ON l.product_id = f.product_id AND l.version_from = f.version_from
JOIN tags t ON t.tag_id = l.tag_id
GROUP BY l.tag_id, t.tag_name
"""

CART_FUNNEL = f"""
WITH RECURSIVE {FLATTEN}, {VALID_LINES}, {USER_GROUPS}, {PRODUCT_VERSIONS}, {SALES_FACT}, {LATEST_CART},
cart AS (
  SELECT l.user_id AS customer_user_id, l.product_id, l.quantity
  FROM latest l JOIN versions v ON v.id = l.product_id AND CAST(l.added_at AS DATE) BETWEEN v.vfrom AND v.vto
  WHERE l.user_id IS NOT NULL AND l.added_at IS NOT NULL AND l.quantity > 0 AND l.user_id IN (SELECT id FROM c)
    AND {dkey('l.added_at')} BETWEEN 20200101 AND 20301231),
carted AS (SELECT customer_user_id, product_id, sum(quantity) AS carted_quantity FROM cart GROUP BY 1, 2),
bought AS (SELECT customer_user_id, product_id, count(*) AS bought_lines, sum(quantity) AS bought_quantity
           FROM fact GROUP BY 1, 2)
SELECT * FROM carted JOIN bought USING (customer_user_id, product_id)
"""

REFERENCE_SQL.update({})

ORDER_LIFECYCLE = f"""
WITH s AS ({LOAD_FACT_SALES}), p AS ({LOAD_FACT_PAYMENT}), h AS ({LOAD_FACT_SHIPMENT}), r AS ({LOAD_FACT_RETURN}),
ids AS (SELECT order_id FROM s UNION SELECT order_id FROM p UNION SELECT order_id FROM h),
sold AS (SELECT order_id, count(*) AS lines, sum(subtotal - allocated_discount) AS net FROM s GROUP BY 1),
paid AS (SELECT order_id, sum(amount) FILTER (WHERE payment_status = 'Success') AS paid,
                count(*) FILTER (WHERE payment_status = 'Failed') AS failed FROM p GROUP BY 1),
sent AS (SELECT order_id, min(shipped_date_key) AS shipped, max(actual_delivery_date_key) AS delivered FROM h GROUP BY 1),
back AS (SELECT s.order_id, sum(r.refund_amount) AS refunded FROM r JOIN s USING (order_item_id)
         WHERE r.return_status = 'Refunded' GROUP BY 1)
SELECT order_id, coalesce(lines, 0) AS lines, coalesce(net, 0) AS net_sales, coalesce(paid, 0) AS paid,
       coalesce(failed, 0) AS failed_payments, shipped AS shipped_date_key, delivered AS delivered_date_key,
       coalesce(refunded, 0) AS refunded
FROM ids LEFT JOIN sold USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN sent USING (order_id)
LEFT JOIN back USING (order_id)
"""

SELLER_SCORECARD = f"""
WITH s AS ({LOAD_FACT_SALES}), r AS ({LOAD_FACT_RETURN}), v AS ({LOAD_FACT_REVIEW}),
m AS (SELECT seller_user_id, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_num,
             order_item_id, subtotal - allocated_discount AS net FROM s),
sold AS (SELECT seller_user_id, year, month_num, count(*) AS lines, sum(net) AS net_sales FROM m GROUP BY ALL),
back AS (SELECT seller_user_id, year, month_num, count(DISTINCT order_item_id) AS returned_lines, sum(refund_amount) AS refunded
         FROM m JOIN (SELECT order_item_id, refund_amount FROM r WHERE return_status = 'Refunded') USING (order_item_id) GROUP BY ALL),
rated AS (SELECT seller_user_id, year, month_num, count(*) AS reviews, avg(rating) AS avg_rating
          FROM m JOIN (SELECT order_item_id, rating FROM v) USING (order_item_id) GROUP BY ALL)
SELECT seller_user_id, year, month_num, lines, net_sales, coalesce(returned_lines, 0) AS returned_lines,
       coalesce(refunded, 0) AS refunded, coalesce(reviews, 0) AS reviews, avg_rating
FROM sold LEFT JOIN back USING (seller_user_id, year, month_num) LEFT JOIN rated USING (seller_user_id, year, month_num)
"""

CUSTOMER_COHORTS = f"""
WITH s AS ({LOAD_FACT_SALES}),
m AS (SELECT *, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month FROM s),
c AS (SELECT customer_user_id, min(month) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_user_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(subtotal - allocated_discount) AS net_sales, count(DISTINCT customer_user_id) / cohort_size AS retention
FROM m JOIN c USING (customer_user_id) JOIN n USING (cohort_month) GROUP BY 1, 2, 3
"""

COUPON_PERFORMANCE = f"""
WITH s AS ({LOAD_FACT_SALES}), u AS ({LOAD_FACT_ORDER_COUPON}), q AS ({CLEAN_COUPONS}),
o AS (SELECT order_id, sum(subtotal) AS gross FROM s GROUP BY 1)
SELECT q.coupon_id, q.code, count(u.order_id) AS uses, count(DISTINCT u.customer_user_id) AS customers,
       coalesce(sum(u.discount_applied), 0) AS discount, coalesce(sum(o.gross), 0) AS gross_sales,
       count(*) FILTER (WHERE u.date_key < {dkey('q.valid_from')} OR u.date_key > {dkey('q.valid_until')}) AS uses_outside
FROM q LEFT JOIN u ON u.coupon_id = q.coupon_id LEFT JOIN o ON o.order_id = u.order_id GROUP BY 1, 2
"""

REFERENCE_SQL.update({
    
})

BOUGHT_TOGETHER = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({LOAD_FACT_SALES})),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, a.n AS orders_a, c.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""

PRICE_CHANGE_EFFECT = f"""
WITH s AS (SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM ({LOAD_FACT_SALES})),
v AS (SELECT *, lag(current_price) OVER (PARTITION BY product_id ORDER BY effective_from) AS old_price FROM ({LOAD_SCD2})),
c AS (SELECT product_id, effective_from AS changed_on, old_price, current_price AS new_price FROM v WHERE old_price <> current_price)
SELECT c.*, coalesce(sum(quantity) FILTER (day < changed_on), 0) AS quantity_before,
       coalesce(sum(subtotal - allocated_discount) FILTER (day < changed_on), 0) AS net_before,
       coalesce(sum(quantity) FILTER (day >= changed_on), 0) AS quantity_after,
       coalesce(sum(subtotal - allocated_discount) FILTER (day >= changed_on), 0) AS net_after
FROM c LEFT JOIN s ON s.product_id = c.product_id AND day >= changed_on - 30 AND day < changed_on + 30 GROUP BY ALL
"""

STOCK_TURNOVER = f"""
WITH i AS (SELECT product_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, arg_max(stock_quantity, date_key) AS stock
           FROM ({LOAD_FACT_INVENTORY}) GROUP BY 1, 2),
s AS (SELECT product_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, sum(quantity) AS sold FROM ({LOAD_FACT_SALES}) GROUP BY 1, 2),
k AS (SELECT product_id, month FROM i UNION SELECT product_id, month FROM s)
SELECT k.product_id, k.month, o.stock AS opening_stock, i.stock AS closing_stock, coalesce(sold, 0) AS sold,
       CASE WHEN o.stock + i.stock > 0 THEN coalesce(sold, 0) / ((o.stock + i.stock) / 2.0) END AS turnover
FROM k LEFT JOIN i USING (product_id, month) LEFT JOIN s USING (product_id, month)
LEFT JOIN i o ON o.product_id = k.product_id AND o.month = k.month - INTERVAL 1 MONTH
"""

REFERENCE_SQL.update({})
