"""SQL statements of reports and stock jobs, for tables in which the change feed is already judged.

They run over the stored tables and two more, ``order_verdict`` and ``purchase_verdict``, as
``validate_order_events`` and ``validate_purchase_events`` return them. ``VIEWS`` defines what
the other statements share.
"""

VIEWS = """
CREATE VIEW current_order AS
SELECT s.id, s.customer_id, s.courier_id, COALESCE(v.factory_id, s.factory_id) AS factory_id, s.payment,
       COALESCE(v.status, s.status) AS status, s.ordered_at, COALESCE(v.made, s.manufactured_at) AS manufactured_at,
       COALESCE(v.shipped, s.shipped_at) AS shipped_at, COALESCE(v.delivered, s.delivered_at) AS delivered_at, v.last_change_at
FROM sales_order s LEFT JOIN (
    SELECT order_id, arg_max(new_status, (ts, seq)) AS status, MAX(factory_id) FILTER (old_status = 1 AND new_status = 2) AS factory_id,
           MAX(ts) FILTER (old_status = 2 AND new_status = 3) AS made, MAX(ts) FILTER (old_status = 3 AND new_status = 4) AS shipped,
           MAX(ts) FILTER (old_status = 4 AND new_status = 5) AS delivered, MAX(ts) AS last_change_at
    FROM order_verdict WHERE verdict = 'accepted' GROUP BY order_id) v ON v.order_id = s.id;
CREATE VIEW current_purchase AS
SELECT p.* EXCLUDE (status), COALESCE(v.new_status, p.status) AS status, CASE WHEN v.new_status = 2 THEN v.ts END AS received_at,
       COALESCE(c.accepted, 0) AS n_accepted, COALESCE(c.refused, 0) AS n_refused
FROM purchase p LEFT JOIN (SELECT * FROM purchase_verdict WHERE verdict = 'accepted') v ON v.purchase_id = p.id
LEFT JOIN (SELECT purchase_id, COUNT(*) FILTER (verdict = 'accepted') AS accepted, COUNT(*) FILTER (verdict <> 'accepted') AS refused
           FROM purchase_verdict GROUP BY purchase_id) c ON c.purchase_id = p.id;
CREATE VIEW order_need AS
SELECT l.order_id, b.material_id, CAST(SUM(CAST(l.qty AS BIGINT) * b.qty) AS BIGINT) AS quantity
FROM order_line l JOIN bom b ON b.product_id = l.product_id GROUP BY l.order_id, b.material_id;
CREATE VIEW reservation AS
SELECT n.material_id, v.factory_id, v.ts, 4 AS kind, v.order_id AS source_id, n.quantity AS d_required, 0 AS d_incoming, 0 AS d_on_hand
FROM order_verdict v JOIN order_need n ON n.order_id = v.order_id WHERE v.verdict = 'accepted' AND v.old_status = 1 AND v.new_status = 2;
CREATE VIEW consumption AS
SELECT n.material_id, v.factory_id, v.ts, 5 AS kind, v.order_id AS source_id, -n.quantity AS d_required, 0 AS d_incoming, -n.quantity AS d_on_hand
FROM order_verdict v JOIN order_need n ON n.order_id = v.order_id WHERE v.verdict = 'accepted' AND v.old_status = 2 AND v.new_status = 3;
CREATE VIEW receipt AS
SELECT l.material_id, p.factory_id, v.ts, v.new_status AS kind, v.purchase_id AS source_id, 0 AS d_required, -l.quantity AS d_incoming,
       CASE WHEN v.new_status = 2 THEN l.quantity ELSE 0 END AS d_on_hand
FROM purchase_verdict v JOIN purchase p ON p.id = v.purchase_id
JOIN (SELECT purchase_id, material_id, CAST(SUM(qty) AS BIGINT) AS quantity FROM purchase_line GROUP BY ALL) l ON l.purchase_id = p.id
WHERE v.verdict = 'accepted';
CREATE VIEW current_stock AS
SELECT i.material_id, i.factory_id, CAST(i.required + COALESCE(m.required, 0) AS BIGINT) AS required,
       CAST(i.incoming + COALESCE(m.incoming, 0) AS BIGINT) AS incoming, CAST(i.on_hand + COALESCE(m.on_hand, 0) AS BIGINT) AS on_hand
FROM (SELECT material_id, factory_id, SUM(required) AS required, SUM(incoming) AS incoming, SUM(on_hand) AS on_hand FROM inventory GROUP BY ALL) i
LEFT JOIN (SELECT material_id, factory_id, SUM(d_required) AS required, SUM(d_incoming) AS incoming, SUM(d_on_hand) AS on_hand
           FROM (FROM reservation UNION ALL FROM consumption UNION ALL FROM receipt) GROUP BY ALL) m
ON m.material_id = i.material_id AND m.factory_id = i.factory_id;
"""

RESERVED_MATERIALS = "FROM reservation"
CONSUMED_MATERIALS = "FROM consumption"
RECEIVED_MATERIALS = "FROM receipt"

ORDER_ACTIONS = """
SELECT seq, order_id, old_status, new_status,
       CASE WHEN new_status <> old_status + 1 THEN 'none' ELSE ['reserve', 'consume', 'ship', 'deliver'][old_status] END AS action
FROM order_verdict WHERE verdict = 'accepted'
"""

CURRENT_PURCHASES = "SELECT id, status, received_at, n_accepted, n_refused FROM current_purchase"

HOURS_PER_STAGE = """
SELECT id AS order_id, factory_id, (epoch(manufactured_at) - epoch(ordered_at)) / 3600 AS hours_to_manufacture,
       (epoch(shipped_at) - epoch(manufactured_at)) / 3600 AS hours_to_ship, (epoch(delivered_at) - epoch(shipped_at)) / 3600 AS hours_to_deliver,
       (epoch(delivered_at) - epoch(ordered_at)) / 3600 AS total_hours
FROM current_order WHERE delivered_at IS NOT NULL
"""

STEPS_PER_FACTORY_AND_DAY = """
SELECT factory_id, CAST(ts AS DATE) AS day, COUNT(*) FILTER (old_status = 1) AS started, COUNT(*) FILTER (old_status = 2) AS manufactured,
       COUNT(*) FILTER (old_status = 3) AS shipped, COUNT(*) FILTER (old_status = 4) AS delivered
FROM order_verdict WHERE verdict = 'accepted' AND new_status = old_status + 1 GROUP BY ALL
"""

ORDERS_PER_FIRM = """
SELECT c.id AS customer_id, COUNT(o.id) AS n_orders, CAST(COALESCE(SUM(o.payment), 0) AS BIGINT) AS total_payment,
       MIN(o.ordered_at) AS first_order_at, MAX(o.ordered_at) AS last_order_at, COUNT(*) FILTER (o.status = 6) AS n_cancelled
FROM (SELECT DISTINCT id FROM company) c LEFT JOIN current_order o ON o.customer_id = c.id GROUP BY c.id
"""

ORDERS_PER_MONTH_AND_STATUS = """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, status, COUNT(*) AS n_orders FROM current_order GROUP BY ALL
"""

ORDERS_WITHOUT_PROGRESS = """
SELECT id AS order_id, status, last AS last_change_at, CAST(floor(age / 86400) AS INTEGER) AS days_stuck
FROM (SELECT *, COALESCE(last_change_at, ordered_at) AS last,
             epoch(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch(COALESCE(last_change_at, ordered_at)) AS age FROM current_order)
WHERE status BETWEEN 1 AND 4 AND age > 14 * 86400
"""

SHIPMENTS_PER_COURIER_AND_WEEK = """
SELECT courier_id, CAST(date_trunc('week', shipped_at) AS DATE) AS week_start, COUNT(*) AS n_orders, COUNT(delivered_at) AS n_delivered
FROM current_order WHERE shipped_at IS NOT NULL GROUP BY ALL
"""

PURCHASES_NOT_RECEIVED = """
SELECT p.id AS purchase_id, p.factory_id, p.purchased_at, CAST(COALESCE(l.qty, 0) AS BIGINT) AS total_qty,
       CAST(floor((epoch(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch(p.purchased_at)) / 86400) AS INTEGER) AS age_days
FROM current_purchase p LEFT JOIN (SELECT purchase_id, SUM(qty) AS qty FROM purchase_line GROUP BY ALL) l ON l.purchase_id = p.id
WHERE p.status = 1
"""

STOCK_BELOW_RESERVATIONS = """
SELECT material_id, factory_id, required, on_hand, incoming, required - on_hand AS shortfall FROM current_stock WHERE on_hand < required
"""

DAYS_THAT_STOCK_LASTS = """
SELECT s.material_id, s.factory_id, s.on_hand, CAST(c.used AS BIGINT) AS consumed_28d, s.on_hand * 28.0 / c.used AS days_of_cover
FROM current_stock s JOIN (
    SELECT material_id, factory_id, -SUM(d_on_hand) AS used FROM consumption
    WHERE epoch(ts) >= epoch(TIMESTAMPTZ '2026-01-04 00:00:00+00') AND epoch(ts) < epoch(TIMESTAMPTZ '2026-02-01 00:00:00+00') GROUP BY ALL) c
ON c.material_id = s.material_id AND c.factory_id = s.factory_id WHERE c.used > 0
"""

MATERIALS_RESERVED_PER_WEEK = """
SELECT material_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, CAST(SUM(d_required) AS BIGINT) AS quantity,
       COUNT(DISTINCT source_id) AS n_orders FROM reservation GROUP BY ALL
"""

DAYS_TO_RECEIPT_PER_VENDOR = """
WITH s AS (SELECT DISTINCT l.purchase_id, l.vendor_id, p.status, epoch_us(p.received_at) - epoch_us(p.purchased_at) AS us
           FROM purchase_line l JOIN current_purchase p ON p.id = l.purchase_id)
SELECT vendor_id, COUNT(us) AS n_received, COUNT(*) FILTER (status = 1) AS n_waiting, AVG(us / 86400e6) AS avg_days,
       quantile_cont(us / 86400e6, 0.5) AS median_days, quantile_cont(us / 86400e6, 0.9) AS p90_days
FROM s GROUP BY vendor_id HAVING n_received > 0 OR n_waiting > 0
"""

ORDERS_TO_COLLECT = """
WITH w AS (SELECT l.order_id, SUM(l.qty * COALESCE(g.grams, 1000)) / 1000 AS kg
           FROM order_line l LEFT JOIN product_weight g ON g.product_id = l.product_id GROUP BY 1),
o AS (SELECT *, regexp_replace(postal_code, '[^0-9]', '', 'g') AS digits FROM current_order JOIN sales_order USING (id) WHERE current_order.status = 3),
c AS (SELECT id, any_value(company_name) AS company_name, any_value(phone) AS phone FROM company GROUP BY id),
r AS (SELECT o.id AS order_id, o.courier_id, c.company_name, c.phone, trim(o.address) AS address,
             CASE length(digits) WHEN 5 THEN digits WHEN 4 THEN '0' || digits END AS postal_code, COALESCE(w.kg, 0) AS weight_kg,
             COALESCE(w.kg, 0) * k.fee_per_kg AS fee, k.id IS NOT NULL AND c.id IS NOT NULL AS known
      FROM o LEFT JOIN c ON c.id = o.customer_id LEFT JOIN w ON w.order_id = o.id LEFT JOIN courier k ON k.id = o.courier_id)
SELECT * EXCLUDE (known), known AND postal_code IS NOT NULL AS ready FROM r
"""

EARNINGS_PER_DELIVERED_ORDER = """
WITH n AS (SELECT purchase_id, COUNT(*) AS n FROM purchase_line GROUP BY 1),
price AS (SELECT l.material_id, SUM(p.amount / n.n) / SUM(l.qty) AS price
          FROM purchase_line l JOIN n ON n.purchase_id = l.purchase_id JOIN current_purchase p ON p.id = l.purchase_id
          WHERE p.status IS DISTINCT FROM 3 GROUP BY 1 HAVING SUM(l.qty) > 0),
m AS (SELECT o.order_id, SUM(o.quantity * price.price) AS cost, COUNT(*) FILTER (price.price IS NULL) AS n
      FROM order_need o LEFT JOIN price ON price.material_id = o.material_id GROUP BY 1),
w AS (SELECT l.order_id, SUM(l.qty * COALESCE(g.grams, 1000)) / 1000 AS kg
      FROM order_line l LEFT JOIN product_weight g ON g.product_id = l.product_id GROUP BY 1),
r AS (SELECT o.id AS order_id, o.customer_id, o.payment, COALESCE(m.cost, 0) AS material_cost, COALESCE(m.n, 0) AS n_unpriced,
             COALESCE(w.kg * k.fee_per_kg, 0) AS shipping_cost
      FROM current_order o LEFT JOIN m ON m.order_id = o.id LEFT JOIN w ON w.order_id = o.id LEFT JOIN courier k ON k.id = o.courier_id
      WHERE o.status = 5)
SELECT *, payment - material_cost - shipping_cost AS margin FROM r
"""

SURPLUS_SENT_TO_FACTORIES = """
WITH g AS (SELECT material_id, factory_id, on_hand - required AS gap FROM current_stock WHERE on_hand <> required),
q AS (SELECT material_id, factory_id, gap > 0 AS sends, abs(gap) AS amount,
             SUM(abs(gap)) OVER (PARTITION BY material_id, gap > 0 ORDER BY abs(gap) DESC, factory_id) AS upto FROM g)
SELECT s.material_id, s.factory_id AS from_factory_id, r.factory_id AS to_factory_id,
       CAST(least(s.upto, r.upto) - greatest(s.upto - s.amount, r.upto - r.amount) AS BIGINT) AS quantity
FROM q s JOIN q r ON r.material_id = s.material_id AND s.sends AND NOT r.sends
WHERE least(s.upto, r.upto) > greatest(s.upto - s.amount, r.upto - r.amount)
"""
