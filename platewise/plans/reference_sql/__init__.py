"""Reference SQL (DuckDB dialect) stating what the jobs return.

Written independently of the Spark plans, straight from the rules, over the
export tables registered as views under their own names. The tests run the
Spark job and this SQL on the same folder and compare the rows.

Shared steps are common table expressions; ``oracle_queries`` assembles one
self-contained statement per job.
"""

from __future__ import annotations

ACCOUNT_ID = "00000000-0000-4000-8000-000000000001"
ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def ts(expr: str) -> str:
    """ISO text to a UTC timestamp, NULL when not a valid instant."""
    return f"(CASE WHEN regexp_full_match({expr}, '{ISO}') THEN (try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"


def uid(*parts: str) -> str:
    """The UUID-shaped md5 id of a JSON array of the parts."""
    arr = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"regexp_replace(md5(to_json([{arr}])), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5')"


def newest(table: str, key: str) -> str:
    return (
        f"SELECT * FROM {table} WHERE {key} IS NOT NULL AND {key} <> '' "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY export_file DESC, export_pos DESC) = 1"
    )


def _loc(source: str, table: str, key: str, line1: str, city: str, state: str, postal: str) -> str:
    return f"""SELECT '{source}' AS source_name, {key} AS source_location_id, name,
        address.{line1} AS address_line_1, address.{city} AS city, address.{state} AS state,
        address.{postal} AS postal_code, address.country AS country, coalesce(timezone, '') AS timezone,
        address IS NULL AS no_address
      FROM ({newest(table, key)})"""


LOCATIONS = f"""
loc_all AS (
  {_loc('square', 'square_locations', 'id', 'address_line_1', 'locality', 'administrative_district_level_1', 'postal_code')}
  UNION ALL {_loc('doordash', 'doordash_stores', 'store_id', 'street', 'city', 'state', 'zip_code')}
  UNION ALL {_loc('toast', 'toast_locations', 'guid', 'line1', 'city', 'state', 'zip')}
),
locations AS (
  SELECT {uid("'location'", 'source_name', 'source_location_id')} AS location_id, '{ACCOUNT_ID}' AS account_id,
         source_name, source_location_id, name, address_line_1, city, state, postal_code, country, timezone
  FROM loc_all
  WHERE name IS NOT NULL AND NOT no_address AND address_line_1 IS NOT NULL AND city IS NOT NULL
    AND state IS NOT NULL AND postal_code IS NOT NULL AND country IS NOT NULL
)"""

CURATED = """
catalog AS (
  SELECT source_name, source_item_id, name, category FROM item_catalog WHERE source_item_id <> '_comment'
  QUALIFY row_number() OVER (PARTITION BY source_name, source_item_id ORDER BY name, category NULLS LAST) = 1
)"""

PRICES = """
variations AS (
  SELECT id AS item_id, item_data.name AS item_name, item_data.category_id AS category_id, export_pos,
         unnest(item_data.variations) AS v, generate_subscripts(item_data.variations, 1) AS var_pos
  FROM square_catalog WHERE type = 'ITEM'
),
newest_variations AS (
  SELECT v.id AS variation_id, item_id, item_name, v.item_variation_data.name AS variation_name, category_id,
         coalesce(v.item_variation_data.price_money.amount, 0) AS price
  FROM variations WHERE v.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY export_pos DESC, var_pos DESC) = 1
),
prices AS (SELECT variation_id, price FROM newest_variations)"""

_SQ_STATUS = "CASE WHEN state = '' THEN 'completed' WHEN state = 'COMPLETED' THEN 'completed' WHEN state = 'CANCELED' THEN 'cancelled' ELSE lower(state) END"
_DD_STATUS = (
    "CASE WHEN order_status = '' THEN 'completed' WHEN order_status IN ('DELIVERED', 'PICKED_UP') THEN 'completed' "
    "WHEN order_status = 'CANCELLED' THEN 'cancelled' ELSE lower(order_status) END"
)
_SQ_BAD = r"(x.catalog_object_id IS NULL OR x.catalog_object_id = '' OR x.quantity IS NULL OR NOT regexp_full_match(x.quantity, '\s*[+-]?[0-9]+\s*'))"

ORDERS = f"""
sq_new AS ({newest('square_orders', 'id')}),
dd_new AS ({newest('doordash_orders', 'external_delivery_id')}),
to_new AS ({newest('toast_orders', 'guid')}),
sq_h AS (
  SELECT 'square' AS source_name, id AS source_order_id, location_id AS source_location_id,
    {ts('created_at')} AS created_at, {ts('closed_at')} AS closed_at, state AS raw_status, {_SQ_STATUS} AS status,
    CASE WHEN fulfillments[1].type = 'SHIPMENT' THEN 'DELIVERY' ELSE coalesce(fulfillments[1].type, '') END AS fulfillment_method,
    coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.gross_sales_money.amount, 0))), 0) AS subtotal,
    coalesce(total_tax_money.amount, 0) AS tax_amount, coalesce(total_tip_money.amount, 0) AS tip_amount,
    coalesce(total_money.amount, 0) AS total_amount,
    coalesce(list_bool_or(list_transform(line_items, lambda x: {_SQ_BAD})), false) AS bad_lines,
    {ts('created_at')} IS NOT NULL AND {ts('closed_at')} IS NOT NULL AND state IS NOT NULL AS header_ok
  FROM sq_new
),
dd_h AS (
  SELECT 'doordash' AS source_name, external_delivery_id AS source_order_id, store_id AS source_location_id,
    {ts('created_at')} AS created_at, coalesce({ts('delivery_time')}, {ts('pickup_time')}, {ts('created_at')}) AS closed_at,
    order_status AS raw_status, {_DD_STATUS} AS status,
    CASE WHEN order_fulfillment_method = 'MERCHANT_DELIVERY' THEN 'DELIVERY' ELSE coalesce(order_fulfillment_method, '') END AS fulfillment_method,
    order_subtotal AS subtotal, tax_amount, coalesce(dasher_tip, 0) AS tip_amount, total_charged_to_consumer AS total_amount,
    coalesce(list_bool_or(list_transform(order_items, lambda x: x.item_id IS NULL OR x.quantity IS NULL OR x.unit_price IS NULL)), false) AS bad_lines,
    {ts('created_at')} IS NOT NULL AND order_status IS NOT NULL AND order_subtotal IS NOT NULL AND tax_amount IS NOT NULL
      AND total_charged_to_consumer IS NOT NULL AS header_ok
  FROM dd_new
),
to_h AS (
  SELECT 'toast' AS source_name, guid AS source_order_id, restaurantGuid AS source_location_id,
    {ts('openedDate')} AS created_at, coalesce({ts('closedDate')}, {ts('paidDate')}) AS closed_at, NULL AS raw_status,
    CASE WHEN coalesce(voided, false) THEN 'voided' WHEN coalesce(deleted, false) THEN 'deleted' ELSE 'completed' END AS status,
    CASE WHEN diningOption.behavior IN ('TO_GO', 'TAKE_OUT') THEN 'PICKUP' ELSE coalesce(diningOption.behavior, '') END AS fulfillment_method,
    coalesce(list_sum(list_transform(checks, lambda c: coalesce(c.amount, 0))), 0) AS subtotal,
    coalesce(list_sum(list_transform(checks, lambda c: coalesce(c.taxAmount, 0))), 0) AS tax_amount,
    coalesce(list_sum(list_transform(checks, lambda c: coalesce(c.tipAmount, 0))), 0) AS tip_amount,
    coalesce(list_sum(list_transform(checks, lambda c: coalesce(c.totalAmount, 0))), 0) AS total_amount,
    false AS bad_lines,
    {ts('openedDate')} IS NOT NULL AS header_ok
  FROM to_new
),
all_h AS (
  SELECT h.*, l.location_id, l.name AS location_name, l.city AS location_city, l.state AS location_state,
         l.timezone AS location_timezone,
         h.header_ok AND l.location_id IS NOT NULL AS accepted
  FROM (SELECT * FROM sq_h UNION ALL BY NAME SELECT * FROM dd_h UNION ALL BY NAME SELECT * FROM to_h) h
  LEFT JOIN locations l ON l.source_name = h.source_name AND l.source_location_id = h.source_location_id
),
orders AS (
  SELECT {uid("'order'", 'source_name', 'source_order_id')} AS order_id, location_id, source_name, source_order_id,
         created_at, closed_at, status, fulfillment_method, CAST(subtotal AS BIGINT) AS subtotal,
         CAST(tax_amount AS BIGINT) AS tax_amount, CAST(tip_amount AS BIGINT) AS tip_amount,
         CAST(total_amount AS BIGINT) AS total_amount, location_name, location_city, location_state, location_timezone
  FROM all_h WHERE accepted
)"""

PAYMENTS = """
payment_lookup AS (
  SELECT order_id, id AS payment_id, status, source_type, card_details.card.card_brand AS card_brand,
         card_details.entry_method AS entry_method
  FROM square_payments WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_file DESC, export_pos DESC) = 1
)"""

_NULLS = {
    "delivery_fee": "BIGINT", "service_fee": "BIGINT", "commission": "BIGINT", "merchant_payout": "BIGINT",
    "pickup_time": "VARCHAR", "delivery_time": "VARCHAR", "contains_alcohol": "BOOLEAN", "is_catering": "BOOLEAN",
    "payment_type": "VARCHAR", "card_brand": "VARCHAR", "entry_method": "VARCHAR", "paid_date": "VARCHAR",
    "business_date": "VARCHAR",
}


def _meta_select(values: dict[str, str]) -> str:
    return ", ".join(f"CAST({values.get(k, 'NULL')} AS {t}) AS {k}" for k, t in _NULLS.items())


METADATA = f"""
meta_sq AS (
  SELECT 'square' AS source_name, o.id AS source_order_id, {_meta_select({
      'payment_type': 'p.source_type',
      'card_brand': "CASE WHEN p.source_type = 'CARD' THEN upper(nullif(p.card_brand, '')) END",
      'entry_method': "CASE WHEN p.source_type = 'CARD' THEN p.entry_method END"})}
  FROM sq_new o LEFT JOIN payment_lookup p ON p.order_id = o.id
),
meta_dd AS (
  SELECT 'doordash' AS source_name, external_delivery_id AS source_order_id, {_meta_select({
      'delivery_fee': 'delivery_fee', 'service_fee': 'service_fee', 'commission': 'commission',
      'merchant_payout': 'merchant_payout', 'pickup_time': "nullif(pickup_time, '')",
      'delivery_time': "nullif(delivery_time, '')", 'contains_alcohol': 'contains_alcohol', 'is_catering': 'is_catering'})}
  FROM dd_new
),
meta_to AS (
  SELECT 'toast' AS source_name, guid AS source_order_id, {_meta_select({
      'payment_type': "CASE WHEN checks[1].payments[1].type = 'CREDIT' THEN 'CARD' ELSE checks[1].payments[1].type END",
      'card_brand': "upper(nullif(checks[1].payments[1].cardType, ''))",
      'paid_date': "nullif(paidDate, '')", 'business_date': "nullif(businessDate, '')"})}
  FROM to_new
),
meta AS (SELECT * FROM meta_sq UNION ALL SELECT * FROM meta_dd UNION ALL SELECT * FROM meta_to),
silver_orders AS (
  SELECT o.*, {", ".join("m." + k for k in _NULLS)}
  FROM orders o JOIN meta m USING (source_name, source_order_id)
),
gold_orders AS (
  SELECT order_id, source_name, source_order_id, created_at, closed_at, status, fulfillment_method, subtotal,
         tax_amount, tip_amount, total_amount, location_name, location_city, location_state, payment_type, card_brand,
         delivery_fee, service_fee, commission, business_date, CAST(NULL AS VARCHAR) AS server_name,
         CAST(NULL AS VARCHAR) AS revenue_center
  FROM silver_orders
)"""

LINES = f"""
sq_lines AS (
  SELECT o.source_order_id, x.line_pos - 1 AS line_pos, x.l.uid AS source_order_item_id, x.l.catalog_object_id AS catalog_key,
         TRY_CAST(trim(x.l.quantity, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) AS quantity,
         coalesce(x.l.gross_sales_money.amount, 0) AS total_price
  FROM sq_h o JOIN (SELECT id, unnest(line_items) AS l, generate_subscripts(line_items, 1) AS line_pos FROM sq_new) x ON x.id = o.source_order_id
  JOIN all_h a ON a.source_name = 'square' AND a.source_order_id = o.source_order_id
  WHERE a.accepted AND NOT a.bad_lines
),
sq_items AS (
  SELECT 'square' AS source_name, s.source_order_id, CAST(s.line_pos AS INTEGER) AS line_pos, s.source_order_item_id, s.catalog_key,
         s.quantity,
         CAST(coalesce(nullif(p.price, 0), CASE WHEN s.quantity <> 0 THEN floor(s.total_price / s.quantity) END, 0) AS BIGINT) AS unit_price,
         CAST(s.total_price AS BIGINT) AS total_price
  FROM sq_lines s LEFT JOIN prices p ON p.variation_id = s.catalog_key
),
dd_items AS (
  SELECT 'doordash' AS source_name, x.id AS source_order_id, CAST(x.line_pos - 1 AS INTEGER) AS line_pos,
         x.id || '_' || x.l.item_id AS source_order_item_id, x.l.item_id AS catalog_key, x.l.quantity AS quantity,
         x.l.unit_price AS unit_price, x.l.quantity * x.l.unit_price AS total_price
  FROM (SELECT external_delivery_id AS id, unnest(order_items) AS l, generate_subscripts(order_items, 1) AS line_pos FROM dd_new) x
  JOIN all_h a ON a.source_name = 'doordash' AND a.source_order_id = x.id
  WHERE a.accepted AND NOT a.bad_lines
),
to_sel AS (
  SELECT guid AS id, flatten(list_transform(coalesce(checks, []), lambda c: coalesce(c.selections, []))) AS sels FROM to_new
),
to_items AS (
  SELECT 'toast' AS source_name, x.id AS source_order_id, CAST(x.line_pos - 1 AS INTEGER) AS line_pos,
         x.s.guid AS source_order_item_id, x.s.item.guid AS catalog_key, coalesce(x.s.quantity, 0) AS quantity,
         CASE WHEN coalesce(x.s.quantity, 0) > 0 THEN CAST(floor(coalesce(x.s.price, 0) / x.s.quantity) AS BIGINT) ELSE 0 END AS unit_price,
         coalesce(x.s.price, 0) AS total_price
  FROM (SELECT id, unnest(sels) AS s, generate_subscripts(sels, 1) AS line_pos FROM to_sel) x
  JOIN all_h a ON a.source_name = 'toast' AND a.source_order_id = x.id
  WHERE a.accepted AND x.s.item.guid IS NOT NULL AND x.s.item.guid <> ''
),
lines AS (SELECT * FROM sq_items UNION ALL SELECT * FROM dd_items UNION ALL SELECT * FROM to_items),
order_items AS (
  SELECT {uid("'order_item'", 'l.source_name', 'l.source_order_id', 'l.line_pos')} AS order_item_id,
         {uid("'order'", 'l.source_name', 'l.source_order_id')} AS order_id,
         l.source_name, l.source_order_id, l.line_pos, l.source_order_item_id,
         CASE WHEN c.source_item_id IS NULL THEN '' ELSE c.name END AS item_name,
         CAST(l.quantity AS BIGINT) AS quantity, CAST(l.unit_price AS BIGINT) AS unit_price,
         CAST(l.total_price AS BIGINT) AS total_price,
         CASE WHEN c.source_item_id IS NULL THEN 'Unknown' ELSE c.category END AS category
  FROM lines l LEFT JOIN catalog c ON c.source_name = l.source_name AND c.source_item_id = l.catalog_key
),
gold_order_items AS (
  SELECT i.order_item_id, i.order_id, i.source_name, i.item_name, i.quantity, i.unit_price, i.total_price, i.category,
         o.created_at AS order_created_at, o.status AS order_status, o.fulfillment_method, o.location_name, o.location_city
  FROM order_items i JOIN orders o USING (order_id)
)"""

SILVER = ",".join([LOCATIONS, CURATED, PRICES, ORDERS, PAYMENTS, METADATA, LINES])


def _with(body: str) -> str:
    return f"WITH {SILVER}\n{body}"


_COMPLETED = "FROM gold_orders WHERE status = 'completed'"
_COMPLETED_LINES = "FROM gold_order_items WHERE order_status = 'completed'"
_ORDER_COLS = (
    "order_id, location_id, source_name, source_order_id, created_at, closed_at, status, fulfillment_method, "
    "subtotal, tax_amount, tip_amount, total_amount"
)
_META_COLS = ", ".join(_NULLS)
_ITEM_COLS = (
    "order_item_id, order_id, source_name, source_order_id, line_pos, source_order_item_id, item_name, quantity, "
    "unit_price, total_price, category"
)

BODIES: dict[str, str] = {
    "locations_conform": "SELECT * FROM locations",
    "orders_square": f"SELECT {_ORDER_COLS} FROM orders WHERE source_name = 'square'",
    "orders_doordash": f"SELECT {_ORDER_COLS} FROM orders WHERE source_name = 'doordash'",
    "orders_toast": f"SELECT {_ORDER_COLS} FROM orders WHERE source_name = 'toast'",
    "items_square": f"SELECT {_ITEM_COLS} FROM order_items WHERE source_name = 'square'",
    "items_doordash": f"SELECT {_ITEM_COLS} FROM order_items WHERE source_name = 'doordash'",
    "items_toast": f"SELECT {_ITEM_COLS} FROM order_items WHERE source_name = 'toast'",
    "metadata_square": f"SELECT source_name, source_order_id, {_META_COLS} FROM silver_orders WHERE source_name = 'square'",
    "metadata_doordash": f"SELECT source_name, source_order_id, {_META_COLS} FROM silver_orders WHERE source_name = 'doordash'",
    "metadata_toast": f"SELECT source_name, source_order_id, {_META_COLS} FROM silver_orders WHERE source_name = 'toast'",
    "silver_rebuild": f"SELECT {_ORDER_COLS}, {_META_COLS} FROM silver_orders",
    "payment_lookup": "SELECT * FROM payment_lookup",
    "gold_orders": "SELECT * FROM gold_orders",
    "gold_order_items": "SELECT * FROM gold_order_items",
    "resolve_order": (
        "SELECT source_name, source_order_id, CASE WHEN accepted THEN "
        + uid("'order'", "source_name", "source_order_id")
        + " END AS order_id, accepted FROM all_h"
    ),
    "resolve_location": "SELECT source_name, source_order_id, source_location_id, location_id, location_id IS NOT NULL AS resolved FROM all_h",
    "sales_by_location": f"SELECT location_name, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} GROUP BY 1",
    "revenue_by_source": f"SELECT source_name, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} GROUP BY 1",
    "takeout_by_location": (
        f"SELECT location_name, count(*) AS orders, sum(total_amount) AS revenue {_COMPLETED} "
        "AND fulfillment_method = 'PICKUP' GROUP BY 1"
    ),
    "compare_locations": (
        f"SELECT location_name, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} "
        "AND location_name IN ('Harbor Point', 'Cedar Point') GROUP BY 1"
    ),
    "top_location": (
        f"SELECT location_name, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} "
        "GROUP BY 1 ORDER BY revenue DESC, location_name LIMIT 1"
    ),
    "sales_on_date": (
        "SELECT DATE '2025-03-02' AS day, coalesce(sum(total_amount), 0) AS revenue, count(*) AS orders "
        f"{_COMPLETED} AND created_at >= TIMESTAMP '2025-03-02' AND created_at < TIMESTAMP '2025-03-03'"
    ),
    "hourly_sales": (
        f"SELECT CAST(hour(created_at) AS INTEGER) AS hour, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} "
        "AND created_at >= TIMESTAMP '2025-03-03' AND created_at < TIMESTAMP '2025-03-04' GROUP BY 1"
    ),
    "daily_revenue": (
        f"SELECT CAST(created_at AS DATE) AS day, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} "
        "AND created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-01-08' GROUP BY 1"
    ),
    "revenue_for_period": (
        "SELECT 'yesterday' AS period, TIMESTAMP '2025-04-14' AS period_start, TIMESTAMP '2025-04-15' AS period_end, "
        f"coalesce(sum(total_amount), 0) AS revenue, count(*) AS orders {_COMPLETED} "
        "AND created_at >= TIMESTAMP '2025-04-14' AND created_at < TIMESTAMP '2025-04-15'"
    ),
    "delivery_vs_dine_in": (
        "SELECT coalesce(sum(total_amount) FILTER (WHERE fulfillment_method = 'DELIVERY'), 0) AS delivery_revenue, "
        "count(*) FILTER (WHERE fulfillment_method = 'DELIVERY') AS delivery_orders, "
        "coalesce(sum(total_amount) FILTER (WHERE fulfillment_method = 'DINE_IN'), 0) AS dine_in_revenue, "
        f"count(*) FILTER (WHERE fulfillment_method = 'DINE_IN') AS dine_in_orders {_COMPLETED}"
    ),
    "peak_hours": (
        "SELECT location_name, CAST(rank AS INTEGER) AS rank, hour, orders, revenue FROM ("
        "SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY orders DESC, hour) AS rank FROM ("
        "SELECT location_name, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS orders, sum(total_amount) AS revenue "
        f"{_COMPLETED} GROUP BY 1, 2)) WHERE rank <= 1"
    ),
    "avg_order_value": (
        "SELECT fulfillment_method AS channel, count(*) AS orders, sum(total_amount) AS revenue, "
        f"CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value {_COMPLETED} GROUP BY 1"
    ),
    "delivery_trend": (
        "SELECT CAST(created_at AS DATE) AS period_start, count(*) AS orders, sum(total_amount) AS revenue "
        f"{_COMPLETED} AND fulfillment_method = 'DELIVERY' GROUP BY 1"
    ),
    "payment_methods": (
        "SELECT coalesce(payment_type, 'UNKNOWN') AS payment_type, count(*) AS orders, sum(total_amount) AS revenue "
        f"{_COMPLETED} GROUP BY 1"
    ),
    "top_items": (
        "SELECT CAST(row_number() OVER (ORDER BY units DESC, item_name) AS INTEGER) AS rank, item_name, units, revenue FROM ("
        f"SELECT item_name, sum(quantity) AS units, sum(total_price) AS revenue {_COMPLETED_LINES} GROUP BY 1) "
        "ORDER BY units DESC, item_name LIMIT 10"
    ),
    "top_items_by_location": (
        "SELECT location_name, CAST(rank AS INTEGER) AS rank, item_name, units, revenue FROM ("
        "SELECT location_name, item_name, sum(quantity) AS units, sum(total_price) AS revenue, "
        "row_number() OVER (PARTITION BY location_name ORDER BY sum(quantity) DESC, item_name) AS rank "
        f"{_COMPLETED_LINES} GROUP BY 1, 2) WHERE rank <= 5"
    ),
    "beverage_sales": (
        f"SELECT location_name, sum(quantity) AS units, sum(total_price) AS revenue {_COMPLETED_LINES} "
        "AND category IN ('Drinks', 'Beverages', 'Coffee', 'Beer', 'Wine', 'Beer & Wine', 'Cocktails') GROUP BY 1"
    ),
    "category_revenue": (
        "SELECT category, revenue, units, CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank FROM ("
        f"SELECT category, sum(total_price) AS revenue, sum(quantity) AS units {_COMPLETED_LINES} GROUP BY 1)"
    ),
    "cents_to_dollars": (
        "SELECT source_name, source_order_id, CAST(subtotal AS DECIMAL(18,2)) / 100 AS subtotal_usd, "
        "CAST(tax_amount AS DECIMAL(18,2)) / 100 AS tax_usd, CAST(tip_amount AS DECIMAL(18,2)) / 100 AS tip_usd, "
        "CAST(total_amount AS DECIMAL(18,2)) / 100 AS total_usd FROM gold_orders"
    ),
    "order_total_reconciliation": (
        "SELECT o.source_name, o.source_order_id, o.subtotal, o.tax_amount, o.tip_amount, o.total_amount, "
        "coalesce(l.lines_total, 0) AS lines_total, o.total_amount - (o.subtotal + o.tax_amount + o.tip_amount) AS header_gap, "
        "coalesce(l.lines_total, 0) - o.subtotal AS lines_gap FROM orders o "
        "LEFT JOIN (SELECT order_id, sum(total_price) AS lines_total FROM order_items GROUP BY 1) l USING (order_id) "
        "WHERE o.total_amount - (o.subtotal + o.tax_amount + o.tip_amount) <> 0 OR coalesce(l.lines_total, 0) - o.subtotal <> 0"
    ),
    "series_pivot": (
        "SELECT CAST(created_at AS DATE) AS day, "
        "sum(total_amount) FILTER (WHERE source_name = 'doordash') AS doordash, "
        "sum(total_amount) FILTER (WHERE source_name = 'square') AS square, "
        "sum(total_amount) FILTER (WHERE source_name = 'toast') AS toast "
        f"{_COMPLETED} AND created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-01-08' GROUP BY 1"
    ),
    "delivery_commission_by_location": (
        "SELECT location_name, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders, "
        "coalesce(sum(delivery_fee), 0) AS delivery_fees, coalesce(sum(service_fee), 0) AS service_fees, "
        "coalesce(sum(commission), 0) AS commission, coalesce(sum(merchant_payout), 0) AS merchant_payout "
        "FROM silver_orders WHERE status = 'completed' AND source_name = 'doordash' GROUP BY 1, 2"
    ),
    "catalog_load": "SELECT * FROM catalog",
    "square_price_list": "SELECT * FROM prices",
}
BODIES.update({
    "weekday_hour_heatmap": (
        "SELECT location_name, CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, "
        f"count(*) AS orders, sum(total_amount) AS revenue {_COMPLETED} GROUP BY 1, 2, 3"
    ),
    "location_daily_sales": (
        f"SELECT location_name, CAST(created_at AS DATE) AS day, sum(total_amount) AS revenue, count(*) AS orders {_COMPLETED} GROUP BY 1, 2"
    ),
    "payment_retry_orders": (
        ", n AS (SELECT arg_max(p, (export_file, export_pos)) AS p FROM square_payments AS p GROUP BY id), p AS (SELECT unnest(p) FROM n), q AS (SELECT * FROM p WHERE order_id IS NOT NULL AND order_id <> '') "
        "SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed, "
        "count(*) FILTER (WHERE status = 'CANCELED') AS canceled, arg_max(status, (export_file, export_pos)) AS last_status "
        "FROM q GROUP BY 1 HAVING count(*) > 1"
    ),
    "location_consistency": (
        "SELECT x.site, count(*) AS n_vendors, count(DISTINCT l.city) AS n_cities, count(DISTINCT l.state) AS n_states, "
        "count(DISTINCT l.country) AS n_countries, "
        "count(DISTINCT l.city) <= 1 AND count(DISTINCT l.state) <= 1 AND count(DISTINCT l.country) <= 1 AS consistent "
        "FROM site_crosswalk x JOIN locations l USING (source_name, source_location_id) GROUP BY 1"
    ),
    "schema_gate": (
        "SELECT source_name, source_order_id, list_sort(list_filter([CASE WHEN location_id IS NULL THEN 'location_id' END, "
        "CASE WHEN created_at IS NULL THEN 'created_at' END, "
        "CASE WHEN source_name = 'square' AND closed_at IS NULL THEN 'closed_at' END, "
        "CASE WHEN source_name IN ('square', 'doordash') AND raw_status IS NULL THEN 'status' END, "
        "CASE WHEN source_name = 'doordash' AND subtotal IS NULL THEN 'subtotal' END, "
        "CASE WHEN source_name = 'doordash' AND tax_amount IS NULL THEN 'tax_amount' END, "
        "CASE WHEN source_name = 'doordash' AND total_amount IS NULL THEN 'total_amount' END, "
        "CASE WHEN bad_lines THEN 'order_items' END], lambda v: v IS NOT NULL)) AS violations FROM all_h"
    ),
    "metadata_fields": (
        "SELECT source_name, source_order_id, pickup_time, delivery_time, merchant_payout, contains_alcohol, is_catering, "
        "entry_method, paid_date FROM silver_orders"
    ),
    "metadata_update": f"SELECT source_name, source_order_id, {_META_COLS} FROM silver_orders",
    "share_of_total": (
        "SELECT location_name, revenue, CAST(revenue AS DOUBLE) / sum(revenue) OVER () AS share, "
        "CAST(CAST(round(CAST(revenue AS DOUBLE) / sum(revenue) OVER () * 100) AS BIGINT) AS VARCHAR) || '%' AS percent_label "
        f"FROM (SELECT location_name, sum(total_amount) AS revenue {_COMPLETED} GROUP BY 1)"
    ),
    "kpi_change": (
        "SELECT DATE '2025-04-01' AS period_start, cur AS value, prev AS previous_value, "
        "CASE WHEN prev <> 0 THEN CAST(cur - prev AS DOUBLE) / prev * 100 END AS change_pct FROM ("
        "SELECT coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMP '2025-04-01' AND created_at < TIMESTAMP '2025-05-01'), 0) AS cur, "
        "coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMP '2025-03-01' AND created_at < TIMESTAMP '2025-04-01'), 0) AS prev "
        f"{_COMPLETED})"
    ),
    "relative_periods": (
        "SELECT source_name, source_order_id, "
        "coalesce(created_at >= TIMESTAMP '2025-04-15' AND created_at < TIMESTAMP '2025-04-16', false) AS is_today, "
        "coalesce(created_at >= TIMESTAMP '2025-04-14' AND created_at < TIMESTAMP '2025-04-15', false) AS is_yesterday, "
        "coalesce(created_at >= TIMESTAMP '2025-04-14' AND created_at < TIMESTAMP '2025-04-21', false) AS is_this_week, "
        "coalesce(created_at >= TIMESTAMP '2025-03-01' AND created_at < TIMESTAMP '2025-04-01', false) AS is_last_month "
        "FROM gold_orders"
    ),
    "time_buckets": (
        "SELECT source_name, source_order_id, CAST(created_at AS DATE) AS day, CAST(hour(created_at) AS INTEGER) AS hour FROM gold_orders"
    ),
    "local_hour_sales": (
        "SELECT location_name, CAST(hour(timezone(CASE WHEN location_timezone IN (SELECT name FROM pg_timezone_names()) "
        "AND location_timezone <> '' THEN location_timezone ELSE 'UTC' END, created_at AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour, "
        "count(*) AS orders, sum(total_amount) AS revenue FROM orders WHERE status = 'completed' GROUP BY 1, 2"
    ),
    "surrogate_keys": (
        "SELECT 'location' AS entity, source_name, source_location_id AS source_id, CAST(NULL AS INTEGER) AS line_pos, "
        "location_id AS surrogate_id FROM locations UNION ALL "
        "SELECT 'order', source_name, source_order_id, NULL, order_id FROM orders UNION ALL "
        "SELECT 'order_item', source_name, source_order_id, line_pos, order_item_id FROM order_items"
    ),
    "square_unit_price": (
        "SELECT s.source_order_id, s.line_uid, s.quantity, s.total_price, "
        "CAST(coalesce(nullif(p.price, 0), CASE WHEN s.quantity <> 0 THEN floor(s.total_price / s.quantity) END, 0) AS BIGINT) AS unit_price "
        "FROM (SELECT x.id AS source_order_id, x.l.uid AS line_uid, x.l.catalog_object_id AS key, "
        "CAST(trim(x.l.quantity, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) AS quantity, "
        "CAST(coalesce(x.l.gross_sales_money.amount, 0) AS BIGINT) AS total_price "
        "FROM (SELECT id, unnest(line_items) AS l FROM sq_new) x "
        "WHERE x.l.quantity IS NOT NULL AND regexp_full_match(x.l.quantity, '\\s*[+-]?[0-9]+\\s*')) s "
        "LEFT JOIN prices p ON p.variation_id = s.key"
    ),
    "catalog_coverage": (
        "SELECT l.source_name, count(*) AS lines, count(*) FILTER (WHERE c.source_item_id IS NULL) AS unmatched_lines, "
        "CAST(count(*) FILTER (WHERE c.source_item_id IS NULL) AS DOUBLE) / count(*) AS unmatched_share "
        "FROM lines l LEFT JOIN catalog c ON c.source_name = l.source_name AND c.source_item_id = l.catalog_key GROUP BY 1"
    ),
    "transform_summary": (
        ", acc AS ("
        "SELECT 'locations' AS step, source_name, count(*) AS n FROM locations GROUP BY 2 UNION ALL "
        "SELECT 'orders', source_name, count(*) FROM orders GROUP BY 2 UNION ALL "
        "SELECT 'order_items', source_name, count(*) FROM order_items GROUP BY 2 UNION ALL "
        "SELECT 'metadata', source_name, count(*) FROM orders GROUP BY 2), "
        "err AS ("
        "SELECT 'locations' AS step, source_name, count(*) AS n FROM loc_all WHERE NOT (name IS NOT NULL AND NOT no_address "
        "AND address_line_1 IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL AND country IS NOT NULL) GROUP BY 2 "
        "UNION ALL SELECT 'orders', source_name, count(*) FROM all_h WHERE NOT accepted GROUP BY 2 "
        "UNION ALL SELECT 'metadata', source_name, count(*) FROM all_h WHERE NOT accepted GROUP BY 2 "
        "UNION ALL SELECT 'order_items', source_name, count(*) FROM all_h WHERE NOT accepted OR bad_lines GROUP BY 2) "
        "SELECT step, source_name, CAST(coalesce(a.n, 0) AS BIGINT) AS accepted, CAST(coalesce(e.n, 0) AS BIGINT) AS errors "
        "FROM acc a FULL OUTER JOIN err e USING (step, source_name)"
    ),
    "ingest_summary": (
        ", r AS ("
        "SELECT 'location' AS entity_type, 'square' AS source_name FROM square_locations WHERE trim(id) <> '' UNION ALL "
        "SELECT 'order', 'square' FROM square_orders WHERE trim(id) <> '' UNION ALL "
        "SELECT 'payment', 'square' FROM square_payments WHERE trim(id) <> '' UNION ALL "
        "SELECT 'location', 'doordash' FROM doordash_stores WHERE trim(store_id) <> '' UNION ALL "
        "SELECT 'order', 'doordash' FROM doordash_orders WHERE trim(external_delivery_id) <> '' UNION ALL "
        "SELECT 'location', 'toast' FROM toast_locations WHERE trim(guid) <> '' UNION ALL "
        "SELECT 'order', 'toast' FROM toast_orders WHERE trim(guid) <> '') "
        "SELECT entity_type, source_name, count(*) AS records FROM r GROUP BY ROLLUP (entity_type, source_name)"
    ),
})


_ACCEPTED_MESSAGES = """
accepted AS (
  SELECT m.message_id, m.conversation_id, m.account_id, m.role, m.content, m.created_at
  FROM chat_messages m
  WHERE m.content IS NOT NULL AND m.content <> '' AND m.role IN ('user', 'ai')
    AND EXISTS (SELECT 1 FROM chat_threads t WHERE t.conversation_id = m.conversation_id AND t.account_id = m.account_id)
)"""

_W = "[^A-Za-z0-9_]"
_JS_SPACE = r"[\s\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"


def _word(word: str) -> str:
    return f"(^|{_W}){word}({_W}|$)"


_AUDIT_T = f"upper(regexp_replace(regexp_replace(sql, '^{_JS_SPACE}+', ''), '{_JS_SPACE}+$', ''))"
_AUDIT_CASES = "\n".join(
    f"    WHEN regexp_matches(t, '{_word(k)}') THEN 'keyword:{k}'"
    for k in ("DELETE", "DROP", "INSERT", "UPDATE", "ALTER", "CREATE", "TRUNCATE", "GRANT", "REVOKE")
)
SQL_AUDIT = f"""
SELECT message_id, conversation_id,
  CASE
    WHEN NOT (starts_with(t, 'SELECT') OR starts_with(t, 'WITH')) THEN 'not_select'
    WHEN starts_with(t, 'WITH') AND NOT regexp_matches(t, '{_word("SELECT")}') THEN 'no_select_in_with'
{_AUDIT_CASES}
    WHEN NOT regexp_matches(sql, '(?i)(^|{_W})(FROM|JOIN){_JS_SPACE}+["`]?(locations|orders|order_items|ai_orders|ai_order_items)({_W}|$)') THEN 'no_allowed_table'
    ELSE 'valid'
  END AS label
FROM (SELECT message_id, conversation_id, metadata.sql AS sql, {_AUDIT_T} AS t FROM chat_messages WHERE metadata.sql IS NOT NULL)
"""

VALUE_MAP_BODIES: dict[str, str] = {
    "normalize_payment": """
SELECT DISTINCT 'square' AS source_name, source_type AS raw_type, card_details.card.card_brand AS raw_brand,
  source_type AS payment_type, upper(nullif(card_details.card.card_brand, '')) AS card_brand
FROM square_payments
UNION
SELECT DISTINCT 'toast', p.type, p.cardType, CASE WHEN p.type = 'CREDIT' THEN 'CARD' ELSE p.type END,
  upper(nullif(p.cardType, ''))
FROM (SELECT unnest(flatten(list_transform(coalesce(checks, []), lambda c: coalesce(c.payments, [])))) AS p FROM toast_orders)
""",
    "normalize_status": f"""
SELECT DISTINCT 'doordash' AS source_name, order_status AS raw_status, CAST(NULL AS BOOLEAN) AS voided,
  CAST(NULL AS BOOLEAN) AS deleted, CASE WHEN order_status IS NULL THEN 'completed' ELSE {_DD_STATUS} END AS status
FROM doordash_orders
UNION
SELECT DISTINCT 'square', state, NULL, NULL, CASE WHEN state IS NULL THEN 'completed' ELSE {_SQ_STATUS} END FROM square_orders
UNION
SELECT DISTINCT 'toast', NULL, voided, deleted,
  CASE WHEN coalesce(voided, false) THEN 'voided' WHEN coalesce(deleted, false) THEN 'deleted' ELSE 'completed' END
FROM toast_orders
""",
    "normalize_fulfillment": """
SELECT DISTINCT 'doordash' AS source_name, order_fulfillment_method AS raw_method,
  CASE WHEN order_fulfillment_method = 'MERCHANT_DELIVERY' THEN 'DELIVERY' ELSE coalesce(order_fulfillment_method, '') END AS fulfillment_method
FROM doordash_orders
UNION
SELECT DISTINCT 'square', fulfillments[1].type,
  CASE WHEN fulfillments[1].type = 'SHIPMENT' THEN 'DELIVERY' ELSE coalesce(fulfillments[1].type, '') END FROM square_orders
UNION
SELECT DISTINCT 'toast', diningOption.behavior,
  CASE WHEN diningOption.behavior IN ('TO_GO', 'TAKE_OUT') THEN 'PICKUP' ELSE coalesce(diningOption.behavior, '') END FROM toast_orders
""",
}

CHAT_BODIES: dict[str, str] = {
    "message_ingest": f"WITH {_ACCEPTED_MESSAGES} SELECT * FROM accepted",
    "conversation_context": f"""WITH {_ACCEPTED_MESSAGES}
SELECT conversation_id, CAST(row_number() OVER (PARTITION BY conversation_id ORDER BY rn DESC) AS INTEGER) AS pos,
       message_id, role, content, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, message_id DESC) AS rn FROM accepted)
WHERE rn <= 5""",
    "conversation_index": f"""WITH {_ACCEPTED_MESSAGES},
first_user AS (
  SELECT conversation_id, content FROM accepted WHERE role = 'user'
  QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, message_id) = 1
),
last_ai AS (SELECT conversation_id, max(created_at) AS at FROM accepted WHERE role = 'ai' GROUP BY 1),
idx AS (
  SELECT t.account_id, t.conversation_id, coalesce(substring(f.content, 1, 50), 'New Conversation') AS title,
         t.created_at, greatest(t.created_at, coalesce(a.at, t.created_at)) AS updated_at
  FROM chat_threads t LEFT JOIN first_user f USING (conversation_id) LEFT JOIN last_ai a USING (conversation_id)
)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, conversation_id) AS INTEGER) AS rank FROM idx""",
    "sql_log_audit": SQL_AUDIT,
    "assistant_response_report": f"""WITH {_ACCEPTED_MESSAGES}, labels AS ({SQL_AUDIT}),
turns AS (
  SELECT role, created_at, lead(message_id) OVER t AS next_id, lead(role) OVER t AS next_role, lead(created_at) OVER t AS next_at
  FROM accepted WINDOW t AS (PARTITION BY conversation_id ORDER BY created_at, message_id)
),
questions AS (
  SELECT CAST(created_at AS DATE) AS day, next_role IS NOT DISTINCT FROM 'ai' AS answered, next_id,
         CASE WHEN next_role = 'ai' THEN (epoch_us(next_at) - epoch_us(created_at)) / 1e6 END AS seconds
  FROM turns WHERE role = 'user'
)
SELECT day, count(*) AS questions, count(*) FILTER (answered) AS answered,
       count(*) FILTER (answered AND next_id IN (SELECT message_id FROM labels WHERE label <> 'valid')) AS refused_sql,
       avg(seconds) AS mean_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM questions GROUP BY day""",
}

CATALOG_SOURCES = """
dd_first AS (
  SELECT l.item_id, l.name, l.category FROM (
    SELECT export_file, export_pos, unnest(order_items) AS l, generate_subscripts(order_items, 1) AS p FROM doordash_orders)
  WHERE l.item_id IS NOT NULL AND l.item_id <> ''
  QUALIFY row_number() OVER (PARTITION BY l.item_id ORDER BY export_file, export_pos, p) = 1
),
to_first AS (
  SELECT s.item.guid AS item_guid, coalesce(nullif(s.displayName, ''), s.item.name, '') AS name,
         coalesce(s.itemGroup.name, '') AS category FROM (
    SELECT export_file, export_pos, unnest(sels) AS s, generate_subscripts(sels, 1) AS p FROM (
      SELECT export_file, export_pos, flatten(list_transform(coalesce(checks, []), lambda c: coalesce(c.selections, []))) AS sels
      FROM toast_orders))
  WHERE s.item.guid IS NOT NULL AND s.item.guid <> ''
  QUALIFY row_number() OVER (PARTITION BY s.item.guid ORDER BY export_file, export_pos, p) = 1
),
categories AS (
  SELECT id AS category_id, category_data.name AS category_name FROM square_catalog WHERE type = 'CATEGORY' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_file DESC, export_pos DESC) = 1
),
flattened AS (
  SELECT v.variation_id, v.item_id, v.item_name, v.variation_name, CASE WHEN c.category_id IS NULL THEN '' ELSE c.category_name END AS category_name
  FROM newest_variations v LEFT JOIN categories c USING (category_id)
),
sold_ids AS (
  SELECT DISTINCT unnest(list_transform(line_items, lambda x: x.catalog_object_id)) AS variation_id FROM square_orders
),
used AS (SELECT * FROM flattened WHERE variation_id IN (SELECT variation_id FROM sold_ids WHERE variation_id IS NOT NULL))"""

_EMOJI = "[🍔🍟🌅🍰🥤🍕🌮🍗]"


def clean_cat(expr: str) -> str:
    inner = f"regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '{_EMOJI}+\\s*', '', 'g')"
    collapsed = f"regexp_replace(regexp_replace({inner}, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN 'Unknown' ELSE "
        f"(CASE {collapsed} WHEN 'ENTREES' THEN 'Entrees' WHEN 'Appitizers' THEN 'Appetizers' ELSE {collapsed} END) END)"
    )


AUDIT = f"""
src AS (
  SELECT 'doordash' AS source_name, item_id AS source_item_id, {clean_cat('category')} AS source_category, true AS sold FROM dd_first
  UNION ALL SELECT 'toast', item_guid, {clean_cat('category')}, true FROM to_first
  UNION ALL SELECT 'square', variation_id, {clean_cat('category_name')},
         variation_id IN (SELECT variation_id FROM used) FROM flattened
),
findings AS (
  SELECT c.source_name, c.source_item_id,
    CASE WHEN c.source_name = 'square' AND NOT coalesce(s.sold, false) THEN 'never_ordered'
         WHEN s.source_item_id IS NULL THEN 'not_in_source'
         WHEN c.category IS NOT NULL AND c.category <> '' AND c.category IS DISTINCT FROM s.source_category THEN 'category_mismatch'
    END AS finding,
    c.category AS catalog_category, s.source_category
  FROM catalog c LEFT JOIN src s USING (source_name, source_item_id)
  UNION ALL
  SELECT s.source_name, s.source_item_id, 'missing_from_catalog', NULL, s.source_category
  FROM src s WHERE s.sold AND NOT EXISTS (
    SELECT 1 FROM catalog c WHERE c.source_name = s.source_name AND c.source_item_id = s.source_item_id)
)"""

CATALOG_BODIES: dict[str, str] = {
    "clean_categories": (
        "SELECT raw_category, " + clean_cat("raw_category") + " AS clean_category FROM ("
        "SELECT category_data.name AS raw_category FROM square_catalog WHERE type = 'CATEGORY' UNION "
        "SELECT unnest(list_transform(order_items, lambda x: x.category)) FROM doordash_orders UNION "
        "SELECT unnest(list_transform(flatten(list_transform(coalesce(checks, []), lambda c: coalesce(c.selections, []))), "
        "lambda s: s.itemGroup.name)) FROM toast_orders UNION "
        "SELECT category FROM item_catalog)"
    ),
    "catalog_enrich": (
        "SELECT k.source_name, k.catalog_key, CASE WHEN c.source_item_id IS NULL THEN '' ELSE c.name END AS item_name, "
        "CASE WHEN c.source_item_id IS NULL THEN 'Unknown' ELSE c.category END AS category FROM ("
        "SELECT DISTINCT 'square' AS source_name, unnest(list_transform(line_items, lambda x: x.catalog_object_id)) AS catalog_key FROM square_orders UNION "
        "SELECT DISTINCT 'doordash', unnest(list_transform(order_items, lambda x: x.item_id)) FROM doordash_orders UNION "
        "SELECT DISTINCT 'toast', unnest(list_transform(flatten(list_transform(coalesce(checks, []), lambda c: coalesce(c.selections, []))), "
        "lambda s: s.item.guid)) FROM toast_orders) k "
        "LEFT JOIN catalog c ON c.source_name = k.source_name AND c.source_item_id = k.catalog_key "
        "WHERE k.catalog_key IS NOT NULL AND k.catalog_key <> ''"
    ),
    "square_catalog_flatten": "SELECT * FROM flattened",
    "square_used_variations": "SELECT * FROM used",
    "doordash_first_seen_items": "SELECT * FROM dd_first",
    "toast_first_seen_items": "SELECT * FROM to_first",
    "catalog_audit": f", {AUDIT.strip()} SELECT * FROM findings WHERE finding IS NOT NULL",
    "catalog_summary": f""", {AUDIT.strip()},
per AS (
  SELECT v.source_name,
    (SELECT count(*) FROM catalog c WHERE c.source_name = v.source_name) AS catalog_items,
    (SELECT count(*) FROM findings f WHERE f.source_name = v.source_name AND f.finding = 'never_ordered') AS never_ordered,
    (SELECT count(*) FROM findings f WHERE f.source_name = v.source_name AND f.finding = 'not_in_source') AS not_in_source,
    (SELECT count(*) FROM findings f WHERE f.source_name = v.source_name AND f.finding = 'category_mismatch') AS category_mismatch,
    (SELECT count(*) FROM findings f WHERE f.source_name = v.source_name AND f.finding = 'missing_from_catalog') AS missing_from_catalog
  FROM (VALUES ('doordash'), ('square'), ('toast')) v(source_name)
),
allv AS (
  SELECT * FROM per UNION ALL
  SELECT NULL, sum(catalog_items), sum(never_ordered), sum(not_in_source), sum(category_mismatch), sum(missing_from_catalog) FROM per
)
SELECT source_name, CAST(catalog_items AS BIGINT) AS catalog_items, CAST(never_ordered AS BIGINT) AS never_ordered,
  CAST(not_in_source AS BIGINT) AS not_in_source, CAST(category_mismatch AS BIGINT) AS category_mismatch,
  CAST(missing_from_catalog AS BIGINT) AS missing_from_catalog,
  CASE WHEN never_ordered + not_in_source + missing_from_catalog + category_mismatch = 0 THEN 'clean'
       WHEN never_ordered + not_in_source + missing_from_catalog = 0 THEN 'category_errors_only' ELSE 'issues' END AS verdict
FROM allv""",
}


def _settled(table: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({newest(table, 'id')}) WHERE status = 'COMPLETED'"


REFUND_BODIES: dict[str, str] = {
    "monthly_report": """SELECT location_name, month, orders, CAST(now.revenue AS BIGINT) AS revenue,
  CASE WHEN before.revenue <> 0 THEN (now.revenue - before.revenue) / before.revenue * 100 END AS change_pct, item_name AS top_item, CAST(units AS BIGINT) AS top_item_units
FROM (SELECT location_name, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders, sum(total_amount) AS revenue
      FROM gold_orders WHERE status = 'completed' GROUP BY ALL) now
LEFT JOIN (SELECT location_name AS place, CAST(date_trunc('month', created_at) AS DATE) AS earlier, sum(total_amount) AS revenue
      FROM gold_orders WHERE status = 'completed' GROUP BY ALL) before ON place = location_name AND earlier + INTERVAL 1 MONTH = month
LEFT JOIN (SELECT * FROM (SELECT location_name, CAST(date_trunc('month', order_created_at) AS DATE) AS month, item_name, sum(quantity) AS units
      FROM gold_order_items WHERE order_status = 'completed' AND item_name <> '' GROUP BY 1, 2, 3) AS sold
      QUALIFY row_number() OVER (PARTITION BY sold.location_name, sold.month ORDER BY units DESC, item_name) = 1) top USING (location_name, month)""",
    "marketplace_markup": """SELECT product, there AS marketplace_price, here AS house_price,
  CASE WHEN here <> 0 THEN (there - here) / here * 100 END AS markup_pct, CAST(units AS BIGINT) AS marketplace_units
FROM (
  SELECT regexp_replace(strip_accents(lower(item_name)), '[^\\p{L}\\p{N}]+', '', 'g') AS product,
    sum(quantity) FILTER (source_name = 'doordash') AS units, sum(total_price) FILTER (source_name = 'doordash') / units AS there,
    sum(total_price) FILTER (source_name <> 'doordash') / sum(quantity) FILTER (source_name <> 'doordash') AS here
  FROM gold_order_items WHERE order_status = 'completed' AND quantity > 0 GROUP BY 1
) WHERE product <> '' AND there IS NOT NULL AND here IS NOT NULL""",
    "gold_publish": """SELECT o.source_name, o.source_order_id, o.location_name, o.created_at, o.status, o.total_amount,
  count(i.order_id) AS lines, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(i.total_price), 0) AS BIGINT) AS lines_total
FROM gold_orders o LEFT JOIN gold_order_items i USING (order_id) GROUP BY ALL""",
    "item_pairs": """SELECT item_a, item_b, n AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
  n * (SELECT count(DISTINCT order_id) FROM gold_order_items WHERE order_status = 'completed' AND item_name <> '')
    / (a.orders * b.orders) AS lift
FROM (
  SELECT x.item_name AS item_a, y.item_name AS item_b, count(DISTINCT order_id) AS n
  FROM gold_order_items x JOIN gold_order_items y USING (order_id)
  WHERE x.order_status = 'completed' AND x.item_name <> '' AND x.item_name < y.item_name GROUP BY ALL
)
JOIN (SELECT item_name, count(DISTINCT order_id) AS orders FROM gold_order_items WHERE order_status = 'completed' GROUP BY ALL) a
  ON a.item_name = item_a
JOIN (SELECT item_name, count(DISTINCT order_id) AS orders FROM gold_order_items WHERE order_status = 'completed' GROUP BY ALL) b
  ON b.item_name = item_b""",
    "net_revenue": f"""SELECT location_name, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
  CAST(sum(total_amount) AS BIGINT) AS gross_revenue, CAST(sum(back) AS BIGINT) AS refunds,
  CAST(sum(total_amount) - sum(back) AS BIGINT) AS net_revenue
FROM (
  SELECT *, CASE WHEN source_name = 'square' THEN coalesce((
    SELECT sum(r.amount) FROM ({_settled("square_refunds", "payment_id, amount_money.amount AS amount")}) r
    JOIN ({newest("square_payments", "id")}) p ON p.id = r.payment_id WHERE p.order_id = g.source_order_id), 0) ELSE 0 END AS back
  FROM gold_orders g WHERE status = 'completed'
) GROUP BY ALL""",
    "payment_reconciliation": f"""SELECT * FROM (
  SELECT coalesce(o.source_order_id, p.order_id) AS source_order_id,
    CASE WHEN o.source_order_id IS NULL THEN 'no_order'
         WHEN o.status <> 'completed' AND coalesce(collected, 0) > coalesce(refunded, 0) THEN 'not_returned'
         WHEN o.status = 'completed' AND coalesce(collected, 0) < o.total_amount THEN 'underpaid'
         WHEN o.status = 'completed' AND coalesce(collected, 0) - coalesce(refunded, 0) > o.total_amount THEN 'overpaid' END AS finding,
    o.status, o.total_amount, CAST(coalesce(collected, 0) AS BIGINT) AS collected, CAST(coalesce(refunded, 0) AS BIGINT) AS refunded
  FROM (SELECT * FROM orders WHERE source_name = 'square') o FULL JOIN (
    SELECT order_id, sum(coalesce(paid, 0)) AS collected, sum(coalesce(back, 0)) AS refunded
    FROM ({_settled("square_payments", "id, order_id, total_money.amount AS paid")})
    LEFT JOIN (SELECT payment_id, sum(amount) AS back FROM ({_settled("square_refunds", "payment_id, amount_money.amount AS amount")}) GROUP BY 1)
      ON payment_id = id
    WHERE order_id <> '' GROUP BY 1
  ) p ON p.order_id = o.source_order_id
) WHERE finding IS NOT NULL""",
}


def oracle_queries() -> dict[str, str]:
    """Self-contained DuckDB statements, by job name."""
    out = {name: _with(body) for name, body in (BODIES | REFUND_BODIES).items()}
    out.update(CHAT_BODIES)
    out.update(VALUE_MAP_BODIES)
    for name, body in CATALOG_BODIES.items():
        if body.startswith(","):
            out[name] = f"WITH {CURATED},{PRICES},{CATALOG_SOURCES}{body}"
        else:
            out[name] = f"WITH {CURATED},{PRICES},{CATALOG_SOURCES}\n{body}"
    return out
