"""Expected SQL for the jobs in ``vitrine.plans.jobs``.

Each statement restates, in plain SQL over the raw tables (registered as
views under their table names), what one job returns, written independently
of the Spark plans: sessions with ``lag`` and a running sum, last click with
a direct join and ``row_number``, latest loads with ``row_number``. The
tests run them in DuckDB and compare with the Spark results. They are
written for small test tables; the Spark jobs are the scalable versions.

Report statements use the default period, 2024-03-01 to 2024-03-31.
"""

from __future__ import annotations

TZ = "America/Sao_Paulo"
START = "DATE '2024-03-01'"
END = "DATE '2024-03-31'"


def _local_date(col: str) -> str:
    return f"CAST(timezone('{TZ}', {col}) AS DATE)"


def _local_hour(col: str) -> str:
    return f"CAST(hour(timezone('{TZ}', {col})) AS INTEGER)"


CLEAN_EVENTS = f"""
clean_events AS (
  SELECT DISTINCT ON (event_id)
    event_id, event_ts, received_ts,
    {_local_date('event_ts')} AS local_date,
    {_local_hour('event_ts')} AS local_hour,
    visitor_id, customer_id, lower(trim(event_type)) AS event_type, order_id,
    NULLIF(upper(trim(sku)), '') AS sku,
    NULLIF(lower(trim(utm_source)), '') AS utm_source,
    NULLIF(lower(trim(utm_medium)), '') AS utm_medium,
    utm_campaign, referrer, page_url, device_type, user_agent
  FROM store_events
  WHERE event_ts IS NOT NULL
    AND visitor_id IS NOT NULL AND visitor_id <> ''
    AND lower(trim(event_type)) IN ('page_view', 'product_view', 'add_to_cart',
                                    'checkout_started', 'checkout_completed', 'search')
  ORDER BY event_id
)"""

CURRENT_ORDERS = f"""
current_orders AS (
  SELECT order_id, version_ts, created_ts,
    {_local_date('created_ts')} AS local_date,
    {_local_hour('created_ts')} AS local_hour,
    customer_id,
    lower(trim(financial_status)) AS financial_status,
    cancelled_ts, is_test,
    coalesce(total_price, 0.0) AS amount,
    upper(trim(currency)) AS currency,
    source_name,
    coalesce(is_test = false AND cancelled_ts IS NULL
             AND lower(trim(financial_status)) IN ('paid', 'partially_refunded'), false) AS is_valid
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version_ts DESC) AS rn
    FROM shop_orders
  ) WHERE rn = 1
)"""

VALID_ORDERS = """
valid_orders AS (
  SELECT order_id, customer_id, created_ts, local_date, local_hour, amount,
    customer_id IS NOT NULL AND local_date = first_day AS is_new,
    customer_id IS NOT NULL AND local_date <> first_day AS is_returning
  FROM (
    SELECT *, min(local_date) OVER (PARTITION BY customer_id) AS first_day
    FROM current_orders WHERE is_valid
  )
)"""

SESSIONS = """
ev AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS prev_ts
  FROM clean_events
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sn
  FROM ev
),
sess AS (
  SELECT visitor_id,
    min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events,
    bool_or(event_type = 'add_to_cart') AS has_cart,
    bool_or(event_type = 'checkout_started') AS has_checkout,
    bool_or(event_type = 'checkout_completed') AS has_order,
    list(utm_source ORDER BY event_ts, event_id)[1] AS utm_source,
    list(utm_medium ORDER BY event_ts, event_id)[1] AS utm_medium,
    list(referrer ORDER BY event_ts, event_id)[1] AS referrer,
    list(device_type ORDER BY event_ts, event_id)[1] AS device_type,
    list(user_agent ORDER BY event_ts, event_id)[1] AS user_agent
  FROM numbered GROUP BY visitor_id, sn
),
sessions AS (
  SELECT s.visitor_id, s.session_start, s.session_end,
    """ + _local_date("s.session_start") + """ AS local_date,
    s.n_events, s.has_cart, s.has_checkout, s.has_order,
    s.utm_source, s.utm_medium, s.referrer, s.device_type,
    NOT coalesce(lower(s.user_agent) LIKE '%bot%' OR lower(s.user_agent) LIKE '%crawler%', false) AS is_human,
    cm.canal, cm.tipo
  FROM sess s
  LEFT JOIN channel_map cm ON cm.utm_source = s.utm_source AND cm.utm_medium = s.utm_medium
),
human_sessions AS (SELECT * FROM sessions WHERE is_human)"""

ATTRIBUTED = """
order_visitor AS (
  SELECT order_id, min(visitor_id) AS visitor_id FROM clean_events
  WHERE event_type = 'checkout_completed' AND order_id IS NOT NULL GROUP BY order_id
),
ov AS (
  SELECT v.*, o.visitor_id FROM valid_orders v LEFT JOIN order_visitor o USING (order_id)
),
best_touch AS (
  SELECT ov.order_id, t.utm_source, t.utm_medium,
    row_number() OVER (PARTITION BY ov.order_id ORDER BY t.event_ts DESC, t.event_id DESC) AS rn
  FROM ov JOIN clean_events t
    ON t.visitor_id = ov.visitor_id AND t.utm_source IS NOT NULL
   AND epoch_us(t.event_ts) <= epoch_us(ov.created_ts)
   AND epoch_us(t.event_ts) >= epoch_us(ov.created_ts) - 7 * 86400000000
),
attributed AS (
  SELECT ov.order_id, ov.local_date AS data, ov.amount, ov.is_new, ov.is_returning,
    ov.visitor_id IS NOT NULL AS has_visitor,
    b.order_id IS NOT NULL AS has_touch,
    CASE WHEN b.order_id IS NULL THEN 'Unattributed' ELSE cm.canal END AS canal,
    CASE WHEN b.order_id IS NULL THEN 'none' ELSE cm.tipo END AS tipo
  FROM ov
  LEFT JOIN best_touch b ON b.order_id = ov.order_id AND b.rn = 1
  LEFT JOIN channel_map cm ON cm.utm_source = b.utm_source AND cm.utm_medium = b.utm_medium
)"""

FUNNEL_MART = """
funnel_mart AS (
  SELECT data,
    coalesce(s.visitantes, 0) AS visitantes, coalesce(s.sessoes, 0) AS sessoes,
    coalesce(s.cart, 0) AS sessoes_com_carrinho, coalesce(s.checkout, 0) AS sessoes_chegaram_checkout,
    coalesce(o.n, 0) AS pedidos_aprovados_validos,
    coalesce(o.n, 0) / NULLIF(coalesce(s.sessoes, 0), 0)::DOUBLE AS taxa_conversao,
    coalesce(o.n, 0) / NULLIF(coalesce(s.checkout, 0), 0)::DOUBLE AS taxa_conv_checkout
  FROM (
    SELECT local_date AS data, count(DISTINCT visitor_id) AS visitantes, count(*) AS sessoes,
      count(*) FILTER (WHERE has_cart) AS cart, count(*) FILTER (WHERE has_checkout) AS checkout
    FROM human_sessions GROUP BY 1
  ) s
  FULL OUTER JOIN (SELECT local_date AS data, count(*) AS n FROM valid_orders GROUP BY 1) o USING (data)
)"""

REVENUE_MART = """
revenue_mart AS (
  SELECT local_date AS data, sum(amount) AS receita_total, count(*) AS pedidos_aprovados,
    count(DISTINCT CASE WHEN is_new THEN customer_id END) AS clientes_novos,
    count(*) FILTER (WHERE is_new) AS pedidos_novos_por_pedido,
    count(*) FILTER (WHERE is_returning) AS pedidos_recorrentes_por_pedido
  FROM valid_orders GROUP BY 1
)"""

AD_SPEND_MART = """
ad_spend_mart AS (
  SELECT spend_date AS data, platform AS origem, account_id, campaign_id,
    spend AS investimento, impressions, ad_clicks
  FROM (
    SELECT *, row_number() OVER (PARTITION BY spend_date, account_id, campaign_id
                                 ORDER BY loaded_ts DESC, load_row_id DESC) AS rn
    FROM ad_spend_loads
  ) WHERE rn = 1
)"""

MESSAGE_COST_MART = """
message_cost_mart AS (
  SELECT cost_date AS data, sender_id, category, conversations, cost AS custo
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cost_date, sender_id, category
                                 ORDER BY loaded_ts DESC, load_row_id DESC) AS rn
    FROM message_cost_loads
  ) WHERE rn = 1
)"""

CHANNELS_RAW = """
channels_raw AS (
  SELECT data, canal, tipo, CAST(sum(sessoes) AS BIGINT) AS sessoes, sum(vendas) AS vendas,
    CAST(sum(pedidos) AS BIGINT) AS pedidos, CAST(sum(novos) AS BIGINT) AS pedidos_novos_clientes,
    CAST(sum(recorrentes) AS BIGINT) AS pedidos_clientes_recorrentes
  FROM (
    SELECT local_date AS data, canal, tipo, 1 AS sessoes, 0.0 AS vendas, 0 AS pedidos, 0 AS novos, 0 AS recorrentes
    FROM human_sessions WHERE canal IS NOT NULL
    UNION ALL
    SELECT data, canal, tipo, 0, amount, 1, CASE WHEN is_new THEN 1 ELSE 0 END,
      CASE WHEN is_returning THEN 1 ELSE 0 END
    FROM attributed WHERE canal IS NOT NULL
  ) GROUP BY data, canal, tipo
)"""

CHANNELS_MART = """
channels_mart AS (
  SELECT * FROM channels_raw
  UNION ALL
  SELECT data, 'Não mapeado', 'none', d, 0.0, 0, 0, 0
  FROM (
    SELECT data, CAST(sum(s) AS BIGINT) AS d FROM (
      SELECT data, sessoes AS s FROM funnel_mart
      UNION ALL SELECT data, -sessoes FROM channels_raw
    ) GROUP BY data
  ) WHERE d <> 0
)"""

HOURLY_MART = """
hourly_mart AS (
  SELECT local_date AS data, CAST(local_hour AS BIGINT) AS hora, count(*) AS pedidos_validos
  FROM valid_orders GROUP BY 1, 2
)"""

CLEAN_LINES = """
clean_lines AS (
  SELECT l.line_id, l.order_id, l.line_number, l.sku, l.title, l.quantity, l.unit_price, l.discount,
    c.sku IS NOT NULL AS in_catalog
  FROM (
    SELECT DISTINCT ON (line_id) line_id, order_id, line_number, NULLIF(upper(trim(sku)), '') AS sku,
      title, quantity, unit_price, discount
    FROM order_lines ORDER BY line_id
  ) l
  LEFT JOIN product_catalog c ON c.sku = l.sku
)"""

ITEM_SALES_MART = """
item_sales_mart AS (
  SELECT d.data, d.sku, CASE WHEN c.sku IS NOT NULL THEN c.title ELSE d.line_title END AS item_name, d.units
  FROM (
    SELECT v.local_date AS data, l.sku, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
      min(l.title) AS line_title
    FROM clean_lines l JOIN valid_orders v USING (order_id)
    WHERE l.sku IS NOT NULL GROUP BY 1, 2
  ) d LEFT JOIN product_catalog c ON c.sku = d.sku
)"""

ATTRIBUTION_MART = """
attribution_mart AS (
  SELECT data, canal, tipo, count(*) AS pedidos, sum(amount) AS vendas FROM attributed GROUP BY 1, 2, 3
)"""

ATTRIBUTION_PERIOD = f"""
attribution_period AS (
  SELECT canal, tipo, sum(pedidos) AS pedidos, sum(vendas) AS vendas
  FROM attribution_mart
  WHERE data BETWEEN {START} AND {END}
    AND lower(tipo) IN ('social', 'search', 'email')
    AND lower(canal) NOT IN ('direct', '(direct)', 'unattributed')
  GROUP BY 1, 2
)"""

COST_BY_CHANNEL_ROWS = f"""
ad_daily AS (
  SELECT data, origem, sum(coalesce(investimento, 0.0)) AS custo FROM ad_spend_mart
  WHERE data BETWEEN {START} AND {END} GROUP BY 1, 2
),
msg_daily AS (
  SELECT data, sum(coalesce(custo, 0.0)) AS custo FROM message_cost_mart
  WHERE data BETWEEN {START} AND {END} GROUP BY 1
),
by_channel AS (
  SELECT data, CASE WHEN origem = 'google_ads' THEN 'Google' WHEN origem = 'meta_ads' THEN 'Meta'
                    ELSE origem END AS canal, custo FROM ad_daily
  UNION ALL SELECT data, 'Whatsapp', custo FROM msg_daily
),
spine AS (SELECT CAST(d AS DATE) AS data FROM range({START}, {END} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
cost_daily AS (
  SELECT s.data, coalesce(sum(b.custo), 0.0) AS custo_total
  FROM spine s LEFT JOIN by_channel b USING (data) GROUP BY 1
)"""

DAILY_SUMS = """
daily_sums AS (
  SELECT data, sum(vendas) AS vendas, CAST(sum(pedidos) AS BIGINT) AS pedidos,
    CAST(sum(pedidos_novos) AS BIGINT) AS pedidos_novos,
    CAST(sum(pedidos_recorrentes) AS BIGINT) AS pedidos_recorrentes,
    CAST(sum(clientes_novos) AS BIGINT) AS clientes_novos,
    CAST(sum(sessoes) AS BIGINT) AS sessoes, sum(custo) AS custo_marketing
  FROM (
    SELECT data, coalesce(receita_total, 0.0) AS vendas, coalesce(pedidos_aprovados, 0) AS pedidos,
      coalesce(pedidos_novos_por_pedido, 0) AS pedidos_novos,
      coalesce(pedidos_recorrentes_por_pedido, 0) AS pedidos_recorrentes,
      coalesce(clientes_novos, 0) AS clientes_novos, 0 AS sessoes, 0.0 AS custo FROM revenue_mart
    UNION ALL SELECT data, 0.0, 0, 0, 0, 0, coalesce(sessoes, 0), 0.0 FROM funnel_mart
    UNION ALL SELECT data, 0.0, 0, 0, 0, 0, 0, coalesce(investimento, 0.0) FROM ad_spend_mart
    UNION ALL SELECT data, 0.0, 0, 0, 0, 0, 0, coalesce(custo, 0.0) FROM message_cost_mart
  ) GROUP BY data
)"""


def _ratios(prefix: str = "") -> str:
    p = prefix
    return f"""
    {p}vendas AS vendas, CAST({p}pedidos AS BIGINT) AS pedidos, CAST({p}pedidos_novos AS BIGINT) AS pedidos_novos,
    CAST({p}pedidos_recorrentes AS BIGINT) AS pedidos_recorrentes,
    CAST({p}clientes_novos AS BIGINT) AS clientes_novos, CAST({p}sessoes AS BIGINT) AS sessoes,
    {p}pedidos / NULLIF({p}sessoes, 0)::DOUBLE AS taxa_conversao,
    {p}vendas / NULLIF({p}pedidos, 0)::DOUBLE AS aov,
    {p}custo_marketing AS custo_marketing,
    {p}vendas / NULLIF({p}custo_marketing, 0)::DOUBLE AS roas,
    {p}custo_marketing / NULLIF({p}sessoes, 0)::DOUBLE AS cps,
    {p}custo_marketing / NULLIF({p}clientes_novos, 0)::DOUBLE AS cac_cliente_novo,
    {p}custo_marketing / NULLIF({p}pedidos_novos, 0)::DOUBLE AS cac_pedido_novo"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_EVENTS_CHAIN = (CLEAN_EVENTS, SESSIONS)
_ORDERS_CHAIN = (CURRENT_ORDERS, VALID_ORDERS)
_ALL_MARTS = (
    CLEAN_EVENTS, SESSIONS, CURRENT_ORDERS, VALID_ORDERS, ATTRIBUTED, FUNNEL_MART, REVENUE_MART,
    AD_SPEND_MART, MESSAGE_COST_MART,
)

INGEST_STORE_EVENTS_SQL = _with(CLEAN_EVENTS) + "SELECT * FROM clean_events"
INGEST_ORDER_LINES_SQL = _with(CLEAN_LINES) + "SELECT * FROM clean_lines"
UPSERT_CURRENT_ORDERS_SQL = _with(CURRENT_ORDERS) + "SELECT * FROM current_orders"
VALID_ORDERS_SQL = _with(*_ORDERS_CHAIN) + "SELECT * FROM valid_orders"
CUSTOMER_FIRST_ORDER_SQL = _with(*_ORDERS_CHAIN) + """
SELECT customer_id, min(local_date) AS first_date, arg_min(order_id, (created_ts, order_id)) AS first_order_id,
  count(*) AS n_orders, sum(amount) AS total_amount
FROM valid_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""
CUSTOMER_RECURRENCE_SQL = _with(*_ORDERS_CHAIN) + """
, cfo AS (
  SELECT customer_id, min(local_date) AS first_date, count(*) AS n_orders, sum(amount) AS total_amount
  FROM valid_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(*) AS customers,
  count(*) FILTER (WHERE n_orders >= 2) AS repeat_customers,
  (count(*) FILTER (WHERE n_orders >= 2)) / count(*)::DOUBLE AS repeat_rate,
  CAST(sum(n_orders) AS BIGINT) AS orders, sum(total_amount) AS revenue
FROM cfo GROUP BY 1"""
SESSIONIZE_EVENTS_SQL = _with(*_EVENTS_CHAIN) + """
SELECT visitor_id, session_start, session_end, local_date, n_events, has_cart, has_checkout, has_order,
  utm_source, utm_medium, referrer, device_type, is_human, canal, tipo FROM sessions"""
DEDUP_AD_SPEND_SQL = _with(AD_SPEND_MART) + "SELECT * FROM ad_spend_mart"
DEDUP_MESSAGE_COST_SQL = _with(MESSAGE_COST_MART) + "SELECT * FROM message_cost_mart"
BUILD_FUNNEL_DAILY_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, FUNNEL_MART) + "SELECT * FROM funnel_mart"
BUILD_REVENUE_DAILY_SQL = _with(*_ORDERS_CHAIN, REVENUE_MART) + "SELECT * FROM revenue_mart"
BUILD_LAST_CLICK_ATTRIBUTION_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED, ATTRIBUTION_MART) + \
    "SELECT * FROM attribution_mart"
BUILD_CHANNELS_DAILY_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, ATTRIBUTED, CHANNELS_RAW) + \
    "SELECT * FROM channels_raw"
RECONCILE_CHANNEL_SESSIONS_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, ATTRIBUTED, FUNNEL_MART, CHANNELS_RAW,
                                       CHANNELS_MART) + "SELECT * FROM channels_mart"
BUILD_HOURLY_ORDERS_SQL = _with(*_ORDERS_CHAIN, HOURLY_MART) + "SELECT * FROM hourly_mart"
BUILD_ITEM_SALES_DAILY_SQL = _with(*_ORDERS_CHAIN, CLEAN_LINES, ITEM_SALES_MART) + "SELECT * FROM item_sales_mart"
ATTRIBUTION_COVERAGE_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED) + """
SELECT data, count(*) AS n_orders, count(*) FILTER (WHERE has_visitor) AS n_with_visitor,
  count(*) FILTER (WHERE has_touch) AS n_with_touch, count(*) FILTER (WHERE NOT has_touch) AS n_unattributed,
  coalesce(sum(amount) FILTER (WHERE has_touch), 0.0) AS revenue_with_touch
FROM attributed GROUP BY data"""
SESSION_CONSISTENCY_CHECK_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, ATTRIBUTED, FUNNEL_MART, CHANNELS_RAW,
                                      CHANNELS_MART) + """
SELECT data, CAST(sum(f) AS BIGINT) AS funnel_sessions, CAST(sum(c) AS BIGINT) AS channel_sessions,
  CAST(sum(f) - sum(c) AS BIGINT) AS diff, sum(f) = sum(c) AS ok
FROM (SELECT data, sessoes AS f, 0 AS c FROM funnel_mart UNION ALL SELECT data, 0, sessoes FROM channels_mart)
GROUP BY data"""

FUNNEL_DAILY_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, FUNNEL_MART) + f"""
SELECT data, visitantes, sessoes, sessoes_com_carrinho, sessoes_chegaram_checkout,
  coalesce(pedidos_aprovados_validos, 0) AS pedidos_aprovados_validos,
  coalesce(taxa_conversao, 0.0) AS taxa_conversao, coalesce(taxa_conv_checkout, 0.0) AS taxa_conv_checkout
FROM funnel_mart WHERE data BETWEEN {START} AND {END}"""
REVENUE_DAILY_SQL = _with(*_ORDERS_CHAIN, REVENUE_MART) + \
    f"SELECT * FROM revenue_mart WHERE data BETWEEN {START} AND {END}"
AD_SPEND_DAILY_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + "SELECT * FROM ad_daily"
MESSAGE_COST_DAILY_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + "SELECT * FROM msg_daily"
COST_DAILY_BY_CHANNEL_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + \
    "SELECT * FROM by_channel"
COST_DAILY_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + "SELECT * FROM cost_daily"
COST_TOTAL_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + \
    "SELECT coalesce(sum(custo_total), 0.0) AS custo_marketing FROM cost_daily"
COST_BY_CHANNEL_SQL = _with(AD_SPEND_MART, MESSAGE_COST_MART, COST_BY_CHANNEL_ROWS) + \
    "SELECT canal, sum(custo) AS custo FROM by_channel GROUP BY canal"
CAMPAIGN_COST_PERIOD_SQL = _with(AD_SPEND_MART) + f"""
SELECT account_id, campaign_id, coalesce(sum(coalesce(investimento, 0.0)), 0.0) AS spend,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(ad_clicks) AS BIGINT) AS ad_clicks,
  count(*) AS n_days,
  sum(coalesce(investimento, 0.0)) / NULLIF(sum(ad_clicks), 0)::DOUBLE AS cpc,
  sum(coalesce(investimento, 0.0)) * 1000.0 / NULLIF(sum(impressions), 0)::DOUBLE AS cpm
FROM ad_spend_mart WHERE data BETWEEN {START} AND {END} GROUP BY 1, 2"""
MESSAGE_COST_BY_CATEGORY_SQL = _with(MESSAGE_COST_MART) + f"""
SELECT data, lower(trim(category)) AS category, sum(coalesce(custo, 0.0)) AS custo,
  CAST(sum(conversations) AS BIGINT) AS conversations
FROM message_cost_mart WHERE data BETWEEN {START} AND {END} GROUP BY 1, 2"""
SPEND_REVISIONS_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY spend_date, account_id, campaign_id ORDER BY loaded_ts, load_row_id) AS first_rn,
    row_number() OVER (PARTITION BY spend_date, account_id, campaign_id
                       ORDER BY loaded_ts DESC, load_row_id DESC) AS last_rn
  FROM ad_spend_loads
)
SELECT spend_date AS data, account_id, campaign_id, count(DISTINCT load_row_id) AS n_loads,
  max(CASE WHEN first_rn = 1 THEN spend END) AS first_spend,
  max(CASE WHEN last_rn = 1 THEN spend END) AS final_spend,
  coalesce(max(CASE WHEN last_rn = 1 THEN spend END), 0.0) - coalesce(max(CASE WHEN first_rn = 1 THEN spend END), 0.0)
    AS delta,
  max(CASE WHEN first_rn = 1 THEN loaded_ts END) AS first_loaded_ts,
  max(CASE WHEN last_rn = 1 THEN loaded_ts END) AS final_loaded_ts
FROM ranked GROUP BY 1, 2, 3"""

PERIOD_KPIS_SQL = _with(*_ALL_MARTS, COST_BY_CHANNEL_ROWS) + f"""
, t AS (
  SELECT
    (SELECT coalesce(sum(coalesce(receita_total, 0.0)), 0.0) FROM revenue_mart WHERE data BETWEEN {START} AND {END})
      AS vendas,
    (SELECT coalesce(sum(coalesce(pedidos_aprovados, 0)), 0) FROM revenue_mart WHERE data BETWEEN {START} AND {END})
      AS pedidos,
    (SELECT coalesce(sum(coalesce(pedidos_novos_por_pedido, 0)), 0) FROM revenue_mart
      WHERE data BETWEEN {START} AND {END}) AS pedidos_novos,
    (SELECT coalesce(sum(coalesce(pedidos_recorrentes_por_pedido, 0)), 0) FROM revenue_mart
      WHERE data BETWEEN {START} AND {END}) AS pedidos_recorrentes,
    (SELECT coalesce(sum(coalesce(clientes_novos, 0)), 0) FROM revenue_mart WHERE data BETWEEN {START} AND {END})
      AS clientes_novos,
    (SELECT coalesce(sum(coalesce(sessoes, 0)), 0) FROM funnel_mart WHERE data BETWEEN {START} AND {END}) AS sessoes,
    (SELECT coalesce(sum(custo_total), 0.0) FROM cost_daily) AS custo_marketing
)
SELECT {_ratios()} FROM t"""
KPIS_BY_DAY_SQL = _with(*_ALL_MARTS, DAILY_SUMS) + f"""
, spine AS (SELECT CAST(d AS DATE) AS data FROM range({START}, {END} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
t AS (
  SELECT s.data, coalesce(vendas, 0.0) AS vendas, coalesce(pedidos, 0) AS pedidos,
    coalesce(pedidos_novos, 0) AS pedidos_novos, coalesce(pedidos_recorrentes, 0) AS pedidos_recorrentes,
    coalesce(clientes_novos, 0) AS clientes_novos, coalesce(sessoes, 0) AS sessoes,
    coalesce(custo_marketing, 0.0) AS custo_marketing
  FROM spine s LEFT JOIN daily_sums USING (data)
)
SELECT data, {_ratios()} FROM t"""
KPIS_MONTHLY_SQL = _with(*_ALL_MARTS, DAILY_SUMS) + f"""
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM range(
    (SELECT date_trunc('month', min(data)) FROM daily_sums),
    (SELECT date_trunc('month', max(data)) FROM daily_sums) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
),
monthly AS (
  SELECT CAST(date_trunc('month', data) AS DATE) AS month_start, sum(vendas) AS vendas, sum(pedidos) AS pedidos,
    sum(pedidos_novos) AS pedidos_novos, sum(pedidos_recorrentes) AS pedidos_recorrentes,
    sum(clientes_novos) AS clientes_novos, sum(sessoes) AS sessoes, sum(custo_marketing) AS custo_marketing
  FROM daily_sums GROUP BY 1
),
t AS (
  SELECT strftime(m.month_start, '%Y-%m') AS month, coalesce(vendas, 0.0) AS vendas, coalesce(pedidos, 0) AS pedidos,
    coalesce(pedidos_novos, 0) AS pedidos_novos, coalesce(pedidos_recorrentes, 0) AS pedidos_recorrentes,
    coalesce(clientes_novos, 0) AS clientes_novos, coalesce(sessoes, 0) AS sessoes,
    coalesce(custo_marketing, 0.0) AS custo_marketing
  FROM months m LEFT JOIN monthly USING (month_start)
)
SELECT month, {_ratios()} FROM t"""

CHANNEL_PERFORMANCE_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, ATTRIBUTED, FUNNEL_MART, CHANNELS_RAW,
                                CHANNELS_MART) + f"""
SELECT canal, tipo, CAST(sum(sessoes) AS BIGINT) AS sessoes, sum(vendas) AS vendas,
  CAST(sum(pedidos) AS BIGINT) AS pedidos,
  sum(pedidos) / NULLIF(sum(sessoes), 0)::DOUBLE AS taxa_conversao,
  sum(vendas) / NULLIF(sum(pedidos), 0)::DOUBLE AS aov,
  CAST(sum(pedidos_novos_clientes) AS BIGINT) AS pedidos_novos_clientes,
  CAST(sum(pedidos_clientes_recorrentes) AS BIGINT) AS pedidos_clientes_recorrentes
FROM channels_mart WHERE data BETWEEN {START} AND {END} GROUP BY canal, tipo"""
CHANNEL_PERFORMANCE_DAILY_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, ATTRIBUTED, FUNNEL_MART, CHANNELS_RAW,
                                      CHANNELS_MART) + f"""
SELECT data, canal, tipo, CAST(sum(sessoes) AS BIGINT) AS sessoes, sum(vendas) AS vendas,
  CAST(sum(pedidos) AS BIGINT) AS pedidos,
  sum(pedidos) / NULLIF(sum(sessoes), 0)::DOUBLE AS taxa_conversao,
  sum(vendas) / NULLIF(sum(pedidos), 0)::DOUBLE AS aov,
  CAST(sum(pedidos_novos_clientes) AS BIGINT) AS pedidos_novos_clientes,
  CAST(sum(pedidos_clientes_recorrentes) AS BIGINT) AS pedidos_clientes_recorrentes
FROM channels_mart WHERE data BETWEEN {START} AND {END} GROUP BY data, canal, tipo"""
ORDERS_BY_HOUR_SQL = _with(*_ORDERS_CHAIN, HOURLY_MART) + f"""
SELECT lpad(CAST(h.hora AS VARCHAR), 2, '0') AS hour, CAST(coalesce(sum(m.pedidos_validos), 0) AS BIGINT) AS pedidos
FROM range(0, 24) h(hora)
LEFT JOIN hourly_mart m ON m.hora = h.hora AND m.data BETWEEN {START} AND {END}
GROUP BY h.hora"""
ATTRIBUTION_BY_CHANNEL_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED, ATTRIBUTION_MART,
                                   ATTRIBUTION_PERIOD) + \
    "SELECT canal, tipo, CAST(pedidos AS BIGINT) AS pedidos, vendas FROM attribution_period"
ATTRIBUTION_TOTALS_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED, ATTRIBUTION_MART, ATTRIBUTION_PERIOD) + """
SELECT CAST(coalesce(sum(pedidos), 0) AS BIGINT) AS orders, coalesce(sum(vendas), 0.0) AS revenue
FROM attribution_period"""
ATTRIBUTION_TOP10_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED, ATTRIBUTION_MART, ATTRIBUTION_PERIOD) + """
SELECT canal, tipo, CAST(pedidos AS BIGINT) AS pedidos, vendas FROM attribution_period
ORDER BY pedidos DESC NULLS LAST, vendas DESC NULLS LAST, canal NULLS FIRST, tipo NULLS FIRST LIMIT 10"""
ITEMS_SOLD_SQL = _with(*_ORDERS_CHAIN, CLEAN_LINES, ITEM_SALES_MART) + f"""
SELECT sku, min(item_name) AS item_name, CAST(sum(units) AS BIGINT) AS units
FROM item_sales_mart WHERE data BETWEEN {START} AND {END} GROUP BY sku"""
ITEMS_SOLD_BY_MODEL_COLOR_SQL = _with(*_ORDERS_CHAIN, CLEAN_LINES, ITEM_SALES_MART) + f"""
SELECT c.model, c.color, CAST(sum(i.units) AS BIGINT) AS units
FROM item_sales_mart i LEFT JOIN product_catalog c ON c.sku = i.sku
WHERE i.data BETWEEN {START} AND {END} GROUP BY 1, 2"""
UNKNOWN_SKU_REPORT_SQL = _with(CLEAN_LINES) + """
SELECT sku, count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  count(DISTINCT order_id) AS n_orders
FROM clean_lines WHERE sku IS NOT NULL AND NOT in_catalog GROUP BY sku"""

TRAFFIC_BY_DEVICE_SQL = _with(*_EVENTS_CHAIN) + f"""
SELECT local_date AS data, device_type, count(*) AS sessoes, count(DISTINCT visitor_id) AS visitantes,
  count(*) FILTER (WHERE has_order) AS sessoes_com_pedido,
  (count(*) FILTER (WHERE has_order)) / count(*)::DOUBLE AS taxa_conversao
FROM human_sessions WHERE local_date BETWEEN {START} AND {END} GROUP BY 1, 2"""
TRAFFIC_BY_REFERRER_SQL = _with(*_EVENTS_CHAIN) + f"""
SELECT CASE WHEN referrer IS NULL OR strpos(referrer, '://') = 0 THEN '(none)'
            ELSE lower(regexp_extract(referrer, '://([^/?]*)', 1)) END AS host,
  count(*) AS sessoes, count(*) FILTER (WHERE has_order) AS sessoes_com_pedido
FROM human_sessions WHERE local_date BETWEEN {START} AND {END} GROUP BY 1"""
FUNNEL_BY_CHANNEL_SQL = _with(*_EVENTS_CHAIN) + f"""
SELECT local_date AS data, canal, tipo, count(*) AS sessoes,
  count(*) FILTER (WHERE has_cart) AS sessoes_com_carrinho,
  count(*) FILTER (WHERE has_checkout) AS sessoes_chegaram_checkout,
  count(*) FILTER (WHERE has_order) AS sessoes_com_pedido
FROM human_sessions WHERE local_date BETWEEN {START} AND {END} GROUP BY 1, 2, 3"""

REVENUE_RESTATEMENT_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version_ts) AS first_rn,
    row_number() OVER (PARTITION BY order_id ORDER BY version_ts DESC) AS last_rn,
    coalesce(is_test = false AND cancelled_ts IS NULL
             AND lower(trim(financial_status)) IN ('paid', 'partially_refunded'), false) AS ok,
    {_local_date('created_ts')} AS data
  FROM shop_orders
)
SELECT data,
  CAST(sum(CASE WHEN first_rn = 1 AND ok THEN 1 ELSE 0 END) AS BIGINT) AS initial_orders,
  sum(CASE WHEN first_rn = 1 AND ok THEN coalesce(total_price, 0.0) ELSE 0.0 END) AS initial_revenue,
  CAST(sum(CASE WHEN last_rn = 1 AND ok THEN 1 ELSE 0 END) AS BIGINT) AS current_orders,
  sum(CASE WHEN last_rn = 1 AND ok THEN coalesce(total_price, 0.0) ELSE 0.0 END) AS current_revenue,
  sum(CASE WHEN last_rn = 1 AND ok THEN coalesce(total_price, 0.0) ELSE 0.0 END)
    - sum(CASE WHEN first_rn = 1 AND ok THEN coalesce(total_price, 0.0) ELSE 0.0 END) AS delta_revenue
FROM v WHERE first_rn = 1 OR last_rn = 1 GROUP BY data"""

CLASSIFY_PERIODS_SQL = f"""
WITH p AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(period_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(period_start AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(period_end, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(period_end AS DATE) END AS end_date,
    {_local_date('requested_ts')} AS today
  FROM report_requests
),
s AS (
  SELECT *, CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
                 WHEN start_date > end_date THEN 'start_after_end'
                 WHEN end_date - start_date > 400 THEN 'too_long' ELSE 'valid' END AS status
  FROM p
)
SELECT request_id, status, start_date, end_date,
  CASE WHEN status = 'valid' THEN CAST(end_date - start_date + 1 AS BIGINT) END AS n_days,
  CASE WHEN status = 'valid' THEN end_date < today END AS closed,
  CASE WHEN status = 'valid' THEN CAST(CASE WHEN end_date < today THEN 3600 ELSE 300 END AS BIGINT) END
    AS ttl_seconds
FROM s"""

MULTI_PERIOD_KPIS_SQL = _with(*_ALL_MARTS, DAILY_SUMS) + """
, p AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(period_start AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(period_end AS DATE) END AS end_date
  FROM report_requests
),
valid AS (
  SELECT * FROM p WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    AND end_date - start_date <= 400
),
t AS (
  SELECT v.request_id, v.start_date, v.end_date,
    coalesce(sum(d.vendas), 0.0) AS vendas, coalesce(sum(d.pedidos), 0) AS pedidos,
    coalesce(sum(d.pedidos_novos), 0) AS pedidos_novos, coalesce(sum(d.pedidos_recorrentes), 0) AS pedidos_recorrentes,
    coalesce(sum(d.clientes_novos), 0) AS clientes_novos, coalesce(sum(d.sessoes), 0) AS sessoes,
    coalesce(sum(d.custo_marketing), 0.0) AS custo_marketing
  FROM valid v LEFT JOIN daily_sums d ON d.data BETWEEN v.start_date AND v.end_date
  GROUP BY 1, 2, 3
)
SELECT request_id, start_date, end_date, """ + _ratios() + " FROM t"

STALE_DAYS_DETECTION_SQL = f"""
SELECT source, data, count(*) AS n_rows FROM (
  SELECT 'store_events' AS source, {_local_date('event_ts')} AS data FROM store_events
  WHERE received_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00' AND event_ts IS NOT NULL
  UNION ALL
  SELECT 'shop_orders', {_local_date('created_ts')} FROM shop_orders
  WHERE version_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION ALL
  SELECT 'ad_spend_loads', spend_date FROM ad_spend_loads WHERE loaded_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION ALL
  SELECT 'message_cost_loads', cost_date FROM message_cost_loads
  WHERE loaded_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00'
) GROUP BY 1, 2"""


def _profile(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
  (SELECT count(DISTINCT {key}) FROM {table}) AS n_distinct_keys,
  (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS n_null_keys"""


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL".join(
    _profile(t, k)
    for t, k in [
        ("store_events", "event_id"),
        ("shop_orders", "order_id"),
        ("order_lines", "line_id"),
        ("product_catalog", "sku"),
        ("channel_map", "utm_source"),
        ("ad_spend_loads", "load_row_id"),
        ("message_cost_loads", "load_row_id"),
        ("report_requests", "request_id"),
    ]
)

ORDER_JOURNEYS_SQL = _with(CLEAN_EVENTS, *_ORDERS_CHAIN, ATTRIBUTED) + """,
touches AS (
  SELECT ov.order_id, t.event_ts, cm.canal, cm.tipo,
    row_number() OVER (PARTITION BY ov.order_id ORDER BY t.event_ts, t.event_id) AS nth,
    count(*) OVER (PARTITION BY ov.order_id) AS n
  FROM ov JOIN clean_events t
    ON t.visitor_id = ov.visitor_id AND t.utm_source IS NOT NULL
   AND epoch_us(t.event_ts) <= epoch_us(ov.created_ts)
   AND epoch_us(t.event_ts) >= epoch_us(ov.created_ts) - 7 * 86400000000
  LEFT JOIN channel_map cm ON cm.utm_source = t.utm_source AND cm.utm_medium = t.utm_medium
)
SELECT v.order_id, v.local_date AS data, v.amount, coalesce(a.n, 0) AS n_touches,
  a.event_ts AS first_touch_ts,
  CASE WHEN a.n IS NULL THEN 'Unattributed' ELSE a.canal END AS first_canal,
  CASE WHEN a.n IS NULL THEN 'none' ELSE a.tipo END AS first_tipo,
  b.event_ts AS last_touch_ts,
  CASE WHEN a.n IS NULL THEN 'Unattributed' ELSE b.canal END AS last_canal,
  CASE WHEN a.n IS NULL THEN 'none' ELSE b.tipo END AS last_tipo
FROM valid_orders v
LEFT JOIN touches a ON a.order_id = v.order_id AND a.nth = 1
LEFT JOIN touches b ON b.order_id = v.order_id AND b.nth = b.n"""
PRODUCT_FUNNEL_SQL = _with(*_EVENTS_CHAIN, *_ORDERS_CHAIN, CLEAN_LINES) + f""",
seen AS (
  SELECT e.sku, e.visitor_id, s.session_start, e.event_type
  FROM clean_events e JOIN human_sessions s
    ON s.visitor_id = e.visitor_id AND e.event_ts BETWEEN s.session_start AND s.session_end
  WHERE e.sku IS NOT NULL AND s.local_date BETWEEN {START} AND {END}
),
by_session AS (
  SELECT sku,
    count(DISTINCT (visitor_id, session_start)) FILTER (WHERE event_type = 'product_view') AS views,
    count(DISTINCT (visitor_id, session_start)) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM seen WHERE event_type IN ('product_view', 'add_to_cart') GROUP BY sku
),
by_order AS (
  SELECT l.sku, count(DISTINCT l.order_id) AS orders, sum(coalesce(l.quantity, 0)) AS units
  FROM clean_lines l JOIN valid_orders v USING (order_id)
  WHERE l.sku IS NOT NULL AND v.local_date BETWEEN {START} AND {END} GROUP BY l.sku
)
SELECT sku, coalesce(views, 0) AS sessoes_com_visualizacao, coalesce(carts, 0) AS sessoes_com_carrinho,
  coalesce(orders, 0) AS pedidos, CAST(coalesce(units, 0) AS BIGINT) AS units
FROM by_session FULL JOIN by_order USING (sku)"""
CAC_PAYBACK_SQL = _with(*_ORDERS_CHAIN, AD_SPEND_MART, MESSAGE_COST_MART) + """,
bought AS (
  SELECT customer_id, amount, date_trunc('month', local_date) AS month,
    date_trunc('month', min(local_date) OVER (PARTITION BY customer_id)) AS cohort
  FROM valid_orders WHERE customer_id IS NOT NULL
),
grid AS (
  SELECT c.cohort, m.month
  FROM (SELECT DISTINCT cohort FROM bought) c
  JOIN (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM bought) m
    ON m.month >= c.cohort
),
cost AS (
  SELECT date_trunc('month', data) AS cohort, sum(c) AS custo
  FROM (SELECT data, investimento AS c FROM ad_spend_mart UNION ALL SELECT data, custo FROM message_cost_mart)
  GROUP BY 1
),
filled AS (
  SELECT g.cohort, datediff('month', g.cohort, g.month) AS month_offset,
    (SELECT count(DISTINCT customer_id) FROM bought b WHERE b.cohort = g.cohort) AS clientes_novos,
    (SELECT count(DISTINCT customer_id) FROM bought b WHERE b.cohort = g.cohort AND b.month = g.month) AS clientes_ativos,
    coalesce((SELECT sum(amount) FROM bought b WHERE b.cohort = g.cohort AND b.month = g.month), 0.0) AS receita,
    (SELECT sum(amount) FROM bought b WHERE b.cohort = g.cohort AND b.month <= g.month) AS receita_acumulada,
    coalesce((SELECT custo FROM cost WHERE cost.cohort = g.cohort), 0.0) AS custo_marketing
  FROM grid g
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, clientes_novos, clientes_ativos, receita,
  receita_acumulada, custo_marketing, receita_acumulada / NULLIF(custo_marketing, 0.0) AS retorno
FROM filled"""


def _arrived(table: str, column: str) -> str:
    return f"{table} AS (SELECT * FROM main.{table} WHERE {column} <= TIMESTAMPTZ '2024-04-01 03:00:00+00')"


KPI_RESTATEMENT_SQL = f"""
WITH now_row AS ({PERIOD_KPIS_SQL}),
then_row AS ({_with(_arrived("store_events", "received_ts"), _arrived("shop_orders", "version_ts"),
                    _arrived("ad_spend_loads", "loaded_ts"), _arrived("message_cost_loads", "loaded_ts")).rstrip()},
  {PERIOD_KPIS_SQL.removeprefix("WITH ")})
SELECT n.kpi, t.value_then, n.value_now
FROM (SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM now_row)
      UNPIVOT INCLUDE NULLS (value_now FOR kpi IN (COLUMNS(*)))) n
JOIN (SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM then_row)
      UNPIVOT INCLUDE NULLS (value_then FOR kpi IN (COLUMNS(*)))) t USING (kpi)"""


REPEAT_PURCHASE_CURVE_SQL = _with(*_ORDERS_CHAIN) + """,
numbered AS (
  SELECT customer_id, local_date, row_number() OVER (PARTITION BY customer_id ORDER BY created_ts, order_id) AS nth
  FROM valid_orders WHERE customer_id IS NOT NULL),
waits AS (
  SELECT a.customer_id, b.local_date IS NOT NULL AS again,
         coalesce(b.local_date, (SELECT max(local_date) FROM valid_orders)) - a.local_date AS days
  FROM numbered a LEFT JOIN numbered b ON a.customer_id = b.customer_id AND b.nth = 2 WHERE a.nth = 1),
curve AS (
  SELECT d AS dias, (SELECT count(*) FROM waits WHERE days >= d) AS em_espera,
         (SELECT count(*) FROM waits WHERE days = d AND again) AS recompras
  FROM range(0, (SELECT max(days) + 1 FROM waits)) t(d))
SELECT dias, em_espera, recompras,
       1 - (SELECT product(1 - e.recompras / e.em_espera) FROM curve e WHERE e.dias <= c.dias) AS taxa_recompra
FROM curve c"""

KPI_ANOMALIES_SQL = f"""
WITH by_day AS ({KPIS_BY_DAY_SQL.replace(f"range({START},", f"range({START} - INTERVAL 56 DAY,")}),
long AS (SELECT * FROM (SELECT data, COLUMNS(* EXCLUDE data)::DOUBLE FROM by_day)
         UNPIVOT INCLUDE NULLS (valor FOR kpi IN (COLUMNS(* EXCLUDE data)))),
pairs AS (
  SELECT d.data, d.kpi, d.valor, b.valor AS v FROM long d
  LEFT JOIN long b ON b.kpi = d.kpi AND (d.data - b.data) IN (7, 14, 21, 28, 35, 42, 49, 56)
  WHERE d.data >= {START}),
usual AS (SELECT *, median(v) OVER (PARTITION BY data, kpi) AS esperado FROM pairs)
SELECT data, kpi, any_value(valor) AS valor, any_value(esperado) AS esperado, median(abs(v - esperado)) AS desvio,
  abs(any_value(valor) - any_value(esperado)) > 7 * median(abs(v - esperado)) AS anomalia
FROM usual GROUP BY data, kpi"""
HUMAN_SESSIONS_BY_BEHAVIOUR_SQL = _with(*_EVENTS_CHAIN) + """,
gaps AS (SELECT visitor_id, epoch_us(event_ts) - epoch_us(prev_ts) AS gap FROM ev WHERE prev_ts IS NOT NULL),
middle AS (SELECT visitor_id, median(gap) AS m FROM gaps GROUP BY 1),
rhythms AS (
  SELECT visitor_id, count(*) AS n_gaps, any_value(m) / 1e6 AS typical_gap,
    count(*) FILTER (abs(gap - m) * 10 <= m) / count(*) AS regularity
  FROM gaps JOIN middle USING (visitor_id) GROUP BY 1)
SELECT visitor_id, s.sessoes, coalesce(n_gaps, 0) AS n_gaps, typical_gap, regularity,
  coalesce(n_gaps >= 50 AND regularity >= 0.8, false) AS is_machine
FROM (SELECT visitor_id, count(*) AS sessoes FROM human_sessions GROUP BY 1) s LEFT JOIN rhythms USING (visitor_id)"""


EXPECTED_SQL: dict[str, str] = {
    "ingest_store_events": INGEST_STORE_EVENTS_SQL,
    "ingest_order_lines": INGEST_ORDER_LINES_SQL,
    "upsert_current_orders": UPSERT_CURRENT_ORDERS_SQL,
    "valid_orders": VALID_ORDERS_SQL,
    "customer_first_order": CUSTOMER_FIRST_ORDER_SQL,
    "customer_recurrence": CUSTOMER_RECURRENCE_SQL,
    "sessionize_events": SESSIONIZE_EVENTS_SQL,
    "dedup_ad_spend": DEDUP_AD_SPEND_SQL,
    "dedup_message_cost": DEDUP_MESSAGE_COST_SQL,
    "build_funnel_daily": BUILD_FUNNEL_DAILY_SQL,
    "build_revenue_daily": BUILD_REVENUE_DAILY_SQL,
    "build_last_click_attribution": BUILD_LAST_CLICK_ATTRIBUTION_SQL,
    "build_channels_daily": BUILD_CHANNELS_DAILY_SQL,
    "reconcile_channel_sessions": RECONCILE_CHANNEL_SESSIONS_SQL,
    "build_hourly_orders": BUILD_HOURLY_ORDERS_SQL,
    "build_item_sales_daily": BUILD_ITEM_SALES_DAILY_SQL,
    "attribution_coverage": ATTRIBUTION_COVERAGE_SQL,
    "session_consistency_check": SESSION_CONSISTENCY_CHECK_SQL,
    "funnel_daily": FUNNEL_DAILY_SQL,
    "revenue_daily": REVENUE_DAILY_SQL,
    "ad_spend_daily": AD_SPEND_DAILY_SQL,
    "message_cost_daily": MESSAGE_COST_DAILY_SQL,
    "cost_daily_by_channel": COST_DAILY_BY_CHANNEL_SQL,
    "cost_daily": COST_DAILY_SQL,
    "cost_total": COST_TOTAL_SQL,
    "cost_by_channel": COST_BY_CHANNEL_SQL,
    "campaign_cost_period": CAMPAIGN_COST_PERIOD_SQL,
    "message_cost_by_category": MESSAGE_COST_BY_CATEGORY_SQL,
    "spend_revisions": SPEND_REVISIONS_SQL,
    "period_kpis": PERIOD_KPIS_SQL,
    "kpis_by_day": KPIS_BY_DAY_SQL,
    "kpis_monthly": KPIS_MONTHLY_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "channel_performance_daily": CHANNEL_PERFORMANCE_DAILY_SQL,
    "orders_by_hour": ORDERS_BY_HOUR_SQL,
    "attribution_by_channel": ATTRIBUTION_BY_CHANNEL_SQL,
    "attribution_totals": ATTRIBUTION_TOTALS_SQL,
    "attribution_top10": ATTRIBUTION_TOP10_SQL,
    "items_sold": ITEMS_SOLD_SQL,
    "items_sold_by_model_color": ITEMS_SOLD_BY_MODEL_COLOR_SQL,
    "unknown_sku_report": UNKNOWN_SKU_REPORT_SQL,
    "traffic_by_device": TRAFFIC_BY_DEVICE_SQL,
    "traffic_by_referrer": TRAFFIC_BY_REFERRER_SQL,
    "funnel_by_channel": FUNNEL_BY_CHANNEL_SQL,
    "revenue_restatement": REVENUE_RESTATEMENT_SQL,
    "classify_periods": CLASSIFY_PERIODS_SQL,
    "multi_period_kpis": MULTI_PERIOD_KPIS_SQL,
    "stale_days_detection": STALE_DAYS_DETECTION_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "order_journeys": ORDER_JOURNEYS_SQL,
    "product_funnel": PRODUCT_FUNNEL_SQL,
    "cac_payback": CAC_PAYBACK_SQL,
    "kpi_restatement": KPI_RESTATEMENT_SQL,
    "repeat_purchase_curve": REPEAT_PURCHASE_CURVE_SQL,
    "kpi_anomalies": KPI_ANOMALIES_SQL,
    "human_sessions_by_behaviour": HUMAN_SESSIONS_BY_BEHAVIOUR_SQL,
}
