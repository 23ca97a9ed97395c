"""Declared schemas of the raw inputs and of the daily marts.

Raw files are read with these schemas rather than inferred ones, and a file
that lacks a declared column is rejected (see ``vitrine.sources.raw``). Marts
are validated against their schema before they are written.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StructType

from vitrine.sources.columns import BINARY, BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, columns

RAW_SCHEMAS: dict[str, StructType] = {
    "store_events": columns(
        event_id=LONG, event_ts=TIMESTAMP, received_ts=TIMESTAMP, visitor_id=TEXT, customer_id=LONG,
        event_type=TEXT, order_id=LONG, sku=TEXT, utm_source=TEXT, utm_medium=TEXT, utm_campaign=TEXT,
        referrer=TEXT, page_url=TEXT, device_type=TEXT, user_agent=TEXT,
    ),
    "shop_orders": columns(
        order_id=LONG, version_ts=TIMESTAMP, created_ts=TIMESTAMP, customer_id=LONG, email=TEXT,
        financial_status=TEXT, cancelled_ts=TIMESTAMP, is_test=BOOLEAN, total_price=DOUBLE,
        currency=TEXT, source_name=TEXT, landing_url=TEXT, tags=ArrayType(TEXT),
    ),
    "order_lines": columns(
        line_id=LONG, order_id=LONG, line_number=INT, sku=TEXT, title=TEXT, quantity=LONG,
        unit_price=DOUBLE, discount=DOUBLE,
    ),
    "product_catalog": columns(
        sku=TEXT, model=TEXT, color=TEXT, size=INT, title=TEXT, category=TEXT, list_price=DOUBLE,
        active=BOOLEAN, updated_ts=TIMESTAMP,
    ),
    "channel_map": columns(utm_source=TEXT, utm_medium=TEXT, canal=TEXT, tipo=TEXT),
    "ad_spend_loads": columns(
        load_row_id=LONG, loaded_ts=TIMESTAMP, spend_date=DATE, platform=TEXT, account_id=TEXT,
        campaign_id=TEXT, campaign_name=TEXT, spend=DOUBLE, impressions=LONG, ad_clicks=LONG,
        currency=TEXT,
    ),
    "message_cost_loads": columns(
        load_row_id=LONG, loaded_ts=TIMESTAMP, cost_date=DATE, sender_id=TEXT, category=TEXT,
        conversations=LONG, cost=DOUBLE,
    ),
    "report_requests": columns(
        request_id=LONG, requested_ts=TIMESTAMP, period_start=TEXT, period_end=TEXT, bust=TEXT,
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# When a row of the table arrived.
ARRIVAL_COLUMNS = {
    "store_events": "received_ts",
    "shop_orders": "version_ts",
    "ad_spend_loads": "loaded_ts",
    "message_cost_loads": "loaded_ts",
}

# The eight daily marts the dashboard reads. Every mart has a DATE column
# ``data`` (the shop's local day) and is stored partitioned by it.
MART_SCHEMAS: dict[str, StructType] = {
    "funnel": columns(
        data=DATE, visitantes=LONG, sessoes=LONG, sessoes_com_carrinho=LONG,
        sessoes_chegaram_checkout=LONG, pedidos_aprovados_validos=LONG, taxa_conversao=DOUBLE,
        taxa_conv_checkout=DOUBLE,
    ),
    "revenue": columns(
        data=DATE, receita_total=DOUBLE, pedidos_aprovados=LONG, clientes_novos=LONG,
        pedidos_novos_por_pedido=LONG, pedidos_recorrentes_por_pedido=LONG,
    ),
    "ad_spend": columns(
        data=DATE, origem=TEXT, account_id=TEXT, campaign_id=TEXT, investimento=DOUBLE,
        impressions=LONG, ad_clicks=LONG,
    ),
    "message_cost": columns(data=DATE, sender_id=TEXT, category=TEXT, conversations=LONG, custo=DOUBLE),
    "channels": columns(
        data=DATE, canal=TEXT, tipo=TEXT, sessoes=LONG, vendas=DOUBLE, pedidos=LONG,
        pedidos_novos_clientes=LONG, pedidos_clientes_recorrentes=LONG,
    ),
    "hourly_orders": columns(data=DATE, hora=LONG, pedidos_validos=LONG),
    "attribution": columns(data=DATE, canal=TEXT, tipo=TEXT, pedidos=LONG, vendas=DOUBLE),
    "item_sales": columns(data=DATE, sku=TEXT, item_name=TEXT, units=LONG),
}

MART_NAMES = tuple(MART_SCHEMAS)

CLEAN_EVENTS_SCHEMA = columns(
    event_id=LONG, event_ts=TIMESTAMP, received_ts=TIMESTAMP, local_date=DATE, local_hour=INT,
    visitor_id=TEXT, customer_id=LONG, event_type=TEXT, order_id=LONG, sku=TEXT, utm_source=TEXT,
    utm_medium=TEXT, utm_campaign=TEXT, referrer=TEXT, page_url=TEXT, device_type=TEXT, user_agent=TEXT,
)

CLEAN_LINES_SCHEMA = columns(
    line_id=LONG, order_id=LONG, line_number=INT, sku=TEXT, title=TEXT, quantity=LONG, unit_price=DOUBLE,
    discount=DOUBLE, in_catalog=BOOLEAN,
)

QUARANTINE_SCHEMA = StructType(
    CLEAN_EVENTS_SCHEMA.fields + columns(reject_reason=TEXT, received_date=DATE).fields
)

CURRENT_ORDERS_SCHEMA = columns(
    order_id=LONG, version_ts=TIMESTAMP, created_ts=TIMESTAMP, local_date=DATE, local_hour=INT,
    customer_id=LONG, financial_status=TEXT, cancelled_ts=TIMESTAMP, is_test=BOOLEAN, amount=DOUBLE,
    currency=TEXT, source_name=TEXT, is_valid=BOOLEAN,
)

SESSIONS_SCHEMA = columns(
    visitor_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP, local_date=DATE, n_events=LONG,
    has_cart=BOOLEAN, has_checkout=BOOLEAN, has_order=BOOLEAN, utm_source=TEXT, utm_medium=TEXT,
    referrer=TEXT, device_type=TEXT, is_human=BOOLEAN, canal=TEXT, tipo=TEXT,
)

VISITOR_RHYTHMS_SCHEMA = columns(
    visitor_id=TEXT, sessoes=LONG, n_gaps=LONG, typical_gap=DOUBLE, regularity=DOUBLE, is_machine=BOOLEAN,
)

VISITOR_SUMMARIES_SCHEMA = columns(data=DATE, visitors=BINARY)
