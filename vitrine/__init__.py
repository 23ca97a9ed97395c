"""vitrine: e-commerce and marketing analytics on Apache Spark.

Raw storefront events, order versions, order lines and cost loads become daily
marts (funnel, revenue, ad spend, messaging cost, channels, hourly orders,
last-click attribution, item sales). Report operators turn the marts into the
figures of a shop's management dashboard for any period: headline KPIs, the
daily funnel, marketing cost, channel performance, orders by hour, attribution
and items sold.

Layers:

* ``vitrine.sources``   declared schemas, raw readers, mart storage
* ``vitrine.functions`` column expressions (local time, normalisation, ratios)
* ``vitrine.operators`` DataFrame -> DataFrame operators
* ``vitrine.plans``     multi-step jobs: mart builds, refresh, per-query plans
* ``vitrine.streaming`` Structured Streaming versions of the ingest jobs
"""

DEFAULT_TZ = "America/Sao_Paulo"
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-03-31"

__all__ = ["DEFAULT_TZ", "DEFAULT_START", "DEFAULT_END"]
