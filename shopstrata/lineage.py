"""Table lineage: the raw sources each derived table depends on, directly or transitively."""

_CUSTOMERS = "market_customers"
_SELLERS = "market_sellers"
_PRODUCTS = "market_products"
_ORDERS = "market_orders"
_LINES = "market_order_items"
_REVIEWS = "market_reviews"
_PLACES = "market_geolocation"
_CATEGORIES = "category_translation"
_EVENTS = "clickstream"
_SALES_SOURCES = (_ORDERS, _LINES, _CUSTOMERS)

SOURCES_BY_TABLE = {
    "silver_clickstream": (_EVENTS,),
    "silver_customers": (_CUSTOMERS,),
    "silver_sellers": (_SELLERS, _PLACES),
    "silver_products": (_PRODUCTS, _CATEGORIES),
    "silver_orders": (_ORDERS, _CUSTOMERS, "market_payments"),
    "silver_order_items": (_LINES, _ORDERS),
    "silver_order_reviews": (_REVIEWS, _ORDERS),
    "silver_product_reviews": ("review_feed",),
    "silver_retail_lines": ("retail_lines",),
    "dim_date": (_ORDERS, _LINES, _EVENTS),
    "dim_geography": (_PLACES,),
    "dim_customer": (_CUSTOMERS, _PLACES),
    "dim_product": (_PRODUCTS, _CATEGORIES),
    "dim_seller": (_SELLERS, _PLACES),
    "dim_promotion": (_LINES, _ORDERS),
    "dim_shipping_method": (_ORDERS,),
    "fact_order_line": (*_SALES_SOURCES, _PRODUCTS, _SELLERS),
    "fact_return": (*_SALES_SOURCES, _PRODUCTS),
    "fact_customer_activity": (*_SALES_SOURCES, _EVENTS),
    "fact_order_fulfilment": (*_SALES_SOURCES, _REVIEWS),
    "mart_customer_360": (*_SALES_SOURCES, _PRODUCTS, _EVENTS),
    "validate_mart": (
        *_SALES_SOURCES,
        _PRODUCTS,
        _SELLERS,
        _CATEGORIES,
        _PLACES,
        _EVENTS,
    ),
}
