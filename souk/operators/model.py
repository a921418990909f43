"""The nine-table marketplace model as one value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# Table names as stored in a layer, by model attribute.
TABLE_NAMES = {
    "orders": "market_orders",
    "customers": "customers",
    "items": "order_items",
    "products": "products",
    "sellers": "sellers",
    "payments": "payments",
    "reviews": "reviews",
    "categories": "categories",
    "geolocation": "geolocation",
}


class Model:
    """The curated marketplace tables (lazy DataFrames).

    A table may be given as a function that builds it; it is then built on
    first use only, so a report that never reads, say, coordinates never
    pays for their consolidation.
    """

    TABLE_NAMES = TABLE_NAMES

    def __init__(self, order_customers: DataFrame | None = None, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(TABLE_NAMES) - set(tables)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._tables = dict(tables)
        #: The customers' columns under the order_id of their order, where they are stored that way too.
        self.order_customers = order_customers

    def _get(self, name: str) -> DataFrame:
        t = self._tables[name]
        if callable(t) and not isinstance(t, DataFrame):
            t = t()
            self._tables[name] = t
        return t

    orders = property(lambda self: self._get("orders"))
    customers = property(lambda self: self._get("customers"))
    items = property(lambda self: self._get("items"))
    products = property(lambda self: self._get("products"))
    sellers = property(lambda self: self._get("sellers"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    categories = property(lambda self: self._get("categories"))
    geolocation = property(lambda self: self._get("geolocation"))

    def tables(self) -> dict[str, DataFrame]:
        """The model keyed by stored table name."""
        return {stored: self._get(attr) for attr, stored in TABLE_NAMES.items()}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], order_customers: DataFrame | None = None) -> "Model":
        return cls(order_customers, **{attr: tables[stored] for attr, stored in TABLE_NAMES.items()})
