"""Read the app's exports and store the tables derived from them."""

from pollscope.sources.exports import Exports, SchemaError
from pollscope.sources.warehouse import Warehouse

__all__ = ["Exports", "SchemaError", "Warehouse"]
