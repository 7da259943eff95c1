"""tidemark: a PySpark warehouse for online-shop behaviour logs.

Raw view, cart, favourite and purchase events are cleaned into a fact table,
summarised by user, item, category, day and hour, and reported on: traffic,
retention, funnels, RFM segments, new versus existing users, product
contribution, sessions, sketches, learned segments and streaming ingest.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark column expressions, so Catalyst plans, prunes and pushes down the work.
"""

from tidemark.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
