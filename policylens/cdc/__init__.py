"""Change data capture: keep the raw layer in sync with a log of row changes.

Each change carries the full row image and its log position `seq`. Only `seq` determines precedence,
so results are independent of delivery order, duplicate deliveries and batch boundaries.
"""
