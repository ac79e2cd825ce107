"""Reusable DataFrame operators."""
from auditlake.operators.latest import latest_per_key, top_n_per_key
from auditlake.operators.ordering import global_position

__all__ = [
    
    "latest_per_key", "top_n_per_key", "global_position",
]
