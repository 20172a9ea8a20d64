"""tidewater: AIS vessel-traffic analytics on Spark DataFrames.

The package turns raw AIS feed frames into fused vessel states, loads those
states into a raw table, and refines the raw table through bronze, staging,
silver and gold layers into traffic indicators (KPI marts) and quality
checks.  Every operator takes and returns DataFrames so Catalyst plans each
published table end to end; I/O happens only at the edges (``sources``,
``sinks``, ``streaming``).
"""

__all__ = ["schemas"]
