"""DataFrame operators: audits, cleaning, resolution, segments and defect injection."""

from matchday.operators import audit, cleaning, inject, resolution

__all__ = ["audit", "cleaning", "inject", "resolution"]
