"""DataFrame-to-DataFrame operators. None of them reads paths or runs actions."""

from basketry.operators import affinity, baskets, recommend, recovery, reports

__all__ = ["affinity", "baskets", "recommend", "recovery", "reports"]
