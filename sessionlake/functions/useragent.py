"""The user-agent rule shared by every device report.

Case-sensitive substring tests on the text as it is, in a fixed order.  The
rule is deliberately naive (Chromium-based Opera and Edge count as Chrome,
``CriOS`` as Safari, Android tablets as Mobile, lower-case ``android`` as
Desktop) because the marts have always been computed this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that make an agent Mobile.
MOBILE_MARKERS = ["Mobile", "Android", "iPhone"]
# Browsers tested in this order; the first contained name wins.
BROWSER_ORDER = ["Chrome", "Firefox", "Safari", "Opera"]

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_type(ua: Column | str) -> Column:
    """'Mobile' / 'Desktop'; a NULL agent gives 'Unknown'."""
    ua = _col(ua)
    mobile = ua.contains(MOBILE_MARKERS[0])
    for marker in MOBILE_MARKERS[1:]:
        mobile = mobile | ua.contains(marker)
    return F.when(ua.isNull(), F.lit(UNKNOWN)).when(mobile, F.lit("Mobile")).otherwise(F.lit("Desktop"))


def browser(ua: Column | str) -> Column:
    """First of Chrome, Firefox, Safari, Opera contained, else 'Other'; NULL gives 'Unknown'."""
    ua = _col(ua)
    expr = F.when(ua.isNull(), F.lit(UNKNOWN))
    for name in BROWSER_ORDER:
        expr = expr.when(ua.contains(name), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def require_agent(ua: Column | str, what: str = "device") -> Column:
    """Pass the agent through, failing the query on a NULL one (strict marts)."""
    ua = _col(ua)
    return F.when(ua.isNull(), F.raise_error(F.lit(f"{what} is null: strict device classification cannot proceed"))).otherwise(ua)
