"""Site settings, dimension names and the labels used for missing values."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

# The ten stored dimensions of a page view, in fact-table column order.
DIMENSIONS: tuple[str, ...] = (
    "path",
    "referrer_domain",
    "country",
    "browser",
    "browser_version",
    "os",
    "os_version",
    "device_type",
    "device_vendor",
    "device_model",
)

# Drill-down hierarchies: ordered levels of dimensions. A child value does not
# determine its parent (version 17.0 belongs to several browsers).
HIERARCHIES: dict[str, tuple[str, ...]] = {
    "browser": ("browser", "browser_version"),
    "os": ("os", "os_version"),
    "device": ("device_type", "device_vendor", "device_model"),
}

# Output labels for a NULL group; they are never stored, so filtering on the
# literal text matches nothing.
DIRECT_LABEL = "(direct)"
UNKNOWN_LABEL = "(unknown)"
# Stored spellings of "missing".
INTERNAL_REFERRER = "(internal)"
UNKNOWN_COUNTRY = "XX"
UNKNOWN_AGENT_VALUE = "Unknown"
DEFAULT_DEVICE_TYPE = "desktop"

# Longest stored dimension value, in UTF-16 code units.
MAX_VALUE_UNITS = 512
# Longest report range in days.
MAX_RANGE_DAYS = 185
# Largest tuple limit of a multi-dimension breakdown.
MAX_TUPLE_LIMIT = 2000
MAX_BREAKDOWN_LIMIT = 200


def missing_label(dimension: str) -> str:
    """Label shown for the NULL group of a dimension."""
    return DIRECT_LABEL if dimension == "referrer_domain" else UNKNOWN_LABEL


def check_dimension(dimension: str) -> str:
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    return dimension


@dataclass(frozen=True)
class Site:
    """One tracked site.

    origin: the only origin allowed to report, e.g. ``https://notes.example.net``.
    timezone: IANA zone whose calendar days are the reporting days.
    rate_limit / rate_period_seconds: per-address request cap per window.
    record_localhost: whether beacons from localhost origins are stored.
    """

    origin: str
    timezone: str = "Asia/Tokyo"
    rate_limit: int = 120
    rate_period_seconds: int = 60
    record_localhost: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "origin", self.origin.strip().rstrip("/"))

    @property
    def host(self) -> str | None:
        """Host name of the site origin, lower-case, or None when unparseable."""
        try:
            host = urlsplit(self.origin).hostname
        except ValueError:
            return None
        return host or None
