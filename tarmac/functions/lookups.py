"""Fixed lookup values used by the cleaning, reporting and synthetic-data steps.

The values are stated once here, in natural order, so every job shares them.
"""

from __future__ import annotations

# Carrier code -> carrier display name. Codes match exactly (case and spaces
# included); anything else is named UNKNOWN_CARRIER.
CARRIER_NAMES: dict[str, str] = {
    "9E": "Endeavor Air",
    "AA": "American Airlines",
    "AS": "Alaska Airlines",
    "B6": "JetBlue Airways",
    "DL": "Delta Air Lines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "MQ": "Envoy Air",
    "NK": "Spirit Airlines",
    "OH": "PSA Airlines",
    "OO": "SkyWest Airlines",
    "UA": "United Airlines",
    "WN": "Southwest Airlines",
    "YX": "Republic Airways",
}

UNKNOWN_CARRIER = "Unknown Carrier"

# Three-letter month labels for months 1 to 12.
MONTH_LABELS: list[str] = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Synthetic data: share of flights per carrier (sums to 1.0).
CARRIER_SHARES: dict[str, float] = {
    "9E": 0.15, "AA": 0.12, "AS": 0.08, "B6": 0.07, "DL": 0.14,
    "F9": 0.06, "G4": 0.05, "HA": 0.06, "MQ": 0.06, "NK": 0.05,
    "OH": 0.04, "OO": 0.05, "UA": 0.04, "WN": 0.02, "YX": 0.01,
}

# Synthetic data: departure-delay mean and standard deviation (minutes) per
# carrier; carriers not listed use DEFAULT_DELAY_PROFILE.
CARRIER_DELAY_PROFILES: dict[str, tuple[float, float]] = {
    "AA": (15.0, 25.0),
    "AS": (9.0, 19.0),
    "B6": (14.0, 24.0),
    "DL": (12.0, 22.0),
    "F9": (17.0, 27.0),
    "HA": (8.0, 18.0),
    "NK": (18.0, 28.0),
    "UA": (16.0, 26.0),
    "WN": (10.0, 20.0),
}
DEFAULT_DELAY_PROFILE: tuple[float, float] = (12.0, 23.0)

# Synthetic data: seasonal multiplier of the mean delay, January to December.
SEASON_FACTORS: list[float] = [
    1.10, 1.10, 1.00, 0.90, 0.95, 1.20, 1.25, 1.20, 1.00, 0.95, 1.05, 1.15,
]

# Flight status values of the status message stream.
FLIGHT_STATUSES: list[str] = ["SCHEDULED", "DELAYED", "DEPARTED", "ARRIVED", "CANCELLED"]
