"""Business rule constants. Functions use them as default arguments, so callers can override them."""

from dataclasses import dataclass, replace

FIRST_YEAR = 2001
LAST_YEAR = 2013
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))

# A district name containing this word marks a subtotal row in its sheet.
SUBTOTAL_MARKER = "TOTAL"

# (substring of the cleaned state name, canonical name); the first match wins.
STATE_ALIASES = (
    ("DELHI", "Delhi"),
    ("A & N", "A & N Islands"),
    ("D & N", "D & N Haveli"),
    ("DAMAN", "Daman & Diu"),
    ("JAMMU", "Jammu and Kashmir"),
    ("ODISHA", "Orissa"),
    ("ORISSA", "Orissa"),
    ("UTTARAKHAND", "Uttaranchal"),
    ("UTTARANCHAL", "Uttaranchal"),
)

# Same format as STATE_ALIASES. Railway police and special units are reported as one district each.
DISTRICT_ALIASES = (
    ("GRP", "G.R.P. (RAILWAY)"),
    ("RLY", "G.R.P. (RAILWAY)"),
    ("CAW", "C.A.W."),
    ("EOW", "E.O.W."),
    ("STF", "S.T.F."),
)

# Risk levels, from highest to lowest, and their scores. Any other label scores 0.
HIGH, MEDIUM, LOW = LEVELS = ("High Risk", "Medium Risk", "Low Risk")
LEVEL_SCORES = {HIGH: 3, MEDIUM: 2, LOW: 1}

# Intensity band -> exclusive lower bound on a district's feature total. All other districts are in band 1.
BAND_THRESHOLDS = {2: 8000, 3: 15000}

# Default states for the state report when no registry table is provided.
REGISTERED_STATES = (
    "Andhra Pradesh",
    "Arunachal Pradesh",
    "Assam",
    "Bihar",
    "Chhattisgarh",
    "Delhi",
    "Goa",
    "Gujarat",
    "Haryana",
    "Himachal Pradesh",
    "Jammu and Kashmir",
    "Jharkhand",
    "Karnataka",
    "Kerala",
    "Madhya Pradesh",
    "Maharashtra",
    "Manipur",
    "Meghalaya",
    "Mizoram",
    "Nagaland",
    "Orissa",
    "Punjab",
    "Rajasthan",
    "Sikkim",
    "Tamil Nadu",
    "Telangana",
    "Tripura",
    "Uttar Pradesh",
    "Uttaranchal",
    "West Bengal",
)

# State formed after the data period -> parent state whose report row is the fallback until it has its own.
PARENT_STATES = {"Telangana": "Andhra Pradesh"}


@dataclass(frozen=True)
class RiskPolicy:
    """Thresholds and overrides that map a state's mean district score to its risk level."""

    high_from: float
    medium_from: float
    forced_high: tuple[str, ...] = ()


# The active policy differs from the one in the documented methodology.
CURRENT_POLICY = RiskPolicy(
    1.5, 1.05, ("Maharashtra", "Delhi", "Uttar Pradesh", "Madhya Pradesh", "Bihar")
)
DOCUMENTED_POLICY = RiskPolicy(
    1.6, 1.08, ("Maharashtra", "Delhi", "Uttar Pradesh", "Madhya Pradesh")
)

POLICY_SCENARIOS = {
    "current": CURRENT_POLICY,
    "documented": DOCUMENTED_POLICY,
    "unforced": replace(CURRENT_POLICY, forced_high=()),
}
