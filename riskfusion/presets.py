"""Sea-lane monitoring configuration: bounding boxes, keywords, thresholds and column lists.

Operators take these values as arguments, so monitoring another sea lane only requires different values.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


class Period(NamedTuple):
    """A date range, inclusive of both ends."""

    start: date
    end: date

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1


class RelevanceFilter(NamedTuple):
    """Relevance criteria for news events: an exact country code match, or a keyword in a place or actor name."""

    country_codes: tuple[str, ...]
    places: tuple[str, ...]
    actors: tuple[str, ...] = ()


STUDY_PERIOD = Period(date(2024, 1, 1), date(2024, 12, 31))
BACKFILL_PERIOD = Period(date(2024, 4, 1), date(2024, 10, 31))

# Monitored regions. Where news bounding boxes overlap, the first one listed takes precedence.
FOCUS_REGION = "hormuz"
FOCUS_BOX = BoundingBox(25.0, 27.5, 55.5, 58.0)
RED_SEA_BOX = BoundingBox(11.0, 20.0, 41.0, 45.0)
GULF_BOX = BoundingBox(23.0, 26.0, 50.0, 56.0)
NEWS_BOXES = {
    FOCUS_REGION: FOCUS_BOX,
    "mar_rojo": RED_SEA_BOX,
    "golfo_persico": GULF_BOX,
}
FLIGHT_BOXES = {FOCUS_REGION: FOCUS_BOX, "golfo": GULF_BOX}
OUTSIDE_REGION = "region_amplia"
UNKNOWN_REGION = "desconocida"

# Countries used to filter conflict events, and the event types classified as violent.
CONFLICT_COUNTRIES = (
    "Iran",
    "United States",
    "Yemen",
    "Iraq",
    "United Arab Emirates",
    "Oman",
)
VIOLENT_TYPES = {
    "explosions": "Explosions/Remote violence",
    "battles": "Battles",
    "against_civilians": "Violence against civilians",
}

# News relevance filters for the live feed, the backfill and the conflict of interest.
LATEST_NEWS_FILTER = RelevanceFilter(
    country_codes=("IRN", "ISR", "UAE", "OMN", "US"),
    places=("Hormuz", "Iran", "Israel", "Persian Gulf", "Strait"),
)
BACKFILL_NEWS_FILTER = RelevanceFilter(
    country_codes=("IRN", "ISR", "UAE", "OMN", "US", "SAU"),
    places=("Iran", "Israel", "Hormuz", "Persian Gulf", "Gaza", "Lebanon"),
)
FOCUS_NEWS_FILTER = RelevanceFilter(
    country_codes=("IRN", "US", "YEM", "IRQ", "SYR", "JOR", "ISR", "SAU"),
    places=(
        "Iran",
        "Hormuz",
        "Yemen",
        "Red Sea",
        "United States",
        "Iraq",
        "Syria",
        "Jordan",
        "Gulf",
    ),
    actors=("IRAN", "UNITED STATES", "HOUTHI", "IRGC", "PENTAGON", "BIDEN", "TRUMP"),
)
CONFLICT_QUAD_CLASS = 3

# Keywords that identify a headline as maritime-security news.
HEADLINE_KEYWORDS = (
    "hormuz",
    "iran",
    "houthi",
    "red sea",
    "gulf",
    "strait",
    "vessel",
    "ship",
)

# Attack dates and control dates for the air traffic comparison, and the UTC hours it covers.
KEY_DATES = {
    date(2024, 1, 28): "ataque_torre22_jordan",
    date(2024, 3, 1): "control_marzo",
    date(2024, 4, 13): "ataque_iran_israel_dia1",
    date(2024, 4, 14): "ataque_iran_israel_dia2",
    date(2024, 4, 15): "post_ataque",
    date(2024, 6, 15): "control_junio",
    date(2024, 8, 10): "control_agosto",
    date(2024, 10, 1): "respuesta_israel_iran",
    date(2024, 10, 2): "post_respuesta",
}
DAYTIME_HOURS = (6, 18)

# Incident types classified as direct attacks, and the source tag of the manually curated incident list.
DIRECT_ATTACK_TYPES = ("missile_attack", "drone_attack", "airstrike", "seizure")
INCIDENT_SOURCE = "maritime_manual"

# Maps a keyword in an advisory's name to its type; the first match takes precedence.
ADVISORY_TYPES = {"ATTACK": "Attack", "HIJACK": "Hijack", "SUSPICIOUS": "Suspicious"}
DEFAULT_ADVISORY_TYPE = "Warning"

# AIS ship type and navigational status codes.
TANKER_SHIP_TYPE = 80
ANCHORED_STATUS = 1

# Month and weekday names: English for parsing advisories, Spanish for reports.
ENGLISH_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
ARCHIVE_MONTHS = ENGLISH_MONTHS[:11]
MONTH_NAMES = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
WEEKDAY_NAMES = ("Lun", "Mar", "Mie", "Jue", "Vie", "Sab", "Dom")

# Risk levels, low to high; a level's index is its class label.
RISK_LEVELS = ("BAJO", "MEDIO", "ALTO")
BAJO, MEDIO, ALTO = CLASSES = (0, 1, 2)

# Risk labelling rules: a day gets the first level with any matching condition, and defaults to BAJO.
RISK_RULES = {
    "ALTO": (
        ("acled_hormuz_n_violentos", ">", 0),
        ("acled_hormuz_fatalities", ">", 0),
        ("maritime_severidad_max", ">=", 4),
        ("ukmto_n_attacks", ">=", 2),
    ),
    "MEDIO": (
        ("ukmto_n_attacks", ">=", 1),
        ("ukmto_n_incidentes", ">=", 1),
        ("maritime_n_incidentes", ">=", 1),
        ("maritime_severidad_max", ">=", 2),
        ("acled_region_n_explosions", ">", 35),
        ("gdelt_n_conflicto", ">", 10),
    ),
}

Thresholds = Mapping[str, Mapping[str, float]]
"""Threshold overrides for the risk rules, keyed by level and measure."""


class WatchConfig(NamedTuple):
    """Monitoring configuration for a single sea lane."""

    period: Period = STUDY_PERIOD
    countries: tuple[str, ...] = CONFLICT_COUNTRIES
    box: BoundingBox = FOCUS_BOX
    focus_region: str = FOCUS_REGION
    relevance: RelevanceFilter = FOCUS_NEWS_FILTER
    thresholds: Thresholds | None = None


# Built-in configurations. The Persian Gulf one uses the same keywords for places and actors.
GULF_KEYWORDS = (
    "Hormuz",
    "Iran",
    "Persian Gulf",
    "Yemen",
    "Red Sea",
    "United States",
    "Iraq",
    "IRGC",
    "Houthi",
)
WATCH_CONFIGS = {
    "default": WatchConfig(),
    "gulf": WatchConfig(
        countries=("Iran", "Iraq", "United Arab Emirates"),
        box=GULF_BOX,
        focus_region="golfo_persico",
        relevance=RelevanceFilter(
            country_codes=(
                "IRN",
                "US",
                "YEM",
                "IRQ",
                "SAU",
                "UAE",
                "OMN",
                "ISR",
                "JOR",
            ),
            places=GULF_KEYWORDS,
            actors=GULF_KEYWORDS,
        ),
        thresholds={
            "ALTO": {"maritime_severidad_max": 5, "ukmto_n_attacks": 5},
            "MEDIO": {"gdelt_n_conflicto": 50},
        },
    ),
}

# Thresholds above which a lethality ratio is flagged as a shock and a daily news count as a surge.
SHOCK_THRESHOLD = 1.5
MEDIA_SURGE_THRESHOLD = 200

# Record count column for each feed. Air traffic alone does not mark a day as active.
SOURCE_COUNT_COLUMNS = {
    "conflict": "acled_region_n_eventos",
    "media": "gdelt_n_eventos",
    "flights": "opensky_n_vuelos",
    "incidents": "maritime_n_incidentes",
    "advisories": "ukmto_n_incidentes",
}
ACTIVITY_COUNT_COLUMNS = tuple(
    column for source, column in SOURCE_COUNT_COLUMNS.items() if source != "flights"
)

# Measures that get a seven-day trailing mean, and the derived daily feature columns.
TRAILING_MEASURES = (
    "acled_hormuz_n_violentos",
    "acled_region_n_explosions",
    "gdelt_n_conflicto",
    "maritime_severidad_sum",
    "maritime_n_incidentes",
    "ukmto_n_attacks",
)
TRAILING_MEANS = tuple(f"{measure}_ma7" for measure in TRAILING_MEASURES)
CALENDAR_FEATURES = ("dia_semana", "mes", "dia_del_anio")

# Model inputs exclude uninformative and redundant daily features. Skewed ones are log-transformed, sparse ones binarised.
MODEL_FEATURES = (
    "acled_region_n_eventos",
    "acled_region_n_violentos",
    "acled_region_fatalities",
    "acled_region_n_explosions",
    "acled_hormuz_n_eventos",
    "acled_hormuz_n_violentos",
    "gdelt_n_eventos",
    "gdelt_goldstein_mean",
    "gdelt_goldstein_min",
    "gdelt_n_conflicto",
    "maritime_n_incidentes",
    "maritime_severidad_max",
    "maritime_n_hormuz",
    "maritime_n_ataques_directos",
    "ukmto_n_incidentes",
    "ukmto_n_attacks",
    "dia_semana",
    "mes",
    *TRAILING_MEANS,
)
LOGGED_FEATURES = (
    "gdelt_n_conflicto",
    "gdelt_n_eventos",
    "ukmto_n_attacks",
    "gdelt_n_conflicto_ma7",
    "acled_region_fatalities",
)
BINARY_FLAG_FEATURES = ("acled_hormuz_n_violentos", "maritime_n_hormuz")
LAGGED_FEATURES = ("acled_region_fatalities", "gdelt_n_eventos", "shock_letalidad")
LETHALITY_FEATURES = (
    "indice_letalidad",
    "letalidad_ma7",
    "shock_letalidad",
    *(f"{feature}_lag1" for feature in LAGGED_FEATURES),
)
SHOCK_FEATURES = MODEL_FEATURES + LETHALITY_FEATURES

# Features used to cluster months into conflict regimes.
REGIME_FEATURES = (
    "gdelt_n_eventos",
    "gdelt_goldstein_mean",
    "gdelt_goldstein_min",
    "gdelt_n_conflicto",
    "ukmto_n_incidentes",
    "ukmto_n_attacks",
    "maritime_n_incidentes",
    "maritime_severidad_max",
    "acled_region_n_explosions",
)

# Features shown in distribution plots, the correlation table and the misclassification report.
KEY_FEATURES = (
    "acled_region_n_violentos",
    "acled_hormuz_n_violentos",
    "gdelt_goldstein_mean",
    "gdelt_n_conflicto",
    "ukmto_n_attacks",
    "maritime_severidad_max",
)
CORRELATED_FEATURES = (
    "acled_region_n_violentos",
    "acled_region_n_explosions",
    "acled_region_fatalities",
    "acled_hormuz_n_violentos",
    "acled_hormuz_fatalities",
    "gdelt_n_eventos",
    "gdelt_goldstein_mean",
    "gdelt_goldstein_min",
    "gdelt_n_mentions",
    "gdelt_n_articles",
    "gdelt_n_conflicto",
    "maritime_n_incidentes",
    "maritime_severidad_max",
    "maritime_n_ataques_directos",
    "ukmto_n_incidentes",
    "ukmto_n_attacks",
    "opensky_n_vuelos",
)
ERROR_CONTEXT_COLUMNS = (
    "gdelt_n_eventos",
    "gdelt_goldstein_min",
    "ukmto_n_incidentes",
    "maritime_severidad_max",
)

# Primary key of the labelled history.
AREA_DAY_KEY = ("area_id", "fecha")
SEED = 42
