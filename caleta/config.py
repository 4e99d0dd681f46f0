"""Fixed vocabularies and defaults shared by the jobs.

These values define the published results; every operator takes them as
keyword arguments so a caller can override them.
"""

# Text that pandas' CSV reader treats as missing by default. The raw lab file
# is read with these rules: a cell equal to one of them (exactly) is null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Raw columns every readings input must carry (after renaming to our names).
REQUIRED_READING_COLUMNS = (
    "body",
    "matrix",
    "station",
    "place_name",
    "parameter",
    "date_raw",
    "value_raw",
    "unit",
    "lat_raw",
    "lon_raw",
    "year",
    "semester",
    "lab",
    "criterion",
)

# Columns passed through untouched.
PASSTHROUGH_READING_COLUMNS = (
    "region",
    "maritime_office",
    "sample_type",
    "depth_raw",
    "method",
    "detection_limit_raw",
    "value_original",
    "unit_original",
)

RAW_READING_COLUMNS = REQUIRED_READING_COLUMNS + PASSTHROUGH_READING_COLUMNS

# Header names of the national lab file, mapped to our column names.
RAW_FILE_HEADERS = {
    "Cuerpo.de.Agua": "body",
    "MATRIZ": "matrix",
    "Estación.POAL": "station",
    "TOPONIMO": "place_name",
    "Parámetro": "parameter",
    "Fecha.de.Muestreo": "date_raw",
    "VALOR Corregida": "value_raw",
    "UNIDAD Corregida": "unit",
    "Coordenada.Y.POAL": "lat_raw",
    "Coordenada.X.POAL": "lon_raw",
    "AÑO": "year",
    "Semestre": "semester",
    "Laboratorio": "lab",
    "CRITERIO": "criterion",
}

# The collapse key: one clean row per combination.
READING_KEY = ("body", "matrix", "station", "parameter", "sample_date")

# Place keywords of the bay, for the narrow scope (lower-case substrings).
LOCATION_KEYWORDS = (
    "quintero",
    "concon",
    "concón",
    "valparaiso",
    "valparaíso",
    "playa ancha",
    "puchuncavi",
    "puchuncaví",
)

# Watch words reported by the input profile: one for the national scope,
# one for the narrow scope.
NATIONAL_WATCH_WORD = "quintay"
SCOPED_WATCH_WORD = "puchuncav"

# Water bodies published to the live table (upper-case, exact).
PUBLISH_BODIES = ("QUINTERO", "PUCHUNCAVI", "PUCHUNCAVÍ", "QUINTAY", "ZAPALLAR")
# Those of the bay, and the sites that it is compared with.
BAY_BODIES = ("QUINTERO", "PUCHUNCAVI", "PUCHUNCAVÍ")
COMPARISON_BODIES = ("QUINTAY", "ZAPALLAR")

# Latitude and longitude box of the country, inclusive.
LAT_RANGE = (-56.0, -17.0)
LON_RANGE = (-76.0, -66.0)

# A station is an outlier when it lies strictly further than this many degrees
# from its water body's median on either axis.
OUTLIER_THRESHOLD_DEG = 0.3

# Unit written when a replicate group disagrees on its unit.
CONFLICT_MARKER = "CONFLICT-see poal_unit_conflicts.csv"

# Coordinate provenance labels.
COORD_STATION_CANONICAL = "station_canonical"
COORD_ROW_REPORTED = "row_reported_unverified"
COORD_UNRESOLVED = "unresolved"
ISSUE_OUTLIER = "outlier_vs_water_body_median"
ISSUE_UNRESOLVED = "no_valid_coordinate_anywhere"

# Published-table key (the medium is not part of it).
PUBLISH_KEY = ("cuerpo_de_agua", "estacion_poal", "parametro", "fecha")

# Scope suffixes of the report files.
SUFFIX_NATIONAL = "national"
SUFFIX_KEYWORD_SCOPE = "quintero_bahia"

# ---------------------------------------------------------------- compliance

# Companies whose facilities the compliance job follows, in match priority.
TARGET_FACILITIES = ("CODELCO", "ENAP", "AES ANDES")

# Search scope of the registry listing.
LISTING_REGION = "Región de Valparaíso"
LISTING_COMUNAS = ("Puchuncaví", "Quintero")

# Origin prefixed to relative detail links.
SITE_ORIGIN = "https://registro.example"

# Detail-page sections: div id and label, in page order of the summary.
SECTIONS = (
    ("titular", "Titular"),
    ("instrumentos-aplicables", "Instrumentos Aplicables"),
    ("procedimientos-sancionatorios", "Procedimientos Sancionatorios"),
    ("sanciones", "Sanciones"),
    ("fiscalizaciones", "Fiscalizaciones"),
    ("medidas-provisionales", "Medidas Provisionales"),
    ("requerimiento-ingreso", "Requerimientos de Ingreso"),
    ("seguimientos", "Seguimiento Ambiental"),
)

# Sections whose rows become events, in output order.
EVENT_SECTIONS = ("Procedimientos Sancionatorios", "Fiscalizaciones", "Medidas Provisionales")

SECTION_NOT_FOUND = "section not found on this page"
DETAIL_SOURCE = "SNIFA"
SNAPSHOT_EXCLUDES = "Left out: ESVAL, which the sanitation authority SISS oversees; this registry does not list it."

# Run-log sources.
SOURCE_READINGS = "poal"
SOURCE_COMPLIANCE = "snifa"

# A source is stale when its last success is older than this many days.
STALE_AFTER_DAYS = {"snifa": 8.0, "poal": 35.0}
