"""Plant-specific constants. Values that vary between analyses are only defaults."""

from datetime import date

# Operation number of each logged process, in route order.
PROCESS_OPERATIONS = {
    "lamination": 40,
    "precure": 50,
    "desmear": 70,
    "electroless": 90,
    "circuit": 120,
    "plating": 140,
    "strip": 150,
}
PROCESSES = tuple(PROCESS_OPERATIONS)

# Processes whose set points depend on the recipe logged for the run.
RECIPE_PROCESSES = ("plating",)

STANDARD_ROUTE = tuple(range(10, 201, 10))
LAST_OPERATION = STANDARD_ROUTE[-1]

# A panel id is its lot id followed by a serial number. All monitor boards share one id.
LOT_ID_LENGTH = 10
PANEL_SERIAL_LENGTH = 4
MONITOR_PANEL = "MN000000000001"

# Placeholder logged when a machine fails to read an id.
FAILED_READ = "NOREAD"

# Log columns placed first in every extracted table, and bookkeeping columns dropped from it.
LEADING_COLUMNS = (
    "material_id",
    "unit_name",
    "measured_dt",
    "st_time",
    "end_time",
    "eqp_id",
)
BOOKKEEPING_COLUMNS = (
    "unit_num",
    "parts_num",
    "recipe_code",
    "pn",
    "jn",
    "openo",
    "lotno",
    "lot_num",
)

# Sensor column order for reports that union several logs.
SENSORS = (
    "temp_c",
    "conc_gl",
    "speed_mmin",
    "flow_lmin",
    "press_mpa",
    "vacuum_hpa",
    "current_a",
    "volt_v",
    "ph",
    "scale_ppm",
    "dose_mj",
    "humid_pct",
    "spare",
)

PRODUCT_ATTRIBUTES = (
    "product_size",
    "sheet_size",
    "pieces_per_panel",
    "parts_per_piece",
    "mounting",
    "film_material",
    "precure_recipe",
    "desmear_recipe",
    "seed_etch_recipe",
)

# Product attributes that the plant controls.
RECIPE_FACTORS = (
    "film_material",
    "precure_recipe",
    "desmear_recipe",
    "seed_etch_recipe",
)

# Gauge points whose name starts with "distance" give a hole's shift in millimetres. Reports and
# the upper specification limit use micrometres.
DISTANCE_PREFIX = "距離"
DISTANCE_SCALE = 1000
UPPER_LIMIT = 13.5

# Name of the field ("measuring machine") that identifies which gauge wrote a file.
GAUGE_FIELD = "測定機"

# A panel is capable at or above CAPABLE_CPK and fails below FAILING_CPK.
CAPABLE_CPK = 1.33
FAILING_CPK = 1.0

# History event types: operation start and completion, lot hold and release.
START = "OPST"
COMPLETION = "COMP"
HOLD = "HOLD"
RELEASE = "RLSE"

# Last day of history included when computing waits.
HISTORY_CUTOFF = date(2024, 1, 25)

# Train/test split date: models are trained on data before this day and tested on the rest.
TEST_PERIOD_START = date(2024, 1, 1)
