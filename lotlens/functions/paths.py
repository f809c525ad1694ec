"""Extract metadata from gauge file paths, which are relative to the gauge root directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.plant import PANEL_SERIAL_LENGTH

# Measurement files match F*.csv (case-sensitive).
GAUGE_FILE_PREFIX = "F"
GAUGE_FILE_SUFFIX = ".csv"


def file_name(path: Column | str) -> Column:
    """Return the last component of ``path``."""
    return F.substring_index(path, "/", -1)


def is_gauge_file(path: Column | str) -> Column:
    """Return whether the file name matches the measurement file pattern."""
    name = file_name(path)
    return name.startswith(GAUGE_FILE_PREFIX) & name.endswith(GAUGE_FILE_SUFFIX)


def lot_id_from_path(path: Column | str) -> Column:
    """Return the lot id, which is the name of the top-level directory."""
    return F.substring_index(path, "/", 1)


def panel_id_from_path(path: Column | str) -> Column:
    """Return the panel id: the lot id followed by the serial number that precedes the file extension."""
    serial = F.substring(
        path, -PANEL_SERIAL_LENGTH - len(GAUGE_FILE_SUFFIX), PANEL_SERIAL_LENGTH
    )
    return F.concat(lot_id_from_path(path), serial)
